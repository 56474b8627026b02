"""Text vectors learned from the texts themselves.

Words that are used in like surroundings get like vectors, even if no text holds
both. Spark counts which words stand near each other, weighs the counts by how much they
exceed chance, and factorises the table of words and surroundings into a few
dimensions. Words that are written alike, such as singular and plural, share
columns of that table too. A text's vector is the mean of its words' vectors, in which frequent
words weigh less.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.plans.catalog import tokens
from souk.session import snapshot

NEIGHBOURS = 5  # words on each side that count as surroundings
COLUMNS = 512  # into which the surrounding words are hashed
SPELLING = 1.5  # weight of a word's letters beside its surroundings
FREQUENT = 1e-3  # a word with this share of all words weighs half


def nearby_words(texts: DataFrame, text_col: str, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(word, near, n): how often two words stand at most `neighbours` apart, counted from both."""
    words = texts.select(tokens(F.col(text_col)).alias("words"))
    after = F.flatten(F.transform("words", lambda word, i: F.transform(
        F.slice("words", i + 2, neighbours), lambda near: F.struct(word.alias("word"), near.alias("near")))))
    pairs = words.select(F.explode(after).alias("pair")).groupBy("pair.word", "pair.near").agg(F.count(F.lit(1)).alias("n"))
    return pairs.unionAll(pairs.select("near", "word", "n")).groupBy("word", "near").agg(F.sum("n").alias("n"))


def learn_word_vectors(texts: DataFrame, text_col: str = "text", dims: int = 32) -> DataFrame:
    """(word, vector, weight) for every word of the texts that has others beside it. The vectors have unit length."""
    pairs = snapshot(nearby_words(texts, text_col))
    if pairs.isEmpty():
        return texts.sparkSession.createDataFrame([], "word string, vector array<double>, weight double")
    totals = pairs.groupBy("word").agg(F.sum("n").alias("total"))
    everything = F.lit(pairs.agg(F.sum("n")).first()[0])
    # how much oftener than by chance the words meet; what is rarer than chance counts as unrelated
    excess = F.log(F.col("n") * everything / (F.col("total") * F.col("near_total")))
    used = pairs.join(totals, "word").join(totals.toDF("near", "near_total"), "near").where(excess > 0).select("word", "total", "near", excess.alias("value"))
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    parts = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring(marked, i, F.lit(3)))
    spelled = totals.select("word", "total", F.explode(parts).alias("near"), (SPELLING / F.sqrt(F.length("word"))).alias("value"))
    column = F.pmod(F.xxhash64("near"), F.lit(2 * COLUMNS))  # half of them count the other way round, so that chance meetings cancel out
    cells = (used.unionAll(spelled).groupBy("word", "total", F.floor(column / 2).alias("column"))
             .agg(F.sum(F.col("value") * (1 - 2 * (column % 2))).alias("value")))
    rows = cells.groupBy("word", "total").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells"))  # COLUMNS at most
    dense = F.transform(F.sequence(F.lit(0), F.lit(COLUMNS - 1)), lambda i: F.coalesce(F.element_at("cells", i.cast("bigint")), F.lit(0.0)))
    table = snapshot(rows.select("word", "total", array_to_vector(dense).alias("row")))
    factors = PCA(k=dims, inputCol="row", outputCol="factors").fit(table).transform(table)
    return factors.select("word", unit(vector_to_array("factors")).alias("vector"),
                          (FREQUENT / (FREQUENT + F.col("total") / everything)).alias("weight"))


def unit(vector: Column) -> Column:
    """The vector at length one; one without length stays."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(vector, lambda x: F.when(length > 0, x / length).otherwise(x))


def embed_texts(texts: DataFrame, vectors: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id_col, embedding) of the texts that hold a word with a vector."""
    words = texts.select(id_col, F.explode(tokens(F.col(text_col))).alias("word"))
    means = words.join(vectors, "word").groupBy(id_col).agg(Summarizer.mean(array_to_vector("vector"), F.col("weight")).alias("mean"))
    return means.select(id_col, unit(vector_to_array("mean")).alias("embedding"))


def nearest_texts(questions: DataFrame, chunks: DataFrame, id_col: str = "query_id", name_col: str = "table_name") -> DataFrame:
    """(id_col, ranked): names of the few `chunks` (name_col, embedding) by distance to each question's embedding, ties by name.

    A question without an embedding is as far from all of them.
    """
    side = chunks.select(F.collect_list(F.struct(name_col, "embedding"))).scalar()

    def distance(chunk: Column) -> Column:
        products = F.zip_with(chunk["embedding"], "embedding", lambda a, b: a * b)
        return F.coalesce(2 - 2 * F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(2.0))

    ranked = F.array_sort(F.transform("_side", lambda chunk: F.struct(distance(chunk).alias("distance"), chunk[name_col].alias("name"))))
    return questions.withColumn("_side", side).select(id_col, F.transform(ranked, lambda chunk: chunk["name"]).alias("ranked"))


def search_quality(requests: DataFrame, catalog: DataFrame, by_words: DataFrame, chunk_vectors: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per k, the mean share of the tables a question needs that are among the first k, by counted words and by learned vectors.

    `requests` holds (query_id, question, safe_sql); the SQL that answered a question tells which tables it needs.
    `by_words` is the ranking (query_id, rank, table_name) to compare with.
    """
    names = catalog.select(F.array_sort(F.collect_list("table_name"))).scalar()
    named = F.filter("_names", lambda name: F.regexp_like("safe_sql", F.concat(F.lit(r"(?i)(?<![\p{L}\p{N}_])"), name, F.lit(r"(?![\p{L}\p{N}_])"))))
    asked = (requests.where(F.col("question").isNotNull()).withColumn("_names", names)
             .select("query_id", "question", named.alias("needed")).where(F.size("needed") > 0))
    words = (by_words.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "table_name"))).alias("r"))
             .select("query_id", F.transform("r", lambda x: x["table_name"]).alias("by_words")))
    texts = embed_texts(asked.select("question").distinct().withColumn("text", F.col("question")), vectors, "question", "text")
    nearest = nearest_texts(asked.select("question").distinct().join(texts, "question", "left"), chunk_vectors, "question").withColumnRenamed("ranked", "by_vectors")

    def recall(ranked: str) -> Column:
        return F.avg(F.size(F.array_intersect(F.slice(ranked, 1, F.col("k")), "needed")) / F.size("needed"))

    found = (asked.join(words, "query_id").join(nearest, "question").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(6))))
             .groupBy("k").agg(F.count(F.lit(1)).alias("questions"), recall("by_words").alias("recall_words"), recall("by_vectors").alias("recall_vectors")))
    return (requests.sparkSession.range(1, 7).select(F.col("id").cast("int").alias("k")).join(found, "k", "left")
            .withColumn("questions", F.coalesce("questions", F.lit(0))).orderBy("k"))
