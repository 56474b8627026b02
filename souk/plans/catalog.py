"""Searchable schema catalog of the published marts and lexical retrieval.

The catalog pairs each mart's real columns (taken from the plans' schemas,
without running them) with the hand-written docs. Questions are matched to
catalog chunks by cosine similarity of token counts; the six chunks form a
small, fixed-size side that travels to the questions as one scalar subquery
value, so matching needs neither a join nor a shuffle of the questions.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.warehouse import Warehouse

CATALOG_SCHEMA = "analytics"
TOP_K = 6
# maximal runs of Unicode letters or digits
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def mart_columns(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, name, type) of each mart, from its schema only."""
    rows = [(t, i, f.name, f.dataType.simpleString())
            for t, df in marts.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, name string, type string")


def build_schema_catalog(columns: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per mart: schema, description, ordered columns with docs, text chunk."""
    col_docs = (docs.where(F.col("column_name").isNotNull())
                .groupBy(F.col("model_name").alias("table_name"), F.col("column_name").alias("name"))
                .agg(F.min("description").alias("description")))
    table_docs = (docs.where(F.col("column_name").isNull())
                  .groupBy(F.col("model_name").alias("table_name"))
                  .agg(F.min("description").alias("description")))
    described = (columns.join(col_docs, ["table_name", "name"], "left")
                 .withColumn("description", F.coalesce("description", F.lit(""))))
    per_table = described.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "type", "description")))
        .alias("_cols"))
    cat = (per_table.join(table_docs, "table_name", "left")
           .select("table_name", F.lit(CATALOG_SCHEMA).alias("schema"),
                   F.coalesce("description", F.lit("")).alias("description"),
                   F.transform("_cols", lambda c: F.struct(c["name"].alias("name"),
                                                            c["type"].alias("type"),
                                                            c["description"].alias("description")))
                   .alias("columns")))
    return cat.withColumn("text_chunk", text_chunk(F.col("schema"), F.col("table_name"),
                                                   F.col("description"), F.col("columns")))


def text_chunk(schema: Column, table: Column, description: Column, columns: Column) -> Column:
    line = F.transform(columns, lambda c: F.concat(
        F.lit("  - "), c["name"], F.lit(" ("), c["type"], F.lit(")"),
        F.when(c["description"] != "", F.concat(F.lit(" -- "), c["description"])).otherwise("")))
    return F.concat(
        F.lit("Table: "), schema, F.lit("."), table, F.lit("\nDescription: "),
        F.when(description == "", F.lit("(no description)")).otherwise(description),
        F.lit("\nColumns:"),
        F.when(F.size(columns) > 0, F.concat(F.lit("\n"), F.array_join(line, "\n")))
        .otherwise(F.lit("")))


def catalog_for(spark: SparkSession, wh: Warehouse, docs: DataFrame) -> DataFrame:
    return build_schema_catalog(mart_columns(spark, wh.marts()), docs)


def tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def term_counts(toks: Column) -> Column:
    """Map token -> count of an array of tokens."""
    distinct = F.array_distinct(toks)
    return F.map_from_arrays(distinct, F.transform(
        distinct, lambda t: F.size(F.filter(toks, lambda x: x == t)).cast("double")))


def _norm(counts: Column) -> Column:
    return F.sqrt(F.aggregate(F.map_values(counts), F.lit(0.0), lambda a, v: a + v * v))


def catalog_top_k(questions: DataFrame, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """(query_id, rank, table_name, distance, text_chunk) for ranks 1..k.

    distance = 2 - 2 * cosine, ties to the smaller table name.
    """
    chunks = catalog.select("table_name", "text_chunk",
                            term_counts(tokens(F.col("text_chunk"))).alias("tf"))
    side = chunks.select(F.collect_list(F.struct(
        "table_name", "text_chunk", "tf", _norm(F.col("tf")).alias("norm")))).scalar()
    q = questions.where(F.col("question").isNotNull()).select(
        "query_id", term_counts(tokens(F.col("question"))).alias("qtf"), side.alias("_side"))
    qn = _norm(F.col("qtf"))

    def score(t):
        dot = F.aggregate(F.map_entries(F.col("qtf")), F.lit(0.0),
                          lambda a, e: a + e["value"] * F.coalesce(
                              F.element_at(t["tf"], e["key"]), F.lit(0.0)))
        cos = F.when((qn > 0) & (t["norm"] > 0), dot / (qn * t["norm"])).otherwise(F.lit(0.0))
        return F.struct((F.lit(2.0) - 2 * cos).alias("distance"), t["table_name"].alias("table_name"),
                        t["text_chunk"].alias("text_chunk"))

    ranked = q.select("query_id", F.array_sort(F.transform("_side", score)).alias("_r"))
    out = ranked.select("query_id", F.posexplode(F.slice("_r", 1, k)).alias("_pos", "_t"))
    return out.select("query_id", (F.col("_pos") + 1).cast("int").alias("rank"),
                      "_t.table_name", "_t.distance", "_t.text_chunk")


def retrieval_context(top: DataFrame) -> DataFrame:
    """Per question: the retrieved chunks in rank order, separated by a blank line."""
    return (top.groupBy("query_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "text_chunk"))).alias("_c"))
            .select("query_id", F.array_join(F.transform("_c", lambda c: c["text_chunk"]), "\n\n")
                    .alias("context")))


def embed_documents(docs: DataFrame, id_col: str, text_col: str, dims: int = 256,
                    encoder=None) -> DataFrame:
    """(id, embedding, document) with unit-length vectors.

    The default encoder is lexical: hashed token counts, L2-normalised, all
    JVM-side. A caller may pass `encoder`, a function from a pandas Series of
    texts to a list of float vectors (a sentence encoder, for instance); it then
    runs in Arrow batches through mapInPandas.
    """
    if encoder is None:
        toks = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("document"),
                           tokens(F.col(text_col)).alias("_tokens"))
        tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims).transform(toks)
        unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
        from pyspark.ml.functions import vector_to_array
        return unit.select("id", vector_to_array("_unit", "float32").alias("embedding"), "document")

    def run(batches):
        import pandas as pd
        for b in batches:
            vecs = encoder(b["document"])
            yield pd.DataFrame({"id": b["id"], "embedding": [list(map(float, v)) for v in vecs],
                                "document": b["document"]})

    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("document"))
    return base.mapInPandas(run, "id string, embedding array<float>, document string")
