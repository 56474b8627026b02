"""Learned text vectors on made-up texts, and the recall figures against a plain count."""

import random
import re

import pytest

from souk import jobs
from souk.plans import adhoc_sql, catalog, text_vectors

TOPICS = {"parcels": ["courier", "parcel", "van", "depot", "freight", "consignment", "cargo", "dispatch"],
          "money": ["invoice", "payment", "card", "voucher", "fee", "refund", "balance", "ledger"],
          "people": ["buyer", "household", "city", "address", "resident", "member", "visitor", "neighbour"]}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):  # a text never holds both the first and the last words of its topic
        words = rng.choice(list(TOPICS.values()))
        part = words[:6] if rng.random() < 0.5 else words[2:]
        texts.append((" ".join(f"{rng.choice(part)} {rng.choice(['the', 'of', 'a'])}" for _ in range(6)),))
    return text_vectors.learn_word_vectors(spark.createDataFrame([*texts, (None,), ("",)], "text string"), dims=8).cache()


def test_question_in_other_words_finds_its_text(spark, vectors):
    chunks = spark.createDataFrame([(name, " ".join(words[:2])) for name, words in TOPICS.items()], "table_name string, text_chunk string")
    questions = spark.createDataFrame([(i, f"the {words[6]} of {words[7]}") for i, words in enumerate(TOPICS.values())] + [(9, "?")], "query_id int, question string")
    embedded = questions.join(text_vectors.embed_texts(questions, vectors, "query_id", "question"), "query_id", "left")
    ranked = {r.query_id: r.ranked for r in text_vectors.nearest_texts(embedded, text_vectors.embed_texts(chunks, vectors, "table_name", "text_chunk")).collect()}
    assert [ranked[i][0] for i in range(3)] == list(TOPICS)
    assert ranked[9] == sorted(TOPICS)  # no word is known, so all are equally far
    by_words = catalog.catalog_top_k(questions, chunks, 1).collect()  # counted words have nothing in common
    assert {r.table_name for r in by_words} == {"money"}


def test_no_texts_give_no_vectors(spark):
    assert text_vectors.learn_word_vectors(spark.createDataFrame([(None,), ("alone",)], "text string")).count() == 0


def test_recall_equals_a_plain_count(spark, sf001):
    found = jobs.catalog_search_quality(spark, sf001).collect()
    requests = jobs.read_table(spark, sf001, "sql_requests")
    accepted = {r.query_id: r.safe_sql for r in adhoc_sql.screen_sql(requests).where("accepted").collect()}
    ranks = {}
    for r in jobs.catalog_top_k(spark, sf001).collect():
        ranks.setdefault(r.query_id, {})[r.table_name] = r["rank"]
    shares = []
    for r in requests.where("question is not null").collect():
        needed = [t for t in ranks[r.query_id] if re.search(rf"(?<!\w){t}(?!\w)", accepted.get(r.query_id, ""), re.IGNORECASE)]
        if needed:
            shares.append([sum(ranks[r.query_id][t] <= k for t in needed) / len(needed) for k in range(1, 7)])
    assert [r.k for r in found] == [1, 2, 3, 4, 5, 6] and {r.questions for r in found} == {len(shares)}
    assert [r.recall_words for r in found] == pytest.approx([sum(column) / len(shares) for column in zip(*shares)])
    vectors = [r.recall_vectors for r in found]
    assert vectors == sorted(vectors) and vectors[-1] == 1
    print(found)
