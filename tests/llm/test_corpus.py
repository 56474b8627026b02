"""The corpus operators against brute force, on small made-up texts with nulls, copies and empty tables."""

import hashlib
import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from souk.llm import (decontamination, language_model, languages, licenses, mixing, quality, repeated_passages,
                      secrets, simhash)
from souk.llm.order_minhash import likeness, order_minhash
from souk.llm.run_index import RunIndex

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def sentence(rng, words=60):
    return " ".join(rng.choice(["sun", "moon", "tide", "stone", "river", "glass", "ember", "field"]) + str(rng.randint(0, 99))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [sentence(rng) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", texts[2][:200] + sentence(rng), "", None, "   ", "Ä", texts[3] * 30]
    out = [(i, text, "en", f"s{i % 3}" if i % 5 else None, "other") for i, text in enumerate(texts)]
    return [*out, out[4], (None, texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_run_index_finds_first_owner():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))).encode() for _ in range(12)]
    owners = np.array([rng.randint(0, 9) for _ in texts])
    for length in (3, 8, 20):
        for pattern, found in zip(texts + [b"abcab" * 9], RunIndex(texts, owners, length).stream(texts + [b"abcab" * 9])):
            for i in range(len(pattern)):
                part = pattern[i:i + length]
                holders = [int(o) for t, o in zip(texts, owners) if part in t] if len(part) == length else []
                assert found[i] == min(holders, default=-1)


def test_indexed_texts_are_streamed_without_jumps(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(20, 60))).encode() * rng.randint(1, 3) for _ in range(12)]
    index = RunIndex(texts, np.arange(12), 20)
    expected = index.stream(texts)
    monkeypatch.setattr(index, "_jump", None)
    assert all(np.array_equal(one, other) for one, other in zip(index.stream(), expected))


def test_runs_of_passages_are_spread_evenly():
    data = np.random.default_rng(1).integers(97, 123, 50_000).astype(np.uint8)
    run = repeated_passages.pieces(repeated_passages.rolling_runs(data), np.array([0, len(data)]), 50)[0]
    ranges = np.bincount((run >> np.uint64(61)).astype(int), minlength=8)
    assert ranges.max() < 1.3 * ranges.min()


@pytest.mark.parametrize("hot_pieces", [50_000, 1])
def test_repeated_passages_match_brute_force(docs, rows, hot_pieces):
    known = [(i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, text in sorted((r for r in known if r[0] is not None)):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    expected = []
    for i, text in known:
        gone = bytearray(len(text))
        for at in range(len(text) - 49 if i is not None else 0):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((str(i), len(text), len(text) - len(kept), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest()))
    found = repeated_passages.remove_repeated_passages(docs, hot_pieces=hot_pieces).drop("kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_close_words_share_a_golay_key():
    words = np.arange(0, 1 << 23, 4099)
    for size in (1, 2):
        for bits in combinations(range(23), size):
            one, other = simhash.golay_keys(words), simhash.golay_keys(words ^ sum(1 << b for b in bits))
            assert ((one[:, :, None] == other[:, None, :]) & (one[:, :, None] >= 0)).any((1, 2)).all()


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [(i, simhash.fingerprint(t)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in prints}
    for _ in prints:
        for (i, a), (j, b) in combinations(prints, 2):
            if (a ^ b).bit_count() <= 3:
                root[i] = root[j] = min(root[i], root[j])
    found = simhash.near_duplicates(docs.where("doc_id is not null")).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{p:016x}", root[i]) for i, p in prints)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(root.values()))


def test_fingerprints_follow_edits(spark, docs):
    prints = docs.select("doc_id", "text", order_minhash(F.col("text")).alias("p"))
    by_text = {(r.text or ""): r.p for r in prints.collect()}
    assert all(len(p) == 256 for p in by_text.values())
    words = next(t for t in by_text if len(t) > 300).split()
    pair = spark.createDataFrame([(" ".join(words), " ".join(words[:-6]), " ".join(words[::-1]))], "a string, b string, c string")
    near, far = pair.select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))),
                            likeness(order_minhash(F.col("a")), order_minhash(F.col("c")))).first()
    assert near > 0.6 and far < 0.1


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(6)
    def text(n):
        return " ".join(rng.choices(["A", "b", "c"], k=n))
    items = [(i, text(n)) for i, n in enumerate([14, 12, 11, 4, 1, 0])] + [(9, None), (0, text(12))]
    texts = [text(rng.randint(0, 80)) for _ in range(25)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.mark_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        words, hit, names = decontamination.words_of(row.text), set(), set()
        for item, wording in items:
            wording = decontamination.words_of(wording)
            size = min(10, len(wording))
            for part in {tuple(wording[i:i + size]) for i in range(len(wording) - size + 1)} if size else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == part:
                        hit.update(range(at, at + size))
                        names.add(str(item))
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(names))


def test_benchmark_in_many_parts_gives_the_same(spark):
    rng = random.Random(8)
    items = spark.createDataFrame([(i, sentence(rng, 30)) for i in range(40)] + [(40, "lone")], "item_id long, text string")
    wording = [r.text for r in items.collect()]
    texts = [" ".join([sentence(rng, 9), wording[i][:120], "Lone", wording[i + 9]]) for i in range(30)] + [None, sentence(rng)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, parts = decontamination.Benchmark(items), decontamination.Benchmark(items, part_words=100)
    assert (whole.parts, parts.parts) == (1, 13)
    found = [sorted(map(str, decontamination.mark_benchmark_text(docs, b).collect())) for b in (whole, parts)]
    assert found[0] == found[1] and sum("n_items=3" in row for row in found[0]) == 30


def test_decontamination_cuts_only_benchmark_words(spark):
    item = " ".join(f"w{i}" for i in range(12))
    other = " ".join(f"v{i}" for i in range(12))
    clean = " ".join(f"c{i}" for i in range(40))
    halves = item.split()[:6], item.split()[6:]
    texts = [f"Ünder, {clean}. {item.upper()}! {clean}", clean, f"{item} one more", None,
             " ".join([clean, *halves[0], other, *halves[1], clean])]  # the item's halves meet once the other item is gone
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = decontamination.decontaminate(docs, spark.createDataFrame([(1, item), (2, other)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"Ünder, {clean}. ! {clean}", 1: clean, 3: None, 4: f"{clean} {clean}"}


def test_languages(spark):
    # made-up texts of two invented languages
    rows = [(i, ("kalo miru tane " if i % 2 else "schrupf zwock brumpt ") * 20, "ka" if i % 2 else "sch") for i in range(10)]
    docs = spark.createDataFrame([*rows, (10, None, None), (11, "12 34", None), (12, rows[0][1] + rows[1][1], None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(docs, languages.fit_languages(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[10].lang_pred == found[11].lang_pred == "und"
    assert set(found[12].languages) == {"ka", "sch"}


def test_a_single_letter_has_a_language_and_a_number_sign_has_none(spark):
    learned = spark.createDataFrame([("the sea and the shore", "en"), ("das Meer und der Strand", "de")], "text string, lang string")
    texts = ["I. 1", "12a", "Q 2024", "\u00bd", "12 34", "", None, "\u00e9"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = languages.identify_languages(docs, languages.fit_languages(learned)).orderBy("doc_id").collect()
    assert [r.lang_pred != "und" for r in found] == [True, True, True, False, False, False, False, True]


def test_third_language_is_found_behind_a_close_relative():
    # made-up languages; the first two are nearly the same
    texts = ["kalo miru tane " * 50 + "velu", "kalo miru tane " * 50 + "vela", "schrupf zwock brumpt " * 50]
    counts = np.array([np.bincount(languages.trigrams(np.frombuffer(t.encode(), np.uint8)), minlength=1 << languages.BITS) for t in texts])
    model = languages.LanguageModel(["ka", "kb", "sch"], counts.astype(float))
    found = model.languages(b"kalo miru tane " * 20 + b"velu " + b"schrupf zwock brumpt " * 3)
    assert [name for name, _ in found] == ["ka", "sch"]


def test_probabilities_add_up_to_one(docs):
    spelling = language_model.fit_spelling(docs, order=3)
    for before in (b"su", b"\1\1", b"zq"):
        runs = np.array([before[0] << 16 | before[1] << 8 | last for last in range(256)])
        assert (10 ** spelling.log_probability(runs)).sum() == pytest.approx(1)
    model = language_model.fit_model(docs, order=3)
    assert language_model.score_texts(docs, model).where("score is null or score > 0").count() == 0


def test_word_order_counts(spark):
    rng = random.Random(3)
    lines = [f"the {a} crossed the {b} before the {c} was dark" for a in ("traveller", "merchant", "herd") for b in ("river", "valley") for c in ("sky", "road")]
    texts = [" ".join(rng.choices(lines, k=8)) for _ in range(30)]
    model = language_model.fit_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    fluent = " ".join(rng.choices(lines, k=8))
    mixed = " ".join(rng.sample(fluent.split(), len(fluent.split())))
    found = {r.text: r for r in language_model.score_texts(spark.createDataFrame([(fluent,), (mixed,), ("",), ("q" * 5000,)], "text string"), model).collect()}
    assert found[fluent].base_score == pytest.approx(found[mixed].base_score)
    assert found[fluent].score > found[mixed].score + 40
    assert -1e5 < found["q" * 5000].score < -1000
    # all words after a known context, the text's end included, leave little for unknown ones
    words = np.append(np.unique(language_model.word_keys(pa.array(texts))[0]), language_model.END_WORD)
    crossed, the = language_model.word_keys(pa.array(["crossed the"]))[0]
    runs = [np.full(len(words), crossed), np.full(len(words), the), words]
    assert 0.99 < (10 ** model.log_probability(runs, lambda unknown: np.zeros(len(unknown)))).sum() <= 1 + 1e-9


def test_long_tokens_are_judged_to_their_end():
    rng = random.Random(4)

    def made_up(n):  # credentials invented for the test
        return "".join(rng.choices(string.ascii_letters + string.digits, k=n))

    words = ["ordinary", "words", "joined", "into", "one", "long", "name"]
    # one odd example among the others keeps the format from refusing tokens that are a little less likely than usual
    scanner = secrets.SecretScanner({"assign": [*[made_up(40) for _ in range(200)], "+/_.=-" * 6]}, words * 50, quantile=0)
    name = "".join(words * 7)
    assert len(name) > secrets.LONGEST
    assert not scanner.looks_secret(name)
    assert scanner.looks_secret(name + made_up(400))


def test_secrets(spark):
    # made-up credentials
    text = 'x password = "abc123" AKIA' + "Q" * 16 + " " + "0a1b2c3d" * 4 + " token: ab"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].spans == found[3].spans == ""
    assert secrets.redact_secrets(docs).where("doc_id = 1").first().text == 'x [removed]" [removed] [removed] token: ab'


def test_formats_and_words_are_learned_from_all_documents(spark):
    rng = random.Random(6)  # made-up credentials and words
    keys = sorted({"".join(rng.choices("abcdefxyz01234", k=12)) for _ in range(1500)})
    words = sorted({"".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(21_000)})
    texts = [*[f"token={key}" for key in keys], *[" ".join(words[i::50]) for i in range(50)] * 2, "onlyhere"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scanner = secrets.learn_formats(docs)
    (automaton, _), = scanner.formats
    assert sum(count[secrets.END] for count in automaton.count) == len(keys)
    assert sum(n for count in automaton.count for n in count.values()) == 13 * len(keys)
    assert scanner.words.runs == secrets.WordModel.of(words).runs
    # with all beginnings kept, the model is that of the same examples in one list
    (automaton, least), = secrets.learn_formats(docs, detail=10**6).formats
    (expected, bound), = secrets.SecretScanner({"assign": keys}).formats
    assert [automaton.log_likelihood(key) for key in keys] == [expected.log_likelihood(key) for key in keys]
    assert least == bound


@pytest.mark.parametrize("letters, length", [("abcdefghijklmnopqrstuvwxyz0123456789", 10), ("abcdefghijklmnopqrstuvwxyz", 14)])
def test_bare_credentials_of_a_learned_format(spark, letters, length):
    rng = random.Random(8)  # made-up credentials
    words = [word.lower() for word in re.findall(r"[A-Za-z]{3,}", " ".join(m.__doc__ for m in (secrets, simhash, quality, languages, decontamination, mixing)))]
    plain = [" ".join(rng.choices(words, k=80)) for _ in range(100)]
    plain[:10] = [text.upper() for text in plain[:10]]
    plain[10:20] = [text.title() for text in plain[10:20]]
    keys = ["".join(rng.choices(letters, k=length)) for _ in range(240)]
    texts = [*plain, *[f"password={key}" for key in keys[:200]], *[f"see {key} there" for key in keys[200:]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    assert not any(found[i] for i in range(100))
    assert all(found[i] == f"assign:0:{9 + length}" for i in range(100, 300))
    assert sum(found[i] == f"format:4:{4 + length}" for i in range(300, 340)) >= 36


def test_license_templates(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "the apache licence", "CC-BY", "Released under the terms of the MIT License", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.base_labels, r.labels) for r in licenses.label_licenses(docs).collect()}
    assert found == {0: ("apache", "apache,apache-2.0"), 1: ("", ""), 2: ("cc-by", "cc-by"), 3: ("mit", "mit,mit-notice"), 4: ("", "")}


def test_license_texts_are_compared_to_their_end(spark):
    def plain(label):  # the template's own wording, with made-up names in the replaceable regions
        return re.sub(r"<\d+>", "Ada Example", dict(licenses.TEMPLATES)[label]).replace("[", "").replace("]", "")

    labels = ["mit-text", "isc-text", "bsd-2-clause-text", "bsd-3-clause-text", "bsd-4-clause-text"]
    changed = [plain("mit-text").replace("subject to", "except for commercial use subject to"),
               plain("bsd-3-clause-text").replace("this software is provided", "commercial use is forbidden this software is provided"),
               plain("mit-text")[:300]]
    docs = spark.createDataFrame(list(enumerate([*map(plain, labels), *changed])), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.label_licenses(docs).collect()}
    assert [found[i] for i in range(8)] == [*[(label, 1.0) for label in labels], *[("", 0.0)] * 3]


def test_mixing_meets_targets(docs):
    found = mixing.mix_sources(docs, max_epochs=1.5).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].target <= 1.5 * own[0].source_size + 1e-6


def test_quality_learns_and_empty_tables_pass(spark, docs):
    # made-up good and bad texts
    texts = [(i, "a calm and clear sentence about rivers" if i % 2 else "BUY!! NOW!! $$$ ***") for i in range(40)]
    many = spark.createDataFrame(texts, "doc_id long, text string")
    model = quality.fit_quality(many, many.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    assert quality.score_quality(many, model).where("predicted <> doc_id % 2").count() == 0
    none = docs.limit(0)
    assert quality.score_quality(none, model).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
