"""Address verdicts: rules, odd addresses and held-out accuracy of the model."""

import numpy as np
import pyarrow as pa
import pyarrow.csv

from souk.llm.url_filter import EXAMPLES, Rule, fit_urls, judge_urls

RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def test_longest_rule_decides(spark):
    rows = {"https://A.Example.NET/en/casino?x": ("a.example.net", "/en/casino", "example.net/en/", "allow"),
            "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
            "x://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
            "http://quiet-garden.net": ("quiet-garden.net", "", None, "allow"),
            "http://m.example.com/de/#a/b": ("m.example.com", "/de/", "example.com/de/", "block"),
            "http://casino-win.example.org/fr/": ("casino-win.example.org", "/fr/", "org/fr/", "allow"),
            "http://casino-win.example.org/en/": ("casino-win.example.org", "/en/", None, "block"),
            "http://a.org?b://c.net/": ("a.org", "", None, "allow"),
            "line\nhttp://a.org/b\nc": ("a.org", "/b\nc", None, "allow"),
            "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "kept", 1) for i, url in enumerate([*rows, *rows])], "page_id long, url string, note string, rule int")
    found = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in found] == [*rows.values()] * 2
    assert all(r.note == "kept" and 0 <= r.risk <= 1 for r in found)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_held_out_addresses_are_mostly_right():
    table = pa.csv.read_csv(EXAMPLES)
    urls, labels = np.array(table.column("url").to_pylist()), table.column("blocked").to_numpy()
    part, right = np.random.default_rng(0).permutation(len(urls)) % 5, 0
    for held in range(5):
        model = fit_urls(urls[part != held], labels[part != held], rounds=500)
        scores = model.score(pa.array([url.partition("://")[2] for url in urls[part == held]]))
        right += int(((scores >= 0.5) == labels[part == held]).sum())
    assert right / len(urls) > 0.75


def test_one_kind_of_examples_blocks_nothing():
    assert fit_urls(["http://a.org/"], [1]).score(pa.array(["a.org/", ""])).tolist() == [0, 0]
