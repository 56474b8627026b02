"""Decide by its address whether a page is wanted.

Rules decide first: a rule names a host, whose subdomains it covers too, and the
beginning of a path. All other addresses are judged by a logistic regression on
hashed runs of characters in host and path, fitted on a small table of labelled
addresses. The weights are one number per hash value, so any number of pages is
scored with them in batches.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from souk.llm.batches import LOWER, add_columns, flat_utf8

BITS = 16
RUN_LENGTHS = (3, 4, 5, 6)
UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EXAMPLES = Path(__file__).with_name("url_examples.csv")  # invented addresses, labelled by hand
DIGITS_ALIKE = LOWER.copy()
DIGITS_ALIKE[48:58] = 48


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z in lower case; empty without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER_CASE, LOWER_CASE), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null. Of contradicting rules the one that blocks counts."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.verdict == "block")):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def features(addresses: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character runs of all addresses, and the address of each. All digits are alike."""
    data, offsets = flat_utf8(addresses)
    letters = DIGITS_ALIKE[data].astype(np.uint32)
    owner = np.repeat(np.arange(len(addresses)), np.diff(offsets))
    hashed, owners, rolled = [np.zeros(0, np.int64)], [owner[:0]], letters
    for length in range(2, max(RUN_LENGTHS) + 1):
        if len(letters) < length:
            break
        rolled = rolled[:len(letters) - length + 1] * np.uint32(0x01000193) + letters[length - 1:]
        if length in RUN_LENGTHS:
            whole = owner[:len(rolled)] == owner[length - 1:]
            mixed = (rolled[whole] ^ np.uint32(length)) * np.uint32(0x9E3779B1)
            hashed.append((mixed >> np.uint32(32 - BITS)).astype(np.int64))
            owners.append(owner[:len(rolled)][whole])
    return np.concatenate(hashed), np.concatenate(owners)


class UrlModel:
    """Weights of hashed character runs; `score` is the probability that an address is unwanted."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, addresses: pa.Array) -> np.ndarray:
        hashed, owner = features(addresses)
        total = np.bincount(owner, self.weights[hashed], len(addresses))
        length = np.sqrt(np.maximum(np.bincount(owner, minlength=len(addresses)), 1))
        return 1 / (1 + np.exp(-(total / length + self.bias)))


def fit_urls(urls: Iterable[str], blocked: Iterable[int], *, rounds: int = 2000, rate: float = 5.0, penalty: float = 1e-4) -> UrlModel:
    """Fit by gradient descent on a small table. Without both kinds of examples nothing is blocked."""
    addresses, labels = pa.array([_address(url) for url in urls], pa.string()), np.array(list(blocked), float)
    if len(set(labels.tolist())) < 2:
        return UrlModel(np.zeros(1 << BITS), -np.inf)
    hashed, owner = features(addresses)
    share = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(labels)), 1))
    weights, bias = np.zeros(1 << BITS), 0.0
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-(np.bincount(owner, weights[hashed], len(labels)) * share + bias)))
        error = chance - labels
        weights -= rate * (np.bincount(hashed, (error * share)[owner], 1 << BITS) / len(labels) + penalty * weights)
        bias -= rate * error.mean()
    return UrlModel(weights, bias)


def _address(url: str) -> str:
    """Host and path of a labelled address, as the model sees those of pages."""
    host, slash, path = url.partition("://")[2].partition("/")
    return f"{host}{slash}{path}"


def default_model() -> UrlModel:
    """The model fitted on the examples that come with the library."""
    table = pa.csv.read_csv(EXAMPLES)
    return fit_urls(table.column("url").to_pylist(), table.column("blocked").to_pylist())


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), model: UrlModel | None = None, *, threshold: float = 0.5,
               url_col: str = "url") -> DataFrame:
    """Append host, path, rule, verdict (allow or block) and risk, the model's probability that the page is unwanted.

    `rule` names the rule that decided, or is null. Null addresses and those
    without `://` have an empty host and path, which no rule fits and the model
    judges by its bias alone. Rows, repeated ones included, stay as they are; input columns
    with the names of the appended ones are replaced.
    """
    model = model or default_model()
    kept = pages.drop("host", "path", "rule", "verdict", "risk")
    parts = kept.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    scored = add_columns(parts.withColumn("_souk_address", F.concat("host", "path")), [StructField("risk", DoubleType())],
                         lambda addresses: [pa.array(model.score(addresses))], "_souk_address")
    ruled = scored.withColumn("_souk_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_souk_rule.verdict", F.when(F.col("risk") >= threshold, "block").otherwise("allow"))
    return ruled.select(*kept.columns, "host", "path", F.col("_souk_rule.rule").alias("rule"), verdict.alias("verdict"), "risk")
