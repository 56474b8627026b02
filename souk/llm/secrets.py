"""Find credentials by fixed patterns and by formats learned from them.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. What they find are labelled examples of credential
formats. For each kind a probabilistic automaton is inferred: the examples form
a prefix tree over character classes, and states whose continuations do not
differ significantly are merged. Spark counts how examples begin, the steps that
they take through the automaton and the letters of ordinary words, so that all
texts are learned from. Every other token of six or more characters is
then scored by its likelihood under these automata, against its likelihood as an ordinary
word of the same texts, which finds credentials that stand where no pattern looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from souk.llm.batches import add_columns, limit_batches, tidy
from souk.llm.stored import stored


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_either_case(word) for word in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGN = re.compile(f"(?:{_NAMES})"
                    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
KINDS = ("assign", "access", "hex", "format")
WORD = "word"
HELD_VALUES = 200_000
LONGEST = 200  # characters of an example that formats and words are learned from, and of a token whose judgement is kept


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the credential) of each pattern match, in text order."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


# Character classes: digits, letters that are hexadecimal digits, other letters, and marks.
CLASSES = {c: ("0" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else
               "A" if c in "ABCDEF" else "Z" if c.isupper() else "-")
           for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-"}
CLASS_SIZES = Counter(CLASSES.values())
CHARACTER_BITS = {c: -math.log2(CLASS_SIZES[symbol]) for c, symbol in CLASSES.items()}  # of a character within its class
END = "$"


def _classes(text: str) -> str:
    return "".join([CLASSES[c] for c in text]) + END


class FormatAutomaton:
    """Probabilistic automaton inferred from examples by merging compatible prefix-tree states.

    `beginnings` tells how many examples' classes begin with each string. Rare ones may be left out with all that are longer.
    """

    def __init__(self, beginnings: Mapping[str, int], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        states = {"": 0}
        for beginning in sorted(beginnings):  # shorter ones come before those that go on from them
            state, symbol = states[beginning[:-1]], beginning[-1]
            self.count[state][symbol] = beginnings[beginning]
            if symbol != END:
                self.next[state][symbol] = states[beginning] = len(self.next)
                self.next.append({})
                self.count.append(defaultdict(int))
        self._merge_states()

    @classmethod
    def of(cls, examples: Iterable[str]) -> FormatAutomaton:
        return cls(Counter(symbols[:end] for symbols in map(_classes, examples) for end in range(1, len(symbols) + 1)))

    def steps(self, example: str) -> Iterator[tuple[int, str]]:
        """State and symbol of each step. What was too rare for a state of its own goes on from the first, as states without evidence do."""
        state = 0
        for symbol in _classes(example):
            yield state, symbol
            state = self.next[state].get(symbol, 0)

    def recount(self, steps: Mapping[tuple[int, str], int]) -> None:
        """Take over how often all examples took each step."""
        self.count = [defaultdict(int) for _ in self.next]
        for (state, symbol), n in steps.items():
            self.count[state][symbol] = n
            if symbol != END:
                self.next[state].setdefault(symbol, 0)

    def _alike(self, one: int, other: int) -> bool:
        """Whether no continuation of the two states differs more than chance allows."""
        todo = [(one, other)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(symbol, 0) / n - self.count[b].get(symbol, 0) / m) > allowed:
                    return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys() if self.next[a][s] != self.next[b][s]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree to a state of the automaton."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            for symbol, n in self.count[b].items():
                self.count[a][symbol] += n
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        settled, at = [0], 0
        while at < len(settled):
            state = settled[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in settled:
                    continue
                match = next((s for s in settled if self._alike(s, child)), None)
                if match is None:
                    settled.append(child)
                else:
                    self.next[state][symbol] = match
                    self._fold(match, child)
                    at = -1  # folding may have hung new states under settled ones
                    break
            at += 1

    def log_likelihood(self, text: str) -> float:
        """log2 probability of a token, the end included; unseen steps cost as one in a thousand."""
        state, total = 0, 0.0
        for symbol in _classes(text):
            seen = self.count[state].get(symbol, 0) if state is not None else 0
            total += math.log2(seen / sum(self.count[state].values())) if seen else math.log2(0.001)
            total -= math.log2(CLASS_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol) if state is not None else None
        return total


class WordModel:
    """Probability of tokens as ordinary words: each character follows from the two before it, whatever its case.

    Words in lower case, with a capital or in capitals throughout are all ordinary; any other mixture costs a bit per character.
    `threes` tells how often each three characters stand in a row in words between two spaces and END.
    """

    def __init__(self, threes: Mapping[str, int]):
        self.runs: Counter[str] = Counter()
        for run, n in threes.items():
            for part in (run[2], run[1:], run, "*", run[1] + "*", run[:2] + "*"):
                self.runs[part] += n
        self.steps: dict[str, float] = {}

    @classmethod
    def of(cls, words: Iterable[str]) -> WordModel:
        padded = [f"  {word[:LONGEST].lower()}{END}" for word in words]
        return cls(Counter(word[i:i + 3] for word in padded for i in range(len(word) - 2)))

    def _step(self, run: str) -> float:
        """log2 probability of a run's last character after the two before it."""
        chance = 1 / (len(CLASSES) + 1)
        for size in (0, 1, 2):  # longer contexts lean on shorter ones
            before = run[2 - size:2]
            chance = (self.runs[before + run[2]] + 2 * chance) / (self.runs[before + "*"] + 2)
        self.steps[run] = math.log2(chance)
        return self.steps[run]

    def log_likelihood(self, text: str) -> float:
        padded, steps = f"  {text.lower()}{END}", self.steps
        runs = [padded[i:i + 3] for i in range(len(text) + 1)]
        mixed = 0 if text[1:].islower() or text.isupper() or text.islower() else len(text)
        return sum([steps[run] if run in steps else self._step(run) for run in runs]) - mixed


class SecretScanner:
    """Pattern spans, and tokens that look like learned credential formats and unlike words.

    A token counts if it is likelier under a format than as a word by `margin` bits, and no less likely per
    character than all but the share `quantile` of the format's own examples.
    """

    def __init__(self, examples: dict[str, list[str]], words: Iterable[str] = (), margin: float = 22, quantile: float = 0.02):
        self.words, self.margin, self.quantile, self.judged = WordModel.of(words), margin, quantile, {}
        self.formats = []
        for kind in sorted(examples):
            automaton = FormatAutomaton.of(examples[kind])
            scores = sorted(automaton.log_likelihood(e) / (len(e) + 1) for e in examples[kind])
            self.formats.append((automaton, scores[int(len(scores) * quantile)]))

    def looks_secret(self, token: str) -> bool:
        if token in self.judged:
            return self.judged[token]
        word = self.words.log_likelihood(token) + self.margin
        # no format can make a token likelier than its characters are within their classes
        secret = sum([CHARACTER_BITS[c] for c in token]) >= word and any(
            automaton.log_likelihood(token) >= max(word, least * (len(token) + 1)) for automaton, least in self.formats)
        if len(token) <= LONGEST:
            if len(self.judged) > 200_000:
                self.judged.clear()
            self.judged[token] = secret
        return secret

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, kind, end) in text order; learned ones never overlap those of a pattern."""
        if not text:
            return []
        base = [(start, kind, end) for start, kind, end, _ in pattern_spans(text)]
        if not any(map(self.looks_secret, set(TOKEN.findall(text)))):
            return base
        found, at = [], 0
        for match in TOKEN.finditer(text):
            while at < len(base) and base[at][2] <= match.start():
                at += 1
            # patterns of different kinds may overlap, so that a later one can end earlier
            near = base[max(0, at - len(KINDS)):at + 1]
            if not any(start < match.end() and match.start() < end for start, _, end in near) and self.looks_secret(match[0]):
                found.append((match.start(), 3, match.end()))
        return sorted(base + found)


def _values(docs: DataFrame, text_col: str) -> DataFrame:
    """(kind, value, docs): every distinct credential and other token, and how many documents have it."""
    limit_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, str]] = Counter()

        def send() -> pa.RecordBatch:
            kinds, values = zip(*held) if held else ((), ())
            columns = [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(list(held.values()), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["kind", "value", "docs"])

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                values = {(KINDS[kind], text[value:end][:LONGEST]) for _, kind, end, value in spans}
                secret = " ".join(text[start:end] for start, _, end, _ in spans)
                tokens = set(TOKEN.findall(text)) - set(TOKEN.findall(secret)) - {text[value:end] for _, _, end, value in spans}
                held.update(values | {(WORD, token[:LONGEST]) for token in tokens})
                if len(held) > HELD_VALUES:
                    yield send()
        yield send()

    return (docs.select(text_col).mapInArrow(tidy(run), "kind string, value string, docs long")
            .groupBy("kind", "value").agg(F.sum("docs").alias("docs")))


def _learn_words(words: DataFrame) -> WordModel:
    padded = F.concat(F.lit("  "), F.lower("value"), F.lit(END))
    places = words.select(padded.alias("word"), F.explode(F.sequence(F.lit(1), F.length("value") + 1)).alias("place"))
    threes = places.groupBy(F.substring("word", F.col("place"), F.lit(3)).alias("run")).count()
    return WordModel({row["run"]: row["count"] for row in threes.collect()})


def _learn_automata(examples: DataFrame, detail: int) -> dict[str, FormatAutomaton]:
    """An automaton for each kind. Beginnings that fewer than one in `detail` examples share get no state of their own."""
    totals = {row["kind"]: row["count"] for row in examples.groupBy("kind").count().collect()}
    if not totals:
        return {}
    symbols = F.concat(F.translate("value", "".join(CLASSES), "".join(CLASSES.values())), F.lit(END))
    ends = examples.select("kind", symbols.alias("symbols"), F.explode(F.sequence(F.lit(1), F.length("value") + 1)).alias("end"))
    begun = ends.groupBy("kind", F.substring("symbols", F.lit(1), F.col("end")).alias("beginning")).count()
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("kind")]
    beginnings: dict[str, dict[str, int]] = {kind: {} for kind in totals}
    for row in begun.where(F.col("count") * detail >= total).collect():
        beginnings[row["kind"]][row["beginning"]] = row["count"]
    automata = {kind: FormatAutomaton(beginnings[kind]) for kind in sorted(totals)}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: Counter[tuple[str, int, str]] = Counter()
        for batch in batches:
            for kind, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                taken.update((kind, *step) for step in automata[kind].steps(value))
        rows = [{"kind": kind, "state": state, "symbol": symbol, "n": n} for (kind, state, symbol), n in taken.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    steps: dict[str, dict[tuple[int, str], int]] = {kind: {} for kind in totals}
    walked = examples.select("kind", "value").mapInArrow(tidy(walk), "kind string, state long, symbol string, n long")
    for row in walked.groupBy("kind", "state", "symbol").agg(F.sum("n").alias("n")).collect():
        steps[row["kind"]][row["state"], row["symbol"]] = row["n"]
    for kind, automaton in automata.items():
        automaton.recount(steps[kind])
    return automata


def _least_scores(examples: DataFrame, automata: dict[str, FormatAutomaton], quantile: float) -> dict[str, float]:
    """The score per character that all but the share `quantile` of each kind's examples reach."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, values = batch.column(0), batch.column(1).to_pylist()
            scores = [automata[kind].log_likelihood(value) / (len(value) + 1) for kind, value in zip(kinds.to_pylist(), values)]
            yield pa.RecordBatch.from_arrays([kinds, pa.array(scores, pa.float64())], names=["kind", "score"])

    def least(kind: str) -> Column:
        total = sum(count[END] for count in automata[kind].count)
        return F.percentile_approx(F.when(F.col("kind") == kind, F.col("score")), (int(total * quantile) + 0.5) / total, 100_000).alias(kind)

    return examples.select("kind", "value").mapInArrow(tidy(score), "kind string, score double").agg(*map(least, automata)).first().asDict()


def learn_formats(docs: DataFrame, *, text_col: str = "text", detail: int = 1000) -> SecretScanner:
    """Learn formats from all distinct credentials, and ordinary words from all other tokens that several documents have.

    `detail` bounds the states of a format: beginnings that fewer than one in so many credentials share are not told apart.
    """
    found = stored(_values(docs, text_col))
    examples = found.where(F.col("kind") != WORD)
    scanner = SecretScanner({})
    scanner.words = _learn_words(found.where((F.col("kind") == WORD) & (F.col("docs") > 1)))
    if automata := _learn_automata(examples, detail):
        least = _least_scores(examples, automata, scanner.quantile)
        scanner.formats = [(automaton, least[kind]) for kind, automaton in automata.items()]
    return scanner


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None, *, text_col: str = "text") -> DataFrame:
    """Append n_assign, n_access, n_hex, base_sha256 and spans.

    Spans are kind:start:end in code points, by start; base_sha256 digests those
    of the patterns alone. Null and empty texts have none.
    """
    scanner = scanner or learn_formats(docs, text_col=text_col)
    fields = [StructField("n_assign", LongType()), StructField("n_access", LongType()), StructField("n_hex", LongType()),
              StructField("base_sha256", StringType()), StructField("spans", StringType())]

    def compute(texts: pa.Array) -> list[pa.Array]:
        every = [scanner.spans(text.as_py()) for text in texts]
        base = [[s for s in spans if s[1] < 3] for spans in every]
        counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
        return [*counts, pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base]),
                pa.array([_joined(s) for s in every])]

    return add_columns(docs, fields, compute, text_col)


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None, *, text_col: str = "text",
                   mark: str = "[removed]") -> DataFrame:
    """Replace every found credential by `mark`; columns and rows stay."""
    scanner = scanner or learn_formats(docs, text_col=text_col)

    def clean(text: str | None) -> str | None:
        spans, pieces, at = scanner.spans(text), [], 0
        for start, _, end in spans:
            if start >= at:
                pieces += [text[at:start], mark]
            at = max(at, end)
        return "".join([*pieces, text[at:]]) if spans else text

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([clean(text.as_py()) for text in texts], pa.string())]

    redacted = add_columns(docs, [StructField("_redacted", StringType())], compute, text_col)
    return redacted.withColumn(text_col, F.col("_redacted")).select(*docs.columns)
