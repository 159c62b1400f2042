"""Secrets in whole texts: known patterns, and formats inferred from what those find.

The credentials that the patterns find are labelled examples of their kinds. For
each kind, they are put into a prefix tree whose states are then merged where their
continuations do not differ more than chance allows (the ALERGIA method of Carrasco
and Oncina). The resulting probabilistic automaton scores every other string of the
texts that could be a credential by its characters and length: one that follows a known
format about as well as its examples do, and far better than it follows the ordinary
text of the corpus, is a secret too.

Texts are joined to blocks with a line break between them, which no secret contains.
Positions are code points. The time grows with the length of the texts, however many
secrets and candidates one of them holds.
"""

from __future__ import annotations

import math
import re
import string
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm.sampling import bounded_sample
from bankreports.sources.tables import run_folder, write_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: (kind, pattern, group with the credential, its least length), in the order in which equal starts are listed.
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
INFERRED = "inferred"
KINDS = (*(p[0] for p in PATTERNS), INFERRED)
#: Characters of assigned credentials. Whole runs of them, without dots at the ends, might be credentials too.
CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"
LEAST = min(p[3] for p in PATTERNS)
#: Credentials of each kind that its automaton is fitted on, at most.
CREDENTIALS = 1000
#: Code points of texts handled at once; only a longer single text takes more.
BLOCK = 1 << 20
#: Merging keeps states apart if chance makes them differ that much with this probability at most.
ALPHA = 0.05
#: Least advantage over ordinary words, in natural log units a character.
ADVANTAGE = 0.7
#: Weight of a uniform choice among 64 characters in each state, for characters that the examples lack.
SMOOTHING = 0.01

END = ""
#: Place of the end in the automata's tables; all characters from here on count as this one.
LAST = 127
BLANKS = np.isin(np.arange(LAST + 1), [0x20, *range(0x09, 0x0E)])
DIGITS, LETTERS = (np.isin(np.arange(LAST + 1), [ord(c) for c in x]) for x in (string.digits, string.ascii_letters))
ALLOWED = np.isin(np.arange(LAST + 1), [ord(c) for c in CHARACTERS])


@dataclass
class Spans:
    """Parts of a text, ordered by start and then as their kinds are listed; ``kind`` is the place in ``KINDS``."""

    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray

    def and_more(self, start: np.ndarray, end: np.ndarray, kind: int) -> Spans:
        together = [np.concatenate(x) for x in ((self.start, start), (self.end, end), (self.kind, np.full(len(start), kind)))]
        order = np.lexsort((together[1], together[2], together[0]))
        return Spans(*(x[order] for x in together))

    def covered(self, length: int) -> np.ndarray:
        """How many of a text's first characters lie in spans, for each length from 0 on."""
        change = np.bincount(self.start, minlength=length + 1) - np.bincount(self.end, minlength=length + 1)
        return np.append(0, np.cumsum(np.cumsum(change[:length]) > 0))


def pattern_spans(text: str) -> tuple[Spans, list[tuple[str, str]]]:
    """Spans of the patterns' matches, and the (kind, credential) of each."""
    spans, credentials = Spans(*(np.zeros(0, np.int64),) * 3), []
    for place, (kind, pattern, group, least) in enumerate(PATTERNS):
        found = [m for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
        credentials += [(kind, m[group]) for m in found]
        ends = np.array([m.span() for m in found], np.int64).reshape(-1, 2)
        spans = spans.and_more(ends[:, 0], ends[:, 1], place)
    return spans, credentials


def _characters(text: str) -> np.ndarray:
    """The text's code points, with blanks as spaces and all beyond ASCII as one."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), LAST).astype(np.uint8)
    codes[BLANKS[codes]] = 0x20
    return codes


def _candidates(codes: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that might be credentials and touch no span."""
    change = np.diff(np.concatenate(([False], ALLOWED[codes], [False])).astype(np.int8))
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    free = (end - start >= LEAST) & (covered[end] == covered[start])
    start, end = start[free], end[free]
    other = np.flatnonzero(codes != ord("."))
    if not len(start) or not len(other):
        return start[:0], end[:0]
    # From each run's first character that is no dot to its last. Runs of dots alone become too short.
    start = other[np.minimum(np.searchsorted(other, start), len(other) - 1)]
    end = other[np.maximum(np.searchsorted(other, end) - 1, 0)] + 1
    long = end - start >= LEAST
    return start[long], end[long]


class Automaton:
    """A probabilistic automaton: how often each state's strings go on with a character, and where to.

    ``log`` has each state's log likelihood of each character, ``to`` the state after it.
    """

    def __init__(self, examples: Iterable[str], alpha: float = ALPHA):
        self.counts: list[Counter[str]] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            at = 0
            for c in example:
                self.counts[at][c] += 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.counts.append(Counter())
                    self.next.append({})
                at = self.next[at][c]
            self.counts[at][END] += 1
        self._merge(math.sqrt(0.5 * math.log(2 / alpha)))
        self._tabulate()
        self.usual = -math.inf
        ends = np.cumsum([len(e) for e in examples])
        scored = np.sort(self.scores(_characters("".join(examples)), np.append(0, ends[:-1]), ends))
        #: What all but a hundredth of the examples score at least.
        self.usual = scored[len(scored) // 100]

    def _tabulate(self) -> None:
        """Tables of the states that are left after merging."""
        number, open_ = {0: 0}, deque([0])
        while open_:
            for x in self.next[open_.popleft()].values():
                if x not in number:
                    number[x] = len(number)
                    open_.append(x)
        seen = np.zeros((len(number), LAST + 1))
        self.to = np.zeros((len(number), LAST + 1), np.int32)
        for state, at in number.items():
            for c, n in self.counts[state].items():
                seen[at, ord(c) if c else LAST] = n
            for c, x in self.next[state].items():
                self.to[at, ord(c)] = number[x]
        self.log = np.log((1 - SMOOTHING) * seen / np.maximum(seen.sum(1, keepdims=True), 1) + SMOOTHING / 64)
        del self.counts, self.next

    def _merge(self, bound: float) -> None:
        """Visit states from the root on; merge each into the first kept state that it is compatible with."""
        kept, seen, open_ = [0], {0}, deque((0, c) for c in sorted(self.next[0]))
        while open_:
            parent, c = open_.popleft()
            state = self.next[parent][c]
            if state in seen:
                continue
            into = next((k for k in kept if self._compatible(k, state, bound)), None)
            if into is None:
                kept.append(state)
                seen.add(state)
                open_.extend((state, x) for x in sorted(self.next[state]))
            else:
                self.next[parent][c] = into
                self._fold(state, into)
                open_.extend((k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in seen)

    def _compatible(self, a: int, b: int, bound: float) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            most = bound * (n**-0.5 + m**-0.5)
            if most < 1 and any(abs(self.counts[a][c] / n - self.counts[b][c] / m) > most for c in {*self.counts[a], *self.counts[b]}):
                return False
            pairs += [(self.next[a][c], x) for c, x in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, state: int, into: int) -> None:
        """Add the tree below ``state`` to what is below ``into``."""
        pairs = [(state, into)]
        while pairs:
            state, into = pairs.pop()
            self.counts[into].update(self.counts[state])
            for c, x in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((x, self.next[into][c]))
                else:
                    self.next[into][c] = x

    def scores(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mean natural log likelihood of each part's characters and its end; minus infinity if it is surely below the usual."""
        total, at = np.zeros(len(start)), np.zeros(len(start), np.int32)
        least = self.usual * (end - start + 1)
        open_, i = np.arange(len(start)), 0
        while len(open_):
            c = codes[start[open_] + i]
            total[open_] += self.log[at[open_], c]
            at[open_] = self.to[at[open_], c]
            i += 1
            total[open_[total[open_] < least[open_]]] = -math.inf
            open_ = open_[(total[open_] > -math.inf) & (end[open_] - start[open_] > i)]
        return (total + self.log[at, LAST]) / (end - start + 1)


class Formats:
    """Automata of the known kinds against the pairs of characters in ordinary text (``pairs`` counts them by code points)."""

    def __init__(self, credentials: dict[str, list[str]], pairs: np.ndarray):
        self.automata = [Automaton(sorted(set(found))) for _, found in sorted(credentials.items())]
        self.ordinary = np.log((pairs + 0.5) / (pairs.sum(1, keepdims=True) + 32))

    def are_secrets(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which parts follow a known format, and that much better than ordinary text."""
        best = np.full(len(start), -math.inf)
        for a in self.automata:
            scores = a.scores(codes, start, end)
            best = np.where(scores >= a.usual, np.maximum(best, scores), best)
        near = np.flatnonzero(best > -math.inf)
        size = end[near] - start[near]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(start[near] - first, size)
        before = codes[place - 1]
        before[first] = 0x20
        ordinary = np.add.reduceat(self.ordinary[before, codes[place]], first) / size if len(near) else np.zeros(0)
        out = np.zeros(len(start), bool)
        out[near] = best[near] - ordinary >= ADVANTAGE
        return out


def _blocks(texts: list[str | None]) -> Iterator[tuple[str, np.ndarray]]:
    """The texts joined by line breaks in blocks of bounded size, with each text's start and where one more would start."""
    held: list[str] = []
    size = 0
    for number, text in enumerate(texts, 1):
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= BLOCK or number == len(texts):
            yield "\n".join(held), np.append(0, np.cumsum([len(t) + 1 for t in held]))
            held, size = [], 0


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Credentials that the patterns find, and pairs of characters in ordinary text as kind ``ORDINARY``, with counts.

    Ordinary is what lies outside the patterns' matches and outside candidates that mix letters and digits.
    """
    for batch in batches:
        credentials: Counter[tuple[str, str]] = Counter()
        pairs = np.zeros((LAST + 1) ** 2, np.int64)
        for text, _ in _blocks(batch["text"].to_pylist()):
            spans, found = pattern_spans(text)
            credentials.update(found)
            codes = _characters(text)
            start, end = _candidates(codes, spans.covered(len(codes)))
            digits, letters = (np.append(0, np.cumsum(x[codes])) for x in (DIGITS, LETTERS))
            mixed = (digits[end] > digits[start]) & (letters[end] > letters[start])
            spans = spans.and_more(start[mixed], end[mixed], KINDS.index(INFERRED))
            codes[np.diff(spans.covered(len(codes))) > 0] = 0x20
            pairs += np.bincount(codes[:-1].astype(np.int64) * (LAST + 1) + codes[1:], minlength=len(pairs))
        held = np.flatnonzero(pairs)
        rows = [(k, v, n) for (k, v), n in credentials.items()]
        rows += [(ORDINARY, chr(p // (LAST + 1)) + chr(p % (LAST + 1)), int(pairs[p])) for p in held.tolist()]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["kind", "value", "n"])


ORDINARY = "ordinary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
SPAN_TYPE = "array<struct<start: long, end: long, kind: string>>"


def _learned(spark: SparkSession, docs: DataFrame) -> Formats:
    path = run_folder(spark, "secrets", uuid.uuid4().hex)
    write_table(docs.select("text").mapInArrow(_examples, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n")), path)
    found = spark.read.parquet(path)
    credentials: dict[str, list[str]] = {}
    for kind, *_ in PATTERNS:
        rows = bounded_sample(found.where(F.col("kind") == kind), CREDENTIALS, "value")
        if values := [v for r in rows.collect() if (v := r["value"].strip("."))]:
            credentials[kind] = values
    pairs = np.zeros((LAST + 1, LAST + 1))
    for r in found.where(F.col("kind") == ORDINARY).collect():  # at most one row for each two ASCII characters
        pairs[ord(r["value"][0]), ord(r["value"][1])] = r["n"]
    pairs[0x20, 0x20] = 0
    return Formats(credentials, pairs)


def _all_spans(text: str, formats: Formats) -> tuple[Spans, Spans]:
    """What the patterns find in a text, and that with what follows an inferred format."""
    base, _ = pattern_spans(text)
    codes = _characters(text)
    start, end = _candidates(codes, base.covered(len(codes)))
    secret = formats.are_secrets(codes, start, end)
    return base, base.and_more(start[secret], end[secret], KINDS.index(INFERRED))


def _by_text(spans: Spans, first: np.ndarray) -> pa.Array:
    """A list of spans for each text of a block, counted from the text's start."""
    at = np.searchsorted(spans.start, first)
    own = np.repeat(first[:-1], np.diff(at))
    kinds = pa.array(KINDS).take(pa.array(spans.kind))
    rows = pa.StructArray.from_arrays([pa.array(spans.start - own), pa.array(spans.end - own), kinds], ["start", "end", "kind"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), rows).cast(_SPANS)


def _find(formats: Callable[[], Formats]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for text, first in _blocks(batch["text"].to_pylist()):
                found = (_by_text(spans, first) for spans in _all_spans(text, formats()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, len(first) - 1), *found], ["id", "base", "spans"])
                row += len(first) - 1

    return run


def _redact(formats: Callable[[], Formats], mark: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(text: str, spans: list[tuple[int, int]]) -> str:
        out, at = [], 0
        for a, b in spans:
            if b > at:
                out += [text[at:a], mark] if a >= at else []
                at = b
        return "".join([*out, text[at:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row = batch["text"].to_pylist(), 0
            for text, first in _blocks(texts):
                _, spans = _all_spans(text, formats())
                at = np.searchsorted(spans.start, first)
                for i in np.flatnonzero(np.diff(at)).tolist():
                    own = slice(at[i], at[i + 1])
                    ends = zip((spans.start[own] - first[i]).tolist(), (spans.end[own] - first[i]).tolist())
                    texts[row + i] = clean(texts[row + i], sorted(ends))
                row += len(first) - 1
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, "text", pa.array(texts, batch["text"].type))

    return run


def without_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` (``text`` and any other columns) with every secret in the texts replaced by ``mark``."""
    formats = spark.sparkContext.broadcast(_learned(spark, docs))  # bounded by the examples
    return docs.mapInArrow(_redact(lambda: formats.value, mark), docs.schema)


def find_secrets(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in each text, in code points, the end exclusive.

    Returns the id, ``base`` (what the patterns find) and ``spans`` (that and what follows an inferred
    format), each by start. Null and empty texts have none. Every row of ``docs`` gives a row,
    whatever its id; other columns are not read. Without any pattern match nothing is inferred.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    formats = spark.sparkContext.broadcast(_learned(spark, rows))  # bounded by the examples
    return rows.mapInArrow(_find(lambda: formats.value), f"id {id_type}, base {SPAN_TYPE}, spans {SPAN_TYPE}").withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a corpus folder: counts of each pattern, and the spans as text."""
    found = find_secrets(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
