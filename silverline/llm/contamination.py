"""Find benchmark passages in documents with a generalised suffix automaton.

The automaton is built over the words of all benchmark items.  Streaming a
document through it gives, at every word, the longest run of words ending
there that occurs in some item.  A run of ``window`` words is a leak; an item
shorter than that leaks when it occurs whole.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import slices
from silverline.llm.words import split_all
from silverline.sources.workspace import materialize

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in (x + 32 if 65 <= x <= 90 else x for x in range(256)))


class PassageAutomaton:
    """Every run of words of the items, as a suffix automaton over word numbers."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: list[set] = [set()]
        whole: dict[int, set] = {}
        coded = [(key, [self.numbers.setdefault(word, len(self.numbers)) for word in words]) for key, words in items if words]
        for key, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code, ends)
                ends[last].add(key)
            if len(codes) < window:
                whole.setdefault(len(codes), set()).add((tuple(codes), key))
        #: Longest run in the shortest window; documents without it hold no window.
        self.least = min([window, *(len(codes) for _, codes in coded)])
        pairs = {a * len(self.numbers) + b for _, codes in coded for a, b in itertools.pairwise(codes)}
        self.pairs = np.array(sorted(pairs), np.int64)
        self._mark(ends, whole)

    def _extend(self, last: int, code: int, ends: list[set]) -> int:
        """Append a word after state ``last``; returns the state of the longer run."""
        def split(state: int, target: int) -> int:
            copy = len(self.next)
            self.next.append(dict(self.next[target]))
            self.size.append(self.size[state] + 1)
            self.link.append(self.link[target])
            ends.append(set())
            self.link[target] = copy
            while state >= 0 and self.next[state].get(code) == target:
                self.next[state][code] = copy
                state = self.link[state]
            return copy

        if (known := self.next[last].get(code)) is not None:
            return known if self.size[known] == self.size[last] + 1 else split(last, known)
        new = len(self.next)
        self.next.append({})
        self.size.append(self.size[last] + 1)
        self.link.append(0)
        ends.append(set())
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            self.link[new] = target if self.size[target] == self.size[state] + 1 else split(state, target)
        return new

    def _mark(self, ends: list[set], whole: dict[int, set]) -> None:
        """For each state, the leaks that end where it ends: (length, items), longest first."""
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        own: dict[int, list] = {}
        for length, items in whole.items():
            for codes, key in items:
                state = 0
                for code in codes:
                    state = self.next[state][code]
                own.setdefault(state, []).append((length, frozenset([key])))
        self.leaks: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            above = self.link[state]
            full = ((self.window, frozenset(ends[state])),) if self.size[above] < self.window <= self.size[state] else ()
            self.leaks[state] = (*full, *sorted(own.get(state, ()), key=lambda x: -x[0]), *self.leaks[above])

    def find(self, codes: list[int], offset: int, hits: list[tuple[int, int]], keys: set) -> None:
        """Stream word numbers; adds (first word, end) of each leak to ``hits`` and its items to ``keys``."""
        state = length = 0
        following, link, size, leaks = self.next, self.link, self.size, self.leaks
        for place, code in enumerate(codes, offset + 1):
            while state and code not in following[state]:
                state = link[state]
                length = size[state]
            if code in following[state]:
                state = following[state][code]
                length += 1
                for least, items in leaks[state]:
                    if length >= least:
                        hits.append((place - least, place))
                        keys |= items


def _runs(mask: np.ndarray) -> np.ndarray:
    """(start, end) of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8))).reshape(-1, 2)


def _scan(automaton: PassageAutomaton, codes: np.ndarray) -> tuple[list[tuple[int, int]], set]:
    """The merged leaked spans of a document, in words, and the items they come from."""
    hits: list[tuple[int, int]] = []
    keys: set = set()
    mask = codes >= 0
    if not automaton.numbers:
        return [], keys
    if automaton.least > 1:
        # Only runs whose neighbouring words are neighbours in some item can hold a window.
        joined = codes[:-1] * len(automaton.numbers) + codes[1:]
        place = np.minimum(np.searchsorted(automaton.pairs, joined), len(automaton.pairs) - 1)
        pairs = _runs((automaton.pairs[place] == joined) & mask[:-1] & mask[1:]) if len(codes) > 1 else np.empty((0, 2), int)
        runs = pairs[pairs[:, 1] - pairs[:, 0] >= automaton.least - 1] + [0, 1]
    else:
        runs = _runs(mask)
    for start, end in runs.tolist():
        automaton.find(codes[start:end].tolist(), start, hits, keys)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, keys


def benchmark_automata(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, part_words: int = 200_000) -> list[Broadcast]:
    """Broadcast automata that together hold a benchmark table; items without words are left out.

    An automaton takes many times the memory of its text, so each holds about
    ``part_words`` words, and only one is built at a time.  A longer item is cut
    into pieces that share all but one word of a window, so none is lost.
    """
    context = items.sparkSession.sparkContext
    shared, part, held = [], [], 0
    for row in items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).toLocalIterator():
        words = (row.text or "").encode().translate(WORD_BYTES).split()
        for start in range(0, max(1, len(words) - window + 1), part_words):
            piece = words[start : start + part_words + window - 1]
            if part and held + len(piece) > part_words:
                shared.append(context.broadcast(PassageAutomaton(part, window)))
                part, held = [], 0
            part.append((row.item_id, piece))
            held += len(piece)
    return [*shared, context.broadcast(PassageAutomaton(part, window))]


def _codes(automaton: PassageAutomaton, texts: list[bytes | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """The word numbers of each text, -1 for words that no item has, and how many words it has."""
    words, counts = split_all(texts, WORD_BYTES)
    codes = np.fromiter((automaton.numbers.get(word, -1) for word in words), np.int64, len(words))
    return np.split(codes, np.cumsum(counts)[:-1]), counts


def find_leaks(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, part_words: int = 200_000) -> DataFrame:
    """The benchmark passages in each row of ``df``.

    Returns one row per row of ``df``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a leaked passage), ``spans`` (start and end of each
    passage, in words) and ``item_ids`` (the items they come from, null ids
    left out).  A null or empty text has no words.  Repeated rows are scanned
    once each; an empty benchmark leaks nothing; other columns are not read.
    A benchmark of more than ``part_words`` words is searched for in parts.
    """
    automata = benchmark_automata(items, item_id, item_text, window, part_words)
    item = items.schema[item_id].dataType.simpleString()
    narrow = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    if len(automata) == 1:
        return _scanned(narrow, automata[0], item)
    rows = materialize(narrow.withColumn("row", F.monotonically_increasing_id()), "scanned-texts")
    return rows.select("row", "doc_id").join(_gathered(rows, automata, item), "row").drop("row")


def _gathered(rows: DataFrame, automata: list[Broadcast], item: str) -> DataFrame:
    """The leaks that all automata find in each ``row`` and its ``text``; every automaton reads all texts."""
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    first, *others = (_scanned(texts, shared, item) for shared in automata)
    every = functools.reduce(DataFrame.unionByName, (part.where("n_hit > 0") for part in others), first)
    gathered = every.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return gathered.select("row", "n_words", n_hit.alias("n_hit"), "spans", "item_ids")


def _merged(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: long, end: long>>"), add)


def _scanned(narrow: DataFrame, shared: Broadcast, item: str) -> DataFrame:
    """The leaks that one automaton finds in each row of ``doc_id`` and ``text``."""
    key = narrow.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for part in slices(batches):
            codes, counts = _codes(automaton, part.column("text").to_pylist())
            found = [_scan(automaton, own) for own in codes]
            spans = [[{"start": start, "end": end} for start, end in hits] for hits, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts),
                    pa.array([sum(end - start for start, end in hits) for hits, _ in found], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([[str(x) for x in keys if x is not None] for _, keys in found], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "n_hit", "spans", "item_ids"],
            )

    found = narrow.mapInArrow(scan, f"doc_id {key}, n_words long, n_hit long, spans array<struct<start: long, end: long>>, item_ids array<string>")
    return found.withColumn("item_ids", F.col("item_ids").cast(f"array<{item}>"))


def remove_leaks(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, coverage: float = 0.5, part_words: int = 200_000) -> DataFrame:
    """``df`` without the benchmark passages in its texts, with all its columns.

    Each leaked passage is cut out of its text.  A row of whose words at least
    the share ``coverage`` leaked is dropped.  Null and empty texts stay as
    they are.
    """
    automata = benchmark_automata(items, item_id, item_text, window, part_words)
    if len(automata) > 1:
        return _removed_in_parts(df, automata, text, items.schema[item_id].dataType.simpleString(), coverage)
    shared = automata[0]

    @F.arrow_udf("text string, share double")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value
        for batch in batches:
            cleaned, shares = [], []
            for part in slices([pa.record_batch([batch], names=["text"])]):
                texts = part.column("text").to_pylist()
                for raw, codes in zip(texts, _codes(automaton, texts)[0], strict=True):
                    spans, _ = _scan(automaton, codes)
                    shares.append(sum(end - start for start, end in spans) / max(1, len(codes)))
                    cleaned.append(_without(raw, spans) if spans else None)
            yield pa.StructArray.from_arrays([pa.array(cleaned, pa.string()), pa.array(shares, pa.float64())], names=["text", "share"])

    # Spark would move a deterministic function below the filter as well, and search every text twice.
    found = cut.asNondeterministic()(df[text].cast("binary"))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), found.alias("cut")).where(F.col("cut.share") < coverage)
    return rows.select(*(F.coalesce("cut.text", f"row.`{c}`").alias(c) if c == text else f"row.`{c}`" for c in df.columns))


def _removed_in_parts(df: DataFrame, automata: list[Broadcast], text: str, item: str, coverage: float) -> DataFrame:
    """``remove_leaks`` for a benchmark of several automata: all leaks of a text are known before it is cut."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array([_without(raw, [(span["start"], span["end"]) for span in own]) if own else None for raw, own in pairs], pa.string())

    rows = materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("old")), "leaking-rows")
    found = _gathered(rows.select("row", F.col(f"old.`{text}`").cast("binary").alias("text")), automata, item)
    kept = rows.join(found.where(F.col("n_hit") / F.greatest("n_words", F.lit(1)) < coverage), "row")
    cleaned = F.coalesce(cut(F.col(f"old.`{text}`").cast("binary"), F.col("spans")), F.col(f"old.`{text}`"))
    return kept.select(*(cleaned.alias(c) if c == text else F.col(f"old.`{c}`").alias(c) for c in df.columns))


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [match.span() for match in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, done = [], 0
    for start, end in spans:
        kept.append(text[done : places[start][0]])
        done = places[end - 1][1]
    return b"".join([*kept, text[done:]]).decode()
