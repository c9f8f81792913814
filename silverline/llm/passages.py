"""Find passages that repeat across documents by hashing every run of words.

A passage repeats where each run of ``min_words`` words in it stands in an
earlier place too, wherever sentences and lines begin or end.  Whole lines
repeat at any length.

Hashing all runs of all texts would send far more than the texts.  So
neighbouring runs that share the smallest hash of the short runs in them are
compared together, as one stretch; equal runs have equal smallest hashes.
Single runs are only sent where different stretches share one.  Places never
travel: each text learns which of its parts an earlier text has, and finds them
in itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.exact import bloom_filter, probe
from silverline.llm.texts import slices
from silverline.llm.words import BASE, hash_words, mix
from silverline.sources.workspace import materialize

WORD = re.compile(r"\S+")
#: Bytes of text whose runs are hashed at once.
HASHED_TEXT = 1 << 20


class Parts(NamedTuple):
    """Stretches, lines or runs of several texts; places count the words of all these texts."""

    text: np.ndarray
    word: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    if len(hashes) < size:
        return hashes[:0]
    total, done = hashes, 1
    for bit in f"{size:b}"[1:]:
        total = total[:-done] * np.uint64(pow(BASE, done, 1 << 64)) + total[done:]
        done *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(BASE) + hashes[done:]
            done += 1
    return mix(total)


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The first place of the least of the ``size`` values from each place on."""
    places, done = np.arange(len(values)), 1
    while done < size:
        step = min(done, size - done)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        done += step
    return places


def _parts(texts: list[str | None], min_words: int) -> tuple[Parts, np.ndarray, Parts, Parts]:
    """The stretches of all texts with the smallest hash of each, their lines that have words, and their runs."""
    lines, counts = [], []
    for text in texts:
        own = [" ".join(line.split()).encode("utf-8", "replace") for line in (text or "").lower().split("\n")]
        lines += own
        counts.append(len(own))
    hashes, words = hash_words(pa.array(lines, pa.large_binary()))
    line_text, ends, filled = np.repeat(np.arange(len(texts)), counts), np.cumsum(words), np.flatnonzero(words)
    digests = np.array([xxhash.xxh3_64_intdigest(lines[i]) for i in filled], np.uint64)
    whole_lines = Parts(line_text[filled], (ends - words)[filled], ends[filled], digests)

    word_text, all_runs = np.repeat(line_text, words), _runs(hashes, min_words)
    word = np.flatnonzero(word_text[: len(all_runs)] == word_text[min_words - 1 :])  # runs within one text
    runs = Parts(word_text[word], word, word + min_words, all_runs[word])

    short = max(1, (min_words + 1) // 3)
    short_runs = _runs(hashes, short)
    lowest = _lowest(short_runs, min_words - short + 1)[word]
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    last = np.append(first[1:], len(word))[: len(first)] - 1
    # The first and the last run overlap, so they and their distance tell the whole stretch.
    digests = mix(mix(runs.digest[first] * np.uint64(BASE) + runs.digest[last]) + (last - first).astype(np.uint64))
    return Parts(runs.text[first], word[first], runs.end[last], digests), short_runs[lowest[first]], whole_lines, runs


def _joined(*parts: Parts) -> Parts:
    return Parts(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _keys(text: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """A hash of a digest and the text that it belongs to."""
    return mix(digest + text.astype(np.uint64) * np.uint64(BASE))


def _listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each element of all lists, and the elements."""
    return np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy()), column.flatten()


def _with_texts(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows``, unique by ``row``, with their ids and texts; few other texts are shuffled."""
    wanted = bloom_filter(rows.select(F.col("row").alias("digest")))
    return probe(texts.select("doc_id", "row", "text", F.col("row").alias("digest")), wanted).where("repeated").select("doc_id", "row", "text").join(rows, "row")


def _found(texts: DataFrame, min_words: int) -> DataFrame:
    """The repeated passages of ``texts``, a stored table of ``row``, ``doc_id`` and ``text``."""
    key = texts.schema["doc_id"].dataType.simpleString()

    def counted(part: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """The different digests of each text with their number."""
        _, first, times = np.unique(_keys(text, columns["digest"]), return_index=True, return_counts=True)
        first, times = (x[np.argsort(first)] for x in (first, times))
        rows = pa.array(text[first])
        arrays = [part.column("doc_id").take(rows), part.column("row").take(rows), *(pa.array(x[first].view(np.int64)) for x in columns.values()), pa.array(times)]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "row", *columns, "n"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED_TEXT):
            stretches, marks, lines, _ = _parts(part.column("text").to_pylist(), min_words)
            both = _joined(stretches, lines)
            yield counted(part, both.text, mark=np.concatenate([marks, lines.digest]), digest=both.digest)

    def single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED_TEXT):
            stretches, marks, _, runs = _parts(part.column("text").to_pylist(), min_words)
            text, wanted = _listed(part.column("marks"))
            mixed = np.isin(_keys(stretches.text, marks), _keys(text, wanted.to_numpy().view(np.uint64)))
            # In order, the runs of all stretches are all runs.
            chosen = np.repeat(mixed, stretches.end - stretches.word - min_words + 1)
            yield counted(part, runs.text[chosen], digest=runs.digest[chosen])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED_TEXT):
            texts = part.column("text").to_pylist()
            stretches, _, lines, runs = _parts(texts, min_words)
            owner, known = _listed(part.column("known"))
            _, first_ids, digests, own = known.flatten()
            keys = _keys(owner, digests.to_numpy().view(np.uint64))
            order = np.argsort(keys)
            pieces = _joined(stretches, lines, runs)
            wanted = _keys(pieces.text, pieces.digest)
            at = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)]
            hit = np.flatnonzero(keys[at] == wanted)
            hit = hit[np.lexsort((pieces.end[hit], pieces.word[hit]))]
            # Where no earlier text has a part, its first place in this one is no repeat.
            first = np.unique(at[hit], return_index=True)[1]
            hit = np.delete(hit, first[own.to_numpy(zero_copy_only=False)[at[hit[first]]]])
            text, word, end = pieces.text[hit], pieces.word[hit], pieces.end[hit]
            # A piece that begins after all earlier ones have ended begins a passage.
            begins = np.flatnonzero((np.diff(text, prepend=-1) > 0) | (word > np.concatenate([[-1], np.maximum.accumulate(end)[:-1]])[: len(word)]))
            if not len(begins):
                continue
            text, word, end, source = text[begins], word[begins], np.maximum.reduceat(end, begins), np.minimum.reduceat(at[hit], begins)
            offsets = np.searchsorted(np.repeat(lines.text, lines.end - lines.word), text)
            spans, places = {}, []
            for i, a, b in zip(text.tolist(), (word - offsets).tolist(), (end - offsets).tolist(), strict=True):
                if i not in spans:
                    spans = {i: [match.span() for match in WORD.finditer(texts[i])]}
                places.append((spans[i][a][0], spans[i][b - 1][1]))
            start, stop = np.array(places, np.int64).T
            rows = pa.array(text)
            arrays = [part.column("row").take(rows), part.column("doc_id").take(rows), pa.array(start), pa.array(stop), pa.array(end - word), first_ids.take(pa.array(source))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "doc_id", "start", "end", "words", "first_id"])

    def repeats(found: DataFrame, *same: str) -> DataFrame:
        """``found`` with the first text that has the same, and whether that is the text itself."""
        first = F.min(F.struct("doc_id", "row")).over(Window.partitionBy(*same))
        return found.withColumn("first", first).withColumns({"first_id": F.col("first.doc_id"), "own": F.col("first.row") == F.col("row")})

    # Each part is sent once, to those with the same smallest hash; only what occurs twice is written.
    near = Window.partitionBy("mark")
    sent = texts.select("doc_id", "row", "text").mapInArrow(parts, f"doc_id {key}, row long, mark long, digest long, n long")
    twice = sent.withColumns({"times": F.sum("n").over(near), "mixed": F.min("digest").over(near) < F.max("digest").over(near)}).where("times > 1")
    shared = materialize(repeats(twice, "mark", "digest").where("mixed OR n > 1 OR NOT own").select("row", "mark", "digest", "mixed", "first_id", "own"), "shared-parts", compression="zstd")

    mixed = shared.where("mixed").groupBy("row").agg(F.collect_set("mark").alias("marks"))
    runs = _with_texts(texts, mixed).select("doc_id", "row", "text", "marks").mapInArrow(single_runs, f"doc_id {key}, row long, digest long, n long")
    shared_runs = materialize(repeats(runs, "digest").where("n > 1 OR NOT own").select("row", "digest", "first_id", "own"), "shared-runs", compression="zstd")

    answers = shared.where("NOT mixed").select(*shared_runs.columns).unionByName(shared_runs)
    # Sorted by the id, null last, so that the first of several has the smallest.
    known = answers.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "digest", "own"))).alias("known"))
    return _with_texts(texts, known).select("doc_id", "row", "text", "known").mapInArrow(passages, f"row long, doc_id {key}, start long, end long, words long, first_id {key}")


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """The passages of ``df`` that an earlier document has too; one row per passage.

    Returns ``doc_id``, ``start`` and ``end`` (characters of the original
    text), ``words`` and ``first_id``, the smallest id that has a part of it.
    Words are compared lower-cased, whatever white space parts them.  A passage
    has at least ``min_words`` words or is made of whole lines; passages that
    touch are one.  Repeats within one document count too.  Null and empty
    texts have no passages.  Of repeated rows one keeps its text.  A null id
    comes before all others.  Other columns are not read.
    """
    narrow = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _found(materialize(narrow, "passage-texts", compression="zstd"), min_words).select("doc_id", "start", "end", "words", "first_id")


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25, kept: str = "kept") -> DataFrame:
    """``df`` without its repeated passages, with all its columns and rows.

    The passages of ``repeated_passages`` are cut out of the texts, so the
    earliest place of each stays.  The new column ``kept`` has ``start`` and
    ``end`` of the pieces that are left, in characters of the original text.  A
    text that only repeats others becomes empty.
    """
    rows = materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("old")), "repeating-rows", compression="zstd")
    whole = F.col(f"old.`{text}`")
    found = _found(rows.select("row", F.col(f"old.`{doc_id}`").alias("doc_id"), whole.alias("text")), min_words)
    cuts = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    none = F.array().cast("array<long>")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts.end", none))
    ends = F.concat(F.coalesce("cuts.start", none), F.array(F.length(whole).cast("long")))
    pieces = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda x: x["start"] < x["end"])
    left = rows.join(cuts, "row", "left").withColumn("pieces", pieces)
    rest = F.array_join(F.transform("pieces", lambda x: F.substring(whole, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))), "")
    cleaned = F.when(F.col("cuts").isNull(), whole).otherwise(rest)
    return left.select(*(cleaned.alias(c) if c == text else F.col(f"old.`{c}`").alias(c) for c in df.columns), F.col("pieces").alias(kept))
