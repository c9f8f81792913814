"""Identify languages by prediction by partial matching.

For every language a context tree over the last three bytes predicts the next
one.  A byte that a context has not seen is coded by an escape and the next
shorter context, down to a uniform choice.  The statistics are frozen after
training, so the code length of a byte depends on the four bytes alone; it is
worked out once for all contexts, and a text's length in each language is a
sum over its bytes.  The language with the shortest code wins.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import hash_share, held_out

#: Stands before every text, so that its first bytes have a context too.
LEAD = b"\n\n\n"
UNDETERMINED = "und"
#: Bytes whose code lengths are looked up at once, a number for each language.
PIECE = 1 << 20


def _pieces(texts: list[bytes], size: int = PIECE) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in groups of about ``size`` bytes, as the place of each in the list and its bytes after the three before them.

    A longer text is cut, so memory does not depend on the length of texts.
    """
    places, parts, held = [], [], 0
    for place, text in enumerate(texts):
        led = LEAD + text
        for start in range(0, len(text), size):
            part = led[start : start + size + len(LEAD)]
            if parts and held + len(part) > size:
                yield places, parts
                places, parts, held = [], [], 0
            places.append(place)
            parts.append(part)
            held += len(part)
    if parts:
        yield places, parts


def _grams(parts: list[bytes]) -> np.ndarray:
    """Every byte with the three before it, as one number."""
    found = []
    for part in parts:
        x = np.frombuffer(part, np.uint8).astype(np.uint32)
        found.append(x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:])
    return np.concatenate(found)


@dataclasses.dataclass(frozen=True)
class ContextTrees:
    """Code lengths of all languages.

    ``symbols`` numbers the bytes seen in training, 0 being any other.
    ``contexts`` gives the row of three symbols, ``bits`` the code length of
    each next symbol in each language by row.
    """

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes], size: int = PIECE) -> np.ndarray:
        """Bits of each text in each language, worked out for about ``size`` bytes at a time."""
        total = np.zeros((len(texts), len(self.languages)))
        for places, parts in _pieces(texts, size):
            np.add.at(total, places, self._part_lengths(parts))
        return total

    def _part_lengths(self, parts: list[bytes]) -> np.ndarray:
        x = self.symbols[np.frombuffer(b"".join(parts), np.uint8)]
        size = int(self.symbols.max()) + 1
        row = self.contexts[(x[:-3] * size + x[1:-2]) * size + x[2:-1]]
        bits = self.bits[row * size + x[3:]]
        ends = np.cumsum([len(part) for part in parts])
        bounds = np.stack((ends - [len(part) for part in parts], ends - len(LEAD)), 1).ravel()
        return np.add.reduceat(np.concatenate((bits, np.zeros((1, bits.shape[1]), bits.dtype))), bounds, axis=0, dtype=np.float64)[::2]


def build(grams: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Context trees from the count of each four-byte run in each language."""
    names = sorted(set(languages.tolist()))
    seen = np.unique(np.concatenate([(grams >> shift) & 255 for shift in (0, 8, 16, 24)]).astype(np.int64))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    a, b, c, d = (symbols[(grams >> shift) & 255] for shift in (24, 16, 8, 0))
    deep, place = np.unique((a * size + b) * size + c, return_inverse=True)
    contexts = np.tile(np.arange(size * size), size)
    contexts[deep] = size * size + np.arange(len(deep))
    table = np.empty((size * size + len(deep), size, len(names)), np.float32)
    for i, name in enumerate(names):
        own = languages == name
        chance = np.full((1, size), 1 / 256)
        for rows, row, shorter in (
            (1, np.zeros(own.sum(), np.int64), np.zeros(1, np.int64)),
            (size, c[own], np.zeros(size, np.int64)),
            (size * size, b[own] * size + c[own], np.tile(np.arange(size), size)),
            (len(deep), place[own], deep % (size * size)),
        ):
            count = np.bincount(row * size + d[own], counts[own], rows * size).reshape(rows, size)
            total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            chance = np.where(count > 0, count / np.maximum(total + kinds, 1), escape * chance[shorter])
            if rows == size * size:
                table[:rows, :, i] = -np.log2(chance)
        table[size * size :, :, i] = -np.log2(chance)
    return ContextTrees(names, symbols, contexts.astype(np.int32), table.reshape(-1, len(names)))


def fit(df: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 1000) -> ContextTrees | None:
    """Learn from about ``sample`` whole documents of each language outside the held-out fifth.

    The sample is fixed by the hash of the id.  Rows with a null text or
    language are left out; without any other row there is no model.
    """
    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(~held_out(F.col("doc_id")))
    sizes = {row.lang: row["count"] for row in rows.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, sample / size).otherwise(share)
    chosen = rows.where("text IS NOT NULL AND lang IS NOT NULL").where(hash_share(F.col("doc_id")) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").to_pylist()
            for name in set(langs):
                for _, parts in _pieces([text for text, own in zip(texts, langs, strict=True) if own == name], 8 * PIECE):
                    grams, counts = np.unique(_grams(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    counted = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, gram long, n long")
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not found.num_rows:
        return None
    return build(found["gram"].to_numpy(), np.array(found["lang"].to_pylist()), found["n"].to_numpy())


def predicted_language(df: DataFrame, trees: ContextTrees | None, text: str = "text") -> Column:
    """A struct ``lang``, ``score`` for a text of ``df``.

    The score is the probability of the language among those learnt, all
    equally likely beforehand.  A null text, or one without a letter, is
    ``und`` with score 0; so is every text without a model.  Of equally likely
    languages the first in alphabetical order wins.  Long texts are read whole,
    in pieces.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            texts = batch.cast(pa.binary()).to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            rows = np.flatnonzero(lettered) if model else np.empty(0, int)
            if len(rows):
                bits = model.code_lengths([texts[i] for i in rows])
                best = bits.argmin(1)
                chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, language, score in zip(rows.tolist(), best.tolist(), chance.tolist(), strict=True):
                    langs[i], scores[i] = model.languages[language], score
            yield pa.StructArray.from_arrays([pa.array(langs), pa.array(scores)], fields=list(kind))

    return predict(F.col(text))
