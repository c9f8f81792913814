"""Rearrange documents for fill-in-the-middle training.

A text is cut at two boundaries between its units into prefix, middle and
suffix, and the middle moves to the end.  Where the units end is kept in a
learned rank index: straight lines that miss no boundary by more than a fixed
number of characters, and by how much each boundary misses its line.  A cut is
predicted by its line and corrected by that remainder.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters by which a line may miss a boundary; the remainders fit in a byte.
ERROR = 120


def boundaries(text: str) -> np.ndarray:
    """Where units begin and end, in characters: a run of letters A-Z is one unit, and so is any other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    inside = np.concatenate(([False], letter[:-1] & letter[1:], [False])) if len(codes) else np.zeros(1, bool)
    return np.flatnonzero(~inside)


@dataclasses.dataclass(frozen=True)
class RankIndex:
    """Lines through offsets: the first rank of each, the offset there and its slope; and what is left at each rank."""

    ranks: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    left: np.ndarray

    def predicted(self, rank: np.ndarray) -> np.ndarray:
        """The offsets that the lines predict."""
        line = np.searchsorted(self.ranks, rank, side="right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (rank - self.ranks[line])).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """The exact offsets at ``rank``."""
        return self.predicted(rank) + self.left[rank]


def rank_index(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Cover rising ``offsets`` by as few lines as a single look at each allows.

    A line starts at an exact offset and reaches as far as one slope keeps all
    offsets within ``error``.
    """
    ranks, slopes, first = [], [], 0
    while first < len(offsets):
        least, most, at, step = 0.0, np.inf, first + 1, 256
        while at < len(offsets):
            width = np.arange(at, min(at + step, len(offsets))) - first
            rise = offsets[at : at + step] - offsets[first]
            lows = np.maximum(np.maximum.accumulate((rise - error) / width), least)
            highs = np.minimum(np.minimum.accumulate((rise + error) / width), most)
            fits = int(np.searchsorted(lows > highs, True))
            if fits:
                least, most = lows[fits - 1], highs[fits - 1]
            at += fits
            if fits < len(width):
                break
            step *= 2
        ranks.append(first)
        slopes.append((least + most) / 2 if at > first + 1 else 0.0)
        first = at
    starts = np.array(ranks, np.int64)
    lines = RankIndex(starts, offsets[starts], np.array(slopes), np.empty(0, np.int8))
    return dataclasses.replace(lines, left=(offsets - lines.predicted(np.arange(len(offsets)))).astype(np.int8))


def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The units of each text, and the characters before the two cuts that two random numbers choose."""
    found = np.zeros((3, len(text)), np.int64)
    for i, (value, *draws) in enumerate(zip(text.to_pylist(), one.to_pylist(), other.to_pylist(), strict=True)):
        offsets = boundaries(value)
        ranks = np.sort(np.array(draws) % len(offsets))
        found[:, i] = len(offsets) - 1, *rank_index(offsets).offset(ranks)
    return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["units", "first", "second"])


def fill_in_middle(df: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every row of ``df`` with its text rearranged for fill-in-the-middle training.

    ``rearranged`` percent of the texts are cut, and of those ``suffix_first``
    percent begin with the suffix.  What happens to a text depends on the seed
    and the id only.  Returns ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``:

    * ``psm``    prefix, suffix, middle, each after its mark
    * ``spm``    suffix, prefix, middle
    * ``plain``  the text as it is, without cuts: all others, empty and null
      texts, and those that hold a mark already

    A null id counts as the text ``null``.  Repeated rows are treated alike;
    an empty table gives no rows; texts of any length are cut as a whole; other
    columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = (whole == "") | whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = F.when(marked | (draws[2] % 100 >= rearranged), "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "units long, first long, second long")
    cut = df.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), form.alias("form"), cuts(whole, draws[0], draws[1]).alias("cut"))
    first, second = (F.col(f"cut.{name}").cast("int") for name in ("first", "second"))
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.units").alias("n"),
        "form",
        F.when(is_cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(is_cut, spm).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    body = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    one = F.when(form == "psm", F.substring_index(body, SUFFIX, 1)).otherwise(F.substring_index(body, PREFIX, 1))
    rest = F.substring(body, F.length(one) + len(PREFIX) + 1, F.length(output))
    other = F.substring_index(rest, MIDDLE, 1)
    middle = F.substring(rest, F.length(other) + len(MIDDLE) + 1, F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, other)).otherwise(F.concat(other, middle, one))
