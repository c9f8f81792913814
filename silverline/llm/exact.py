"""Exact deduplication with two passes of Bloom filtering.

The first pass counts how often each place of a blocked Bloom filter is hit
and keeps the places hit at least twice.  The second pass probes that filter:
a document whose places were not all hit twice has no copy and passes
straight through; only the others shuffle, to find the smallest id of each
text.  The filter has a fixed size, so it can be broadcast at any scale; when
it fills up, more rows take the exact way and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.sources.workspace import materialize

#: Bits of one block of the filter: what one bitmap of Spark's bitmap functions holds.
BLOCK_BITS = 32768


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of white space is one space; null counts as empty."""
    # Matches every run but a single space, which is already what it is replaced with.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def _places(digest: Column) -> Column:
    """The two bits of a digest within its block."""
    seed = F.xxhash64(digest, F.lit(1))
    return F.array(F.pmod(seed, F.lit(BLOCK_BITS)), F.pmod(F.shiftright(seed, 20), F.lit(BLOCK_BITS)))


def _is_set(bitmap: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1


def bloom_filter(digests: DataFrame, times: int = 1, blocks: int = 4096) -> DataFrame:
    """The blocks of a Bloom filter that holds the places hit at least ``times`` times by the column ``digest``.

    At most ``blocks`` rows of 4 KB, whatever the size of ``digests``.
    """
    block = F.pmod(F.xxhash64("digest"), F.lit(blocks))
    hits = digests.select(block.alias("block"), F.explode(_places(F.col("digest"))).alias("place"))
    often = hits.groupBy("block", "place").count().where(F.col("count") >= times)
    return often.groupBy(F.col("block").alias("_block")).agg(F.bitmap_construct_agg(F.col("place")).alias("_bitmap"))


def probe(df: DataFrame, bloom: DataFrame, blocks: int = 4096) -> DataFrame:
    """``df`` with a boolean ``repeated``: false only where the filter surely lacks its ``digest``."""
    places = _places(F.col("digest"))
    repeated = _is_set(F.col("_bitmap"), places[0]) & _is_set(F.col("_bitmap"), places[1])
    probed = df.join(F.broadcast(bloom), F.pmod(F.xxhash64("digest"), F.lit(blocks)) == F.col("_block"), "left")
    return probed.select(*df.columns, F.coalesce(repeated, F.lit(False)).alias("repeated"))


def copy_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``df``, the row of the same text that stays.

    Returns one row per row of ``df``: ``doc_id``, ``keep_id`` (the smallest
    id of that text), ``group_size``, ``kept`` and ``digest`` (32 bytes).  A
    null text equals an empty one.  A null id counts as larger than any
    other.  Of rows repeated with the same id and text, one is kept.  An
    empty table gives no rows; other columns are not read.
    """
    digests = materialize(df.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")), "text-digests")
    probed = probe(digests, bloom_filter(digests, times=2))
    alone = probed.where(~F.col("repeated")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    # Counting per id first spreads a text with very many copies over all tasks.
    rows = probed.where("repeated").groupBy("digest", "doc_id").count()
    # Written, so that the join can split the rows of such a text.
    groups = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("count").alias("group_size")), "text-groups")
    shared = (
        rows.join(groups, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "digest")
    )
    return alone.unionByName(shared)


def drop_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the rows that :func:`copy_groups` does not keep, with all its columns.

    Only rows whose text may repeat are shuffled with their text.
    """
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"))
    digests = materialize(rows.select("doc_id", "digest"), "text-digests")
    repeats = bloom_filter(digests, times=2)
    keepers = probe(digests, repeats).where("repeated").groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
    probed = probe(rows, repeats)
    # The id is part of the key, so that the copies of one text spread over all tasks.
    same = (probed["digest"] == keepers["digest"]) & probed["doc_id"].eqNullSafe(keepers["keep_id"])
    kept = probed.where("repeated").join(keepers.hint("shuffle_hash"), same, "left_semi").dropDuplicates(["digest"])
    return probed.where("NOT repeated").unionByName(kept).select("row.*")
