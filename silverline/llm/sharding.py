"""Assign documents to shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash.  Only a
bucket above the byte limit is split on another bit, until all fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.sources.workspace import materialize

#: Bits that one pass over the directory looks at.
STEP = 12
#: Bits of a hash; the second half tells repeated ids apart.
BITS = 60


def assign_shards(df: DataFrame, limit: int = 128 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row of ``df``, none above ``limit`` bytes of text.

    Returns ``doc_id``, ``bytes``, ``shard`` (the leading bits, as text; empty
    if one shard holds all) and ``depth``, the number of bits.  A document
    above the limit gets a shard of its own, named by all bits.  Null and
    empty texts have no bytes.  Rows with a null id, or the same one, are
    spread like any others.  An empty table gives no rows; other columns are
    not read.
    """
    row = F.monotonically_increasing_id()
    halves = [F.lpad(F.conv(F.hex(F.pmod(code, F.lit(1 << BITS // 2))), 16, 2), BITS // 2, "0") for code in (F.xxhash64(doc_id), F.xxhash64(row))]
    sized = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"), F.concat(*halves).alias("bits"))
    # Written, because the number of a row may differ when it is computed again.
    rest = materialize(sized, "sized-documents")
    found = [rest.where(F.col("bytes") > limit).select("doc_id", "bytes", F.col("bits").alias("shard"))]
    rest = rest.where(F.col("bytes") <= limit)
    for done in range(0, BITS, STEP):
        prefix = F.substring("bits", 1, done + STEP)
        sizes = rest.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"))
        depths = sizes.select("prefix", "bytes", F.explode(F.sequence(F.lit(done), F.lit(done + STEP))).alias("depth"))
        buckets = depths.groupBy(F.expr("substring(prefix, 1, depth)").alias("shard"), "depth").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= limit)
        fits = depths.withColumn("shard", F.expr("substring(prefix, 1, depth)")).join(buckets.select("shard", "depth"), ["shard", "depth"])
        leaves = materialize(fits.groupBy("prefix").agg(F.min("depth").alias("depth")), "shard-directory")
        placed = rest.join(leaves, prefix == F.col("prefix"), "left")
        found.append(placed.where("depth IS NOT NULL").select("doc_id", "bytes", F.expr("substring(bits, 1, depth)").alias("shard")))
        rest = placed.where("depth IS NULL").select("doc_id", "bytes", "bits")
        if rest.isEmpty():
            break
    else:
        found.append(rest.select("doc_id", "bytes", F.col("bits").alias("shard")))
    shards = found[0]
    for part in found[1:]:
        shards = shards.unionByName(part)
    return shards.withColumn("depth", F.length("shard"))
