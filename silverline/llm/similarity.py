"""Group documents whose sets of word n-grams have a high Jaccard similarity.

A size-aware join.  Small sets list all their subsets that are large enough
to be an intersection with a similar set, and meet in equal subsets.  Large
sets are scanned through inverted lists, whose keys are blocks of the n-gram
space: similar sets differ in so few n-grams that at least one block has
equal content in both.  A set is small while its subsets cost no more than
its entries in lists would.

Sets that meet form candidate groups.  Within each group all similarities
are counted exactly; large groups are split into blocks that are compared
pair by pair in different tasks.  No pair of documents leaves a task: each
task returns a spanning forest of its links.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.components import components
from silverline.llm.exact import bloom_filter, probe
from silverline.llm.texts import slices
from silverline.llm.words import hash_words, mix
from silverline.sources.workspace import materialize

#: Keys that a task gathers before it sends them on.
GATHERED = 1 << 21
#: Expected equal blocks of two similar sets that make it certain enough (e^-21, about 1 in 10^9) that there is one.
EQUAL = 21
#: N-grams of the largest block of a group that one task compares.
BLOCK = 1_000_000


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``n``-word shingles of each text; fewer words count as one shingle."""
    codes, counts = hash_words(texts)
    rolled = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n):
        rolled = mix(rolled + codes[i : len(codes) - n + 1 + i])
    sets, start = [], 0
    for count in counts.tolist():
        if count >= n:
            grams = np.sort(rolled[start : start + count - n + 1])
            sets.append(grams[np.concatenate(([True], grams[1:] != grams[:-1]))])
        else:
            short = np.full(min(count, 1), count, np.uint64)
            for code in codes[start : start + count]:
                short = mix(short + code)
            sets.append(short)
        start += count
    return sets


@dataclasses.dataclass(frozen=True)
class Keys:
    """The keys under which sets meet that are at least ``percent`` % similar."""

    percent: int

    def subsets(self, size: int) -> int:
        """How many subsets of a set can be its intersection with a similar one."""
        return sum(math.comb(size, i) for i in range(size - -(-self.percent * size // 100) + 1))

    @property
    def boundary(self) -> int:
        """The largest small set: its subsets cost at most two keys an n-gram."""
        return next(size - 1 for size in itertools.count(1) if self.subsets(size) > 2 * size + 2)

    def classes(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Size classes of large sets: least and largest size, blocks, fullness, and how many blocks may be empty.

        Blocks with less than ``fullness`` n-grams give no key: few n-grams
        are easily shared by texts with a passage in common.
        """
        low = max(1, self.percent * (self.boundary + 1) // 100)
        while True:
            high = low * 3 // 2
            differences = high * (100 - self.percent) // self.percent
            blocks = differences + 1
            while True:  # until sets of the least size fill more blocks than may differ, but for rare ones
                none = math.exp(-low / blocks)
                spread = math.sqrt(blocks * (none - (1 + low / blocks) * none * none))
                if blocks * (1 - none) - 3.5 * spread > differences:
                    break
                blocks += 1
            tried = sorted({max(8, blocks * i // 16) for i in range(3, 17)})
            fuller = [(fullness, few) for fullness in range(8, 1, -1) for few in tried if min(self._equal(low, few, fullness), self._equal(high, few, fullness)) >= EQUAL]
            yield (low, high, fuller[0][1], fuller[0][0], 0) if fuller else (low, high, blocks, 1, blocks - differences - 1)
            low = high + 1

    def _equal(self, size: int, blocks: int, fullness: int) -> float:
        """How many blocks of that fullness two sets, just similar enough, are expected to have in common."""
        common = 2 * self.percent / (100 + self.percent) * size / blocks
        untouched = math.exp(-size * (100 - self.percent) / self.percent / blocks)
        return blocks * untouched * (1 - sum(math.exp(-common) * common**i / math.factorial(i) for i in range(fullness)))

    def of_small(self, grams: np.ndarray) -> np.ndarray:
        """A key for each subset that is large enough."""
        size = len(grams)
        total = grams.sum(dtype=np.uint64)
        dropped = [np.zeros(1, np.uint64)]
        for i in range(1, size - -(-self.percent * size // 100) + 1):
            dropped.append(np.array([sum(x) & 0xFFFFFFFFFFFFFFFF for x in itertools.combinations(grams.tolist(), i)], np.uint64))
        return mix(total - np.concatenate(dropped))

    def of_large(self, grams: np.ndarray, blocks: int, fullness: int, spare: int) -> np.ndarray:
        """A key for the content of each block with at least ``fullness`` n-grams.

        Where that is one, similar sets have more than ``spare`` equal blocks;
        in case all of them are empty, each choice of ``spare`` + 1 empty
        blocks is a key too.
        """
        block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        seed = mix(np.uint64(blocks << 32) + block[starts])
        keys = mix(np.add.reduceat(grams, starts) ^ seed)
        if fullness > 1:
            return keys[np.diff(np.append(starts, len(grams))) >= fullness]
        if blocks - len(starts) > spare:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[starts])
            chosen = [sum((mix(empty + np.uint64(blocks << 20))[list(x)]).tolist()) & 0xFFFFFFFFFFFFFFFF for x in itertools.combinations(range(len(empty)), spare + 1)]
            keys = np.concatenate((keys, np.array(chosen, np.uint64)))
        return keys

    def of(self, sets: list[np.ndarray], sizes: list[tuple[int, int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """All keys of the sets, and the number of the set of each key."""
        found, small = [], self.boundary
        lows = np.array([size[0] for size in sizes])
        for i, grams in enumerate(sets):
            if 0 < len(grams) <= small:
                found.append((i, self.of_small(grams)))
            place = int(np.searchsorted(lows, len(grams), side="right")) - 1
            # A set meets the larger ones in its own class and the smaller ones in theirs.
            while place >= 0 and sizes[place][1] * 100 >= self.percent * len(grams):
                found.append((i, self.of_large(grams, *sizes[place][2:])))
                place -= 1
        if not found:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        return np.concatenate([keys for _, keys in found]), np.repeat([i for i, _ in found], [len(keys) for _, keys in found])

    @functools.cache
    def size_classes(self, largest: int) -> list[tuple[int, int, int, int, int]]:
        """The classes of large sets with up to ``largest`` n-grams."""
        return list(itertools.takewhile(lambda size: size[0] <= largest, self.classes()))


def _meet(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the first holder of each key, and (later, first) ids of holders of equal keys."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
    pairs = np.stack((ids, ids[first][np.cumsum(first) - 1]), 1)[~first] if len(keys) else np.empty((0, 2), np.int64)
    return order[first], np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0), keys


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several stretches, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _compare(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A spanning forest of the links between sets.

    Similar sets have one of their rarest n-grams in common, so only those
    are listed.  Sets that are known to be connected are not compared again.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, grams, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(distinct), np.int64)
    rarity[np.argsort(many, kind="stable")] = np.arange(len(distinct))
    # Each set's n-grams, from the rarest to the most frequent.
    grams = np.sort(np.repeat(np.arange(len(sets)), sizes) * len(distinct) + rarity[grams]) % len(distinct)
    rarest = sizes - -(-percent * sizes // 100) + 1
    listed = grams[_ranges(starts, rarest)]
    order = np.argsort(listed, kind="stable")
    owners = np.repeat(np.arange(len(sets)), rarest)[order]
    lists = np.searchsorted(listed[order], np.arange(len(distinct) + 1))
    neighbours = np.add.reduceat(np.diff(lists)[listed], np.cumsum(rarest) - rarest)
    centre = int(np.argmax(neighbours))
    root, own = np.arange(len(sets)), np.zeros(len(distinct), bool)
    for i in [centre, *range(centre), *range(centre + 1, len(sets))]:
        # What the centre reaches needs no look of its own: all other sets are compared with it.
        if i != centre and root[i] == root[centre]:
            continue
        rare = grams[starts[i] : starts[i] + rarest[i]]
        near = np.unique(owners[_ranges(lists[rare], lists[rare + 1] - lists[rare])])
        near = near[(root[near] != root[i]) & (100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i]))]
        if not len(near):
            continue
        mine = grams[starts[i] : starts[i] + sizes[i]]
        own[mine] = True
        common = np.add.reduceat(own[grams[_ranges(starts[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        own[mine] = False
        linked = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
        if len(linked):
            merged = np.arange(len(sets))
            merged[root[linked]] = root[i]
            root = merged[root]
    apart = np.flatnonzero(root != np.arange(len(sets)))
    return np.stack((ids[apart], ids[root[apart]]), 1)


def similar_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose ``words``-word shingle sets are at least ``percent`` % similar.

    Words are what stands between white space, A-Z lower-cased.  A text of
    fewer words is one shingle; a text without words, or a null one, has an
    empty set and is linked with nothing.

    Returns one row per row of ``df``: ``doc_id`` (as a long), ``n_shingles``
    and ``component_id``, the smallest id reachable by links.  Rows of the
    same id are one node.  A row with a null id is linked with nothing and has
    a null component.  An empty table gives no rows; other columns are not
    read.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = Keys(percent)
    narrow = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words)
            digests = np.array([int(mix(grams).sum(dtype=np.uint64)) for grams in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(digests)], names=["doc_id", "n_shingles", "digest"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words)
            found, owners = keys.of(sets, keys.size_classes(1 << max(map(len, sets), default=0).bit_length()))
            waiting.append((found, part.column("doc_id").to_numpy(zero_copy_only=False)[owners]))
            count += len(found)
            if count >= GATHERED:
                yield from send(waiting)
                waiting, count = [], 0
        yield from send(waiting)

    def send(waiting: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """One row per bucket of keys; of the holders of a key only the first, and its links to the others."""
        if not waiting:
            return
        found, ids = (np.concatenate(x) for x in zip(*waiting, strict=True))
        first, pairs, _ = _meet(found, ids)
        found, ids = found[first], ids[first]
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, ids, ends = found[order], ids[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        linked = np.array_split(pairs.astype(np.int64), buckets)
        rows = [(i, found[a:b].tobytes(), ids[a:b].astype(np.int64).tobytes(), linked[i].tobytes()) for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)) if b > a or len(linked[i])]
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], names=["bucket", "keys", "ids", "pairs"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for part in batches if part.num_rows]
        if parts:
            joined = {name: b"".join(b"".join(part.column(name).to_pylist()) for part in parts) for name in ("keys", "ids", "pairs")}
            _, pairs, _ = _meet(np.frombuffer(joined["keys"], np.uint64), np.frombuffer(joined["ids"], np.int64))
            pairs = np.concatenate((pairs, np.frombuffer(joined["pairs"], np.int64).reshape(-1, 2)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def compare(group: pa.Table) -> pa.Table:
        sets = shingle_sets(group.column("text").combine_chunks(), words)
        links = _compare(group.column("doc_id").to_numpy(), sets, percent)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    sizes = materialize(narrow.mapInArrow(measure, "doc_id long, n_shingles long, digest long"), "shingle-sets")
    # Documents with equal sets are one from here on.
    shown = materialize(sizes.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("shown")), "distinct-sets")
    met = narrow.where("doc_id IS NOT NULL").mapInArrow(gather, "bucket long, keys binary, ids binary, pairs binary").repartition("bucket").mapInArrow(meet, "a long, b long")
    members = components(met).join(shown, F.col("node") == F.col("shown")).select(F.col("node").alias("member"), "component", "n_shingles")
    # Similar sets have sizes in the same band or the next, so each is compared within two bands only.
    # Bands are a little wider than need be, for rounding.
    band = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / percent) + 1e-9))
    members = materialize(members.withColumn("band", F.explode(F.array(band, band + 1))), "candidates")
    groups = members.groupBy("component", "band").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks")).where("n > 1").drop("n")
    blocked = members.join(materialize(groups, "candidate-groups"), ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")))
    blocked = materialize(blocked.select("member", "component", "band", "blocks", "block"), "candidate-blocks")
    # A filter of fixed size keeps the texts of most other documents out of the shuffle.
    wanted = probe(narrow.withColumn("digest", F.col("doc_id")), bloom_filter(blocked.select(F.col("member").alias("digest")))).where("repeated")
    pairs = (
        wanted.join(blocked.hint("shuffle_hash"), F.col("doc_id") == F.col("member"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "block", "component", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = pairs.groupBy("component", "band", "low", "high").applyInArrow(compare, "a long, b long")
    linked = components(links)
    found = sizes.join(shown, ["n_shingles", "digest"], "left").join(linked, F.col("shown") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "shown", "doc_id")).alias("component_id"))


def drop_similar(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with one document of each group of :func:`similar_groups`, the smallest id, and all its columns.

    Rows of the same id stay or go together; rows with a null id stay.
    """
    groups = similar_groups(df, doc_id, text, words, percent)
    dropped = materialize(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("digest")).distinct(), "similar")
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.col(doc_id).cast("long").alias("digest"))
    probed = probe(rows, bloom_filter(dropped))
    kept = probed.where("repeated").join(dropped.hint("shuffle_hash"), "digest", "left_anti")
    return probed.where("NOT repeated").select("row.*").unionByName(kept.select("row.*"))
