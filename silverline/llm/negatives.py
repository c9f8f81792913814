"""Mine hard negatives by a vertical scan over the dimensions of vectors.

The vectors of a block are stored by dimension.  For each anchor its dimensions
are read from the greatest to the smallest; what the unread ones can still add,
at least and at most, bounds the score of every candidate.  Candidates whose
bounds leave all wanted windows of scores drop out, until the exact scores of
the few that are left decide.

Anchors and candidates meet in blocks of bounded size, so no task holds more
than one block of each, whatever labels or vectors are frequent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.sources.workspace import materialize

#: Anchors and candidates of a block, about.
ANCHORS, CANDIDATES = 512, 16384
#: Dimensions that are read before candidates are checked again.
STEP = 8


def by_dimension(vectors: pa.ChunkedArray) -> np.ndarray:
    """A row for each dimension; shorter vectors end in zeros."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    columns = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    columns[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner] = vectors.combine_chunks().flatten().to_numpy()
    return columns


def scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, alive: np.ndarray, windows: list[tuple[float, float]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that may be among the ``count`` best of a window, and their exact scores.

    ``least`` and ``most`` bound each dimension of ``columns``; ``alive`` are
    the candidates to begin with; a window is its lowest and highest score.
    """
    size = min(len(anchor), len(columns))
    order = np.argsort(-np.abs(anchor[:size]), kind="stable")
    ends = np.stack((anchor[order] * least[order], anchor[order] * most[order]))
    # What the dimensions from each place on add at least and at most.
    adds_least, adds_most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(0), ends.max(0)))
    scores = np.zeros(len(alive), np.int64)
    for start in range(0, size, STEP):
        read = order[start : start + STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, alive)]
        low, high = scores + adds_least[start + len(read)], scores + adds_most[start + len(read)]
        kept = np.zeros(len(alive), bool)
        for lowest, highest in windows:
            sure = low[(low >= lowest) & (high <= highest)]
            floor = np.partition(sure, -count)[-count] if len(sure) >= count else lowest
            kept |= (high >= floor) & (low <= highest)
        alive, scores = alive[kept], scores[kept]
    return alive, scores


def _best(ids: np.ndarray, scores: np.ndarray, window: tuple[float, float], count: int) -> np.ndarray:
    """The places of the ``count`` highest scores in a window, the smaller id first among equals."""
    inside = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    return inside[np.lexsort((ids[inside], -scores[inside]))[:count]]


def _blocks(df: DataFrame, anchors: DataFrame, keys: list[str], n_anchors: int, n_rows: int):
    """Anchors and candidates dealt to the cells of a grid, where each pair meets once.

    Both sides number the cells by the same type: equal numbers of two types
    would be sent to different partitions.
    """
    down, across = math.ceil(n_anchors / ANCHORS) or 1, math.ceil(n_rows / CANDIDATES) or 1
    cell = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    left = anchors.withColumn("a", dealt(down)).withColumn("c", cell(across))
    right = df.withColumn("c", dealt(across)).withColumn("a", cell(down))
    return left.groupBy(*keys, "a", "c").cogroup(right.groupBy(*keys, "a", "c"))


def hard_negatives(
    df: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best scored rows of other labels within a window.

    A component ``x`` counts as ``floor(scale * x)``; a score is the inner
    product, which must fit in a long.  Higher scores come first, then smaller
    ids.  ``anchor`` says which rows are anchors.  An anchor's positives are its
    first ``positives`` other rows of the same label.  A negative's score is
    between ``low`` and ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if their id,
    label or vector is null, or any component is null or not finite.  Shorter
    vectors count as ending in zeros.  Of rows repeated with the same id, the
    one with the smallest label and vector takes part.  An empty table gives no
    rows; other columns are not read.
    """
    number = F.col(vector).cast("array<double>")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    narrow = df.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    packed = narrow.groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), anchor.alias("is_anchor"))).alias("row"))
    rows = materialize(packed.select("id", "row.*"), "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    n_rows, n_anchors = rows.count(), anchors.count()

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if left.num_rows and right.num_rows:
            columns, ids = by_dimension(right["vector"]), right["id"].to_numpy()
            least, most = columns.min(1), columns.max(1)
            for own, query in zip(left["id"].to_pylist(), left["vector"].to_pylist(), strict=True):
                places, scores = scan(np.array(query, np.int64), columns, least, most, np.flatnonzero(ids != own), [(-math.inf, math.inf)], positives)
                best = _best(ids[places], scores, (-math.inf, math.inf), positives)
                found.append(np.stack((np.full(len(best), own), ids[places][best], scores[best])))
        return pa.table(list(np.concatenate(found, 1)), names=["anchor_id", "positive_id", "positive_score"])

    def between(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((5, 0), np.int64)]
        if left.num_rows and right.num_rows:
            columns, ids, labels = by_dimension(right["vector"]), right["id"].to_numpy(), right["label"].to_numpy()
            least, most = columns.min(1), columns.max(1)
            for own in left.to_pylist():
                windows = [(-(-low * x["positive_score"] // 100), high * x["positive_score"] // 100) for x in own["found"]]
                places, scores = scan(np.array(own["vector"], np.int64), columns, least, most, np.flatnonzero(labels != own["label"]), windows, negatives)
                for positive, window in zip(own["found"], windows, strict=True):
                    best = _best(ids[places], scores, window, negatives)
                    same = [np.full(len(best), x) for x in (own["id"], positive["positive_id"], positive["positive_score"])]
                    found.append(np.stack((*same, ids[places][best], scores[best])))
        return pa.table(list(np.concatenate(found, 1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = _blocks(rows, anchors, ["label"], n_anchors, n_rows).applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    found = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    wanted = materialize(anchors.join(found, "id"), "anchors")
    hard = _blocks(rows, wanted, [], n_anchors, n_rows).applyInArrow(between, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
