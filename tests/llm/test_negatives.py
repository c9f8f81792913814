"""Hard negatives against a full sort of all scores, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from silverline.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, `a.b` string"


def by_full_sort(rows, is_anchor):
    """Every negative of every anchor, from all scores in order."""
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows]
    want = []
    for own, label, query in rows:
        if is_anchor(own):
            scores = sorted((-sum(a * b for a, b in zip(query, vector)), i, other) for i, other, vector in rows if i != own)
            for score, positive, _ in [x for x in scores if x[2] == label][:5]:
                fitting = [x for x in scores if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
                want += [(own, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(fitting, 1)]
    return sorted(want)


@pytest.mark.parametrize("candidates", [40, 16384])
def test_negatives_equal_a_full_sort(spark, monkeypatch, candidates):
    monkeypatch.setattr(negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    draw = random.Random(1)
    centres = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, draw.randrange(4), [x + draw.gauss(0, 0.2) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, i % 2, [0.25] * 20) for i in range(40)]  # ties
    rows = [(i, label, [round(x * 1024) / 1024 for x in vector]) for i, label, vector in rows]  # exact as floats
    broken = [(2000, None, [0.1] * 20), (2010, 1, None), (2020, 1, [0.1, None]), (2030, 1, [float("nan")] * 20), (2040, 1, [float("inf")] * 20)]
    table = spark.createDataFrame([(*row, 1, "x") for row in [*rows, *broken, rows[0]]], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = by_full_sort(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_pairs_meet_in_every_partition(spark):
    draw = random.Random(3)
    rows = [(i, draw.randrange(5), [draw.randrange(-99, 99) / 256 for _ in range(6)]) for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = negatives.hard_negatives(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == by_full_sort(rows, lambda i: i % 10 == 0)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, 1, [1.0], 1, "x"), (1, 1, [1.0], 1, "x"), (2, 2, [0.5, 9.0], 1, "x"), (3, 2, [], 1, "x")], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0
