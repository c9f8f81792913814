"""Fill-in-the-middle rearrangement against a plain version, and its exact round trip."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from silverline.llm import infill

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "one two"), (5, "has <S> in it"), (6, "Ünïcode 😀😀 ends<"), (7, "a b" * 60_000), (8, "x" * 100_000), (9, "<P<S" * 9)]


def plain_version(doc_id, text):
    """What must come out for a row, worked out with a regular expression."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    draw = random.Random(7)  # made-up texts with many kinds of units
    rows = [*ODD, *((100 + i, "".join(draw.choice(["a", "bc", " ", "é", "<", "S>", "\n", "9"]) for _ in range(draw.randint(0, 400)))) for i in range(300))]
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, `form.x` string, n int")
    done = infill.fill_in_middle(documents).withColumn("back", infill.restored(infill.F.col("output"), infill.F.col("form"))).collect()
    assert sorted((row[:6] for row in done), key=repr) == sorted((plain_version(*row) for row in rows), key=repr)
    assert sorted(row.back for row in done) == sorted(text or "" for _, text in rows)
    assert {row.form for row in done} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(documents.where("false")).count() == 0


def test_the_rank_index_is_exact_and_its_lines_stay_close():
    draw = np.random.default_rng(0)
    for steps in ([], [1] * 5000, draw.integers(1, 9, 20_000), draw.geometric(0.01, 3000), [1] * 900 + [70] * 900 + [1] * 900, [100_000, 1, 1]):
        offsets = np.concatenate(([0], np.cumsum(np.array(steps, np.int64))))
        index, ranks = infill.rank_index(offsets), np.arange(len(offsets))
        assert (index.offset(ranks) == offsets).all()
        assert np.abs(index.predicted(ranks) - offsets).max() <= infill.ERROR + 1
        assert len(index.ranks) <= 1 + len(offsets) // 2
    assert len(infill.rank_index(np.arange(100_000)).ranks) == 1
