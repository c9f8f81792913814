"""The whole way from made-up documents to packed sequences."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from silverline.llm import packing


def unpacked(pieces):
    """The ids of each document, put together again."""
    found = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    return found


def test_documents_become_sequences(spark, tmp_path):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("etaoinsrhl") for _ in range(draw.randint(2, 9)))
    prose = {i: " ".join(word() for _ in range(120)) + "." for i in range(0, 200, 2)}
    shouted = {i: f"BUY {word().upper()} NOW!! " * 25 for i in range(1, 200, 2)}
    passage = " ".join(word() for _ in range(15))
    special = {
        1000: prose[0] + " \n",  # a copy
        1001: prose[2].replace(" ", " ", 1) + " one more word",  # nearly a copy
        1002: f"{prose[4][:-1]} {passage} {' '.join(word() for _ in range(200))}.",  # a leak
    }
    rows = [(i, text, "x") for i, text in (prose | shouted | special).items()] + [(1000, special[1000], "x"), (None, None, "x"), (2000, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = unpacked(corpus_pipeline.run(spark, str(tmp_path)).collect())
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.RANKS)).encode
    kept = {i: ids for i, ids in found.items() if i not in (None, 1002, 2000)}
    assert kept == {i: [*encode(text), 1] for i, text in prose.items()}
    assert found[1002] == [*encode(special[1002].replace(passage, "")), 1]


def test_no_documents_give_no_sequences(spark, tmp_path):
    for name, columns in [("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id string, text string")]:
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
