"""Toxicity on made-up texts with made-up insults."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm import toxicity
from silverline.llm.texts import held_out


@pytest.mark.parametrize(
    ("clause", "kind"),
    [
        ("what a blorf", toxicity.INSULT),
        ("you are a BLORF", toxicity.AIMED),
        ("you are not a blorf", toxicity.DENIED),
        ("not one two three four blorf", toxicity.INSULT),
        ("she said you blorf", toxicity.REPORTED),
        ("i will hurt you", toxicity.AIMED),
        ("she said so. You! blorf", toxicity.INSULT),
        ("blorfs, ablorf, the sea can hurt", None),
        ("you snarkling", toxicity.AIMED),
        ("asnark", None),
    ],
)
def test_matches_are_told_apart_by_their_clause(clause, kind):
    grammar = toxicity.Grammar({"blorf ": 2.0, "snark": 2.0}, toxicity.PRIOR)
    assert (np.flatnonzero(grammar.matches(clause)) == [toxicity.KINDS.index(kind)] if kind else not grammar.matches(clause).any())


def test_composition_equals_one_after_the_other():
    draw = random.Random(0)
    for _ in range(200):
        classes = [draw.randrange(toxicity.INSULT + 1) for _ in range(12)]
        want = classes
        for transducer in (toxicity.AIM, toxicity.DENY, toxicity.REPORT):
            state, written = 0, []
            for read in want:
                state, passed = transducer[state].get(read, (state, read))
                written.append(passed)
            want = written
        state, found = 0, []
        for read in classes:
            state, written = toxicity.GRAMMAR[state][read]
            found.append(written)
        assert found == want


def test_insults_are_learnt_and_held_out_texts_judged(spark):
    draw = random.Random(3)  # made-up words; toxic texts hold a whole word or one of many endings of a stem
    word = lambda: "".join(draw.choice("etaoinsr") for _ in range(draw.randint(2, 8)))
    insult = lambda: draw.choice(["blorf", "zwick" + word()])
    text = lambda toxic: " ".join([*(word() for _ in range(40)), *([insult()] * toxic), *(word() for _ in range(20))]) + "."
    rows = [(i, text(int(i % 5 == 0)), "x", 1.0) for i in range(1200)] + [(2000, None, "x", 1.0), (2001, "", "x", 1.0), (2002, "word " * 50_000 + "Blorf", "x", 1.0), (None, "zwickel", "x", 1.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, `a.b` double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1200)] + [(1, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    grammar = toxicity.fit(documents, labels)
    assert set(grammar.insults) <= {"blorf", "blorf ", "zwick"} and len(grammar.insults) == 2
    found = {row.doc_id: row.score for row in toxicity.scored(documents, grammar).collect()}
    unseen = [row.doc_id for row in documents.where("doc_id < 1200").where(held_out(F.col("doc_id"))).collect()]
    assert len(unseen) > 150 and all((found[i] >= 0.5) == (i % 5 == 0) for i in unseen)
    assert found[2000] == found[2001] < 0.5 < min(found[2002], found[None])
    assert toxicity.fit(documents, labels.where("false")).insults == {}
    assert toxicity.scored(documents.where("false"), grammar).count() == 0
