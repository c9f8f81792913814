"""A quality classifier learnt by Bradley-Terry ranking.

Documents that reviewers accepted are preferred to those they rejected.  The
model learns a utility, linear in features of a text's form, by logistic loss
on the feature differences of such pairs.  The utility below which the
reviewed share of rejected documents falls is the threshold, and becomes the
score 0.3.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import hash_share, held_out
from silverline.sources.workspace import materialize

#: A document is accepted from this score on.
THRESHOLD = 0.3

#: Groups of bytes whose shares of a text are features.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|<>{}[]()=/\\_#*", b":;'\"-", bytes(range(128, 256))]
MEMBERS = np.array([[byte in group for group in BYTE_GROUPS] for byte in range(256)], float)


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: shares of byte groups, lengths, and how varied its words and lines are."""
    rows = np.zeros((len(texts), len(BYTE_GROUPS) + 6))
    for i, text in enumerate(texts):
        if text:
            words, lines = text.split(), text.split(b"\n")
            shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBERS / len(text)
            distinct = len(set(words)) / max(1, len(words))
            form = np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(text) / max(1, len(words))), distinct, distinct * np.log1p(len(words)), len(set(lines)) / len(lines)
            rows[i] = [*np.sqrt(shares), *form]
    return rows


@dataclasses.dataclass(frozen=True)
class Ranking:
    """A linear utility and how it becomes a score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def utility(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; THRESHOLD at the cut."""
        shifted = (self.utility(rows) - self.cut) / self.spread + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def rank(rows: np.ndarray, accepted: np.ndarray, pairs: int = 100_000, ridge: float = 1e-3, seed: int = 0) -> Ranking:
    """Learn utilities from random pairs of an accepted and a rejected row.

    Without rows of both kinds nothing is preferred and every score is THRESHOLD.
    """
    mean, scale = (rows.mean(0), rows.std(0) + 1e-6) if len(rows) else (np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    scaled, weights = (rows - mean) / scale, np.zeros(rows.shape[1])
    good, bad = np.flatnonzero(accepted), np.flatnonzero(~accepted)
    if not len(good) or not len(bad):
        return Ranking(mean, scale, weights, 0.0, 1.0)
    draw = np.random.default_rng(seed)
    better = scaled[draw.choice(good, pairs)] - scaled[draw.choice(bad, pairs)]
    for _ in range(25):  # Newton steps on the logistic loss of the differences
        wrong = 1 / (1 + np.exp(np.clip(better @ weights, -500, 500)))
        slope = better.T @ wrong / pairs - ridge * weights
        bend = (better * (wrong * (1 - wrong))[:, None]).T @ better / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    utility = np.sort(scaled @ weights)
    return Ranking(mean, scale, weights, float(utility[len(bad) - 1 : len(bad) + 1].mean()), float(utility.std() + 1e-9))


def fit(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 20_000) -> Ranking:
    """Learn from about ``sample`` labelled documents outside the held-out fifth.

    The sample is fixed by the hash of the id.  The cut is taken from all of
    these documents, not from the sample.  Ids whose labels disagree, and null
    ids or labels, are left out.
    """
    agreed = labels.where(~held_out(F.col(doc_id))).groupBy(F.col(doc_id).alias("labelled")).agg(F.min(label).alias("low"), F.max(label).alias("high"))
    agreed = agreed.where("low = high").select("labelled", (F.col("low") > 0).alias("accepted"))
    share = sample / max(1, agreed.count())
    chosen = agreed.where(hash_share(F.col("labelled")) < share)
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("accepted"), pa.array(list(rows), pa.list_(pa.float64()))], names=["accepted", "features"])

    found = texts.select("accepted", "text").mapInArrow(measure, "accepted boolean, features array<double>").collect()
    found.sort(key=lambda row: row.features)  # the same model whatever order tasks end in
    ranking = rank(np.array([row.features for row in found]).reshape(len(found), -1) if found else features([])[:0], np.array([row.accepted for row in found], bool))
    return ranking if share >= 1 or not ranking.weights.any() else _cut_by_all(ranking, df, agreed, doc_id, text)


def _cut_by_all(ranking: Ranking, df: DataFrame, agreed: DataFrame, doc_id: str, text: str) -> Ranking:
    """The ranking with its cut where the rejected share of all documents in ``agreed`` falls."""

    @F.arrow_udf("double")
    def utility(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(ranking.utility(features(batch.to_pylist())))

    # Measured before the join, so that no text is sent.
    measured = df.where(~held_out(F.col(doc_id))).select(F.col(doc_id).alias("doc_id"), utility(F.col(text).cast("binary")).alias("utility"))
    judged = materialize(measured.join(agreed, F.col("doc_id") == F.col("labelled")).select("utility", "accepted"), "utilities")
    count, rejected = judged.agg(F.count("*"), F.count_if(~F.col("accepted"))).first()
    around = [(place - 0.5) / count for place in (rejected, rejected + 1)]
    values = judged.agg(F.percentile_approx("utility", around, 100_000)).first()[0]
    return dataclasses.replace(ranking, cut=float(np.mean(values)))


def quality_score(ranking: Ranking, text: Column) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(ranking.score(features(batch.to_pylist())))

    return score(text.cast("binary"))


def scored(df: DataFrame, ranking: Ranking, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``df``; nothing else is read."""
    return df.select(F.col(doc_id).alias("doc_id"), quality_score(ranking, F.col(text)).alias("score"))


def accepted(df: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text scores at least THRESHOLD, with all their columns."""
    return df.where(quality_score(ranking, df[text]) >= THRESHOLD)
