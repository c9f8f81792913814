"""Score toxicity with a weighted finite-state grammar over clauses.

Insults are learnt: words, or how words begin, that stand in toxic documents
and hardly ever in others.  A clause becomes a string of word classes.  Three
transducers, composed into one, rewrite the insults and threats in it by what
surrounds them: whom they are aimed at, whether they are denied, and whether
they only report what somebody said.  What each kind of match adds to the score
is learnt from labelled documents, starting from what it should mean.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import hash_share, held_out
from silverline.sources.workspace import materialize

OTHER, TARGET, NOT, SAID, THREAT, INSULT, AIMED, DENIED, REPORTED = range(9)

#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    TARGET: "you your he she they du dich ihr sie er tu toi vous il elle ils tú te usted él ella ellos",
    NOT: "not no never nicht kein keine nie pas jamais aucun nunca jamás ningún",
    SAID: "said says wrote called reported sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    THREAT: "kill hurt destroy töten umbringen verletzen tuer frapper détruire matar golpear destruir",
}
CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}

#: A transducer has a row for each state: what it reads, and the state and the class that follow.  It copies all else.
Transducer = list[dict[int, tuple[int, int]]]
#: Insults and threats after a word for a person are aimed; so is a threat that such a word follows.
AIM: Transducer = [
    {TARGET: (1, OTHER), THREAT: (2, OTHER)},
    {INSULT: (1, AIMED), THREAT: (1, AIMED)},
    {TARGET: (1, AIMED), INSULT: (2, INSULT)},
]
#: A negation denies what follows within three words.
DENY: Transducer = [
    {NOT: (1, OTHER)},
    {NOT: (1, OTHER), OTHER: (2, OTHER), INSULT: (0, DENIED), AIMED: (0, DENIED)},
    {NOT: (1, OTHER), OTHER: (3, OTHER), INSULT: (0, DENIED), AIMED: (0, DENIED)},
    {NOT: (1, OTHER), OTHER: (0, OTHER), INSULT: (0, DENIED), AIMED: (0, DENIED)},
]
#: After a word for speaking, the rest of the clause is reported.
REPORT: Transducer = [{SAID: (1, OTHER)}, {INSULT: (1, REPORTED), AIMED: (1, REPORTED), DENIED: (1, REPORTED)}]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that passes what ``first`` writes on to ``second``."""
    table: Transducer = []
    for one in range(len(first)):
        for other in range(len(second)):
            row = {}
            for read in range(OTHER, REPORTED + 1):
                to, passed = first[one].get(read, (one, read))
                end, written = second[other].get(passed, (other, passed))
                row[read] = to * len(second) + end, written
            table.append(row)
    return table


GRAMMAR = compose(compose(AIM, DENY), REPORT)

#: The kinds of matches, and what one of weight 1 adds to the score's log-odds before anything is learnt.
KINDS = [INSULT, AIMED, DENIED, REPORTED]
PRIOR = np.array([-3.0, 1.0, 1.5, 0.2, 0.4])
#: Log-odds that a threat weighs; no insult weighs more than TOP.
THREAT_WEIGHT, TOP = 3.0, 6.0

CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+")


@dataclasses.dataclass(frozen=True)
class Grammar:
    """Insults with their weights (those that end in a space are whole words), and what each kind of match adds."""

    insults: dict[str, float]
    adds: np.ndarray

    @functools.cached_property
    def weights(self) -> dict[str, float]:
        """The weight of each entry, threats included."""
        return {"": 0.0} | {f"{word} ": THREAT_WEIGHT for word in WORDS[THREAT].split()} | self.insults

    @functools.cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all entries in one pass; each word carries the entry that it begins and the one that it is."""
        words: dict[str, tuple[str, str]] = {}
        for entry in filter(None, self.weights):
            begins, whole = words.get(entry.rstrip(), ("", ""))
            words[entry.rstrip()] = (begins, entry) if entry.endswith(" ") else (entry, whole)
        found = ahocorasick.Automaton()
        for word, entries in words.items():
            found.add_word(word, (len(word), *entries))
        found.make_automaton()
        return found

    def entries(self, text: str) -> dict[int, str]:
        """The heaviest entry of each word of a lower-cased text that has one, by its place."""
        found: dict[int, str] = {}
        for last, (size, begins, whole) in self.finder.iter(text):
            start = last + 1 - size
            if start and text[start - 1].isalpha():
                continue
            ends = last + 1 == len(text) or not text[last + 1].isalpha()
            best = max(found.get(start, ""), begins, whole if ends else "", key=self.weights.__getitem__)
            if best:
                found[start] = best
        return found

    def matches(self, text: str) -> np.ndarray:
        """The weights of all matches of a text, added up for each kind."""
        text, sums = text.lower(), np.zeros(len(KINDS))
        weights = {place: self.weights[entry] for place, entry in self.entries(text).items()}
        done = 0
        for place in sorted(weights):
            if place < done:
                continue
            starts = [match.end() for match in CLAUSE_END.finditer(text, done, place)]
            end = CLAUSE_END.search(text, place)
            first, done = starts[-1] if starts else done, end.end() if end else len(text)
            state, threat = 0, 0.0
            for word in WORD.finditer(text, first, done):
                read = CLASSES.get(word.group(), INSULT if weights.get(word.start()) else OTHER)
                state, written = GRAMMAR[state][read]
                threat = THREAT_WEIGHT if read == THREAT else threat
                if written in KINDS:
                    sums[KINDS.index(written)] += weights.get(word.start()) or threat
        return sums

    def score(self, sums: np.ndarray) -> np.ndarray:
        """From 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.adds[0] + sums @ self.adds[1:], -500, 500)))

    def __getstate__(self) -> dict:
        return {"insults": self.insults, "adds": self.adds}


def learn_adds(sums: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """What each kind of match adds: logistic regression that is drawn towards PRIOR and never below zero."""
    rows, adds = np.concatenate((np.ones((len(sums), 1)), sums), 1), PRIOR.copy()
    for _ in range(50):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(rows @ adds, -500, 500)))
        slope = rows.T @ (toxic - chance) - ridge * (adds - PRIOR)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(adds))
        step = np.linalg.solve(bend, slope)
        adds = adds + step / max(1.0, np.abs(step).max())
        adds[1:] = np.maximum(adds[1:], 0.0)
        if np.abs(step).max() < 1e-6:
            break
    return adds


def _insults(examples: DataFrame, support: int, least: float) -> dict[str, float]:
    """Words, and beginnings of at least three letters, that tell toxic texts from others, with their log-odds."""
    sizes = {row.toxic: row["count"] for row in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    words = examples.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word"))
    counted = words.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    entries = F.transform(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(12))), lambda size: F.left(F.concat("word", F.lit(" ")), size))
    begun = counted.select(F.explode(F.array_distinct(F.concat(entries, F.array(F.concat("word", F.lit(" ")))))).alias("entry"), "toxic", "clean")
    added = begun.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[False] + 1))
    found = added.where(F.col("toxic") >= support).withColumn("weight", odds).where(F.col("weight") >= least).collect()
    # Of nested entries, the one that tells most toxic texts apart, and longer ones that weigh clearly more.
    chosen: dict[str, float] = {}
    for row in sorted(found, key=lambda row: (-row.toxic * min(row.weight, TOP), -len(row.entry), row.entry)):
        if not any(other.startswith(row.entry) or (row.entry.startswith(other) and min(row.weight, TOP) < weight + 1) for other, weight in chosen.items()):
            chosen[row.entry] = min(row.weight, TOP)
    return chosen


def _needed(toxic: DataFrame, grammar: Grammar) -> dict[str, float]:
    """The insults of ``grammar`` without those that only stand beside others, as the words of copied texts do."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(grammar.entries(value.lower()).values())) for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["entries"])

    texts = [row.entries for row in toxic.select("text").mapInArrow(search, "entries array<string>").collect()]
    holders: dict[str, list[int]] = {}
    for i, entries in enumerate(texts):
        for entry in entries:
            holders.setdefault(entry, []).append(i)
    needed, explained = {}, np.zeros(len(texts))
    for entry, weight in grammar.insults.items():
        own = holders.get(entry, [])
        if (explained[own] < TOP).any():
            needed[entry] = weight
            explained[own] += weight
    return needed


def fit(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000, support: int = 5, least: float = 3.0) -> Grammar:
    """Learn from about ``sample`` labelled documents outside the held-out fifth.

    The sample is fixed by the hash of the id.  An insult stands in at least
    ``support`` toxic texts and has log-odds of at least ``least``.  Copies of a
    text count once.  Ids whose labels disagree, and null ids, labels or texts,
    are left out.  Without toxic and other texts no insult is learnt.
    """
    agreed = labels.where(~held_out(F.col(doc_id))).groupBy(F.col(doc_id).alias("labelled")).agg(F.min(label).alias("low"), F.max(label).alias("high"))
    agreed = agreed.where("low = high").select("labelled", (F.col("low") > 0).alias("toxic"))
    chosen = agreed.where(hash_share(F.col("labelled")) < sample / max(1, agreed.count()))
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    examples = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic").distinct()
    examples = materialize(examples, "labelled-texts")
    grammar = Grammar(_needed(examples.where("toxic"), Grammar(_insults(examples, support, least), PRIOR)), PRIOR)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [grammar.matches(value) for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sums, pa.list_(pa.float64()))], names=["toxic", "sums"])

    found = sorted(examples.select("toxic", "text").mapInArrow(measure, "toxic boolean, sums array<double>").collect())
    sums = np.array([row.sums for row in found], float).reshape(len(found), len(KINDS))
    return dataclasses.replace(grammar, adds=learn_adds(sums, np.array([row.toxic for row in found], float)))


def toxicity_score(grammar: Grammar, text: Column) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums = np.array([grammar.matches(value or "") for value in batch.to_pylist()]).reshape(len(batch), len(KINDS))
            yield pa.array(grammar.score(sums))

    return score(text)


def scored(df: DataFrame, grammar: Grammar, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``df``, repeated ones too.

    Texts of any length are read as a whole.  Equal texts score the same.  An
    empty table gives no rows; other columns are not read.
    """
    return df.select(F.col(doc_id).alias("doc_id"), toxicity_score(grammar, F.col(text)).alias("score"))
