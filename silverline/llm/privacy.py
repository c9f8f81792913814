"""Find personal data with generous patterns and boosted trees.

Patterns with a format check give the base spans: e-mail addresses, IP
addresses, payment cards and phone numbers.  Wider patterns and the matches
that fail the check propose further candidates, which may overlap, and so do
patterns for credentials.  Boosted trees learn what personal data look like from
the format and context of the matches that pass and of those that fail.  Nobody
has checked the matches of the wider patterns, and a card number with a wrong
check digit may be a typing error, so these teach nothing and are only judged.
Candidates above a calibrated threshold are added to the base spans.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import hash_share
from silverline.operators.once import evaluate_once
from silverline.sources.workspace import materialize

#: The kinds, in the order that breaks ties between spans of equal start.
KINDS = ["email", "ip", "card", "phone", "secret"]
#: The kinds that have base spans.
BASE = KINDS[:4]

#: Patterns of the base spans.  A match starts where no longer one could, or where the last match ended;
#: possessive repeats match the same text as plain ones here, without going back.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Patterns that only propose candidates.
WIDE_EMAIL = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D]+"
WIDE_PHONE = r"(?<![0-9+])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9])"
#: Credentials: the identifier of a cloud access key, and what is assigned to a telling name.
KEY_ID = r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
ASSIGNED = r"(?i)(?<=(?:password|passwd|pwd|secret|token|api[_-]?key)[\x20\t]?[=:][\x20\t]?[\x22\x27]?)(?<![a-z0-9/+_.-])[a-z0-9/+_.-]{8,}+"

#: Matches whose places are worked out together.
BLOCK = 256

#: What a text must hold for a pattern to match at all.
HINTS = {EMAIL: "@", WIDE_EMAIL: "@", IP: r"[0-9]\.[0-9]+\.[0-9]", CARD: r"[0-9](?:[\x20-]?[0-9]){8}", PHONE: r"\+[0-9]", WIDE_PHONE: r"[0-9][\x20./-][0-9]{3}", KEY_ID: "A[KS]IA", ASSIGNED: "[=:]"}
SPAN = "array<struct<kind:int,start:int,end:int,hit:string,before:string,sure:boolean>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _sure(kind: str, hit: Column) -> Column:
    """Whether a match passes the format check of its kind; null where that stays open."""
    digits = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")
    if kind == "card":
        return F.when(~digits.between(12, 19), False).when(F.call_function("luhn_check", _digits(hit)), True)
    if kind == "secret":
        return F.when(hit.rlike(r"^(A[KS]IA[A-Z0-9]{16}|[0-9a-f]{32,})$"), True)
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _pairs(text: Column, pattern: str) -> Column:
    """All matches of a pattern, each with the text between it and the one before."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.slice(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), F.lit(1), F.size(hits))
    return F.when(text.rlike(HINTS[pattern]), pairs).otherwise(F.array().cast("array<struct<gap:string,hit:string>>"))


def _running(sizes: Column, start: Column) -> Column:
    """``start`` and the running sums of a short array from there."""
    return F.aggregate(sizes, F.array(start), lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)))


def _block(sizes: Column, i: Column) -> Column:
    return F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK))


def _block_starts(sizes: Column) -> Column:
    """Where each block of matches begins, so that no running sum is long."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int"))
    return _running(F.transform(blocks, lambda i: F.aggregate(_block(sizes, i), F.lit(0), lambda total, size: total + size)), F.lit(0))


def _spans(pairs: Column, sizes: Column, starts: Column, kind: str, checked: bool) -> Column:
    """The matches with their places in characters and the text before them; ``sure`` is null without a check."""
    blocks = F.sequence(F.lit(0), F.size(starts) - 2)
    ends = F.flatten(F.transform(blocks, lambda i: F.slice(_running(_block(sizes, i), F.get(starts, i)), F.lit(2), F.lit(BLOCK))))

    def span(pair: Column, end: Column) -> Column:
        sure = _sure(kind, pair["hit"]) if checked else F.lit(None).cast("boolean")
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), (end - F.length(pair["hit"])).alias("start"), end.alias("end"), pair["hit"].alias("hit"), F.right(pair["gap"], F.lit(12)).alias("before"), sure.alias("sure"))

    return F.zip_with(pairs, ends, span).cast(SPAN)


#: What finds candidates: kind, pattern, and whether its matches are checked.
GENERATORS = [
    ("email", EMAIL, True),
    ("ip", IP, True),
    ("card", CARD, True),
    ("phone", PHONE, True),
    ("secret", KEY_ID, True),
    ("email", WIDE_EMAIL, False),
    ("phone", WIDE_PHONE, False),
    ("secret", ASSIGNED, True),
]


def _is_base(span: Column) -> Column:
    return F.coalesce(span["sure"], F.lit(False)) & (span["kind"] < len(BASE))


def _features(span: Column) -> Column:
    """Format and context of a candidate, without what the format checks look at."""
    hit, before = span["hit"], span["before"]
    count = lambda pattern: F.length(hit) - F.length(F.regexp_replace(hit, pattern, ""))
    numbers = [
        *((span["kind"] == i) for i in range(len(KINDS))),
        F.least(F.length(hit), F.lit(64)),
        F.least(count("[0-9]"), F.lit(64)),
        F.least(count("[A-Za-z]"), F.lit(64)),
        count(r"[\x20-]"),
        count(r"[()]"),
        count(r"\."),
        count("@"),
        count(r"[^\x00-\x7F]"),
        F.length(F.regexp_extract(hit, "^[^0-9]*([0-9]*)", 1)),
        F.length(F.regexp_extract(hit, "([0-9]*)[^0-9]*$", 1)),
        before.rlike(r"[\x20\x09-\x0D]$"),
        before.rlike("[0-9.,:=/-]$"),
        before.rlike(r"(?i)(mail|tel|phone|call|fax|card|ip|host|contact)[a-z]*[\x20:=.]*\+?$"),
    ]
    return array_to_vector(F.array(*(number.cast("double") for number in numbers)))


def _learnt(found: DataFrame, sample: int) -> DataFrame:
    """The candidates of ``found`` that the trees select, as ``row`` and ``span``.

    The trees learn from about ``sample`` checked matches at most.  The threshold of each
    kind lies above all but a hundredth of all its matches that failed; it is a
    half where none did.  Unless some match passed and some failed, there is
    nothing to learn and no candidate is selected.
    """
    spans = found.select("row", F.explode("spans").alias("span"))
    checked = spans.where("span.sure IS NOT NULL")
    sizes = {(row.kind, row.sure): row["count"] for row in checked.groupBy("span.kind", "span.sure").count().collect()}
    if len({sure for _, sure in sizes}) < 2:
        return spans.where("false")
    # As many of each kind and outcome, so that frequent ones do not drown the others.
    share = functools.reduce(lambda rest, x: F.when((F.col("span.kind") == x[0]) & (F.col("span.sure") == x[1]), sample / len(sizes) / sizes[x]).otherwise(rest), sizes, F.lit(0.0))
    examples = checked.where(hash_share(F.col("row"), F.col("span.start")) < share)
    examples = materialize(examples.select(F.col("span.kind").alias("kind"), F.col("span.sure").cast("double").alias("label"), _features(F.col("span")).alias("features")), "span-examples")
    if examples.select("label").distinct().count() < 2:
        return spans.where("false")
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=0).fit(examples)
    chance = vector_to_array(F.col("probability"))[1]
    candidates = spans.where(~_is_base(F.col("span"))).withColumn("features", _features(F.col("span")))
    failed = trees.transform(candidates.where("NOT span.sure")).groupBy("span.kind").agg(F.percentile_approx(chance, 0.99, 10_000).alias("most"))
    least = {row.kind: max(0.5, row.most) for row in failed.collect()}
    threshold = functools.reduce(lambda rest, kind: F.when(F.col("span.kind") == kind, least[kind]).otherwise(rest), least, F.lit(0.5))
    return trees.transform(candidates).where(chance > threshold).select("row", "span")


def find_personal_data(df: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 20_000) -> DataFrame:
    """The personal data in every row of ``df``.

    Returns one row per row of ``df``: ``doc_id``, ``base`` (the checked spans)
    and ``spans`` (those and the ones the trees add, which never overlap
    them).  A span has ``start`` and ``end`` in characters and ``kind``, the
    place in KINDS; both arrays are sorted by start, then kind.  Null and
    empty texts have none.  Repeated rows are searched once each; an empty
    table gives no rows; other columns are not read.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    narrow = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Each step is worked out once per row, though the next one reads it for every block of matches.
    numbers = range(len(GENERATORS))
    narrow = evaluate_once(narrow, {f"p{i}": _pairs(whole, pattern) for i, (_, pattern, _) in enumerate(GENERATORS)}).drop("text")
    narrow = evaluate_once(narrow, {f"s{i}": F.transform(f"p{i}", lambda pair: F.length(pair["gap"]) + F.length(pair["hit"])) for i in numbers})
    narrow = evaluate_once(narrow, {f"b{i}": _block_starts(F.col(f"s{i}")) for i in numbers})
    found = F.concat(*(_spans(F.col(f"p{i}"), F.col(f"s{i}"), F.col(f"b{i}"), kind, checked) for i, (kind, _, checked) in enumerate(GENERATORS)))
    # Numbers of a few digits are no candidates for cards.
    spans = F.filter(found, lambda x: (x["kind"] != KINDS.index("card")) | (F.length(x["hit"]) >= 9))
    found = materialize(narrow.select("row", "doc_id", spans.alias("spans")), "personal-data")

    place = lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))
    base = F.array_sort(F.transform(F.filter("spans", _is_base), place))
    chosen = _learnt(found, sample).groupBy(F.col("row").alias("chosen")).agg(F.collect_set(place(F.col("span"))).alias("more"))
    rows = found.select("row", "doc_id", base.alias("base")).join(chosen, F.col("row") == F.col("chosen"), "left")
    apart = F.filter(F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>")), lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
