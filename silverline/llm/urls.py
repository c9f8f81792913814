"""Accept or reject URLs by rules, and by character language models where no rule fits.

URLs that rules accept and reject train one smoothed variable-order Markov
model each, over the characters of host and path.  Every other URL is judged
by the difference of its log-likelihoods per character, against a threshold
calibrated on the ruled URLs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.sources.workspace import materialize

#: Characters of a run: the one predicted and its longest context.
ORDER = 4
#: How many observations the next shorter context counts for.
SMOOTHING = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and path prefix, like ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _runs(address: Column) -> Column:
    """Every character of an address and the end mark, each with the characters before it."""
    marked = F.concat(F.lit("\n" * (ORDER - 1)), address, F.lit("\n"))
    return F.transform(F.sequence(F.lit(1), F.length(address) + 1), lambda i: F.substring(marked, i, F.lit(ORDER)))


def _ratios(addresses: DataFrame) -> DataFrame:
    """log P(accepted) - log P(rejected) of the last character of each run (``run``, ``ratio``)."""
    kinds = ("allow", "block")
    sums = [F.sum(F.when(F.col("verdict") == kind, F.col("urls")).otherwise(0)).alias(kind) for kind in kinds]
    runs = materialize(addresses.select("verdict", "urls", F.explode(_runs(F.col("address"))).alias("run")).groupBy("run").agg(*sums), "url-runs")
    total = runs.agg(*(F.sum(kind).alias(kind) for kind in kinds)).first()
    chance = {kind: F.lit(1 / 256) for kind in kinds}
    table = runs
    for size in range(1, ORDER + 1):
        ended = F.substring("run", ORDER - size + 1, size)
        before = F.substring("run", ORDER - size + 1, size - 1)
        seen = runs.groupBy(ended.alias("ended")).agg(*(F.sum(kind).alias(f"{kind}_seen") for kind in kinds))
        table = table.join(seen, ended == F.col("ended"))
        if size > 1:
            context = runs.groupBy(before.alias("before")).agg(*(F.sum(kind).alias(f"{kind}_context") for kind in kinds))
            table = table.join(context, before == F.col("before"))
        for kind in kinds:
            whole = F.col(f"{kind}_context") if size > 1 else F.lit(total[kind] or 0)
            chance[kind] = (F.col(f"{kind}_seen") + SMOOTHING * chance[kind]) / (whole + SMOOTHING)
        table = table.select("run", *kinds, *(chance[kind].alias(f"{kind}_chance") for kind in kinds))
        chance = {kind: F.col(f"{kind}_chance") for kind in kinds}
    return table.select("run", (F.log(chance["allow"]) - F.log(chance["block"])).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both kinds weighing the same."""
    steps = np.linspace(0.001, 0.999, 999)
    found = {row.verdict: row.points for row in scored.groupBy("verdict").agg(F.percentile_approx("score", steps.tolist()).alias("points")).collect()}
    if not found.get("allow") or not found.get("block"):
        return -np.inf if not found.get("block") else np.inf
    points = np.unique(found["allow"] + found["block"])
    right = np.searchsorted(found["block"], points, side="right") - np.searchsorted(found["allow"], points, side="right")
    place = int(right.argmax())
    return float(points[place : place + 2].mean())


def judge_urls(df: DataFrame, allow: list[str], block: list[str], url: str = "url") -> DataFrame:
    """``df`` with the columns ``host``, ``path``, ``rule``, ``verdict`` in a struct ``judged``.

    The verdict is that of the longest rule that fits, else that of the
    language models.  A null URL, or one without ``://``, has an empty host
    and path and is judged by the models like any other.  If no URL is
    accepted by a rule all others are rejected, and if none is rejected they
    are accepted.  Repeated rows get the same verdict; an empty table gives no
    rows; all columns of ``df`` are kept, in a struct ``row``.
    """
    host, path = host_and_path(df[url])
    rule = longest_rule(F.col("host"), F.col("path"), [*allow, *block])
    verdict = F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block")
    parsed = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("address", F.concat("host", "path"))
    addresses = materialize(ruled.groupBy("address", "verdict").agg(F.count("*").alias("urls")), "addresses")
    runs = addresses.select("address", "verdict", F.explode(_runs(F.col("address"))).alias("run"))
    scored = runs.join(materialize(_ratios(addresses), "url-ratios"), "run").groupBy("address", "verdict").agg(F.avg("ratio").alias("score"))
    scored = materialize(scored, "url-scores")
    least = _threshold(scored.where("verdict IS NOT NULL"))
    learnt = scored.where("verdict IS NULL").select(F.col("address").alias("judged_address"), F.when(F.col("score") > least, "allow").otherwise("block").alias("learnt"))
    found = ruled.join(learnt, (F.col("address") == F.col("judged_address")) & F.col("rule").isNull(), "left")
    return found.select("row", F.struct("host", "path", "rule", F.coalesce("verdict", "learnt").alias("verdict")).alias("judged"))
