"""Builders for the exact-rounding expressions used in the reference SQL.

DuckDB and Spark divide decimals differently, so the reference SQL rounds
with integer arithmetic: for money and counts with at most two decimals it
scales both operands to whole hundredths and applies
``sign(n) * ((2|n|k + d) // 2d)``, which is round-half-up of ``n k / d``.
"""

from __future__ import annotations


def sql_percent(num: str, den: str, digits: int = 2) -> str:
    """DuckDB SQL for ``100 * num / den`` rounded half up to ``digits``, as DOUBLE; NULL if den is 0."""
    k = 100 * 10**digits
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * ((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d}))) "
        f"* sign({d}) AS DOUBLE) / {10**digits} END)"
    )


def sql_money_quotient(num: str, den: str, digits: int = 2) -> str:
    """DuckDB SQL for money ``num / den`` (den a positive count) rounded half up, as DECIMAL(38, digits)."""
    k = 10**digits
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT) * 100"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({n}) * ((2 * abs({n}) * {k} + {d}) // (2 * {d})) "
        f"AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{digits})) / {k} AS DECIMAL(38,{digits})) END)"
    )
