"""SQL text helpers for the DuckDB check queries that tests compare against.

DuckDB divides decimals into doubles, so truncating division is written with
128-bit integers on the unscaled values.
"""

from __future__ import annotations


def sql_div9(a: str, b: str) -> str:
    """a / b truncated toward zero to 9 decimals, for scale-9 operands, as DECIMAL(38,9)."""
    ua = f"CAST(({a}) * 1000000000 AS HUGEINT)"
    ub = f"CAST(({b}) * 1000000000 AS HUGEINT)"
    return f"(CAST(({ua} * 1000000000) // NULLIF({ub}, 0) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(9,9)))"


def sql_round9_product(x: str, y: str) -> str:
    """x * y rounded half up to 9 decimals for x of scale 9 and y of scale 18, via integer limbs."""
    ax = f"abs(CAST({x} AS DECIMAL(38,9)))"
    ay = f"abs(CAST({y} AS DECIMAL(38,18)))"
    x1 = f"CAST(floor({ax}) AS HUGEINT)"
    x0 = f"CAST(({ax} - floor({ax})) * 1000000000 AS HUGEINT)"
    y1 = f"CAST(floor({ay}) AS HUGEINT)"
    y0 = f"CAST(({ay} - floor({ay})) * 1000000000000000000 AS HUGEINT)"
    c = f"({x1} * {y0})"
    e = f"(({c} % 1000000000) * 1000000000 + {x0} * {y0})"
    units = f"({x0} * {y1} + {c} // 1000000000 + {e} // 1000000000000000000 + CASE WHEN {e} % 1000000000000000000 >= 500000000000000000 THEN 1 ELSE 0 END)"
    total = f"({x1} * {y1} * 1000000000 + {units})"
    sign = f"(sign(CAST({x} AS DOUBLE)) * sign(CAST({y} AS DOUBLE)))"
    return f"(CAST({sign} AS HUGEINT) * CAST({total} AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(9,9)))"


def with_ctes(ctes: str, sql: str) -> str:
    """Prefix common table expressions to a query that may itself start with WITH."""
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes}, {body[4:]}"
    return f"WITH {ctes} {body}"
