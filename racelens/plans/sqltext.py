"""SQL fragments (DuckDB dialect) that restate the exact arithmetic used by the
DataFrame analyses, for the check queries kept beside each analysis."""


def mean(x: str) -> str:
    """Exact mean: total in integer millionths over ``count * 10^6``."""
    return f"(CAST(SUM({units(x)}) AS DOUBLE) / NULLIF(CAST(COUNT({x}) AS DOUBLE) * 1e6, 0))"


def units(x: str) -> str:
    """Integer millionths, rounded half to even."""
    return f"CAST(round_even({x} * 1e6, 0) AS HUGEINT)"


def std(x: str) -> str:
    """Exact sample deviation from integer millionths."""
    u = units(x)
    n = f"COUNT({x})"
    return (f"(CASE WHEN {n} >= 2 THEN sqrt(greatest(CAST({n} * SUM({u} * {u}) - SUM({u}) * SUM({u}) AS DOUBLE), 0.0)"
            f" / (CAST({n} AS DOUBLE) * (CAST({n} AS DOUBLE) - 1.0) * 1e12)) END)")


def round2(x: str) -> str:
    return f"(round_even({x} * 100.0, 0) / 100.0)"


def pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) * 100.0 / NULLIF(CAST({den} AS DOUBLE), 0))"
