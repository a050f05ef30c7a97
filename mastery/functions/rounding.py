"""Rounding that agrees across engines.

Native ``round`` on doubles differs between engines for values such as 0.285, whose binary value
sits just below the half. Reports here round half away from zero and treat a value within 1e-9
of a half as the half, so the same figure comes out wherever it is recomputed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, half away from zero, with a 1e-9 tolerance at the half."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    magnitude = F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.signum(c) * magnitude)


ROUND_HALF_AWAY_SQL = "sign({x}) * floor(abs({x}) * {scale} + 0.5 + 1e-9) / {scale}"


def round_half_away_sql(expr: str, digits: int) -> str:
    """The same rounding as SQL text, for reference queries in other engines."""
    return ROUND_HALF_AWAY_SQL.format(x=f"({expr})", scale=f"{10**digits}.0")
