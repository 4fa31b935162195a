"""Calendar and outcome columns derived from a race row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["year_month", "date", "hour", "day_of_week", "win"]


def win_flag(rank: Column) -> Column:
    """1 for first place, 0 for any other rank, null when the rank is null."""
    return F.when(rank.isNull(), F.lit(None).cast("int")).when(rank == 1, F.lit(1)).otherwise(F.lit(0))


def with_calendar(df: DataFrame, ts: str = "datetime_utc") -> DataFrame:
    """Adds month start, date, UTC hour, ISO weekday (Monday 1) and the win flag."""
    t = F.col(ts)
    return df.withColumns({
        "year_month": F.trunc(F.to_date(t), "month"),
        "date": F.to_date(t),
        "hour": F.hour(t).cast("int"),
        "day_of_week": (F.weekday(t) + 1).cast("int"),
        "win": win_flag(F.col("rank")).cast("int"),
    })


def week_start(ts: Column) -> Column:
    """The Monday that starts the week of ``ts``."""
    return F.trunc(F.to_date(ts), "week")
