"""Whole-dashboard jobs: every report for every player from one shared input,
and answers to logged report requests.

``report_plans`` maps each route name to its chart function and insight
bundle. The batch reads the cleaned race table once: it is written as a table
(cutting the lineage, so a lost executor recomputes nothing upstream), and its rows
are gathered by player once for all reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.operators.joins import gathered
from racelens.plans import charts
from racelens.plans.insights import INSIGHTS_BY_REPORT
from racelens.sources.stored import StoredTables

KEYS = ("player_id",)
# Report tables are small beside the race table.
REPORT_BUCKETS = 8

# Chart dataset of each route.
CHART_BY_REPORT: dict[str, Callable[..., DataFrame]] = {
    "stats": charts.career_stats,
    "wpm-distribution": charts.wpm_distribution,
    "performance-over-time": charts.performance_over_time,
    "rolling-average": charts.rolling_average,
    "rank-distribution": charts.rank_distribution,
    "hourly-performance": charts.hourly_performance,
    "accuracy-distribution": charts.accuracy_distribution,
    "daily-performance": charts.daily_performance,
    "wpm-vs-accuracy": charts.wpm_vs_accuracy,
    "win-rate-monthly": charts.win_rate_monthly,
    "top-texts": charts.top_texts,
    "consistency-score": charts.consistency_score,
    "accuracy-by-rank": charts.accuracy_by_rank,
    "cumulative-accuracy": charts.cumulative_accuracy,
    "wpm-by-rank-boxplot": charts.wpm_by_rank_boxplot,
    "racers-impact": charts.racers_impact,
    "frequent-texts-improvement": charts.frequent_texts_improvement,
    "top-texts-distribution": charts.top_texts_distribution,
    "win-rate-after-win": charts.win_rate_after_win,
    "fastest-slowest-races": charts.fastest_slowest_races,
    "time-between-races": charts.time_between_races,
}


def table_name(report: str, kind: str) -> str:
    return f"{kind}_{report.replace('-', '_')}"


def report_plans(races: DataFrame, keys: Sequence[str] = KEYS,
                 reports: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Lazy plans of the chosen reports: ``chart_<name>`` and ``insights_<name>``."""
    k = list(keys)
    plans: dict[str, DataFrame] = {}
    for report in reports or list(CHART_BY_REPORT):
        plans[table_name(report, "chart")] = CHART_BY_REPORT[report](races, k)
        if report in INSIGHTS_BY_REPORT:
            plans[table_name(report, "insights")] = INSIGHTS_BY_REPORT[report](races, k)
    return plans


def dashboard_report_rows(reports: dict[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """Report tables by name as one long table: (keys, report_table, payload), where
    ``payload`` is one result row as JSON."""
    k = list(keys)
    parts = [report.select(*k, F.lit(name).alias("report_table"),
                           F.to_json(F.struct(*[c for c in report.columns if c not in k])).alias("payload"))
             for name, report in reports.items()]
    return reduce(DataFrame.unionByName, parts)


def run_dashboard_batch(spark: SparkSession, races: DataFrame, out_dir: str, keys: Sequence[str] = KEYS,
                        reports: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Writes the cleaned input once, then every chart and insight table beside it.

    ``out_dir`` holds stored tables (:mod:`racelens.sources.stored`); readers see the last run's
    report until a new one is complete. Returns the written reports by name.
    """
    tables = StoredTables(spark, out_dir, REPORT_BUCKETS)
    tables.commit(replaced={"races": (races, None)})
    with gathered(tables.read("races").drop("ingested_at", "deliveries"), keys) as parts:
        plans = [report_plans(part, keys, reports) for part in parts]
        for name in plans[0]:
            tables.commit(replaced={name: (reduce(DataFrame.unionByName, [p[name] for p in plans]), None)})
    return {name: tables.read(name) for name in plans[0]}
