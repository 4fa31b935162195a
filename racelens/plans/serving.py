"""Answers to dashboard requests.

Every request resolved as ``ok`` names a report and a dataset: an uploaded
export or the player's stored history. Datasets of both kinds are put in one
race table keyed by ``dataset`` (``export:<id>`` or ``history:<player>``), so
each report runs once over all requested datasets as an ordinary keyed
analysis. Its rows are stored under the dataset and report, and the answer to
each request points to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.operators.joins import HEAVY_ROWS, gathered, key_counts, rows_of
from racelens.plans.batch import CHART_BY_REPORT
from racelens.plans.insights import INSIGHTS_BY_REPORT
from racelens.session import stored

DATASET = "dataset"
RACE_FIELDS = ["race_num", "wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc", "year_month",
               "date", "hour", "day_of_week", "win"]


def dataset_key(export_id, player_id):
    return F.when(export_id.isNotNull(), F.concat(F.lit("export:"), export_id.cast("string")))\
        .otherwise(F.concat(F.lit("history:"), player_id.cast("string")))


def requested_datasets(outcomes: DataFrame, races: DataFrame, loaded: DataFrame) -> DataFrame:
    """Race rows of every dataset named by an ``ok`` request, keyed by ``dataset``."""
    ok = outcomes.where(F.col("status") == "ok")
    wanted_exports = ok.where(F.col("export_id").isNotNull()).select("export_id").distinct()
    wanted_players = ok.where(F.col("export_id").isNull()).select("player_id").distinct()
    hist = races.join(wanted_players, "player_id", "left_semi").select(
        F.concat(F.lit("history:"), F.col("player_id").cast("string")).alias(DATASET), "player_id", *RACE_FIELDS)
    exp = loaded.join(wanted_exports, "export_id", "left_semi").select(
        F.concat(F.lit("export:"), F.col("export_id").cast("string")).alias(DATASET), "player_id", *RACE_FIELDS)
    return hist.unionByName(exp)


def report_results(req: DataFrame, data: DataFrame) -> DataFrame:
    """(dataset, report_name, part, payload): the result rows, as JSON, of every report that
    is wanted of a dataset, each computed once."""
    answers, sizes = [], stored(key_counts(data, [DATASET]), "dataset-sizes")
    any_heavy = not sizes.where(F.col("n") > HEAVY_ROWS).isEmpty()  # else spreading only makes the plans longer
    for report, chart in CHART_BY_REPORT.items():
        wanted = req.where((F.col("status") == "ok") & (F.col("report_name") == report)).select(DATASET).distinct()
        rows = rows_of(data, wanted, [DATASET], "race_num", counts=sizes) if any_heavy else data.join(wanted, DATASET, "left_semi")
        plans = {"chart": chart(rows, [DATASET])}
        if report in INSIGHTS_BY_REPORT:
            plans["insights"] = INSIGHTS_BY_REPORT[report](rows, [DATASET])
        for part, plan in plans.items():
            cols = [c for c in plan.columns if c != DATASET]
            answers.append(plan.select(DATASET, F.lit(report).alias("report_name"), F.lit(part).alias("part"),
                                       F.to_json(F.struct(*cols)).alias("payload")))
    return reduce(DataFrame.unionByName, answers)


def serve_report_requests(outcomes: DataFrame, races: DataFrame, loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One answer for each request, and the result rows that the answers point to.

    Answers: (request_id, report_name, status, dataset, chart_rows, insights). The chart of
    an ``ok`` request are the ``chart_rows`` rows with its ``dataset`` and ``report_name``
    in the results (see :func:`report_results`); its insight row comes with the answer.
    Repeated requests share their results. Other requests have a status alone.
    """
    req = stored(outcomes.withColumn(DATASET, dataset_key(F.col("export_id"), F.col("player_id"))), "requests")
    data = stored(requested_datasets(req, races, loaded), "requested-races")
    with gathered(data, [DATASET]) as parts:
        results = stored(reduce(DataFrame.unionByName, [report_results(req, part) for part in parts]), "report-results")
    found = results.groupBy(DATASET, "report_name").agg(
        F.count_if(F.col("part") == "chart").alias("_rows"), F.max(F.when(F.col("part") == "insights", F.col("payload"))).alias("insights"))
    ok = F.col("status") == "ok"
    answers = req.withColumn(DATASET, F.when(ok, F.col(DATASET))).join(found, [DATASET, "report_name"], "left").select(
        "request_id", "report_name", "status", DATASET, F.when(ok, F.coalesce("_rows", F.lit(0))).alias("chart_rows"), "insights")
    return stored(answers, "answers"), results
