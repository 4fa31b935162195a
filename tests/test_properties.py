"""Properties: row order and keys do not change results; batch, serving and
sentences agree with the single analyses."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from racelens.plans import batch, charts, insights, tables
from racelens.plans.sentences import insight_sentences
from racelens.plans.serving import serve_report_requests
from tests.compare import _norm, close


def rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def same(a, b, rel=1e-12):
    """Equal rows, floats within ``rel`` (sums of derived doubles depend on order)."""
    return len(a) == len(b) and all(len(x) == len(y) and all(close(u, v, rel) for u, v in zip(x, y))
                                    for x, y in zip(a, b))


@pytest.fixture(scope="module")
def races(spark, tables_small):
    return tables.races(spark, tables_small).cache()


@pytest.mark.parametrize("fn", [charts.rolling_average, charts.consistency_score, charts.time_between_races,
                                insights.rest_session_insights, insights.momentum_insights])
def test_row_order_and_partitioning_do_not_matter(spark, races, fn):
    shuffled = races.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert same(rows(fn(races)), rows(fn(shuffled)))


@pytest.mark.parametrize("fn", [charts.rolling_average, charts.top_texts, insights.rolling_form_insights,
                                insights.rest_session_insights])
def test_keyed_run_equals_single_player_runs(spark, races, fn):
    players = [r.player_id for r in races.groupBy("player_id").count().orderBy(F.desc("count")).limit(3).collect()]
    together = rows(fn(races.where(F.col("player_id").isin(players))))
    apart = sorted(x for p in players for x in rows(fn(races.where(F.col("player_id") == p))))
    assert same(together, apart)


def test_dashboard_rows_equal_each_report(spark, races):
    long = batch.dashboard_report_rows(batch.report_plans(races))
    got = long.where(F.col("report_table") == "chart_rolling_average").collect()
    ref = charts.rolling_average(races).collect()
    assert len(got) == len(ref)
    want = {(r.player_id, r.race_num): r.rolling_avg_wpm for r in ref}
    for g in got:
        p = json.loads(g.payload)
        assert want[(g.player_id, p["race_num"])] == p.get("rolling_avg_wpm")
    names = {r.report_table for r in long.select("report_table").distinct().collect()}
    assert len(names) == 41


def test_written_batch(spark, races, tmp_path):
    written = batch.run_dashboard_batch(spark, races, str(tmp_path / "dash"), reports=["stats", "top-texts"])
    assert set(written) == {"chart_stats", "chart_top_texts", "insights_top_texts"}
    assert rows(written["chart_stats"].select(*charts.career_stats(races).columns)) == \
        rows(charts.career_stats(races))


def test_sentences_follow_status(spark, races):
    s = insight_sentences(races).collect()
    assert len({r.report for r in s}) == 20
    for r in s:
        if r.status == "ok":
            assert r.has_insights == (len(r.insights) > 0)
        else:
            assert not r.has_insights and len(r.insights) == 1 and "races" in r.insights[0]
        assert all(x and "null" not in x for x in r.insights)
