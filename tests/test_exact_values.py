"""Speeds that are huge, tiny or no number: nothing stops, and other players' results stay exact."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from racelens.functions.exact import exact_mean
from racelens.operators.histograms import round_width_histogram
from racelens.operators.sequence import exact_stddev
from racelens.plans.batch import report_plans
from racelens.sources.history import clean_race_history
from tests.fixtures import golden_history, history


def odd_history(spark, values=(1e13, 1e-9, math.nan, math.inf, 1e300, 60.25, None)):
    """130 made-up races of player 1, with ``values`` among ordinary speeds."""
    rows = [(1, i + 1, values[i // 9] if i % 9 == 4 and i // 9 < len(values) else 50.0 + i % 7, 0.9, 1 + i % 3, 3, 101 + i % 4,
             f"2024-0{1 + i // 40}-{1 + i % 28:02d} 10:{i % 60:02d}:00") for i in range(130)]
    return history(spark, rows)


@pytest.mark.parametrize("values", [
    [1e13, 62.5], [1e-9, 3e-9], [1e-9, 60.1, 1e13], [0.1 + 0.2, 0.7], [1e23, -1e23, 62.25], [1e15, 0.123456, -1e15], [12345678901234.0] * 3,
    [0.0], [math.nan, 5.0], [math.inf, -math.inf, None, 1e25]])
def test_means_are_exact(spark, values):
    found = spark.createDataFrame([(x,) for x in values], "x double").repartition(3).agg(exact_mean("x")).first()[0]
    used = [Fraction(x) for x in values if x is not None and abs(x) < 1e24]
    assert found == pytest.approx(float(sum(used) / len(used)), rel=4e-16, abs=1e-24) if used else found is None


@pytest.mark.parametrize("values", [[1e13, 2e13, 5.0], [1e-9, 3e-9, 4e-9], [60.25, 61.5, 60.25], [7.0, 7.0]])
def test_deviations(spark, values):
    found = spark.createDataFrame([(x,) for x in values], "x double").agg(exact_stddev("x")).first()[0]
    mean = sum(map(Fraction, values)) / len(values)
    assert found == pytest.approx(math.sqrt(sum((Fraction(x) - mean) ** 2 for x in values) / (len(values) - 1)), rel=1e-12)


@pytest.mark.parametrize("values", [[1e13, 3e13, 9.5], [1e-9, 4e-9, 2e-8], [4.9999999, 80.0], [2e9, 2e9]])
def test_bins_hold_their_values(spark, values):
    bins = round_width_histogram(spark.createDataFrame([(1, x) for x in values], "k int, x double"), ["k"], "x", 15).collect()
    assert sum(b.race_count for b in bins) == len(values)
    for b in bins:
        assert sum(b.bin_lo * (1 - 1e-15) <= x < b.bin_hi * (1 + 1e-15) for x in values) == b.race_count


def test_reports_survive_and_leave_other_players_alone(spark):
    golden = golden_history(spark)
    names = ["stats", "wpm-distribution", "rolling-average", "consistency-score", "cumulative-accuracy", "fastest-slowest-races",
             "frequent-texts-improvement"]
    alone = report_plans(clean_race_history(golden), reports=names)
    both = report_plans(clean_race_history(golden.unionByName(odd_history(spark)).coalesce(3)), reports=names)
    for name, plan in both.items():
        rows = plan.collect()
        assert sorted(str(r) for r in rows if r.player_id == 7) == sorted(map(str, alone[name].collect())), name


def test_delivered_values_can_be_kept(spark):
    delivered = clean_race_history(odd_history(spark), as_delivered=True)
    assert delivered.where(F.isnan("wpm")).count() == 1 and delivered.where("wpm = 1e300").count() == 1
