"""The cleaned race table written partitioned by player reads back unchanged."""

import os

from pyspark.sql import functions as F

from racelens.plans import tables
from racelens.sources.history import read_race_table, write_race_table
from tests.compare import _norm


def test_round_trip(spark, tables_odd, tmp_path):
    races = tables.races(spark, tables_odd)
    out = str(tmp_path / "races")
    write_race_table(races, out, buckets=8)
    folders = sorted(p for p in os.listdir(out) if p.startswith("player_bucket="))
    assert 1 < len(folders) <= 8
    back = read_race_table(spark, out)
    cols = races.columns
    assert sorted(tuple(_norm(x) for x in r) for r in back.select(*cols).collect()) == \
        sorted(tuple(_norm(x) for x in r) for r in races.collect())
    one = back.where(F.col("player_id") == races.first().player_id)
    assert len({f for f in one.inputFiles()}) >= 1
    bucketed = spark.read.parquet(out).where(F.col("player_bucket") == 0)
    assert bucketed.select("player_id").distinct().count() < races.select("player_id").distinct().count()
