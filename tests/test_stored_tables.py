"""Stored tables: commits are whole or not there, and jobs go on where they stopped."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from racelens.plans import  history as analyses, uploads
from racelens.sources.history import clean_race_history
from racelens.sources.stored import StoredTables
from racelens.streaming import history as streams
from tests.fixtures import history

HEADER = "Race #,WPM,Accuracy,Rank,# Racers,Text ID,Date/Time (UTC)\n"


def rows(df):
    return sorted(map(str, df.collect()))


def made_up_log(spark, players=12):
    rng = random.Random(5)
    return history(spark, [(p, r, round(rng.uniform(30, 90), 2), 0.9, 1 + r % 3, 3, 7, f"2024-01-{1 + r % 28:02d} 10:{r:02d}:00")
                           for p in range(players) for r in range(1, rng.randint(3, 12))])


def made_up_exports(spark, first_id=1, n=25):
    """Invented uploads: some are rejected, empty, sent twice, or repeat a race number."""
    rng, out = random.Random(first_id), []
    for i in range(first_id, first_id + n):
        lines = [f"{r},{rng.choice(['50', '61.5', '12345678901234', ''])},0.9,1,3,7,2024-01-{r + 1:02d} 10:00:00" for r in range(1, rng.randint(1, 9))]
        lines += lines[:1] if i % 4 == 0 else []
        text = HEADER.replace("WPM", "Wpm" if i % 7 == 3 else "WPM") + "\n".join(lines)
        out.append((i, i % 15, dt.datetime(2024, 6, 1 + i % 5), "races.csv", text))
    out.append((first_id + n, *out[-1][1:]))
    return spark.createDataFrame(out, "export_id long, player_id long, uploaded_at timestamp, file_name string, csv_text string")


def test_a_commit_reads_back_and_replaces_buckets(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "a"), buckets=4)
    assert tables.read("x") is None
    tables.commit(added={"x": spark.range(20).withColumnRenamed("id", "player_id")}, done=1)
    tables.commit(added={"x": spark.range(20, 30).withColumnRenamed("id", "player_id")})
    again = StoredTables(spark, str(tmp_path / "a"))
    assert again.read("x").count() == 30 and again.done == 1 and again.buckets == 4
    one = again.touched(spark.createDataFrame([(3,)], "player_id long"))
    own = again.read("x", one)
    assert all(f"bucket={one[0]}/" in path for path in own.inputFiles())
    again.commit(replaced={"x": (own.where("player_id = 3"), one)})
    assert {x[0] for x in again.read("x", one).collect()} == {3} and again.read("x").count() < 30
    again.commit(replaced={"x": (own.where("false"), None)})
    assert again.read("x").count() == 0
    with pytest.raises(RuntimeError):  # made before the last commits
        tables.commit(added={"x": own})
    assert StoredTables(spark, str(tmp_path / "a")).read("x").count() == 0


def test_laid_rows_join_their_table_without_another_copy(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "a"), buckets=4)
    laid = tables.lay("x", spark.range(20).withColumnRenamed("id", "player_id"))
    assert laid.rows.count() == 20 and tables.read("x") is None
    tables.commit(added={"x": laid})
    assert tables.read("x").count() == 20 and set(tables.read("x").inputFiles()) == set(laid.rows.inputFiles())


@pytest.mark.parametrize("start, read, whole", [
    (streams.start_monthly_speed, streams.read_monthly_speed, None),
    (streams.start_practice_sessions, streams.read_practice_sessions, analyses.sessions)])
def test_a_stream_stopped_inside_a_batch(spark, tmp_path, monkeypatch, start, read, whole):
    log = made_up_log(spark)
    late = log.where("race_num = 2").withColumns({"wpm": F.col("wpm") + 1, "ingested_at": F.lit(dt.datetime(2025, 2, 1))})
    feed, root, checkpoint = (str(tmp_path / x) for x in ("feed", "root", "checkpoint"))
    run = lambda: start(streams.history_stream(spark, f"{feed}/*"), root, checkpoint).awaitTermination()
    log.write.parquet(f"{feed}/1")
    run()
    late.write.parquet(f"{feed}/2")
    commit = StoredTables.commit

    def stopped(self, *args, **changes):
        commit(self, *args, **changes)
        raise RuntimeError("stopped after the commit, before the stream took note of it")

    monkeypatch.setattr(StoredTables, "commit", stopped)
    with pytest.raises(Exception):
        run()
    monkeypatch.undo()
    run()
    cleaned = clean_race_history(log.unionByName(late))
    months = lambda races: analyses.monthly_summary(races).select("player_id", "year_month", "races", "avg_wpm")
    assert rows(read(spark, root)) == rows((whole or months)(cleaned))


def test_sessions_around_late_moved_and_repeated_races(spark, tmp_path):
    """Made-up races a few minutes apart: late ones join sessions, moved and corrected ones split or change them."""
    rng = random.Random(9)
    start, feed = dt.datetime(2024, 3, 1, 23, 40), str(tmp_path / "feed")
    at = lambda: str(start + dt.timedelta(seconds=rng.choice([0, 1, 299, 300, 301]) + 150 * rng.randint(0, 60)))
    races = [(p, r, rng.choice([50.0, 60.5, None]), 0.9, 1, 2, 7, at(), dt.datetime(2025, 1, 1)) for p in range(3) for r in range(1, 30)]
    batches = [races[::2], races[1::2]]
    for day in (2, 3):
        again = rng.sample(races, 12)
        batches.append([(*r[:8], dt.datetime(2025, 1, day)) if i % 3 == 0 else (*r[:2], 70.0, *r[3:7], r[7] if i % 3 == 1 else at(), dt.datetime(2025, 1, day))
                        for i, r in enumerate(again)])
    whole = None
    for i, batch in enumerate(batches):
        part = history(spark, batch)
        part.write.parquet(f"{feed}/{i}")
        whole = part if whole is None else whole.unionByName(part)
        streams.start_practice_sessions(streams.history_stream(spark, f"{feed}/*"), str(tmp_path / "root"), str(tmp_path / "checkpoint")).awaitTermination()
        found, wanted = streams.read_practice_sessions(spark, str(tmp_path / "root")), analyses.sessions(clean_race_history(whole))
        assert rows(found.select(*wanted.columns)) == rows(wanted), i
