"""Small race tables built in the tests."""

from __future__ import annotations

import datetime as dt

# A made-up history of one player: 12 races with gaps of exactly 0, 5, 15, 30,
# 60 and 120 minutes, a session across a month end, and values on thresholds.
GOLDEN_CSV = """Race #,WPM,Accuracy,Rank,# Racers,Text ID,Date/Time (UTC)
1,38,0.88,4,5,101,2024-01-29 08:00:00
2,60,0.95,1,2,101,2024-01-29 09:00:00
3,70,0.97,1,3,102,2024-01-29 09:05:00
4,65,0.90,2,3,101,2024-01-29 09:07:00
5,80,1.0,1,1,103,2024-01-29 09:22:00
6,55,0.93,3,5,101,2024-01-29 09:52:00
7,90,0.98,1,2,102,2024-01-31 23:58:00
8,100,1.0,1,4,101,2024-02-01 00:01:00
9,95,0.96,1,5,102,2024-02-01 00:01:00
10,72,0.94,2,2,104,2024-02-01 02:01:00
11,50,0.89,6,6,101,2024-02-12 19:00:00
12,85,0.99,1,3,102,2024-02-12 19:04:00
"""

HISTORY_SCHEMA = ("player_id long, race_num long, wpm double, accuracy double, rank long, num_racers long, "
                  "text_id long, datetime_utc timestamp_ntz, ingested_at timestamp")


def golden_history(spark, player_id: int = 7):
    rows = []
    for line in GOLDEN_CSV.strip().splitlines()[1:]:
        r, w, a, rk, nr, t, ts = line.split(",")
        rows.append((player_id, int(r), float(w), float(a), int(rk), int(nr), int(t),
                     dt.datetime.fromisoformat(ts), dt.datetime(2024, 3, 1)))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def history(spark, rows):
    """Race-history rows from tuples (player, race, wpm, acc, rank, racers, text, 'yyyy-mm-dd hh:mm:ss')."""
    out = []
    for p, r, w, a, rk, nr, t, ts, *ing in rows:
        out.append((p, r, w, a, rk, nr, t, dt.datetime.fromisoformat(ts),
                    ing[0] if ing else dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(out, HISTORY_SCHEMA)
