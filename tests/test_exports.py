"""CSV export validation and parsing against a plain-Python reading."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from racelens.plans.exports import export_career_stats, merge_exports_into_history, parsed_and_loaded

HEADER = "Race #,WPM,Accuracy,Rank,# Racers,Text ID,Date/Time (UTC)"

# Made-up export files, each testing one reading rule.
FILES = {
    1: HEADER + "\n1,50.5,0.95,1,2,10,2024-01-01 10:00:00\n2,60,1,2,3,11,2024-01-01 10:05:00\n",
    2: "﻿" + HEADER + "\r\n1,50,0.9,1,2,10,2024-01-01 10:00:00\r\n\r\n",
    3: "Date/Time (UTC),Text ID,Race #,Points,WPM,Accuracy,Rank,# Racers\n2024-01-02 10:00:00,5,1,99,70.25,0.97,2,4",
    4: HEADER + ',Text\n1,50,0.9,1,2,10,2024-01-01 10:00:00,"a, quoted ""passage"""\n',
    5: HEADER.replace("WPM", "Wpm") + "\n1,50,0.9,1,2,10,2024-01-01 10:00:00\n",
    6: HEADER + "\n1,50,0.9,1,2,10,2024-01-01T10:00:00Z\n",
    7: HEADER + "\n1,N/A,0.9,1,2,10,2024-01-01 10:00:00\n",
    8: HEADER + "\n1,97.4%,0.9,1,2,10,2024-01-01 10:00:00\n",
    9: HEADER,
    10: HEADER + "\n1,,,,2,,2024-01-01 10:00:00\n1,,,,2,,2024-01-01 10:00:00\n",
    11: HEADER + "\n1,50,0.9,1,2,10,2024-02-30 10:00:00\n",
    12: '"Race #","WPM","Accuracy","Rank","# Racers","Text ID","Date/Time (UTC)"\n"1","50","0.9","1","2","10","2024-01-01 10:00:00"\n',
    13: HEADER + "\n 1,50,0.9,1,2,10,2024-01-01 10:00:00\n",
    14: HEADER + "\n1,50,0.9,1,2,10,01-02-2024 10:00:00\n",
    15: HEADER + "\n1,50,0.9,1,2,x,2024-01-01 10:00\n",
}
EXPECTED = {1: None, 2: None, 3: None, 4: None, 5: "missing_column", 6: "bad_timestamp", 7: "bad_number",
            8: "bad_number", 9: None, 10: None, 11: "bad_timestamp", 12: None, 13: "bad_number",
            14: "bad_timestamp", 15: "bad_timestamp"}

# Made-up cells that break careless parsers: a very long quoted one, a stray CR, text after
# a closing quote, and numbers too large for the race table.
UNUSUAL = {
    16: HEADER + ',Text\n1,50,0.9,1,2,10,2024-01-01 10:00:00,"' + 'long, ""cell"" ' * 20_000 + '"\n',
    17: HEADER.replace("WPM,", "").replace("# Racers", "# Racers,WPM") + "\n1,0.9,1,2,50\r,10,2024-01-01 10:00:00\n",
    18: HEADER + '\n1,"50"abc,0.9,1,2,10,2024-01-01 10:00:00\n',
    19: HEADER + "\n12345678901234567890,50,0.9,1,2,10,2024-01-01 10:00:00\n",
    20: HEADER + "\n1,12345678901234,0.9,1,2,10,2024-01-01 10:00:00\n",
}


@pytest.fixture(scope="module")
def exports(spark):
    rows = [(i, 100 + i % 3, dt.datetime(2025, 1, i), f"file{i}.csv", text) for i, text in FILES.items()]
    return spark.createDataFrame(rows, "export_id long, player_id long, uploaded_at timestamp, "
                                       "file_name string, csv_text string")


def test_export_summary_counts_repeated_lines(exports):
    parsed, loaded = parsed_and_loaded(exports)
    s = {r.export_id: r for r in export_career_stats(parsed, loaded).collect()}
    assert s[10].total_races == 2 and s[10].avg_accuracy == 0.0 and s[10].win_pct == 0.0
    assert s[9].total_races == 0 and s[9].win_pct is None
    assert s[1].total_races == 2 and s[1].avg_wpm == 55.25 and 5 not in s
