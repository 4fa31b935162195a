"""A plain-Python reading of export files, used to check the Spark parser.

It applies the same validation rules with the standard ``csv`` module, one
file at a time.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

REQUIRED = ["Race #", "WPM", "Accuracy", "Rank", "# Racers", "Text ID", "Date/Time (UTC)"]
INTS = ["Race #", "Rank", "# Racers", "Text ID"]
DECS = ["WPM", "Accuracy"]
INT_RE = re.compile(r"[+-]?\d+")
DEC_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def split_fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=False), [""]) or [""]


def judge(text: str):
    """(status, reason, data_lines, rows) where rows are dicts of header -> cell."""
    if text.startswith("﻿"):
        text = text[1:]
    lines = text.replace("\r\n", "\n").split("\n")
    header = split_fields(lines[0])
    data = [split_fields(x) for x in lines[1:] if x != ""]
    pos = {}
    for i, name in enumerate(header):
        pos.setdefault(name, i)

    def cell(fields, name):
        i = pos.get(name)
        return fields[i] if i is not None and i < len(fields) else None

    reason = None
    if any(n not in pos for n in REQUIRED):
        reason = "missing_column"
    else:
        for f in data:
            c = cell(f, "Date/Time (UTC)")
            if c:
                ok = TIME_RE.fullmatch(c) is not None
                if ok:
                    try:
                        dt.datetime.strptime(c, "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        ok = False
                if not ok:
                    reason = "bad_timestamp"
                    break
        if reason is None:
            for f in data:
                if any((c := cell(f, h)) and not INT_RE.fullmatch(c) for h in INTS) or \
                        any((c := cell(f, h)) and not DEC_RE.fullmatch(c) for h in DECS):
                    reason = "bad_number"
                    break
    rows = [{h: cell(f, h) for h in REQUIRED} for f in data] if reason is None else []
    return ("accepted" if reason is None else "rejected"), reason, len(data), rows
