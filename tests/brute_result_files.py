"""A plain-Python reading of delivered result files, used to check the Spark parser line by line."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

HEADER_TO_COLUMN = {
    "ID": "athlete_id", "Name": "name", "Sex": "sex", "Age": "age", "Height": "height", "Weight": "weight",
    "Team": "team", "NOC": "noc", "Country": "country", "Games": "games", "Year": "year", "Season": "season",
    "City": "city", "Sport": "sport", "Event": "event", "Medal": "medal",
}
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _value(field: str):
    v = field.strip()
    return None if v in ("", "NA") else v


def judge(rows):
    """rows: iterable of (file_name, line_no, line, arrived_at). Returns (valid, invalid) dicts keyed by (file, line_no)."""
    rows = list(rows)
    latest = {}
    for f, _, _, a in rows:
        latest[f] = max(latest.get(f, a), a)
    files = defaultdict(dict)
    for f, n, line, a in rows:
        if a == latest[f]:
            files[f][n] = line[:-1] if line.endswith("\r") else line
    valid, invalid = {}, {}
    for f, lines in files.items():
        header = lines.get(1)
        names = None
        if header is not None:
            sep = ";" if ";" in header else ","
            names = [_value(x) for x in next(csv.reader([header], delimiter=sep, skipinitialspace=True))]
        for n, line in lines.items():
            if n == 1 or line == "":
                continue
            if names is None:
                invalid[(f, n)] = "no header"
                continue
            fields = [_value(x) for x in next(csv.reader([line], delimiter=sep, skipinitialspace=True))]
            if len(fields) != len(names):
                invalid[(f, n)] = "field count"
                continue
            rec = {c: None for c in HEADER_TO_COLUMN.values()}
            for h, v in zip(names, fields):
                if h in HEADER_TO_COLUMN:
                    rec[HEADER_TO_COLUMN[h]] = v
            ok = (
                rec["athlete_id"] is not None and _INT.fullmatch(rec["athlete_id"])
                and all(rec[c] is None or _NUM.fullmatch(rec[c]) for c in ("age", "height", "weight"))
                and rec["year"] is not None and _INT.fullmatch(rec["year"]) and 1896 <= int(rec["year"]) <= 2016
                and rec["sex"] in ("M", "F") and rec["season"] in ("Summer", "Winter")
                and rec["medal"] in (None, "Gold", "Silver", "Bronze")
                and all(rec[c] is not None for c in ("name", "noc", "games", "sport", "event"))
            )
            if not ok:
                invalid[(f, n)] = "rule"
                continue
            rec["athlete_id"] = int(rec["athlete_id"])
            rec["year"] = int(rec["year"])
            for c in ("age", "height", "weight"):
                rec[c] = None if rec[c] is None else float(rec[c])
            valid[(f, n)] = rec
    return valid, invalid
