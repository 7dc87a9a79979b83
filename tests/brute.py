"""Plain-Python versions of the feed and ratings rules, used as brute-force oracles.

They read the Parquet tables with pyarrow and follow the stated rules line by
line with the standard ``json`` and ``csv`` modules, independently of Spark.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

STRING_FIELDS = ["brand", "model", "currency", "date", "countrycode", "store_name"]
CONTRACT = ["brand", "model", "price", "currency", "quantity", "date", "countrycode", "store_name"]


def rows(data_dir, table, columns=None):
    t = pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()
    return t


def parse(line):
    try:
        return json.loads(line)
    except (ValueError, TypeError):
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integral(v):
    return is_number(v) and (isinstance(v, int) or (math.isfinite(v) and float(v).is_integer()))


def real_date(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def product_record(line):
    m = parse(line)
    if isinstance(m, dict) and m.get("type") == "RECORD" and m.get("stream") == "products" and isinstance(m.get("record"), dict):
        return m["record"]
    return None


def violations(rec):
    out = []
    for f in STRING_FIELDS:
        if f in rec and not isinstance(rec[f], str):
            out.append(f"{f}:type")
    if "price" in rec and not is_number(rec["price"]):
        out.append("price:type")
    if "quantity" in rec:
        q = rec["quantity"]
        if not is_integral(q):
            out.append("quantity:type")
        elif q < 1:
            out.append("quantity:minimum")
    if isinstance(rec.get("date"), str) and real_date(rec["date"]) is None:
        out.append("date:format")
    cc = rec.get("countrycode")
    if isinstance(cc, str) and not re.fullmatch(r"[A-Z]{2}", cc):
        out.append("countrycode:pattern")
    return sorted(out)


def typed(rec):
    def s(k):
        v = rec.get(k)
        return v if isinstance(v, str) else None

    price = float(rec["price"]) if is_number(rec.get("price")) else None
    q = rec.get("quantity")
    qty = int(q) if is_integral(q) and -(2**63) <= int(q) < 2**63 else None
    return (s("brand"), s("model"), price, s("currency"), qty, real_date(rec.get("date")), s("countrycode"), s("store_name"))


def product_lines(data_dir):
    for r in rows(data_dir, "product_messages", ["file_name", "line_no", "landed_at", "line"]):
        rec = product_record(r["line"])
        if rec is not None:
            yield r, rec


# --- ratings ---------------------------------------------------------------------------------------

NAMES = ["brand", "model", "absorption_rate", "comfort"]


def rating_files(data_dir):
    files = defaultdict(dict)
    for r in rows(data_dir, "rating_lines", ["file_name", "line_no", "line"]):
        files[r["file_name"]][r["line_no"]] = r["line"]
    return files


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def header_of(lines):
    if 1 not in lines:
        return None
    h = strip_cr(lines[1])
    if h.startswith("﻿"):
        h = h[1:]
    return [n.strip().lower() for n in h.split(",")]


def csv_fields(text):
    return next(csv.reader([text]))


def small_int(s):
    return bool(re.fullmatch(r"[+-]?[0-9]+", s)) and -128 <= int(s) <= 127


def bound_lines(data_dir, ordered_only=False):
    """(file_name, line_no, values dict or None for missing, n_fields) of non-blank data lines."""
    for f, lines in rating_files(data_dir).items():
        names = header_of(lines)
        if names is None or sorted(names) != sorted(NAMES):
            continue
        if ordered_only and names != NAMES:
            continue
        for no, line in lines.items():
            if no <= 1:
                continue
            text = strip_cr(line)
            if text == "":
                continue
            fields = csv_fields(text)
            vals = {n: (fields[names.index(n)] if names.index(n) < len(fields) else None) for n in NAMES}
            yield f, no, vals, len(fields)


def well_formed(vals, n):
    return (
        n == 4 and vals["brand"] != "" and vals["model"] != ""
        and all(vals[s] == "" or small_int(vals[s]) for s in ("absorption_rate", "comfort"))
    )


def score(s):
    return int(s) if s not in (None, "") and small_int(s) else None


def nz(s):
    return None if s == "" else s


def count(it):
    return Counter(it)
