"""Loaders of nested and archived feeds against plain-Python brute-force versions.

The brute-force versions walk the collected landed rows with json, zipfile
and csv, following the merge rules directly; the Spark loaders must give the
same rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sellerlens.plans import jobs
from sellerlens.sources.feeds import read_feed_table

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?$")


def parse_iso(text):
    if text is None:
        return None
    m = ISO.match(text.strip())
    if not m:
        if re.match(r"^\d{4}-\d{2}-\d{2}$", text.strip()):
            try:
                return dt.datetime.fromisoformat(text.strip())
            except ValueError:
                return None
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)[:15]}")
    except ValueError:
        return None
    zone = m.group(3)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


INT_FIELDS = {"advertId", "views", "clicks", "atbs", "orders", "shks", "canceled", "appType", "nmId", "nm"}
FLOAT_FIELDS = {"ctr", "cpc", "cr", "sum", "sum_price", "avg_position"}


def _int_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v.is_integer()
    if isinstance(v, str):
        return re.match(r"^ *[+-]?[0-9]+(\.0*)? *$", v) is not None
    return False


def _float_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        return re.match(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$", v) is not None
    return False


def _valid(obj):
    if not isinstance(obj, dict):
        return False
    for k, v in obj.items():
        if k in INT_FIELDS and not _int_ok(v):
            return False
        if k in FLOAT_FIELDS and not _float_ok(v):
            return False
        if k in ("date", "name") and v is not None and not isinstance(v, str):
            return False
        if k in ("days", "apps", "nms", "boosterStats"):
            if v is None:
                continue
            if not isinstance(v, list):
                return False
            if not all(x is None or _valid(x) for x in v):
                return False
    return True


def _to_int(v):
    if v is None:
        return None
    return int(Decimal(str(v).strip()))


def _to_float(v):
    return None if v is None else float(v)


def brute_force_ad_stats(rows):
    best = {}
    for r in sorted(rows, key=lambda r: r["arrival_id"]):
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not _valid(body):
            continue
        boosters = body.get("boosterStats") or []
        for di, day in enumerate(body.get("days") or []):
            if day is None:
                continue
            date_text = day.get("date")
            if date_text is None or date_text.strip() == "":
                continue
            date_at = parse_iso(date_text)
            if date_at is None:
                continue
            for ai, app in enumerate(day.get("apps") or []):
                if app is None:
                    continue
                for ni, nm in enumerate(app.get("nms") or []):
                    if nm is None:
                        continue
                    nm_id = _to_int(nm.get("nmId"))
                    matches = [b for b in boosters if b is not None and _to_int(b.get("nm")) == nm_id
                               and parse_iso(b.get("date")) == date_at]
                    pos = None
                    if matches and matches[-1].get("avg_position") is not None:
                        pos = int(Decimal(str(float(matches[-1]["avg_position"]))).quantize(Decimal(1), ROUND_HALF_UP))
                    row = {
                        "arrival_id": r["arrival_id"], "date_at": date_at, "app_type": _to_int(app.get("appType")),
                        "name": nm.get("name"), "nm_id": nm_id,
                        **{f: _to_int(nm.get(f)) for f in ("views", "clicks")},
                        "ctr": _to_float(nm.get("ctr")), "cpc": _to_float(nm.get("cpc")),
                        "sum": _to_float(nm.get("sum")), "atbs": _to_int(nm.get("atbs")),
                        "orders": _to_int(nm.get("orders")), "cr": _to_float(nm.get("cr")),
                        "shks": _to_int(nm.get("shks")), "sum_price": _to_float(nm.get("sum_price")),
                        "avg_position": pos, "advert_id": _to_int(body.get("advertId")),
                        "canceled": _to_int(nm.get("canceled")),
                    }
                    key = (row["app_type"], row["advert_id"], row["nm_id"], row["date_at"])
                    order = (r["arrival_id"], di, ai, ni)
                    prev = best.get(key)
                    if prev is None or order > prev[0]:
                        keep = row["avg_position"]
                        if keep is None and prev is not None:
                            keep = prev[1]["avg_position"]
                        row["avg_position"] = keep
                        best[key] = (order, row)
                    elif row["avg_position"] is not None and prev[1]["avg_position"] is None:
                        prev[1]["avg_position"] = row["avg_position"]
    return [v[1] for v in best.values()]


def _compare(got_rows, expected_rows, cols):
    got = sorted((tuple(r[c] for c in cols) for r in got_rows), key=lambda t: [(x is None, str(x)) for x in t])
    exp = sorted((tuple(r[c] for c in cols) for r in expected_rows), key=lambda t: [(x is None, str(x)) for x in t])
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y), (a, b)
            else:
                assert x == y, (a, b)


def test_ad_stats_match_brute_force(spark, sf001):
    feed = [r.asDict() for r in read_feed_table(spark, sf001, "ad_stat_feed").collect()]
    expected = brute_force_ad_stats(feed)
    got = [r.asDict() for r in jobs.load_ad_stats(spark, sf001).collect()]
    _compare(got, expected, list(expected[0].keys()))


def brute_force_history(archives):
    int_fields = {"openCardCount": "open_card_count", "addToCartCount": "add_to_cart_count",
                  "ordersCount": "orders_count", "ordersSumRub": "orders_sum_rub", "buyoutsCount": "buyouts_count",
                  "buyoutsSumRub": "buyouts_sum_rub", "cancelCount": "cancel_count",
                  "cancelSumRub": "cancel_sum_rub", "buyoutPercent": "buyout_percent"}
    dbl_fields = {"addToCartConversion": "add_to_cart_conversion",
                  "cartToOrderConversion": "cart_to_order_conversion"}
    number = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    best = {}
    for a in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(a["content"]))
        except zipfile.BadZipFile:
            continue
        members = [i.filename for i in zf.infolist() if i.filename.endswith(".csv")]
        if not members:
            continue
        text = zf.read(members[0]).decode("utf-8")
        lines = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        header, data = lines[0], lines[1:]
        for line_no, cells in enumerate(data, start=1):
            rec = {h: (cells[i] if i < len(cells) else None) for i, h in enumerate(header)}
            nm = (rec.get("nmID") or "").strip()
            dt_text = (rec.get("dt") or "").strip()
            if not re.match(r"^[+-]?\d+$", nm) or not re.match(r"^\d{4}-\d{2}-\d{2}$", dt_text):
                continue
            try:
                day = dt.date.fromisoformat(dt_text)
            except ValueError:
                continue
            row = {"archive_id": a["archive_id"], "nm_id": int(nm), "dt_on": day}
            ok = True
            for src, dst in {**int_fields, **dbl_fields}.items():
                if src not in header:
                    row[dst] = 0 if src in int_fields else 0.0
                    continue
                cell = rec.get(src)
                cell = cell.strip() if cell is not None else None
                if cell is None or not number.match(cell):
                    ok = False
                    break
                row[dst] = int(Decimal(cell)) if src in int_fields else float(cell)
            if not ok:
                continue
            key = (row["nm_id"], row["dt_on"])
            order = (a["archive_id"], line_no)
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return [v[1] for v in best.values()]


def test_funnel_history_matches_brute_force(spark, sf001):
    archives = [r.asDict() for r in read_feed_table(spark, sf001, "funnel_archive").collect()]
    expected = brute_force_history(archives)
    got = [r.asDict() for r in jobs.load_funnel_history(spark, sf001).collect()]
    _compare(got, expected, list(expected[0].keys()))


def test_campaigns_match_brute_force(spark, sf001):
    landed = [r.asDict() for r in read_feed_table(spark, sf001, "landed_responses").collect()]
    seen, best = set(), {}
    for r in sorted(landed, key=lambda r: r["response_id"]):
        if r["feed"] != "campaigns" or r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        try:
            groups = json.loads(r["body"]).get("adverts")
        except (ValueError, AttributeError):
            continue
        if not isinstance(groups, list):
            continue
        for gi, g in enumerate(groups):
            for ei, e in enumerate(g.get("advert_list") or []):
                at = parse_iso(e.get("changeTime"))
                if at is None or not ISO.match((e.get("changeTime") or "").strip()):
                    continue
                row = {"response_id": r["response_id"], "advert_type": g.get("type"), "advert_status": g.get("status"),
                       "advert_count": g.get("count"), "advert_id": e.get("advertId"), "change_time_at": at}
                order = (r["response_id"], gi, ei)
                if e.get("advertId") not in best or order > best[e.get("advertId")][0]:
                    best[e.get("advertId")] = (order, row)
    expected = [v[1] for v in best.values()]
    got = [r.asDict() for r in jobs.load_campaigns(spark, sf001).collect()]
    _compare(got, expected, list(expected[0].keys()))


def test_read_zipped_csv_round_trip(spark, sf001):
    """Cells in long form rebuild exactly the CSV text lines of each archive's first CSV member."""
    archives = {r["archive_id"]: r["content"] for r in read_feed_table(spark, sf001, "funnel_archive").collect()}
    cells = jobs.read_zipped_csv(spark, sf001).collect()
    rebuilt = {}
    for c in cells:
        rebuilt.setdefault(c["archive_id"], {}).setdefault(c["line_no"], {})[c["field"]] = c["value"]
    for archive_id, content in archives.items():
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = [i.filename for i in zf.infolist() if i.filename.endswith(".csv")]
        if not members:
            assert archive_id not in rebuilt
            continue
        rows = [row for row in csv.reader(io.StringIO(zf.read(members[0]).decode("utf-8"), newline="")) if row]
        header = rows[0]
        for line_no, cells_ in enumerate(rows[1:], start=1):
            expected = {h: (cells_[i] if i < len(cells_) else None) for i, h in enumerate(header)}
            assert rebuilt[archive_id][line_no] == expected
        assert len(rebuilt[archive_id]) == len(rows) - 1


def test_read_feed_records_parse_back(spark, sf001):
    """Every record is the JSON element at its position in the response's envelope."""
    envelopes = {"campaigns": ["adverts"], "fbs_stocks": ["stocks"], "fbs_warehouses": [],
                 "box_tariffs": ["response", "data", "warehouseList"], "commissions": ["report"]}
    landed = {r["response_id"]: r for r in read_feed_table(spark, sf001, "landed_responses").collect()}
    got = jobs.read_feed(spark, sf001).collect()
    expected_count = 0
    for r in landed.values():
        try:
            node = json.loads(r["body"])
            for k in envelopes[r["feed"]]:
                node = node.get(k) if isinstance(node, dict) else None
        except ValueError:
            node = None
        if isinstance(node, list):
            expected_count += len(node)
    assert len(got) == expected_count
    for g in got[:500]:
        node = json.loads(landed[g["response_id"]]["body"])
        for k in envelopes[g["feed"]]:
            node = node[k]
        assert json.loads(g["record"]) == node[g["position"]]


def test_ad_stats_and_history_on_odd_rows(spark, odd_dir):
    feed = [r.asDict() for r in read_feed_table(spark, odd_dir, "ad_stat_feed").collect()]
    expected = brute_force_ad_stats(feed)
    _compare([r.asDict() for r in jobs.load_ad_stats(spark, odd_dir).collect()], expected, list(expected[0].keys()))
    archives = [r.asDict() for r in read_feed_table(spark, odd_dir, "funnel_archive").collect()]
    expected = brute_force_history(archives)
    got = [r.asDict() for r in jobs.load_funnel_history(spark, odd_dir).collect()]
    _compare(got, expected, list(expected[0].keys()))
