"""Payload parsing, classification and typing against a plain-Python reading of the
same lines (``json`` module semantics), over every line of the odd sample tables."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from yieldlens import jobs
from yieldlens.schemas import MEASURE_COLUMNS, PAYLOAD_MEMBERS


def _status(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    result = obj.get("result")
    if result is not None and not isinstance(result, dict):
        return "malformed", obj
    if not obj.get("success"):
        return "api_error", obj
    return ("ok" if result else "empty"), obj


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _number(t):
    try:
        x = Decimal(t.strip())
    except (InvalidOperation, AttributeError):
        return "bad"
    if not x.is_finite():
        return "bad"
    q = x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "bad" if abs(q) >= Decimal("100000000") else q


def _parse_time(t, fmt, pattern):
    if not t or not re.fullmatch(pattern, t):
        return None
    try:
        return dt.datetime.strptime(t, fmt)
    except ValueError:
        return None


def test_parse_and_classify_match_json_semantics(spark, data_root):
    tables = os.path.join(data_root, "odd")
    parsed = jobs.parse_payloads(spark, tables).join(
        jobs.classify_payloads(spark, tables).select("line", "received_at", "source_file", "status"),
        ["line", "received_at", "source_file"]).collect()
    for r in parsed:
        status, obj = _status(r["line"])
        assert (status, obj is not None) == (r["status"], r["valid_json"]), r["line"][:200]
        if obj is None:
            continue
        code = obj.get("code")
        assert r["code"] == (code if isinstance(code, int) and not isinstance(code, bool) else None)
        assert r["exception"] == _text(obj.get("exception"))
        if isinstance(obj.get("result"), dict):
            got = r["result"]
            assert set(got) == set(obj["result"])
            for k, v in obj["result"].items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    assert float(got[k]) == float(v)
                else:
                    assert got[k] == _text(v)


def test_typing_matches_plain_rules(spark, data_root):
    for r in jobs.project_samples(spark, os.path.join(data_root, "odd")).collect():
        t = {col: _text(json.loads(r["line"])["result"].get(m)) for m, col in PAYLOAD_MEMBERS.items()}
        numbers = {c: (None if t[c] is None else _number(t[c])) for c in MEASURE_COLUMNS}
        up = _parse_time(t["upload_time"], "%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
        utc_text = t["utc_time"] or None
        utc = _parse_time(utc_text, "%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")
        if not t["inverter_sn"] or not t["sn"]:
            reason = "bad_key"
        elif up is None or (utc_text is not None and utc is None):
            reason = "bad_time"
        elif "bad" in numbers.values():
            reason = "bad_number"
        else:
            reason = None
        assert r["reject_reason"] == reason, r["line"][:200]
        assert r["upload_time"] == up and (r["utc_time"] is None) == (utc is None)
        for c in MEASURE_COLUMNS:
            assert r[c] == (None if numbers[c] == "bad" else numbers[c])
        for c in ("inverter_sn", "sn", "inverter_type", "inverter_status", "bat_status"):
            assert r[c] == t[c]
