"""A plain-Python model of the gate, one record at a time, for cross-checks.

It follows the written rules of the gate directly (json module, Python
regex) and shares no code with the Spark implementation.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

JAVA_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def blank(s) -> bool:
    return s is None or all(ch.isspace() for ch in s)


class SentNumber(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def as_text(v):
    if v is None:
        return None
    if isinstance(v, SentNumber):
        return v.text
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def image(img):
    if not isinstance(img, dict):
        return None
    out = {}
    for k, cell in img.items():
        out.pop(k, None)
        if isinstance(cell, dict) and cell.get("value") is not None:
            out[k] = as_text(cell["value"])
    return out


def decode(value):
    """(decoded, records list) for one message value."""
    if value is None or value.strip(" \t\r\n") == "":
        return False, None
    try:
        doc = json.loads(value, parse_float=SentNumber)
    except ValueError:
        return False, None
    if doc is None:
        return True, []
    if not isinstance(doc, dict):
        return False, None
    data = doc.get("data")
    if data is None:
        return True, []
    if not isinstance(data, list):
        return False, None
    if data and not isinstance(data[0], dict):
        return False, None
    return True, data


def record_fields(rec):
    af = rec.get("allfields") if isinstance(rec, dict) else None
    af = af if isinstance(af, dict) else {}
    after = af.get("afterData") if af.get("afterData") is not None else af.get("after_data")
    return {
        "database_name": as_text(rec.get("databasename")),
        "table_name": as_text(rec.get("tablename")),
        "opcode": as_text(rec.get("opcode")),
        "record_timestamp": as_text(rec.get("timestamp")),
        "after": image(after) if after is not None else None,
    }


def rule_code(rule, v):
    if v is None or java_trim(v) == "":
        return None
    t = java_trim(v)
    kind = rule["rule_type"]
    if kind == "enum":
        allowed = rule["allowed_values"]
        if allowed is None or len(allowed) == 0:
            return None
        return None if t in list(allowed) else "enum"
    if kind == "range":
        if not JAVA_DOUBLE.fullmatch(t):
            return "not_numeric"
        d = float(t.replace("Infinity", "inf"))
        if math.isnan(d):
            return None
        lo, hi = rule["min_value"], rule["max_value"]
        if lo is not None and not _nan(lo) and d < lo:
            return "below_min"
        if hi is not None and not _nan(hi) and d > hi:
            return "above_max"
        return None
    if kind == "regex":
        p = rule["pattern"]
        if not p:
            return None
        return None if re.fullmatch(p, t) else "regex"
    if kind == "length":
        n = len(v.encode("utf-16-be")) // 2
        lo, hi = rule["min_length"], rule["max_length"]
        if lo is not None and not _nan(lo) and n < lo:
            return "too_short"
        if hi is not None and not _nan(hi) and n > hi:
            return "too_long"
    return None


def _nan(x) -> bool:
    try:
        return x is None or (isinstance(x, float) and math.isnan(x)) or x is type(None)
    except TypeError:
        return False


def rule_versions(rules):
    """{table: [(start, version, [rule dicts in rule_seq order])]} sorted by start."""
    by_version = {}
    for r in rules:
        by_version.setdefault((r["table_name"], r["rules_version"]), []).append(r)
    out = {}
    for (table, version), rows in by_version.items():
        start = min(r["effective_from"] for r in rows)
        winners = {}
        for r in rows:
            if not r["enabled"]:
                continue
            cur = winners.get(r["field_name"])
            if cur is None or (r["rule_seq"], r["rule_id"]) > (cur["rule_seq"], cur["rule_id"]):
                winners[r["field_name"]] = r
        ordered = sorted(winners.values(), key=lambda r: (r["rule_seq"], r["rule_id"]))
        out.setdefault(table, []).append((start, version, ordered))
    for table in out:
        out[table].sort(key=lambda x: (x[0], x[1]))
    return out


def judge(msg, monitored, versions):
    """Verdict dict of one message, per the gate's stage order."""
    ok, records = decode(msg["msg_value"])
    ts = msg["kafka_ts"]
    out = {"table_name": None, "opcode": None, "rules_version": None, "violations": []}
    if not ok:
        out["stage"] = "system"
    elif not records:
        out["stage"] = "empty"
    else:
        f = record_fields(records[0])
        out.update(table_name=f["table_name"], opcode=f["opcode"])
        cfg = monitored.get(f["table_name"])
        configured = cfg is not None and cfg["onboarded_at"] <= ts
        if blank(f["database_name"]) or blank(f["table_name"]) or blank(f["opcode"]) or f["opcode"] not in ("I", "U", "D"):
            out["stage"] = "auth"
        elif f["after"] is None:
            out["stage"] = "structure"
        elif configured and cfg["skip_validation"]:
            out["stage"] = "skipped"
        else:
            viol = []
            if configured:
                started = [v for v in versions.get(f["table_name"], []) if v[0] <= ts]
                if started:
                    _, version, rules = started[-1]
                    out["rules_version"] = version
                    for r in rules:
                        code = rule_code(r, f["after"].get(r["field_name"]))
                        if code:
                            viol.append((r["field_name"], code, r["rule_id"]))
            out["violations"] = viol
            out["stage"] = "rules" if viol else "passed"
    out["success"] = out["stage"] in ("passed", "skipped")
    names = []
    for field, _, _ in out["violations"]:
        if field not in names:
            names.append(field)
    out["error_fields"] = ",".join(names) if names else None
    out["error_count"] = len(out["violations"])
    return out


def judge_all(messages, monitored_rows, rule_rows):
    """{(topic, partition, offset): verdict} over distinct landed records."""
    monitored = {m["table_name"]: m for m in monitored_rows}
    versions = rule_versions(rule_rows)
    seen = {}
    for m in messages:
        key = (m["topic"], m["kafka_partition"], m["kafka_offset"])
        if key not in seen:
            seen[key] = judge(m, monitored, versions)
    return seen


def parse_ts(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", text):
        return None
    base, _, frac = text.partition(".")
    try:
        dt = datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return dt.replace(microsecond=int((frac + "000000")[:6])) if frac else dt
