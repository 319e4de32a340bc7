"""Brute-force Python versions of the message and legacy-file reports, row by row.

They define the expected results independently of Spark: strict JSON comes
from the standard json module (NaN and Infinity refused), kinds from Python
types.
"""

import hashlib
import json
import re
from datetime import datetime, timedelta, timezone

TEXT = ("sensor_id", "road_id", "road_type", "zone", "event_time")
INTS = ("vehicle_count", "occupancy_rate")
COLUMNS = ("sensor_id", "road_id", "road_type", "zone", "vehicle_count", "average_speed", "occupancy_rate", "event_time")

TIME_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def _refuse(_):
    raise ValueError("not strict JSON")


def strict(text):
    """(ok, value) of a text that must be exactly one strict JSON value."""
    try:
        return True, json.loads(text, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return False, None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def field(obj, name):
    """(value, wrong_kind) of one reading field of a dict."""
    if name not in obj or obj[name] is None:
        return None, False
    v = obj[name]
    if name in TEXT:
        if isinstance(v, str):
            return v, False
        if is_number(v):
            return json.dumps(v), False
        return None, True
    if name in INTS:
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v, False
        return None, True
    if is_number(v):
        return float(v), False
    return None, True


def fields(obj):
    vals, wrong = [], False
    for c in COLUMNS:
        v, w = field(obj, c)
        vals.append(v)
        wrong = wrong or w
    return tuple(vals), wrong


def decode(value: bytes):
    """(reason, text, obj) of a message value."""
    if len(value) == 0:
        return "empty", "", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    ok, v = strict(text)
    if not ok or not isinstance(v, dict):
        return "not_json_object", text, None
    return None, text, v


def decode_messages(rows):
    out = []
    for r in rows:
        reason, text, obj = decode(r["msg_value"])
        if obj is None:
            vals, corrupt = (None,) * 8, True
        else:
            vals, corrupt = fields(obj)
        out.append((r["topic_partition"], r["msg_offset"], *vals, corrupt, text))
    return out


def quarantine(rows):
    out = []
    for r in rows:
        reason, _, _ = decode(r["msg_value"])
        if reason:
            out.append((r["topic_partition"], r["msg_offset"], r["broker_ts"], reason, bytes(r["msg_value"])))
    return out


def wall_clock(text):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    try:
        return datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0"))
        )
    except ValueError:
        return None


def instant_utc(text):
    local = wall_clock(text)
    if local is None:
        return None
    suffix = TIME_RE.fullmatch(text).group(8)
    if suffix and suffix != "Z":
        sign = -1 if suffix[0] == "-" else 1
        local = local - sign * timedelta(hours=int(suffix[1:3]), minutes=int(suffix[4:6]))
    return local


def message_lateness(rows):
    days = {}
    for r in rows:
        reason, _, obj = decode(r["msg_value"])
        if obj is None or not isinstance(obj.get("event_time"), str):
            continue
        inst = instant_utc(obj["event_time"])
        if inst is None:
            continue
        broker = r["broker_ts"].astimezone(timezone.utc).replace(tzinfo=None)
        late = (broker - inst) / timedelta(microseconds=1) / 1e6
        d = days.setdefault(broker.date(), [0, 0, 0, None])
        d[0] += 1
        d[1] += late > 300
        d[2] += late < 0
        d[3] = late if d[3] is None else max(d[3], late)
    return [(k, *v) for k, v in days.items()]


def consumer_lag(messages, offsets):
    ranges = {}
    for r in messages:
        lo, hi = ranges.get(r["topic_partition"], (None, None))
        o = r["msg_offset"]
        ranges[r["topic_partition"]] = (o if lo is None else min(lo, o), o if hi is None else max(hi, o))
    commits = {(r["consumer_group"], r["topic_partition"]): r["committed_offset"] for r in offsets}
    groups = {r["consumer_group"] for r in offsets}
    out = []
    for g in groups:
        for p, (lo, hi) in ranges.items():
            c = commits.get((g, p))
            start, end = lo, hi + 1
            pos = start if c is None or c < start else c
            out.append((g, p, start, end, c, max(end - pos, 0), start - c if c is not None and c < start else 0))
    return out


def lines_of(content):
    for i, line in enumerate(content.split("\n")):
        if line.strip():
            yield i + 1, line


def scan_raw_json(files):
    out = []
    for f in files:
        for _, line in lines_of(f["content"]):
            ok, v = strict(line)
            if ok and isinstance(v, dict):
                out.append(fields(v)[0])
            elif ok and isinstance(v, list):
                out.extend(fields(e)[0] for e in v if isinstance(e, dict))
            else:
                out.append((None,) * 8)
    return out


def _wrong_measures(obj):
    return any(field(obj, c)[1] for c in ("vehicle_count", "occupancy_rate", "average_speed"))


def legacy_file_health(files):
    by_key = {}
    for f in files:
        folder = f["file_path"].rsplit("/", 1)[0]
        by_key.setdefault((folder, hashlib.sha256(f["content"].encode()).hexdigest()), []).append(f["file_path"])
    out = []
    for f in files:
        n_lines = n_bad = n_read = n_flag = 0
        for _, line in lines_of(f["content"]):
            n_lines += 1
            ok, v = strict(line)
            if ok and isinstance(v, dict):
                objs = [v]
            elif ok and isinstance(v, list) and all(isinstance(e, dict) for e in v):
                objs = v
            else:
                n_bad += 1
                continue
            n_read += len(objs)
            n_flag += sum(_wrong_measures(o) for o in objs)
        status = "bad" if n_bad else ("empty" if n_read == 0 else "ok")
        folder = f["file_path"].rsplit("/", 1)[0]
        first = min(by_key[(folder, hashlib.sha256(f["content"].encode()).hexdigest())])
        out.append((f["file_path"], n_lines, n_bad, n_read, n_flag, status, first if first < f["file_path"] else None))
    return out


def misfiled(files):
    out = []
    for f in files:
        parts = f["file_path"].split("/")
        fd, fz = parts[0], parts[1] if len(parts) > 1 else None
        n = m = 0
        for _, line in lines_of(f["content"]):
            ok, v = strict(line)
            objs = [v] if ok and isinstance(v, dict) else ([e for e in v if isinstance(e, dict)] if ok and isinstance(v, list) else [])
            for o in objs:
                vals, _ = fields(o)
                et, zone = vals[7], vals[3]
                own_d = et.split("T", 1)[0] if et is not None else None
                own_z = zone.replace(" ", "_") if zone is not None else None
                n += 1
                m += own_d != fd or own_z != fz
        out.append((f["file_path"], fd, fz, n, m, m / n if n else None))
    return out
