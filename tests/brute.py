"""Plain-Python versions of the ingest rules, written independently of Spark.

Tests run these row by row over small tables and compare with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import regex

INT_TEXT = re.compile(r"-?[0-9]+")
WS = re.compile(r"[\s\x1c-\x1f]+")
WORD = regex.compile(r"\p{L}[\p{L}']*")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SOURCE_TIME = re.compile(r"(\w{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})")


def as_text(v):
    """A JSON value as the text Spark keeps for a string-typed field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def load(value):
    """The JSON object of a message value, or None if it is not one."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray)):
        value = bytes(value).decode("utf-8")
    try:
        obj = json.loads(value, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def strict_int(s, bits):
    if s is None or not INT_TEXT.fullmatch(s):
        return None
    v = int(s)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def outcome(obj):
    if obj is None:
        return "malformed"
    fav = as_text(obj.get("favorite_count"))
    user = obj.get("user")
    uid = as_text(user.get("id")) if isinstance(user, dict) else None
    if (fav is not None and strict_int(fav, 32) is None) or (
            uid is not None and strict_int(uid, 64) is None):
        return "malformed"
    if obj.get("id_str") in (None, ""):
        return "missing_id"
    if user is None:
        return "missing_user"
    if obj.get("text") is None:
        return "missing_text"
    return "kept"


def parse_created_at(s):
    if s is None:
        return None
    m = SOURCE_TIME.fullmatch(s[4:])
    if not m:
        return None
    mon, day, hh, mm, ss, sign, oh, om, year = m.groups()
    if mon.title() not in MONTHS:
        return None
    try:
        local = dt.datetime(int(year), MONTHS.index(mon.title()) + 1, int(day),
                            int(hh), int(mm), int(ss))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return local - offset


def sanitize(s):
    return s.replace("\n", " ").replace("\r", " ").replace(";", ".")


def flat_post(obj):
    """(id_str, created_at, favorite_count, user_id, user_name, user_location, text, created_ts)."""
    ts = parse_created_at(as_text(obj.get("created_at")))
    user = obj["user"] if isinstance(obj["user"], dict) else {}
    fav = strict_int(as_text(obj.get("favorite_count")), 32)
    uid = strict_int(as_text(user.get("id")), 64)
    return (as_text(obj["id_str"]), ts.strftime("%Y%m%d:%H:%M:%S") if ts else None,
            0 if fav is None else fav, "0" if uid is None else str(uid),
            as_text(user.get("name")), as_text(user.get("location")),
            sanitize(as_text(obj["text"])), ts)


def frames(pdf):
    """Distinct frames of a post_messages pandas frame: key -> (msg_ts, value)."""
    out = {}
    for row in pdf.itertuples(index=False):
        out[(row.topic, row.kafka_partition, row.msg_offset)] = (row.msg_ts, row.msg_value)
    return out


def posts(pdf):
    """key -> flat post for every kept frame."""
    result = {}
    for key, (_, value) in frames(pdf).items():
        obj = load(value)
        if outcome(obj) == "kept":
            result[key] = flat_post(obj)
    return result


def clean_tokens(text):
    return [t for t in WS.split(text) if t and not (
        "http" in t or t.startswith("@") or t.startswith("#") or t == "RT")]
