"""Plain-Python reading of delivered JSON lines, used as a brute-force check."""

from __future__ import annotations

import json
import re

JOB_TEXT = ("fromDate", "location", "title", "toDate")


def _text(d, k):
    v = d.get(k)
    return v if isinstance(v, str) else None


def _int(d, k):
    v = d.get(k)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def _job(x):
    if not isinstance(x, dict):
        return None
    return {
        "fromDate": _text(x, "fromDate"),
        "location": _text(x, "location"),
        "salary": _int(x, "salary"),
        "title": _text(x, "title"),
        "toDate": _text(x, "toDate"),
    }


def _person(p):
    if not isinstance(p, dict):
        return None
    jh = p.get("jobHistory")
    return {
        "firstName": _text(p, "firstName"),
        "jobHistory": [_job(x) for x in jh] if isinstance(jh, list) else None,
        "lastName": _text(p, "lastName"),
    }


def is_blank(value: str | None) -> bool:
    return value is None or re.fullmatch(r"\s*", value) is not None


def classify(value: str):
    """Return (blank, reason, id, profile) for one line."""
    text = value[1:] if value and value.startswith("﻿") else value
    if is_blank(value) or is_blank(text):
        return True, None, None, None
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
        ok = False
    else:
        ok = isinstance(obj, dict)
    if not ok:
        return False, "malformed", None, None
    rid = obj.get("id")
    prof = obj.get("profile")
    pid = rid if isinstance(rid, str) else None
    person = _person(prof) if prof is not None else None
    if not isinstance(rid, str) or rid == "":
        return False, "missing_id", pid, person
    if prof is not None and not isinstance(prof, dict):
        return False, "bad_profile", pid, person
    return False, None, pid, person
