"""A plain-Python version of parsing and schema checking, used to test the Spark one.

Deliberately written row at a time with the standard ``json`` module, so it
shares no code with the column expressions it is compared with.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from decimal import Decimal

WS = " \t\n\r"


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def parse_leading_object(text: str | None):
    """The leading JSON object of ``text`` (last duplicate key wins), or None."""
    if text is None:
        return None
    body = text.lstrip(WS)
    decoder = json.JSONDecoder(parse_constant=_no_constants, strict=True)
    try:
        value, _ = decoder.raw_decode(body)
    except (ValueError, _Reject):
        return None
    return value if isinstance(value, dict) else None


DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _valid_date(s):
    try:
        dt.date.fromisoformat(s[:10])
        return True
    except ValueError:
        return False


def _digits_ok(text):
    if not Decimal(text).is_finite():
        return False
    sign, digits, exponent = Decimal(text).as_tuple()
    number = "".join(map(str, digits)).lstrip("0")
    if not number:
        return True
    kept = number.rstrip("0")
    exponent += len(number) - len(kept)
    return len(kept) + exponent <= 29 and -exponent <= 9


def fits(type_name, v):
    is_str = isinstance(v, str)
    is_bool = isinstance(v, bool)
    is_num = isinstance(v, (int, float)) and not is_bool
    if type_name == "INTEGER":
        if isinstance(v, int) and not is_bool:
            return -(2**63) <= v < 2**63
        return is_str and re.fullmatch(r"-?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63
    if type_name == "FLOAT":
        return is_num or (is_str and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None)
    if type_name == "NUMERIC":
        if is_num:
            return _digits_ok(repr(v))
        return is_str and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None and _digits_ok(v)
    if type_name == "BOOLEAN":
        return is_bool or (is_str and v.lower() in ("true", "false"))
    if type_name == "BYTES":
        if not is_str or re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", v) is None:
            return False
        base64.b64decode(v)
        return True
    if type_name == "DATE":
        return is_str and re.fullmatch(DATE, v) is not None and _valid_date(v)
    if type_name == "TIME":
        return is_str and re.fullmatch(TIME, v) is not None
    if type_name == "DATETIME":
        return is_str and re.fullmatch(f"{DATE}[T ]{TIME}", v) is not None and _valid_date(v)
    if type_name == "TIMESTAMP":
        return is_str and re.fullmatch(f"{DATE}[T ]{TIME}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?", v) is not None and _valid_date(v)
    if type_name == "RECORD":
        return isinstance(v, dict)
    return not isinstance(v, (dict, list))


KNOWN = {"BOOLEAN", "BYTES", "DATE", "DATETIME", "FLOAT", "INTEGER", "NUMERIC", "STRING", "TIME", "TIMESTAMP", "RECORD"}


def _locations(obj: dict, fields: list, prefix: str) -> dict:
    out = {"duplicate_field": [], "unknown_field": [], "missing_required": [], "type_mismatch": []}
    nested = {k: [] for k in out}
    lowered = [k.lower() for k in obj]
    for k in obj:
        if lowered.count(k.lower()) > 1:
            out["duplicate_field"].append(prefix + k)
            break
    names = {f["name"].lower() for f in fields}
    for k in obj:
        if k.lower() not in names:
            out["unknown_field"].append(prefix + k)
            break
    by_name = {k.lower(): v for k, v in obj.items()} if not out["duplicate_field"] else {}
    for f in fields:
        v = by_name.get(f["name"].lower())
        path = prefix + f["name"]
        t = f["type"] if f["type"] in KNOWN else "STRING"
        if v is None:
            if f["mode"] == "REQUIRED":
                out["missing_required"].append(path)
            continue
        if f["mode"] == "REPEATED":
            ok = isinstance(v, list) and all(e is not None and fits(t, e) for e in v)
        else:
            ok = fits(t, v)
        if not ok:
            out["type_mismatch"].append(path)
        elif t == "RECORD" and f["mode"] != "REPEATED":
            for reason, locs in _locations(v, f.get("fields", []), path + ".").items():
                nested[reason].extend(locs)
    for reason in out:
        out[reason].extend(nested[reason])
    return out


def first_refusal(obj: dict, fields: list):
    locs = _locations(obj, fields, "")
    for reason in ("duplicate_field", "unknown_field", "missing_required", "type_mismatch"):
        if locs[reason]:
            return reason, locs[reason][0]
    return None, None


def typed_account(obj: dict) -> dict:
    """Expected loaded values of a fitting accounts record, as comparable text."""
    from decimal import Decimal

    by = {k.lower(): v for k, v in obj.items()}

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    def when(v, zone):
        if v is None:
            return None
        stamp = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        if zone:
            stamp = stamp.astimezone(dt.timezone.utc) if stamp.tzinfo else stamp
        return stamp.strftime("%Y-%m-%d %H:%M:%S.%f")

    bal = by.get("balance")
    profile = by.get("profile")
    return {
        "id": int(by["id"]),
        "name": text(by.get("name")),
        "active": None if by.get("active") is None else str(by["active"]).lower() == "true",
        "avatar": by.get("avatar"),
        "opened": by.get("opened"),
        "local_seen": when(by.get("local_seen"), False),
        "score": None if by.get("score") is None else float(by["score"]),
        "balance": None if bal is None else str(Decimal(str(bal)).quantize(Decimal("0.000000001"))),
        "tags": by.get("tags") or [],
        "cutoff": by.get("cutoff"),
        "updated_at": when(by.get("updated_at"), True),
        "region_code": text(by.get("region_code")),
        "tier": None if not profile else (None if profile.get("tier") is None else int(profile["tier"])),
    }
