"""A plain-Python reading of the booking contract, element by element.

Used to check the Spark validation against a brute-force implementation on the
given tables: same decisions, same reasons, same normalised values.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from decimal import Decimal

CONTRACT = ["reservation_id", "restaurant_id", "restaurant_name", "platform", "status",
            "date_time", "party_size", "customer_name", "customer_phone", "customer_email",
            "special_requests", "created_at", "updated_at", "payment"]
TEXT = ["restaurant_id", "restaurant_name", "platform", "status", "customer_name",
        "customer_phone", "special_requests"]
AMOUNTS = ["amount_paid", "tip_amount", "service_fee", "total_amount"]


class Duplicate(ValueError):
    pass


class Number:
    """A JSON number with its exact text."""

    def __init__(self, text: str):
        self.text = text


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _reject(name):
    raise ValueError(name)


def parse_object(body: str):
    if not re.match(r"^[ \t\r\n]*\{", body):
        return None
    try:
        value = json.loads(body, object_pairs_hook=_pairs, parse_float=Number,
                           parse_int=Number, parse_constant=_reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


HEX = "[0-9a-fA-F]"
UUID_BODY = f"(?:{HEX}{{32}}|{HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}})"
UUID_RE = re.compile(rf"(?:{UUID_BODY}|\{{{UUID_BODY}\}}|urn:uuid:{UUID_BODY})")


def uuid_value(v):
    if not isinstance(v, str) or not UUID_RE.fullmatch(v):
        return None
    h = re.sub(r"^urn:uuid:|[{}-]", "", v).lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_RE = re.compile(rf"{ATOM}(?:\.{ATOM})*@{LABEL}(?:\.{LABEL})+")


def email_value(v):
    if not isinstance(v, str) or not v.isascii() or not EMAIL_RE.fullmatch(v):
        return None
    local, domain = v.split("@")
    if len(local) > 64 or len(v) > 254 or domain.rsplit(".", 1)[-1].isdigit():
        return None
    return f"{local}@{domain.lower()}"


def party_value(v):
    n = None
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, Number):
        d = Decimal(v.text)
        if d == d.to_integral_value():
            n = int(d)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    return n if n is not None and 1 <= n <= 49 else None


TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
                   r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?")


def timestamp_value(v):
    text = None
    if isinstance(v, str):
        m = TS_RE.fullmatch(v)
        if m:
            y, mo, d, h, mi, s, f = m.groups()
            try:
                return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0),
                                   int(s or 0), int((f or "0").ljust(6, "0")))
            except ValueError:
                return None
        if re.fullmatch(r"[+-]?[0-9]+(?:\.[0-9]+)?", v):
            text = v
    elif isinstance(v, Number):
        text = v.text
    if text is None:
        return None
    secs = Decimal(text)
    if abs(secs) > Decimal("2e10"):
        secs = secs / 1000
    micros = int((secs * 1000000).quantize(Decimal(1), rounding="ROUND_HALF_UP"))
    try:
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    except OverflowError:
        return None


def plain(text: str) -> str:
    d = Decimal(text)
    if d == 0:
        return "0"
    out = format(d.normalize(), "f")
    return out


def amount_value(v):
    if isinstance(v, Number):
        return plain(v.text)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", v):
        return plain(v)
    return None


def decide(body: str) -> dict:
    """Reasons and normalised values for one feed element."""
    rec = parse_object(body)
    if rec is None:
        return {"reasons": ["not_an_object"]}
    missing = [f for f in CONTRACT
               if f not in rec or (rec[f] is None and f != "special_requests")]
    string_ok = all(isinstance(rec.get(f), str) or (f == "special_requests" and f in rec
                                                    and rec[f] is None) for f in TEXT)
    rid = uuid_value(rec.get("reservation_id"))
    party = party_value(rec.get("party_size"))
    email = email_value(rec.get("customer_email"))
    stamps = {f: timestamp_value(rec.get(f)) for f in ("date_time", "created_at", "updated_at")}
    pay = rec.get("payment")
    pay_obj = isinstance(pay, dict)
    amounts = {a: amount_value(pay.get(a)) if pay_obj else None for a in AMOUNTS}
    decimal_ok = pay_obj and all(v is not None for v in amounts.values())
    nested_ok = decimal_ok and isinstance(pay.get("payment_method"), str) and isinstance(
        pay.get("card_last_four"), str)
    reasons = [name for name, ok in [
        ("check_required", not missing), ("check_string", string_ok),
        ("check_uuid", rid is not None), ("check_int_range", party is not None),
        ("check_email", email is not None),
        ("check_timestamp", all(v is not None for v in stamps.values())),
        ("check_decimal", decimal_ok), ("check_nested", nested_ok)] if not ok]
    return {"reasons": reasons, "missing": missing, "reservation_id": rid, "party_size": party,
            "customer_email": email, **stamps, **amounts}
