"""Plain-Python statements of the write rules, row by row: brute-force expected
results for the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

INT32 = (-(2 ** 31), 2 ** 31 - 1)
EMAIL_RE = re.compile(
    r"^[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*"
    r"@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)+$")


class Num:
    """A JSON number with the text it was written in."""

    def __init__(self, text: str):
        self.text = text

    @property
    def value(self) -> decimal.Decimal:
        return decimal.Decimal(self.text)


def load(payload: str):
    try:
        obj = json.loads(payload, parse_float=Num, parse_int=Num,
                         object_pairs_hook=_no_repeats)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _whole(v):
    """Integer value of a whole JSON number or None."""
    if isinstance(v, Num) and "e" not in v.text.lower():
        d = v.value
        if d == d.to_integral_value():
            return int(d)
    return None


def _id_value(v):
    if isinstance(v, Num) and "." not in v.text and "e" not in v.text.lower():
        return int(v.text)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _digits(text: str):
    t = text.lstrip("+-")
    whole, _, frac = t.partition(".")
    sig = (whole + frac).lstrip("0")
    n = max(len(sig), 1)
    places = len(frac)
    return (n, n - places, places) if n > places else (places, 0, places)


def review_errors(action, user_id, payload, beers: set, authors: dict):
    obj = load(payload)
    if obj is None:
        return [("non_field_errors", "parse_error")]
    if action == "update":
        if "id" not in obj:
            return [("id", "required")]
        rid = _id_value(obj["id"]) if obj["id"] is not None else None
        if rid is None or authors.get(rid) != user_id:
            return [("id", "not_found")]
    errs = []
    if "review_beer" not in obj:
        errs.append(("review_beer", "required"))
    elif obj["review_beer"] is None:
        errs.append(("review_beer", "null"))
    else:
        b = _id_value(obj["review_beer"])
        if b is None:
            errs.append(("review_beer", "incorrect_type"))
        elif b not in beers:
            errs.append(("review_beer", "does_not_exist"))
    key = "review_overall"
    if key not in obj:
        errs.append((key, "required"))
    elif obj[key] is None:
        errs.append((key, "null"))
    else:
        v = obj[key]
        text = None
        if isinstance(v, Num):
            whole = re.fullmatch(r"-?[0-9]+", v.text)
            text = v.text if whole else format(decimal.Decimal(repr(float(v.text))), "f")
        elif isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v.strip()):
            text = v.strip()
        if text is None:
            errs.append((key, "invalid"))
        else:
            total, whole, places = _digits(text)
            if total > 2:
                errs.append((key, "max_digits"))
            elif places > 1:
                errs.append((key, "max_decimal_places"))
            elif whole > 1:
                errs.append((key, "max_whole_digits"))
    for key in ["review_aroma", "review_appearance", "review_palate", "review_taste"]:
        if key not in obj:
            errs.append((key, "required"))
        elif obj[key] is None:
            errs.append((key, "null"))
        else:
            v = obj[key]
            value = _whole(v) if isinstance(v, Num) else None
            if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.0*)?", v.strip()):
                value = int(v.strip().split(".")[0])
            if value is None or not INT32[0] <= value <= INT32[1]:
                errs.append((key, "invalid"))
    return errs


def signup_errors(rows, stored_emails: set):
    """Sequential reading of the sign-up rules over rows in request order."""
    taken = set(stored_emails)
    out = {}
    for request_id, payload in rows:
        obj = load(payload)
        if obj is None:
            out[request_id] = [("non_field_errors", "parse_error")]
            continue
        errs = []
        email = None
        if "email" not in obj:
            errs.append(("email", "required"))
        elif obj["email"] is None:
            errs.append(("email", "null"))
        elif not isinstance(obj["email"], str):
            errs.append(("email", "invalid"))
        else:
            email = obj["email"].strip()
            if email == "":
                errs.append(("email", "blank"))
            elif len(email) > 254:
                errs.append(("email", "max_length"))
            elif not EMAIL_RE.match(email):
                errs.append(("email", "invalid"))
            elif email in taken:
                errs.append(("email", "unique"))
        if "password" not in obj:
            errs.append(("password", "required"))
        elif obj["password"] is None:
            errs.append(("password", "null"))
        else:
            pw = obj["password"]
            pw = pw if isinstance(pw, str) else (pw.text if isinstance(pw, Num) else json.dumps(pw))
            if pw == "":
                errs.append(("password", "blank"))
            elif len(pw) > 100:
                errs.append(("password", "max_length"))
        if not errs:
            taken.add(email)
        out[request_id] = errs
    return out


TIME_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")


def import_line_ok(fields: dict, users: set, beers: set) -> bool:
    f = {k: v.strip(" \t\r\n\f\v") for k, v in fields.items()}
    m = TIME_RE.fullmatch(f["review_time"])
    if not m:
        return False
    try:
        dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return False
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", f["review_overall"]):
        return False
    o = decimal.Decimal(f["review_overall"]).quantize(decimal.Decimal("0.1"),
                                                        rounding=decimal.ROUND_HALF_UP)
    if abs(o) > decimal.Decimal("9.9"):
        return False
    for k in ["review_aroma", "review_appearance", "review_palate", "review_taste"]:
        if not re.fullmatch(r"[+-]?[0-9]+", f[k]) or not INT32[0] <= int(f[k]) <= INT32[1]:
            return False
    for k, known in [("review_user_id", users), ("review_beer_id", beers)]:
        if not re.fullmatch(r"[+-]?[0-9]+", f[k]) or int(f[k]) not in known:
            return False
    return True
