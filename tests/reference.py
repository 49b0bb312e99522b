"""Brute-force Python versions of the normalisation rules, used as a second opinion in tests.

They follow the documented rules line by line with the standard json module and
plain Python truthiness, with none of the Spark code.
"""

from __future__ import annotations

import json
import math
import re

INTEGRAL = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(line):
    try:
        v = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def file_name(path):
    return path.rsplit("/", 1)[-1]


def state_token(name):
    return name.split(".")[0].split("-")[-1]


def is_review(name):
    return name.endswith(".json.gz") and "review-" in name


def is_business(name):
    return name.endswith(".json.gz") and "meta-" in name


def string_or_null(x):
    return x if isinstance(x, str) else None


def number_or_null(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x) if x else None
    if isinstance(x, str) and x:
        try:
            return float(x)
        except ValueError:
            return None
    return None


def integer_or_null(x, allow_string=False):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -(2**63) <= x < 2**63 else None
    if allow_string and isinstance(x, str) and INTEGRAL.match(x):
        v = int(x)
        return v if -(2**63) <= v < 2**63 else None
    return None


def joined_or_null(x):
    if isinstance(x, list) and x:
        return ", ".join(s for s in x if isinstance(s, str))
    return None


def nested_strings_or_null(x):
    if isinstance(x, list) and all(isinstance(i, list) for i in x):
        out = []
        for inner in x:
            if not all(isinstance(s, str) or s is None for s in inner):
                return None
            out.append(inner)
        return out
    return None


def review_row(path, line_no, obj):
    resp = obj.get("resp")
    return {
        "path": path, "line_no": line_no,
        "user_id": string_or_null(obj.get("user_id")),
        "name": string_or_null(obj.get("name")),
        "gmap_id": string_or_null(obj.get("gmap_id")),
        "text": string_or_null(obj.get("text")),
        "rating": number_or_null(obj.get("rating")),
        "review_time": integer_or_null(obj.get("time"), allow_string=True),
        "has_response": isinstance(resp, dict) and bool(resp.get("text")),
        "has_picture": bool(obj.get("pics")),
    }


def business_row(path, line_no, obj):
    return {
        "path": path, "line_no": line_no,
        "business_name": string_or_null(obj.get("name")),
        "address": string_or_null(obj.get("address")),
        "url": string_or_null(obj.get("url")),
        "gmap_id": string_or_null(obj.get("gmap_id")),
        "state": state_token(file_name(path)),
        "description": string_or_null(obj.get("description")),
        "longitude": number_or_null(obj.get("longitude")),
        "latitude": number_or_null(obj.get("latitude")),
        "category": joined_or_null(obj.get("category")),
        "avg_rating": number_or_null(obj.get("avg_rating")),
        "num_of_reviews": integer_or_null(obj.get("num_of_reviews")),
        "price": string_or_null(obj.get("price")),
        "hours": nested_strings_or_null(obj.get("hours")),
    }


def normalize(rows, entity):
    """rows: iterable of (path, line_no, line). Returns (good rows, rejected (path, line_no))."""
    test = is_review if entity == "review" else is_business
    build = review_row if entity == "review" else business_row
    good, bad = [], []
    for path, line_no, line in rows:
        if not test(file_name(path)):
            continue
        obj = parse_object(line)
        if obj is None:
            bad.append((path, line_no))
        else:
            good.append(build(path, line_no, obj))
    return good, bad


def canon(v):
    """Comparable form of a value: floats rounded, NaN made equal, lists made tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v
