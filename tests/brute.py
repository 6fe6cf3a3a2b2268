"""Plain-Python statements of the JSON rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re

FIELDS = (
    "category", "description", "downloaded", "follower_count", "image_src", "index",
    "is_image_or_video", "save_location", "tag_list", "title", "unique_id",
)
INTS = ("downloaded", "index")


class Malformed(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("repeated name")
    return dict(pairs)


def _no_constants(name):
    raise Malformed(name)


def contract_errors(text):
    """Reasons a text breaks the record contract (empty when accepted)."""
    if text is None:
        return ["malformed"]
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return ["malformed"]
    if not isinstance(obj, dict):
        return ["malformed"]
    errors = []
    for f in FIELDS:
        if f not in obj:
            errors.append(f"missing:{f}")
        elif obj[f] is None:
            errors.append(f"null:{f}")
        else:
            v = obj[f]
            if f in INTS:
                ok = type(v) is int or (type(v) is str and re.fullmatch(r"[+-]?[0-9]+", v) is not None)
            else:
                ok = type(v) is str
            if not ok:
                errors.append(f"type:{f}")
    return errors


def normalised_record(text):
    """The accepted record's eleven fields, integers as Python ints."""
    obj = json.loads(text)
    return {f: int(obj[f]) if f in INTS else obj[f] for f in FIELDS}


def first_value(text):
    """The first JSON value of a text, ignoring what follows; None when unreadable."""
    if text is None:
        return None
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except (ValueError, RecursionError):
        return None
    return value


def decode_fields(text, bits=32):
    """Eleven fields as the lenient reader gives them; None marks 'not comparable'."""
    obj = first_value(text)
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INTS:
            out[f] = v if type(v) is int and lo <= v <= hi else None
        elif isinstance(v, str) or v is None:
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, int):
            out[f] = str(v)
        else:
            out[f] = "?"
    return out


SUFFIX = {"k": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def count_rule(text):
    """The follower-count rule."""
    if text is None:
        return None
    if text and text[-1] in SUFFIX:
        factor, rest = SUFFIX[text[-1]], text.replace(text[-1], "")
    else:
        factor, rest = 1, text.replace(" ", "")
    rest = re.sub(r"^\s+|\s+$", "", rest)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rest):
        return None
    whole = re.match(r"[+-]?([0-9]*)", rest).group(1) or "0"
    value = int(whole) * (-1 if rest.startswith("-") else 1)
    if not -(2**31) <= value <= 2**31 - 1:
        return None
    return value * factor


def save_rule(text):
    if text is None or not text.startswith("Local save in"):
        return None
    return text.replace("Local save in ", "")


def int32(v):
    return v if v is not None and -(2**31) <= v <= 2**31 - 1 else None


def stream_clean(rec):
    """The streaming profile over decoded fields."""
    out = dict(rec)
    out["follower_count"] = count_rule(rec["follower_count"])
    out["save_location"] = save_rule(rec["save_location"])
    out["downloaded"] = None if rec["downloaded"] is None else rec["downloaded"] != 0
    out["index"] = int32(rec["index"])
    return out


def batch_clean(rec):
    """The batch profile over decoded or landed fields."""
    out = stream_clean(rec)
    src = rec["image_src"]
    out["image_src"] = src if src is not None and src.startswith("https") else None
    tags = rec["tag_list"]
    out["tag_list"] = None if tags is not None and tags.startswith("N,o, ,T,a,g,s,") else tags
    media = rec["is_image_or_video"]
    out["is_image_or_video"] = "multi-video" if media is not None and media.startswith("multi") else media
    for f in ("category", "description", "image_src", "is_image_or_video", "save_location", "tag_list", "title", "unique_id"):
        if out[f] == "":
            out[f] = None
    return out
