"""Plain-Python statements of the load and ingest rules, used to check the Spark operators.

They run row by row over small tables read with pyarrow and are only meant
for tests.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

DECLARED = {
    "hired_employees": ["id", "name", "datetime", "department_id", "job_id"],
    "departments": ["id", "department"],
    "jobs": ["id", "job"],
}
IDS = {"id", "department_id", "job_id"}
TOKENS = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
INT64 = (-(1 << 63), (1 << 63) - 1)


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_payload(text):
    try:
        return json.loads(text, object_pairs_hook=_no_duplicate_keys, parse_constant=_reject_constant)
    except ValueError:
        return None


def _id_ok(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return INT64[0] <= v <= INT64[1]
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return INT64[0] <= int(v) <= INT64[1]
    return False


def element_reason(entity: str, el) -> str | None:
    keys = DECLARED[entity]
    if not isinstance(el, dict):
        return "malformed"
    if any(k not in el for k in keys):
        return "missing_key"
    if any(el[k] == "" for k in keys):
        return "empty_value"
    if any(el[k] is None for k in keys):
        return "null_value"
    for k in keys:
        if k in IDS and not _id_ok(el[k]):
            return "bad_type"
        if k not in IDS and not isinstance(el[k], str):
            return "bad_type"
    return None


def classify_batches(batches: list[dict], max_records: int = 1000):
    """(receipts by batch_id, accepted rows, rejects) following the ingest rules."""
    seen, receipts, accepted, rejects = set(), {}, [], []
    for b in batches:
        if b["batch_id"] in seen:
            continue
        seen.add(b["batch_id"])
        doc = parse_payload(b["payload"])
        n = len(doc) if isinstance(doc, list) else None
        ok = n is not None and 1 <= n <= max_records
        added = rejected = 0
        if ok:
            for pos, el in enumerate(doc):
                reason = element_reason(b["entity"], el)
                if reason is None:
                    added += 1
                    accepted.append(
                        (b["batch_id"], pos, b["entity"])
                        + tuple(int(el[k]) if k in IDS else el[k] for k in DECLARED[b["entity"]])
                    )
                else:
                    rejected += 1
                    rejects.append((b["batch_id"], pos, b["entity"], reason))
        receipts[b["batch_id"]] = (b["entity"], 200 if ok else 400, added, rejected, n)
    return receipts, accepted, rejects


def split_csv(line: str) -> list[str]:
    """Fields of one CSV line: commas separate, double quotes enclose, ``""`` is a quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def csv_int(text):
    if text is None:
        return None
    t = re.sub(r"\.0*$", "", text.strip(" "))
    if re.fullmatch(r"[+-]?[0-9]+", t) and INT64[0] <= int(t) <= INT64[1]:
        return int(t)
    return None


def classify_line(entity: str, line: str):
    """(reason, typed values) of one non-blank landing line."""
    keys = DECLARED[entity]
    fields = split_csv(line)
    raw = [fields[i] if i < len(fields) else None for i in range(len(keys))]
    raw = [None if v is None or v == "" or v in TOKENS else v for v in raw]
    typed = [csv_int(v) if k in IDS else v for k, v in zip(keys, raw)]
    if any(v is None for v in raw):
        return "null_value", typed
    if len(fields) > len(keys):
        return "malformed", typed
    if any(k in IDS and v is None for k, v in zip(keys, typed)):
        return "bad_type", typed
    return None, typed


def is_blank(line: str) -> bool:
    return re.fullmatch(r"[ \t]*", line) is not None
