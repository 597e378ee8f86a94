"""Record filters, scans and reject counts checked against plain-Python statements of the rules."""

import json
from collections import Counter

import pytest
from brute import DECLARED, IDS, TOKENS, _id_ok, classify_batches, classify_line, is_blank, parse_payload, rows, split_csv

from staffline.jobs import loads as jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _admitted_elements(folder):
    """(batch_id, entity, pos, element) of arrays with 1 to 1,000 elements, one batch id once."""
    seen = set()
    for b in rows(f"{folder}/api_batches.parquet"):
        if b["batch_id"] in seen:
            continue
        seen.add(b["batch_id"])
        doc = parse_payload(b["payload"])
        if isinstance(doc, list) and 1 <= len(doc) <= 1000:
            for pos, el in enumerate(doc):
                yield b["batch_id"], b["entity"], pos, el


def test_required_keys_filter(spark, folder):
    want = set()
    for batch_id, entity, pos, el in _admitted_elements(folder):
        if isinstance(el, dict):
            missing = [k for k in DECLARED[entity] if k not in el]
            if missing:
                want.add((batch_id, pos, entity, ",".join(missing)))
    assert {tuple(r) for r in jobs.required_keys_filter(spark, folder).collect()} == want


def test_empty_value_filter(spark, folder):
    want = {
        (batch_id, pos, entity)
        for batch_id, entity, pos, el in _admitted_elements(folder)
        if isinstance(el, dict) and all(k in el for k in DECLARED[entity]) and any(el[k] == "" for k in DECLARED[entity])
    }
    assert {tuple(r) for r in jobs.empty_value_filter(spark, folder).collect()} == want


def test_project_entity_columns(spark, folder):
    keys = DECLARED["hired_employees"]
    want = set()
    for batch_id, entity, pos, el in _admitted_elements(folder):
        if entity != "hired_employees" or not isinstance(el, dict):
            continue
        if all(k in el and el[k] != "" and el[k] is not None for k in keys):
            values = tuple(
                (int(el[k]) if _id_ok(el[k]) else None) if k in IDS else (el[k] if isinstance(el[k], str) else None)
                for k in keys
            )
            want.add((batch_id, pos) + values)
    assert {tuple(r) for r in jobs.project_entity_columns(spark, folder).collect()} == want


def test_json_batch_scan(spark, folder):
    want, seen = set(), set()
    for b in rows(f"{folder}/api_batches.parquet"):
        if b["batch_id"] in seen:
            continue
        seen.add(b["batch_id"])
        doc = parse_payload(b["payload"])
        if isinstance(doc, list):
            for pos, el in enumerate(doc):
                want.add((b["batch_id"], b["entity"], pos, len(doc), isinstance(el, dict), json.dumps(el, sort_keys=True)))
    got = {
        (r["batch_id"], r["entity"], r["pos"], r["n"], r["is_object"], json.dumps(json.loads(r["element"]), sort_keys=True))
        for r in jobs.json_batch_scan(spark, folder).collect()
    }
    assert got == want


def _hire_lines(folder):
    return [r for r in rows(f"{folder}/landing_lines.parquet") if r["entity"] == "hired_employees" and not is_blank(r["line"])]


def test_normalize_na_tokens(spark, folder):
    want = set()
    for r in _hire_lines(folder):
        fields = split_csv(r["line"])
        raw = [fields[i] if i < len(fields) else None for i in range(5)]
        want.add((r["file_name"], r["line_no"], *[None if v is None or v == "" or v in TOKENS else v for v in raw]))
    assert {tuple(r) for r in jobs.normalize_na_tokens(spark, folder).collect()} == want


def test_csv_typed_scan(spark, folder):
    want = {(r["file_name"], r["line_no"], *classify_line("hired_employees", r["line"])[1]) for r in _hire_lines(folder)}
    assert {tuple(r) for r in jobs.csv_typed_scan(spark, folder).collect()} == want


def test_reject_summary(spark, folder):
    want = Counter()
    for r in rows(f"{folder}/landing_lines.parquet"):
        if not is_blank(r["line"]):
            reason, _ = classify_line(r["entity"], r["line"])
            if reason:
                want[(r["entity"], "csv", reason)] += 1
    _, _, rejects = classify_batches(rows(f"{folder}/api_batches.parquet"))
    for _, _, entity, reason in rejects:
        want[(entity, "json", reason)] += 1
    got = {(r["entity"], r["source"], r["reason"]): r["rejects"] for r in jobs.reject_summary(spark, folder).collect()}
    assert got == dict(want)
