"""Migration, history, consolidation and check jobs against plain-Python statements of what they return."""

import datetime as dt
import itertools
import re
import unicodedata
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffline.entities import DEPARTMENTS, ENTITIES, HIRED_EMPLOYEES, JOBS
from staffline.jobs import migration as jobs
from staffline.plans import checks, ingest, migration, reports, snapshots
from staffline.plans.checks import people_entered_twice, repair_hire_dates
from staffline.plans.common import RECEIPTS, RECEIPTS_DDL, rows_of_all
from staffline.sources.tables import Warehouse, read_entity

HIRE = HIRED_EMPLOYEES.column_names
TIME = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?", re.A)


def fold(label):
    """Case and accents taken away."""
    return label and "".join(c for c in unicodedata.normalize("NFD", label.lower()) if not "\u0300" <= c <= "\u036f")


def time_of(text):
    m = TIME.fullmatch(text or "")
    try:
        return m and dt.datetime.fromisoformat(f"{m[1]} {m[2]}")
    except ValueError:
        return None


def table(folder, name):
    return [tuple(r.values()) for r in brute.rows(f"{folder}/{name}.parquet")]


def accepted(folder, entity=None):
    """Accepted request records in the order in which they apply: ``(received_at, batch_id, pos, entity, *values)``."""
    batches = brute.rows(f"{folder}/api_batches.parquet")
    received = {b["batch_id"]: b["received_at"] for b in batches}
    found = [(received[b], b, pos, name, *values) for b, pos, name, *values in brute.classify_batches(batches)[1]]
    return sorted((r for r in found if entity in (None, r[3])), key=lambda r: r[:3])


def merged(folder):
    """The hires table after the latest record of every id has replaced its rows."""
    latest = {r[4]: tuple(r[4:]) for r in accepted(folder, "hired_employees")}
    return [r for r in table(folder, "hired_employees") if r[0] not in latest] + list(latest.values())


def quarterly(hires, departments, titles, year=2021):
    """For each pair of folded labels and quarter, the number of hires, and all spellings seen."""
    by_id = [defaultdict(list), defaultdict(list)]
    for known, rows in zip(by_id, (departments, titles)):
        for k, label in rows:
            known[k].append(label)
    counts, shown = Counter(), defaultdict(set)
    for hire in hires:
        time = time_of(hire[2])
        if time and time.year == year and None not in hire[3:]:
            for d in by_id[0][hire[3]]:
                for j in by_id[1][hire[4]]:
                    counts[fold(d), fold(j), (time.month + 2) // 3] += 1
                    shown[fold(d), fold(j), (time.month + 2) // 3].add((d, j))
    return counts, shown


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def collected(df):
    return Counter(map(tuple, df.collect()))


def in_utc(value):
    """Times come back in the local zone without saying so."""
    return value and value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_version_history(spark, folder):
    got = Counter((*r[:5], in_utc(r.valid_from), in_utc(r.valid_to)) for r in jobs.hire_version_history(spark, folder).collect())
    versions = defaultdict(list)
    for received, _, _, _, *values in accepted(folder, "hired_employees"):
        own = versions[values[0]]
        if not own or own[-1][0] != tuple(values):
            own.append((tuple(values), received.replace(tzinfo=None)))
    expected = Counter((*row, None, versions[row[0]][0][1] if row[0] in versions else None) for row in set(table(folder, "hired_employees")))
    for own in versions.values():
        ends = [start for _, start in own[1:]] + [None]
        expected += Counter((*values, start, end) for (values, start), end in zip(own, ends))
    assert got == expected
    assert {r[:5] for r in got if r[6] is None} == set(merged(folder))


def test_consolidated_dimensions(spark, folder, tmp_path):
    def kept(rows):
        labels = defaultdict(set)
        for k, label in rows:
            labels[k].add(fold(label))
        groups = defaultdict(list)
        for k, found in labels.items():
            if k is not None:
                groups[frozenset(found)].append(k)
        return {k: min(ids) for ids in groups.values() for k in ids}

    departments, titles = kept(table(folder, "departments")), kept(table(folder, "jobs"))
    root = str(tmp_path / "once")
    got = collected(jobs.consolidate_dimensions(spark, folder, root))
    assert got == Counter((*r[:3], departments.get(r[3], r[3]), titles.get(r[4], r[4])) for r in table(folder, "hired_employees"))
    again = collected(jobs.consolidate_dimensions(spark, root, str(tmp_path / "twice")))
    assert again == got
    for ent in (DEPARTMENTS, JOBS):
        first, second = (collected(read_entity(spark, str(tmp_path / name), ent)) for name in ("once", "twice"))
        assert first == second and max(first.values()) == 1


def test_restore_preview(spark, folder, tmp_path):
    wh, root = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "snapshots")
    wh.replace(HIRED_EMPLOYEES.name, read_entity(spark, folder, HIRED_EMPLOYEES), "initial")
    snapshots.backup_entities(spark, {HIRED_EMPLOYEES.name: wh.read_entity(HIRED_EMPLOYEES)}, root)
    assert snapshots.restore_preview(spark, root, wh, HIRED_EMPLOYEES).count() == 0
    ingest.upsert_table(spark, wh, spark.read.parquet(f"{folder}/api_batches.parquet"))
    before, after = Counter(table(folder, "hired_employees")), Counter(merged(folder))
    expected = Counter((*row, before[row], after[row]) for row in before | after if before[row] != after[row])
    assert collected(snapshots.restore_preview(spark, root, wh, HIRED_EMPLOYEES)) == expected


def test_quarterly_bridge(spark, folder):
    dims = table(folder, "departments"), table(folder, "jobs")
    ids = {r[0] for r in table(folder, "hired_employees")}
    before, seen = quarterly(table(folder, "hired_employees"), *dims)
    after, seen_after = quarterly(merged(folder), *dims)
    added, _ = quarterly([r for r in merged(folder) if r[0] not in ids], *dims)
    expected = Counter()
    for key in before | after:
        corrected = after[key] - before[key] - added[key]
        if added[key] or corrected:
            spellings = seen[key] | seen_after[key]
            expected[min(d for d, _ in spellings), min(j for _, j in spellings), key[2], before[key], added[key], corrected, after[key]] += 1
    assert collected(jobs.quarterly_report_bridge(spark, folder)) == expected


def test_records_never_loaded(spark, folder):
    named = {"csv": Counter(), "json": Counter()}
    loaded = {(name, row[0]) for name in ENTITIES for row in table(folder, name)}
    for line in brute.rows(f"{folder}/landing_lines.parquet"):
        if not brute.is_blank(line["line"]):
            reason, values = brute.classify_line(line["entity"], line["line"])
            if values[0] is not None:
                named["csv"][line["entity"], values[0]] += 1
                loaded |= {(line["entity"], values[0])} if reason is None else set()
    batches = {b["batch_id"]: b for b in brute.rows(f"{folder}/api_batches.parquet")}
    for b in batches.values():
        elements = brute.parse_payload(b["payload"])
        for element in elements if isinstance(elements, list) else ():
            if isinstance(element, dict) and brute._id_ok(element.get("id")):
                named["json"][b["entity"], int(element["id"])] += 1
    loaded |= {(r[3], r[4]) for r in accepted(folder)}
    expected = Counter((*key, named["csv"][key], named["json"][key]) for key in named["csv"] | named["json"] if key not in loaded)
    assert collected(jobs.records_never_loaded(spark, folder)) == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_people_entered_twice(spark, folder):
    made_up = [(k, name, f"1999-01-01T0{k % 10}:00:00Z", 1, 1) for k, name in enumerate(["José  Li", " jose li", "Jose Lim", "ose li", "Jo Li", "NA", "na", None, "", "a", "b", "ab", "José  Li"])]
    names = defaultdict(set)
    rows = table(folder, "hired_employees") + made_up
    for hire in rows:
        name = hire[1]
        if time_of(hire[2]) and name is not None and name.strip(" ").lower() not in ("", "none", "null", "na", "n/a", "nan") and hire[0] is not None:
            names[time_of(hire[2]).date()].add((hire[0], re.sub(" +", " ", fold(name).strip(" "))))
    expected = {}
    for people in names.values():
        for a, x in people:
            for b, y in people:
                if a < b and abs(len(x) - len(y)) < 2 and edits(x, y) < 2:
                    expected[a, b] = min(edits(x, y), expected.get((a, b), 1))
    hires = read_entity(spark, folder, HIRED_EMPLOYEES).unionByName(spark.createDataFrame(made_up, HIRED_EMPLOYEES.ddl))
    assert collected(people_entered_twice(hires)) == Counter((*pair, n) for pair, n in expected.items()) and expected


def test_names_one_edit_apart_meet_wherever_the_edit_is(spark):
    names = ["".join(letters) for n in range(1, 7) for letters in itertools.product("xy", repeat=n)] + ["\u0301"]  # an accent alone is a name of no letters
    hires = spark.createDataFrame([(k, name, "2021-02-03T04:05:06Z", 1, 1) for k, name in enumerate(names)], HIRED_EMPLOYEES.ddl)
    expected = Counter((a, b, 1) for (a, x), (b, y) in itertools.combinations(enumerate(fold(name) for name in names), 2) if abs(len(x) - len(y)) < 2 and edits(x, y) == 1)
    assert collected(people_entered_twice(hires)) == expected


def test_long_names_are_compared_by_as_few_rows_as_short_ones(spark):
    people = spark.createDataFrame([(1, "x" * 3000), (2, "Jose Lim")], "id BIGINT, name STRING").withColumn("day", F.to_date(F.lit("2021-02-03")))
    rows = checks._without_pieces(people).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in rows} == {1: 2 * checks.PIECES, 2: 2 * checks.PIECES}


def test_repeated_dimension_rows_multiply_counts_but_not_the_work(spark):
    hires = spark.createDataFrame([(k, "Jo", "2021-02-03T04:05:06Z", 1, 1) for k in range(3)], HIRED_EMPLOYEES.ddl)
    departments = spark.createDataFrame([(1, label) for label in ("Sales", "SALES", "Support")] * 2000, DEPARTMENTS.ddl)
    titles = spark.createDataFrame([(1, "Clerk")] * 3000, JOBS.ddl)
    counts = hires.groupBy("department_id", "job_id").count()
    assert reports._with_both_labels(counts, departments, titles).count() == 2
    expected = Counter({("SALES", "Clerk", 3 * 4000 * 3000, 0, 0, 0): 1, ("Support", "Clerk", 3 * 2000 * 3000, 0, 0, 0): 1})
    assert collected(reports.hires_by_quarter(hires, departments, titles)) == expected


def test_repaired_dates(spark, folder):
    form = re.compile(r"(\d{4})([-/.]?)(\d\d)\2(\d\d)((T| +)(\d\d):(\d\d)(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?", re.A)

    def repaired(text):
        m = form.fullmatch((text or "").strip(" "))
        if time_of(text) or not m:
            return text, False
        new = f"{m[1]}-{m[3]}-{m[4]}T{m[7] or '00'}:{m[8] or '00'}{m[9] or ':00'}{m[11] or ''}"
        return (new, True) if time_of(new) else (text, False)

    texts = ["2021/02/03", "2021.02.03 4:05", "20210203", " 2021-02-03 ", "2021-02/03", "20210203T0405", "2021/02/03   04:05", "2021-02-03T04:05+02:00", "2021/02/03 04:05:06.789Z", "2021-02-29", "03/02/2021", "2021-02-03T24:00", "2021-02-03\n", "2021-02-03 04:05:06", "20210203 04:05Z x"]
    made_up = [(k, "n", text, 1, 1) for k, text in enumerate(texts)]
    hires = read_entity(spark, folder, HIRED_EMPLOYEES).unionByName(spark.createDataFrame(made_up, HIRED_EMPLOYEES.ddl))
    got = repair_hire_dates(hires)
    assert collected(got) == Counter((*r[:2], repaired(r[2])[0], *r[3:], repaired(r[2])[1]) for r in table(folder, "hired_employees") + made_up)
    assert repair_hire_dates(got.drop("repaired")).where("repaired").count() == 0


def loaded_by_csv(folder):
    rows = Counter()
    for line in brute.rows(f"{folder}/landing_lines.parquet"):
        if not brute.is_blank(line["line"]):
            reason, values = brute.classify_line(line["entity"], line["line"])
            rows[(line["entity"], *values)] += reason is None
    return +rows


def test_migration_end_to_end(spark, small, tmp_path):
    root = str(tmp_path / "warehouse")
    rows = loaded_by_csv(small) + Counter((r[3], *r[4:]) for r in accepted(small))
    by_table = {name: [r[1:] for r in rows.elements() if r[0] == name] for name in ENTITIES}
    counts, shown = quarterly(by_table["hired_employees"], by_table["departments"], by_table["jobs"])
    expected = Counter()
    for pair in {key[:2] for key in counts}:
        spellings = set().union(*(shown[*pair, q] for q in (1, 2, 3, 4)))
        expected[min(d for d, _ in spellings), min(j for _, j in spellings), *(counts[*pair, q] for q in (1, 2, 3, 4))] += 1
    for _ in range(2):  # a second run gives the same tables
        assert collected(jobs.migration_end_to_end(spark, small, warehouse_root=root, snapshot_root=str(tmp_path / "snapshots"))) == expected
    assert {name: Counter(rows) for name, rows in by_table.items()} == {name: collected(read_entity(spark, root, ent)) for name, ent in ENTITIES.items()}


def test_restore_to_a_moment(spark, small, tmp_path):
    wh, root = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "snapshots")
    batches = spark.read.parquet(f"{small}/api_batches.parquet")
    with wh.changes() as changes:
        for name, ent in ENTITIES.items():
            changes.replace(name, read_entity(spark, small, ent), "initial")
    snapshots.backup_entities(spark, {name: wh.read_entity(ent) for name, ent in ENTITIES.items()}, root)
    ingest.ingest_batches(spark, batches, wh)
    everything = collected(rows_of_all({n: wh.read_entity(e) for n, e in ENTITIES.items()}))
    moment = sorted(b["received_at"] for b in brute.rows(f"{small}/api_batches.parquet"))[8].replace(tzinfo=dt.timezone.utc)
    expected = {name: Counter(table(small, name)) + Counter(tuple(r[4:]) for r in accepted(small, name) if r[0].replace(tzinfo=dt.timezone.utc) <= moment) for name in ENTITIES}
    for _ in range(2):
        migration.restore_to_moment(spark, root, batches, wh, moment)
        assert {name: collected(wh.read_entity(ent)) for name, ent in ENTITIES.items()} == expected
    # What came later has no receipt any more, so the next ingest brings it back.
    ingest.ingest_batches(spark, batches, wh)
    assert collected(rows_of_all({n: wh.read_entity(e) for n, e in ENTITIES.items()})) == everything


def test_daily_totals(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batches = spark.read.parquet(f"{folder}/api_batches.parquet")
    ingest.ingest_batches(spark, batches, wh)
    receipts = wh.read(RECEIPTS, StructType.fromDDL(RECEIPTS_DDL))
    before = spark.createDataFrame([(name, 100) for name in ENTITIES], "entity STRING, rows BIGINT")
    plain = brute.rows(f"{folder}/api_batches.parquet")
    day = {b["batch_id"]: b["received_at"].date() for b in plain}
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for k, (entity, status, added, rejected, _) in brute.classify_batches(plain)[0].items():
        for place, n in enumerate((1, status == 400, added, rejected)):
            sums[entity, day[k]][place] += n
    expected = Counter((*key, *own, 100 + sum(other[2] for (e, d), other in sums.items() if e == key[0] and d <= key[1])) for key, own in sums.items())
    assert collected(ingest.daily_totals(receipts, batches.select("batch_id", F.col("received_at")), before)) == expected
