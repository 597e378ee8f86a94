"""Landing files read back as numbered lines, however the files are split."""

import pytest
from brute import rows

from staffline.entities import DEPARTMENTS, ENTITIES
from staffline.jobs.loads import load_csv_files
from staffline.sources.landing_files import read_landing_files
from staffline.sources.tables import Warehouse


def test_lines_and_numbers_match_the_files(spark, tmp_path, small):
    by_file = {}
    for r in sorted(rows(f"{small}/landing_lines.parquet"), key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    expected = set()
    for name, lines in by_file.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        entity = name.split("/")[0]
        expected |= {(entity, name, i + 1, line) for i, line in enumerate(lines)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {tuple(r) for r in read_landing_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


@pytest.fixture
def landing(tmp_path):
    """Made-up files with all line ends and with names that readers would skip or take for patterns."""
    files = {"a b.csv": b"1,Sales\r\n2,\"Le\rgal\"\n", "_part{1}.txt": b"3,Ops\n", ".hidden": b"4,IT", "x[*]+%20é.csv": b"5,HR\r6,\"R, D\"\r", "empty.csv": b""}
    for ent in ENTITIES:
        (tmp_path / "landing" / ent).mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "landing" / "departments" / name).write_bytes(content)
    return tmp_path / "landing"


def test_every_file_and_line_end_counts(spark, landing, tmp_path):
    lines = {(r.file_name, r.line_no, r.line) for r in read_landing_files(spark, str(landing)).collect()}
    assert ("departments/_part{1}.txt", 1, "3,Ops") in lines and ("departments/a b.csv", 3, 'gal"') in lines and len(lines) == 7
    rows = load_csv_files(spark, str(landing), str(tmp_path / "warehouse")).collect()
    assert sorted((r.entity, r.id, r.name) for r in rows if r.id != 2) == [("departments", k, n) for k, n in ((1, "Sales"), (3, "Ops"), (4, "IT"), (5, "HR"), (6, "R, D"))]


def test_missing_folder_keeps_the_tables_and_empty_ones_empty_them(spark, landing, tmp_path):
    root = str(tmp_path / "warehouse")
    load_csv_files(spark, str(landing), root)
    before = Warehouse(spark, root).read_entity(DEPARTMENTS).count()
    (landing / "jobs").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError):
        load_csv_files(spark, str(landing), root)
    assert Warehouse(spark, root).read_entity(DEPARTMENTS).count() == before > 0
    bare = tmp_path / "bare"
    for ent in ENTITIES:
        (bare / ent).mkdir(parents=True)
    assert load_csv_files(spark, str(bare), root).count() == 0
