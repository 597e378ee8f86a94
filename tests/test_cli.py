"""The command-line entry point."""

import pytest

from staffline.__main__ import available_jobs, main
from staffline.entities import DEPARTMENTS, ENTITIES
from staffline.sources.tables import Warehouse


def test_lists_the_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "hires_by_quarter" in listed and "load_historical" in listed
    assert set(listed) == set(available_jobs())


def test_writes_a_result(spark, small, tmp_path):
    out = str(tmp_path / "above")
    main(["departments_above_mean", small, "--output", out])
    assert spark.read.parquet(out).columns == ["id", "department", "hired"]


def test_loads_files_into_a_warehouse(spark, tmp_path):
    for name in ENTITIES:
        (tmp_path / "landing" / name).mkdir(parents=True)
    (tmp_path / "landing" / "departments" / "a.csv").write_text("1,Sales\nx,Legal\n")
    root = str(tmp_path / "warehouse")
    main(["load_csv_files", str(tmp_path / "landing"), "--warehouse", root])
    assert [tuple(r) for r in Warehouse(spark, root).read_entity(DEPARTMENTS).collect()] == [(1, "Sales")]


def test_reports_take_no_warehouse(small):
    with pytest.raises(SystemExit):
        main(["hires_by_quarter", small, "--warehouse", "unused"])
