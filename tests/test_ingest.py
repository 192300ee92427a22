"""End-to-end tests for the ingestion pipeline and CLI, using a source directory of plain files."""

import pytest

from filequay import run_ingest
from filequay.__main__ import main
from filequay.loaders import csv_tables
from filequay.plans import housing
from tests.support import to_multiset, write


@pytest.fixture
def source(landing):
    for name in housing.CSV_SOURCES:
        write(landing / f"{name}.csv", "code,name", "1,a", "2,b")
    write(landing / "neighborhood" / "1.csv", "code,name", "1,a", "2,b")
    write(landing / "catalogs" / "metrics_1.json", '["a","b"]')
    write(landing / "catalogs" / "fields_1.json", '{"zip":["a","b"]}')
    return landing


def test_failed_run_resumes_and_rerun_adds_no_duplicates(spark, warehouse, source):
    def ingest(**options):
        return run_ingest(spark, str(source), warehouse.namespace, **options)

    write(source / "city_series.csv", "code,name", "1,a,one too many")
    with pytest.raises(ValueError, match="Malformed"):
        ingest()
    write(source / "city_series.csv", "code,name", "1,a", "2,b")
    rows_before = to_multiset(warehouse.table(housing.ZIP_TABLE).read())
    summary_df = ingest(resume=True)
    assert to_multiset(summary_df, "row_count", "attempt") == {(2, 1): 10, (2, 2): 1}
    assert to_multiset(warehouse.table(housing.ZIP_TABLE).read()) == rows_before
    assert to_multiset(ingest(), "row_count", "attempt") == {(2, 1): 11}
    with pytest.raises(ValueError, match="The run to resume read"):
        run_ingest(spark, str(source / "other"), warehouse.namespace, resume=True)


def test_summary_reports_rejected_parts_and_stored_ingest_mode(
    spark, warehouse, source, monkeypatch
):
    write(source / "zip_series.csv", "code,name", "1,a", "unfit,b")
    write(source / "county_series.csv", "code,footnote", "1,007")
    monkeypatch.setattr(csv_tables, "CSV_PARTS", "misstamped")
    tables = [housing.ZIP_TABLE, housing.COUNTY_TABLE]
    summary = run_ingest(spark, str(source), warehouse.namespace, only=tables).first()
    assert summary[1:] == (
        "misstamped",
        1,
        1,
        ["part 2: Unfit cell in int column code: unfit"],
    )
    assert warehouse.table(housing.COUNTY_TABLE).read().first().footnote == "007"


def test_no_load_starts_if_preparation_fails(spark, warehouse, source):
    write(source / "state_series.csv", "not an XML name", "1")
    with pytest.raises(ValueError, match="XML"):
        run_ingest(spark, str(source), warehouse.namespace)
    assert warehouse.table_names() == []


def test_cli_runs_convert_stream_and_manifest(warehouse, source, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    main(["convert", str(source / "county_series.csv"), export_dir, "--to", "jsonl"])
    main(
        [
            "stream",
            export_dir,
            "--format",
            "json",
            "--namespace",
            warehouse.namespace,
            "--table",
            "t",
        ]
    )
    assert set(to_multiset(warehouse.table("t").read(), "code", "name")) == {
        ("1", "a"),
        ("2", "b"),
    }
    main(["manifest", str(source)])
    assert "metrics_1.json" in capsys.readouterr().out
