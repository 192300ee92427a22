"""End-to-end ingestion: three concurrent conversions followed by eleven concurrent loads.

Every step is idempotent and writes a completion marker. An interrupted run resumes by skipping
completed steps and running the rest.
"""

import json
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filequay.functions.sql import literal, literal_array
from filequay.loaders.catalogs import load_json_array, load_json_map
from filequay.loaders.csv_tables import CsvSettings, load_csv, load_csv_parts
from filequay.loaders.report import REFUSED, LoadReport, log
from filequay.loaders.text_lines import load_xml_lines
from filequay.operators import audit
from filequay.operators.reports import union_labelled
from filequay.plans import housing
from filequay.plans.conversions import csv_to_jsonl, csv_to_xml_lines, split_csv
from filequay.session import run_concurrently
from filequay.sinks.exports import chunk_paths
from filequay.sinks.tables import Table, Warehouse
from filequay.storage import Journal
from filequay.streaming.feeds import stream_csv, stream_json

INGEST_MODES = {
    housing.ZIP_TABLE: audit.CSV_PARTS,
    housing.COUNTY_TABLE: audit.JSON_STREAM,
    housing.STATE_TABLE: audit.XML_LINES,
    housing.NEIGHBORHOOD_TABLE: audit.CSV_STREAM,
    **dict.fromkeys(housing.SUPPORTING_TABLES, audit.CSV_AS_IS),
    housing.METRICS_TABLE: audit.JSON_DOCUMENTS,
    housing.FIELDS_TABLE: audit.JSON_DOCUMENTS,
}

ZIP_SETTINGS = CsvSettings(
    hints=housing.ZIP_SERIES_TYPES, comment="The zip series, loaded part by part."
)


class _RunAttempt:
    """A single attempt of an ingestion run, with step completion markers persisted across attempts."""

    def __init__(self, warehouse: Warehouse, source: str, resume: bool):
        self._warehouse = warehouse
        journal = Journal(warehouse.storage, f"{warehouse.root}/_runs/attempts")
        source = warehouse.storage.qualified(source)
        last_attempt = journal.latest()
        if resume and last_attempt:
            if last_attempt["source"] != source:
                raise ValueError(
                    f"The run to resume read {last_attempt['source']}, not {source}"
                )
            run_id = last_attempt["run"]
            self.number = last_attempt["attempt"] + 1
        else:
            run_id = last_attempt["run"] + 1 if last_attempt else 1
            self.number = 1
        journal.append({"run": run_id, "attempt": self.number, "source": source})
        self._markers = f"{warehouse.root}/_runs/run-{run_id}"

    def marker(self, step: str) -> dict | None:
        """Return a step's marker (``attempt`` number and ``refused`` parts), or None if incomplete."""
        storage = self._warehouse.storage
        marker_path = f"{self._markers}/{step}.json"
        return (
            json.loads(storage.read_text(marker_path))
            if storage.exists(marker_path)
            else None
        )

    def finish(self, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run pending steps concurrently and wait for all of them to finish."""

        def run_step(step: str) -> None:
            if existing_marker := self.marker(step):
                log.info(
                    "%s was finished by attempt %d", step, existing_marker["attempt"]
                )
                return
            result = steps[step]()
            reports = enumerate(result if isinstance(result, list) else [], start=1)
            rejections = [
                f"part {n}: {report.reason}"
                for n, report in reports
                if report.status == REFUSED
            ]
            marker = json.dumps({"attempt": self.number, "refused": rejections})
            self._warehouse.storage.create_text(f"{self._markers}/{step}.json", marker)

        run_concurrently(self._warehouse.spark, run_step, steps)


def _build_conversion_steps(
    spark: SparkSession, source: str, landing_dir: str, escape_xml: bool
) -> dict[str, Callable[[], object]]:
    conversions = {
        "zip_parts": ("zip_series", partial(split_csv, parts=housing.ZIP_PARTS)),
        "county_json": (
            "county_series",
            partial(csv_to_jsonl, hints=housing.SERIES_TYPES),
        ),
        "state_xml": ("state_series", partial(csv_to_xml_lines, escape=escape_xml)),
    }
    return {
        step: partial(convert, spark, f"{source}/{name}.csv", f"{landing_dir}/{step}")
        for step, (name, convert) in conversions.items()
    }


def _build_load_steps(
    source: str, landing_dir: str
) -> dict[str, Callable[[Table], object]]:
    catalog_options = {
        "path": f"{source}/{housing.CATALOG_FOLDER}",
        "skip_invalid": True,
    }

    def load_zip(table: Table) -> list[LoadReport]:
        part_paths = chunk_paths(f"{landing_dir}/zip_parts", housing.ZIP_PARTS)
        return load_csv_parts(table, part_paths, settings=ZIP_SETTINGS)

    def load_county(table: Table) -> None:
        # Each export is a full snapshot with new file names, so it must replace the previous load.
        stream_json(table, f"{landing_dir}/county_json").run(full_refresh=True)

    def load_neighborhoods(table: Table) -> None:
        stream_csv(
            table, f"{source}/{housing.NEIGHBORHOOD_FOLDER}", housing.SERIES_TYPES
        ).run()

    return {
        housing.ZIP_TABLE: load_zip,
        housing.COUNTY_TABLE: load_county,
        housing.STATE_TABLE: partial(load_xml_lines, path=f"{landing_dir}/state_xml"),
        housing.NEIGHBORHOOD_TABLE: load_neighborhoods,
        **{
            table: partial(load_csv, path=f"{source}/{name}.csv")
            for table, name in housing.SUPPORTING_TABLES.items()
        },
        housing.METRICS_TABLE: partial(
            load_json_array, name_prefix=housing.METRICS_PREFIX, **catalog_options
        ),
        housing.FIELDS_TABLE: partial(
            load_json_map, name_prefix=housing.FIELDS_PREFIX, **catalog_options
        ),
    }


def run_ingest(
    spark: SparkSession,
    source: str,
    namespace: str,
    root: str | None = None,
    resume: bool = False,
    only: Collection[str] | None = None,
    escape_xml: bool = False,
) -> DataFrame:
    """Prepare landing files from the ``source`` directory, then load the bronze tables.

    ``resume`` continues the namespace's last run, and ``only`` limits loading to the named tables.
    Returns each loaded table's ``table_name``, its stored ``ingest_mode`` and ``row_count``, the
    ``attempt`` that loaded it, and its ``refused`` parts with rejection reasons. If a step fails,
    the other steps in the same phase still finish.
    """
    names = list(INGEST_MODES if only is None else only)
    if not names or not set(names) <= set(INGEST_MODES):
        raise ValueError(f"Choose tables among {', '.join(INGEST_MODES)}, not {names}")
    warehouse = Warehouse(spark, namespace, root)
    landing_dir = f"{warehouse.root}/_landing"
    attempt = _RunAttempt(warehouse, source, resume)
    attempt.finish(_build_conversion_steps(spark, source, landing_dir, escape_xml))

    tables = {name: warehouse.table(name) for name in names}
    load_steps = _build_load_steps(source, landing_dir)
    attempt.finish(
        {name: partial(load_steps[name], table) for name, table in tables.items()}
    )

    def summarize_table(name: str) -> DataFrame:
        marker = attempt.marker(name)
        modes_expr = "array_join(sort_array(collect_set(ingest_mode)), ',')"
        return (
            tables[name]
            .read()
            .selectExpr(
                f"IF(count(*) = 0, {literal(INGEST_MODES[name])}, {modes_expr}) AS ingest_mode",
                "count(*) AS row_count",
                f"{marker['attempt']} AS attempt",
                f"{literal_array(marker['refused'])} AS refused",
            )
        )

    return union_labelled(
        dict(zip(names, run_concurrently(spark, summarize_table, names))), "table_name"
    )
