"""Compare the built-in jobs with their reference SQL on an archive of edge-case rows and files."""

import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from filequay.plans.housing import SERIES_TYPES
from filequay.queries import (
    catalogs,
    chunks,
    conversions,
    csv_loads,
    curated,
    deliveries,
    ingest,
    schemas,
    series,
    streams,
    upkeep,
    xml_loads,
)
from filequay.queries import sql_terms as terms
from tests.odd_archive import write_empty_archive
from tests.support import (
    CELL_TYPES,
    assert_equals_sql,
    to_multiset,
    reference_cast_cell,
    get_executed_plan,
)

QUERY_SQL_PAIRS = [
    (catalogs.whole_document_scan, catalogs.WHOLE_DOCUMENT_SCAN_SQL),
    (catalogs.assemble_document_lines, catalogs.ASSEMBLE_DOCUMENT_LINES_SQL),
    (catalogs.metric_list_load, catalogs.METRIC_LIST_LOAD_SQL),
    (catalogs.fields_per_level_load, catalogs.FIELDS_PER_LEVEL_LOAD_SQL),
    (catalogs.fields_guarded_refresh, catalogs.FIELDS_GUARDED_REFRESH_SQL),
    (catalogs.fields_first_fifty, catalogs.FIELDS_FIRST_FIFTY_SQL),
    (catalogs.catalog_release_changes, catalogs.CATALOG_RELEASE_CHANGES_SQL),
    (catalogs.catalog_field_coverage, catalogs.CATALOG_FIELD_COVERAGE_SQL),
    (chunks.zip_chunk_export, chunks.ZIP_CHUNK_EXPORT_SQL),
    (chunks.select_one_chunk, chunks.SELECT_ONE_CHUNK_SQL),
    (chunks.file_order_row_numbers, chunks.FILE_ORDER_ROW_NUMBERS_SQL),
    (chunks.keyed_row_numbers, chunks.KEYED_ROW_NUMBERS_SQL),
    (chunks.keyed_round_robin_split, chunks.KEYED_ROUND_ROBIN_SPLIT_SQL),
    (chunks.sorted_series_export, chunks.SORTED_SERIES_EXPORT_SQL),
    (conversions.county_csv_to_jsonl, conversions.COUNTY_CSV_TO_JSONL_SQL),
    (conversions.state_csv_to_xml_lines, conversions.STATE_CSV_TO_XML_LINES_SQL),
    (
        conversions.conversion_count_reconciliation,
        conversions.CONVERSION_COUNT_RECONCILIATION_SQL,
    ),
    (conversions.xml_conversion_row_diff, conversions.XML_CONVERSION_ROW_DIFF_SQL),
    (conversions.text_round_trip, conversions.TEXT_ROUND_TRIP_SQL),
    (conversions.typed_round_trip, conversions.TYPED_ROUND_TRIP_SQL),
    (conversions.wide_table_round_trip, conversions.WIDE_TABLE_ROUND_TRIP_SQL),
    (csv_loads.zip_parts_load, csv_loads.ZIP_PARTS_LOAD_SQL),
    (csv_loads.zip_rows_per_part, csv_loads.ZIP_ROWS_PER_PART_SQL),
    (csv_loads.supporting_csv_load, csv_loads.SUPPORTING_CSV_LOAD_SQL),
    (csv_loads.city_series_reload, csv_loads.CITY_SERIES_RELOAD_SQL),
    (csv_loads.csv_files_strict_load, csv_loads.CSV_FILES_STRICT_LOAD_SQL),
    (csv_loads.csv_line_quarantine, csv_loads.CSV_LINE_QUARANTINE_SQL),
    (curated.clean_series_build, curated.CLEAN_SERIES_BUILD_SQL),
    (curated.county_revision_history, curated.COUNTY_REVISION_HISTORY_SQL),
    (curated.zip_price_trends, curated.ZIP_PRICE_TRENDS_SQL),
    (deliveries.landing_file_manifest, deliveries.LANDING_FILE_MANIFEST_SQL),
    (deliveries.rows_per_source_file, deliveries.ROWS_PER_SOURCE_FILE_SQL),
    (deliveries.csv_header_drift, deliveries.CSV_HEADER_DRIFT_SQL),
    (deliveries.repeated_delivery_report, deliveries.REPEATED_DELIVERY_REPORT_SQL),
    (deliveries.late_row_report, deliveries.LATE_ROW_REPORT_SQL),
    (deliveries.broken_line_locations, deliveries.BROKEN_LINE_LOCATIONS_SQL),
    (ingest.full_ingest_run, ingest.FULL_INGEST_RUN_SQL),
    (ingest.full_ingest_resume, ingest.FULL_INGEST_RESUME_SQL),
    (schemas.csv_schema_inference, schemas.CSV_SCHEMA_INFERENCE_SQL),
    (schemas.jsonl_schema_inference, schemas.JSONL_SCHEMA_INFERENCE_SQL),
    (schemas.jsonl_typed_scan, schemas.JSONL_TYPED_SCAN_SQL),
    (series.repeated_key_report, series.REPEATED_KEY_REPORT_SQL),
    (series.period_gap_report, series.PERIOD_GAP_REPORT_SQL),
    (series.zip_county_rollup, series.ZIP_COUNTY_ROLLUP_SQL),
    (series.measure_profile, series.MEASURE_PROFILE_SQL),
    (series.crosswalk_coverage, series.CROSSWALK_COVERAGE_SQL),
    (series.series_long_table, series.SERIES_LONG_TABLE_SQL),
    (series.county_revision_upsert, series.COUNTY_REVISION_UPSERT_SQL),
    (streams.county_json_stream_load, streams.COUNTY_JSON_STREAM_LOAD_SQL),
    (streams.neighborhood_csv_stream_table, streams.NEIGHBORHOOD_CSV_STREAM_TABLE_SQL),
    (streams.county_stream_extra_fields, streams.COUNTY_STREAM_EXTRA_FIELDS_SQL),
    (
        streams.county_stream_schema_evolution,
        streams.COUNTY_STREAM_SCHEMA_EVOLUTION_SQL,
    ),
    (streams.neighborhood_full_refresh, streams.NEIGHBORHOOD_FULL_REFRESH_SQL),
    (streams.county_stream_dedup, streams.COUNTY_STREAM_DEDUP_SQL),
    (streams.neighborhood_stream_upsert, streams.NEIGHBORHOOD_STREAM_UPSERT_SQL),
    (streams.feed_arrival_monitor, streams.FEED_ARRIVAL_MONITOR_SQL),
    (upkeep.named_catalog_load, upkeep.NAMED_CATALOG_LOAD_SQL),
    (upkeep.raw_table_compaction, upkeep.RAW_TABLE_COMPACTION_SQL),
    (upkeep.rejected_line_replay, upkeep.REJECTED_LINE_REPLAY_SQL),
    (xml_loads.state_xml_load, xml_loads.STATE_XML_LOAD_SQL),
    (xml_loads.state_xml_rerun_append, xml_loads.STATE_XML_RERUN_APPEND_SQL),
    (xml_loads.state_escaped_xml_load, xml_loads.STATE_ESCAPED_XML_LOAD_SQL),
    (xml_loads.new_files_batch_load, xml_loads.NEW_FILES_BATCH_LOAD_SQL),
    (xml_loads.state_xml_stream_load, xml_loads.STATE_XML_STREAM_LOAD_SQL),
    (xml_loads.state_xml_parse, xml_loads.STATE_XML_PARSE_SQL),
    (xml_loads.state_xml_repair, xml_loads.STATE_XML_REPAIR_SQL),
]

# Columns the reference SQL cannot reproduce. All must be non-null, and each must map one-to-one to
# its listed key columns. ONE means a single constant value; OPEN skips the cardinality check.
ONE, OPEN = [], None
EXCLUDED_COLUMNS = {
    "zip_parts_load": {"load_dt": ["part_id"], "source_path": ["part_id"]},
    "city_series_reload": {"source_path": ONE},
    "state_xml_load": {"load_dt": ONE, "ingest_run_id": ONE},
    "metric_list_load": {"load_dt": ONE},
    "fields_per_level_load": {"load_dt": ONE},
    "county_json_stream_load": {"load_dt": OPEN, "ingest_run_id": ONE},
    "neighborhood_csv_stream_table": {"load_dt": OPEN},
    "county_stream_dedup": {"source_file": OPEN},
    "landing_file_manifest": {
        "file_path": ["folder", "file_name"],
        "modified_at": OPEN,
    },
    "named_catalog_load": {"schema_name": ONE},
    "raw_table_compaction": {"data_file": OPEN, "data_file_bytes": OPEN},
}
APPROXIMATE_COLUMNS = ("mean_value", "total_value", "trailing_mean")
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize(
    "job, sql", QUERY_SQL_PAIRS, ids=[job.__name__ for job, _ in QUERY_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, archive, duck, job, sql):
    df = job(spark, archive)
    excluded_columns = EXCLUDED_COLUMNS.get(job.__name__, {})
    result = assert_equals_sql(df, duck, sql, excluded_columns, APPROXIMATE_COLUMNS)
    assert result.num_rows > 0
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_executed_plan(df)
    ]
    for column, keys in excluded_columns.items():
        assert result[column].null_count == 0
        if keys is not OPEN:
            pairs = {
                (row[column], tuple(row[key] for key in keys))
                for row in result.to_pylist()
            }
            assert all(len(set(values)) == len(pairs) for values in zip(*pairs))
    if "ingest_run_id" in excluded_columns:
        uuid.UUID(result["ingest_run_id"][0].as_py())


def test_empty_sources_produce_eleven_empty_tables(spark, small_archive, tmp_path):
    counts_df = ingest.full_ingest_run(
        spark, write_empty_archive(Path(small_archive), tmp_path)
    )
    assert to_multiset(counts_df, "row_count") == {(0,): 11}


def test_preview_returns_five_stored_lines(spark, archive, duck):
    preview_rows = to_multiset(xml_loads.xml_table_preview(spark, archive))
    assert preview_rows.total() == 5
    assert preview_rows <= Counter(duck.sql(xml_loads.STATE_XML_LOAD_SQL).fetchall())


def test_range_chunks_are_date_ordered_and_balanced(spark, archive, duck):
    sorted_keys = duck.sql(
        f"""SELECT row_pos, {terms.cast_cell("period_end", "date")} FROM zip_series
            ORDER BY 2 NULLS FIRST, 1"""
    ).fetchall()
    rows = chunks.balanced_range_chunks(spark, archive).collect()
    part_by_key = {(position, day): part for position, day, part in rows}
    parts = [part_by_key[key] for key in sorted_keys]
    assert len(rows) == len(sorted_keys) and parts == sorted(parts)
    assert all(
        abs(parts.count(part) - len(sorted_keys) / 4) <= 1 for part in range(1, 5)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, archive, duck):
    exact_rows = duck.sql(f"""SELECT source_table, column_name,
                   count(nullif(cell, '')), count(DISTINCT nullif(cell, ''))
            FROM {terms.unpivot_tables(series.SERIES_TABLES)}
            WHERE column_name IN {tuple(SERIES_TYPES)} GROUP BY ALL""").fetchall()
    approx_rows = series.approx_distinct_profile(spark, archive).collect()
    for (*actual, estimate), (*expected, exact) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert actual == expected and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, archive, duck
):
    county_prices = duck.sql(
        f"""SELECT {terms.cast_cell("county_code", "bigint")}, list(price ORDER BY price)
            FROM (SELECT *, {terms.cast_cell("median_price", "double")} AS price FROM zip_series)
            WHERE price IS NOT NULL GROUP BY 1"""
    ).fetchall()
    estimates = series.approx_price_quantiles(spark, archive).collect()
    estimates_by_county = {row.county_code: row for row in estimates}
    assert len(estimates_by_county) == len(county_prices)
    for county, prices in county_prices:
        count = len(prices)
        tolerance = 0.002 * len(prices) + 1
        assert estimates_by_county[county].value_count == count
        for name, quantile in series.PRICE_QUANTILES.items():
            estimate = estimates_by_county[county][name]
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_sampled_schema_fits_nearly_all_records(spark, archive, duck):
    columns = duck.sql(
        f"""SELECT source_table, column_name, list(cell) FILTER (is_cell)
            FROM {terms.unpivot_tables(schemas.LARGE_SERIES)} GROUP BY ALL"""
    ).fetchall()
    schema_rows = schemas.sampled_schema_inference(spark, archive).collect()
    inferred_types = {
        (table, name): cell_type for table, name, cell_type in schema_rows
    }
    assert len(schema_rows) == len(columns)
    for table, name, cells in columns:
        cast_failures = [
            sum(reference_cast_cell(c, dtype) is None for c in cells if c)
            for dtype in CELL_TYPES
        ]
        type_index = CELL_TYPES.index(inferred_types[table, name])
        assert cast_failures[type_index] <= len(cells) / 100 and all(
            cast_failures[:type_index]
        )


def test_unknown_layout_load_infers_columns_from_json_keys_and_csv_headers(
    spark, archive, duck
):
    rows = schemas.unknown_layout_load(spark, archive).collect()
    columns = {(row.table_name, row.column_path): row for row in rows}
    json_fields = duck.sql(schemas.JSONL_SCHEMA_INFERENCE_SQL).fetchall()
    for name, dtype, filled_rows in json_fields:
        if name in SERIES_TYPES or dtype in ("struct", "array"):
            column = columns["county_json_lines", name]
            assert (
                column.data_type.startswith(dtype) and column.filled_rows == filled_rows
            )
    [(record_count,)] = duck.sql(f"SELECT count(*) FROM {terms.CSV_RECORDS}").fetchall()
    assert {
        columns["neighborhood_csv_lines", name].table_rows for name in SERIES_TYPES
    } == {record_count}
    assert columns["neighborhood_csv_lines", "period_end"].data_type == "date"
