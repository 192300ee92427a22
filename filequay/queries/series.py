"""Data quality checks, profiling and transformations for the monthly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from filequay.functions.cells import cast_columns
from filequay.loaders.merges import merge_revisions, write_history
from filequay.operators.profiles import (
    profile_distinct,
    profile_numbers,
    profile_quantiles,
)
from filequay.operators.records import with_pushdown_barrier, parse_json_lines
from filequay.operators.reports import union_labelled
from filequay.operators.series import (
    lookup_coverage,
    find_month_gaps,
    find_duplicate_keys,
    unpivot_metrics,
)
from filequay.plans.housing import (
    LEVELS,
    MEASURES,
    SERIES_TYPES,
    SERIES_BY_MONTH,
    SERIES_KEY,
    ZIP_SERIES_TYPES,
    select_types,
    get_value_types,
)
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    COUNTY_LINES,
    POSITION_COLUMN,
    Workspace,
    read_cells,
)
from filequay.sinks.tables import overwrite_table
from filequay.sources.archive import read_archive, read_archived_lines

SERIES_TABLES = tuple(f"{level}_series" for level in LEVELS)
PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Series -> (foreign key column, lookup file, lookup key column, type of both keys).
_LOOKUPS = {
    "zip_series": ("county_code", "county_crosswalk", "county_code", "bigint"),
    "county_series": ("region_code", "county_crosswalk", "county_code", "bigint"),
    "city_series": ("region_code", "city_crosswalk", "city_key", "string"),
}

_TYPED_ZIP = (
    f"(SELECT row_pos, {terms.typed_select_list(ZIP_SERIES_TYPES)} FROM zip_series)"
)
_KEYED_ZIP = (
    f"(FROM {_TYPED_ZIP} WHERE region_code IS NOT NULL AND period_end IS NOT NULL)"
)


def _read_typed_zip(spark: SparkSession, archive: str, *columns: str) -> DataFrame:
    """Read the row position and given columns of the zip series, evaluating each cast only once."""
    struct_fields = ", ".join(cast_columns(select_types(ZIP_SERIES_TYPES, *columns)))
    raw_df = read_archive(spark, archive, "zip_series")
    return with_pushdown_barrier(raw_df, typed=f"struct({struct_fields})").select(
        POSITION_COLUMN, "typed.*"
    )


def repeated_key_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report duplicate (zip area, month) keys, both exact duplicates and conflicting versions."""
    records_df = _read_typed_zip(spark, archive, *SERIES_KEY, *MEASURES)
    return find_duplicate_keys(records_df, SERIES_KEY, list(MEASURES), POSITION_COLUMN)


REPEATED_KEY_REPORT_SQL = f"""
    SELECT region_code, period_end, count(*) AS row_count,
           count(DISTINCT ({", ".join(MEASURES)})) AS version_count,
           min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
    FROM {_KEYED_ZIP} GROUP BY ALL HAVING count(*) > 1"""


def period_gap_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report ranges of missing months within each zip area's history."""
    return find_month_gaps(_read_typed_zip(spark, archive, *SERIES_KEY), *SERIES_KEY)


PERIOD_GAP_REPORT_SQL = f"""
    SELECT region_code, CAST(earlier + INTERVAL 1 MONTH AS DATE) AS gap_start,
           CAST(later - INTERVAL 1 MONTH AS DATE) AS gap_end,
           CAST(date_diff('month', earlier, later) - 1 AS INT) AS missing_months
    FROM (SELECT *, lag(later) OVER (PARTITION BY region_code ORDER BY later) AS earlier
          FROM (SELECT DISTINCT region_code, date_trunc('month', period_end) AS later
                FROM {_KEYED_ZIP}))
    WHERE missing_months > 0"""


def zip_county_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up zip-level listings by county, for comparison with the county series.

    Only the latest record per zip area and month is used, since it corrects the earlier ones.
    County names are deduplicated by code first, so duplicate lookup rows cannot fan out the join.
    """
    totals_df = (
        _read_typed_zip(spark, archive, *SERIES_KEY, "county_code", "listings")
        .dropna(subset=list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                max_by(column, POSITION_COLUMN).alias(column)
                for column in ("county_code", "listings")
            )
        )
        .groupBy("county_code", "period_end")
        .agg(
            expr("count(*) AS zip_count"),
            expr("count(listings) AS reporting_zips"),
            expr("sum(CAST(listings AS DECIMAL(38, 0))) AS total_listings"),
        )
    )
    county_names_df = (
        read_archive(spark, archive, "county_crosswalk")
        .selectExpr(*cast_columns({"county_code": "bigint", "county_name": "string"}))
        .groupBy("county_code")
        .agg(expr("min(county_name) AS county_name"))
    )
    return totals_df.join(county_names_df, "county_code", "left").select(
        "county_code",
        "period_end",
        "county_name",
        "zip_count",
        "reporting_zips",
        "total_listings",
    )


ZIP_COUNTY_ROLLUP_SQL = f"""
    SELECT county_code, period_end, county_name, count(*) AS zip_count,
           count(listings) AS reporting_zips,
           CAST(sum(listings) AS DECIMAL(38, 0)) AS total_listings
    FROM (FROM {_KEYED_ZIP}
          QUALIFY row_pos = max(row_pos) OVER (PARTITION BY region_code, period_end))
    LEFT JOIN (SELECT {terms.cast_cell("county_code", "bigint")} AS county_code,
                      min(nullif(county_name, '')) AS county_name
               FROM county_crosswalk GROUP BY 1) USING (county_code)
    GROUP BY ALL"""


def approx_price_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate price quantiles per county, for use as outlier thresholds on later deliveries."""
    prices_df = _read_typed_zip(spark, archive, "county_code", "median_price")
    return profile_quantiles(prices_df, "county_code", "median_price", PRICE_QUANTILES)


def measure_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count empty and unparseable values, and summarize valid ones, per series and measure."""
    series_dfs = read_cells(spark, archive, SERIES_TABLES)
    profile_dfs = {
        name: profile_numbers(df, MEASURES) for name, df in series_dfs.items()
    }
    return union_labelled(profile_dfs, "source_table").drop("row_count", "total_value")


MEASURE_PROFILE_SQL = f"""
    SELECT source_table, column_name,
           count(*) FILTER (is_cell AND coalesce(cell, '') = '') AS empty_cells,
           count(*) FILTER (cell <> '' AND value IS NULL) AS unfit_cells,
           count(value) AS filled_cells, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value
    FROM (SELECT *, {terms.MEASURE_VALUE} AS value FROM {terms.unpivot_tables(SERIES_TABLES)})
    WHERE column_name IN {tuple(MEASURES)} GROUP BY ALL"""


def approx_distinct_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the cardinality of each raw series column, to help choose keys and chunk columns."""
    series_dfs = read_cells(spark, archive, SERIES_TABLES)
    profile_dfs = {
        name: profile_distinct(df, list(SERIES_TYPES))
        for name, df in series_dfs.items()
    }
    return union_labelled(profile_dfs, "source_table")


def crosswalk_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Report how well the lookup files cover each series' join keys, as a pre-join check."""
    source_dfs = read_cells(
        spark, archive, [*_LOOKUPS, "county_crosswalk", "city_crosswalk"]
    )
    coverage_dfs = {
        series_name: lookup_coverage(
            source_dfs[series_name].selectExpr(*cast_columns({foreign_key: key_type})),
            source_dfs[lookup_name].selectExpr(*cast_columns({lookup_key: key_type})),
        )
        for series_name, (
            foreign_key,
            lookup_name,
            lookup_key,
            key_type,
        ) in _LOOKUPS.items()
    }
    return union_labelled(coverage_dfs, "source_table")


CROSSWALK_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{series_name}' AS source_table,
               CASE WHEN code IS NULL THEN 'no_code' WHEN entries = 0 THEN 'unmatched'
                    WHEN entries = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
               count(*) AS row_count, count(DISTINCT code) AS code_count
        FROM (SELECT code, (SELECT count(*) FROM {lookup_name}
                            WHERE {terms.cast_cell(lookup_key, key_type)} = code) AS entries
              FROM (SELECT {terms.cast_cell(foreign_key, key_type)} AS code FROM {series_name}))
        GROUP BY status"""
    for series_name, (
        foreign_key,
        lookup_name,
        lookup_key,
        key_type,
    ) in _LOOKUPS.items()
)


def series_long_table(spark: SparkSession, archive: str) -> DataFrame:
    """Unpivot the sparse metro series into a long table, so new measures need no schema change."""
    table = Workspace(spark, archive).table("metro_long")
    metro_df = read_archive(spark, archive, "metro_series")
    key_exprs = cast_columns(select_types(SERIES_TYPES, "period_end", "region_code"))
    long_df = unpivot_metrics(metro_df, key_exprs, get_value_types(metro_df.columns))
    overwrite_table(
        long_df, table, "The metro series, one row per month, region and metric."
    )
    return table.read()


SERIES_LONG_TABLE_SQL = f"""
    SELECT {terms.typed_select_list(select_types(SERIES_TYPES, "period_end", "region_code"))}, column_name AS metric,
           {terms.MEASURE_VALUE} AS metric_value
    FROM metro_series UNPIVOT (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (period_end, region_code, region_name, footnote))))
    WHERE metric_value IS NOT NULL"""


def county_revision_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the county feed into the history table: update revised months and insert new ones."""
    table = Workspace(spark, archive).table("county_history")
    history_df = read_archive(spark, archive, "county_series").selectExpr(
        *cast_columns(SERIES_TYPES)
    )
    write_history(table, history_df, SERIES_BY_MONTH)
    revisions_df = parse_json_lines(
        read_archived_lines(spark, archive, COUNTY_LINES, spread=True)
    )
    merge_revisions(table, revisions_df, SERIES_BY_MONTH)
    return table.read().select(*SERIES_TYPES, "merge_action", "source_file")


COUNTY_REVISION_UPSERT_SQL = f"""
    WITH history AS (SELECT {terms.typed_select_list(SERIES_TYPES)} FROM county_series),
    winners AS (
        SELECT * EXCLUDE (arrived_at, line_pos)
        FROM (SELECT {terms.typed_select_list(SERIES_TYPES, terms.JSON_CELL)}, file_name, arrived_at, line_pos
              FROM {terms.JSON_RECORDS})
        WHERE region_code IS NOT NULL AND period_end IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY region_code, period_end
                                   ORDER BY arrived_at DESC, line_pos DESC) = 1)
    SELECT *, 'kept' AS merge_action, CAST(NULL AS VARCHAR) AS source_file
    FROM history ANTI JOIN winners USING (region_code, period_end)
    UNION ALL SELECT * EXCLUDE (file_name), 'updated', file_name
    FROM winners SEMI JOIN history USING (region_code, period_end)
    UNION ALL SELECT * EXCLUDE (file_name), 'inserted', file_name
    FROM winners ANTI JOIN history USING (region_code, period_end)"""
