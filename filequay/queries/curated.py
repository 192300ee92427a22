"""Curated tables and reports built on the raw series: clean series, versions and price trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, trunc

from filequay.functions.cells import cast_columns, try_cast_cell
from filequay.loaders.versions import update_version_history
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_rank
from filequay.operators.records import with_pushdown_barrier, parse_json_lines
from filequay.operators.reports import union_labelled
from filequay.operators.series import deduplicate_with_rejects, with_year_trend
from filequay.plans.housing import (
    LEVELS,
    MEASURES,
    MEASURES_BY_MONTH,
    SERIES_TYPES,
    select_types,
    get_series_types,
)
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    COUNTY_LINES,
    NEW_YEAR,
    POSITION_COLUMN,
    Workspace,
)
from filequay.session import materialize, temporary_work
from filequay.sinks.tables import overwrite_table
from filequay.sources.archive import read_archive, read_archived_lines

# Level -> (join key, lookup file) used to resolve the state, for the levels that have one.
_STATE_LOOKUPS = {
    "zip": ("county_code", "county_crosswalk"),
    "county": ("region_code", "county_crosswalk"),
    "city": ("region_code", "city_crosswalk"),
}

# Lookup file -> (key column, key type).
_LOOKUP_KEYS = {
    "county_crosswalk": ("county_code", "bigint"),
    "city_crosswalk": ("city_key", "string"),
}


def _read_level_records(spark: SparkSession, archive: str, level: str) -> DataFrame:
    """Read a level's typed records with their row position, if known, and state lookup keys."""
    raw_df = read_archive(spark, archive, f"{level}_series")
    position_expr = POSITION_COLUMN if POSITION_COLUMN in raw_df.columns else "NULL"
    join_key, lookup_name = _STATE_LOOKUPS.get(level, ("NULL", ""))
    typed_df = raw_df.selectExpr(
        *cast_columns(get_series_types(level)),
        f"bigint({position_expr}) {POSITION_COLUMN}",
    )
    keyed_df = typed_df.selectExpr(
        *SERIES_TYPES,
        POSITION_COLUMN,
        f"'{lookup_name}' AS lookup",
        f"string({join_key}) AS code",
    )
    return keyed_df.withColumn("region_code", col("region_code").cast("string"))


def clean_series_build(spark: SparkSession, archive: str) -> DataFrame:
    """Build and return a typed table of all five levels, deduplicated by region and period.

    The latest zip record for a key supersedes earlier ones. The other files are unordered, so
    their duplicates must agree. Null-key and conflicting records go to ``clean_series_rejected``.
    """
    table = Workspace(spark, archive).table("clean_series")
    level_dfs = {level: _read_level_records(spark, archive, level) for level in LEVELS}
    records_df = union_labelled(level_dfs, "level")
    lookup_dfs = {
        name: read_archive(spark, archive, name).selectExpr(
            f"string({try_cast_cell(*key_spec)}) AS code",
            *cast_columns({"state_name": "string"}),
        )
        for name, key_spec in _LOOKUP_KEYS.items()
    }
    grouped_lookups = union_labelled(lookup_dfs, "lookup").groupBy("lookup", "code")
    with temporary_work(spark):
        states_df = lookup_side(
            grouped_lookups.agg(expr("min(state_name) AS state_name"))
        )
        deduplicated_df, invalid_df = deduplicate_with_rejects(
            records_df, ["level", "region_code", "period_end"], POSITION_COLUMN
        )
        enriched_df = deduplicated_df.join(states_df, ["lookup", "code"], "left")
        rejected_df = invalid_df.drop("lookup", "code")
        overwrite_table(
            rejected_df,
            table.companion("rejected"),
            "Records kept out, with the reason.",
        )
        clean_df = enriched_df.select(
            "level", *SERIES_TYPES, "state_name", "record_count"
        )
        overwrite_table(
            clean_df, table, "All levels, typed, with one row per region and period."
        )
    return table.read()


_LEVEL_RECORDS = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, * REPLACE (CAST(region_code AS VARCHAR) AS region_code)
        FROM (SELECT {terms.typed_select_list(select_types(get_series_types(level), *SERIES_TYPES))},
                     {"row_pos" if level == "zip" else "0"} AS place,
                     {terms.cast_cell("county_code", "bigint") if level == "zip" else "NULL"} AS county
              FROM {level}_series)"""
    for level in LEVELS
)

CLEAN_SERIES_BUILD_SQL = f"""
    WITH records AS (
        SELECT *, count(*) OVER keyed AS record_count FROM ({_LEVEL_RECORDS})
        WHERE region_code IS NOT NULL AND period_end IS NOT NULL
        WINDOW keyed AS (PARTITION BY level, region_code, period_end)
        QUALIFY place = max(place) OVER keyed),
    settled AS (
        FROM (SELECT DISTINCT * FROM records)
        QUALIFY count(*) OVER (PARTITION BY level, region_code, period_end) = 1),
    states AS (
        SELECT unnest(['zip', 'county']) AS level,
               CAST({terms.cast_cell("county_code", "bigint")} AS VARCHAR) AS code, state_name
        FROM county_crosswalk UNION ALL SELECT 'city', city_key, state_name FROM city_crosswalk)
    SELECT level, {", ".join(SERIES_TYPES)},
           (SELECT min(nullif(state_name, '')) FROM states WHERE states.level = settled.level
            AND code = if(settled.level = 'zip', county::VARCHAR, region_code)) AS state_name,
           record_count
    FROM settled"""


def county_revision_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build and return the county version history in two batches: 2022, then later deliveries."""
    workspace = Workspace(spark, archive)
    lines_df = read_archived_lines(spark, archive, COUNTY_LINES, spread=True)
    is_before_cutoff = expr(f"arrived_at < TIMESTAMP_NTZ '{NEW_YEAR}'")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        table = workspace.table("county_versions")
        update_version_history(
            table, parse_json_lines(lines_df.filter(batch_filter)), MEASURES_BY_MONTH
        )
    audit_columns = ["valid_from", "valid_to", "source_file"]
    return table.read().select(
        *MEASURES_BY_MONTH.keys, "version_number", *MEASURES, *audit_columns
    )


COUNTY_REVISION_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT {terms.typed_select_list(MEASURES_BY_MONTH.types, terms.JSON_CELL)},
               arrived_at, line_pos, file_name
        FROM {terms.JSON_RECORDS}),
    openings AS (
        FROM changes WHERE region_code IS NOT NULL AND period_end IS NOT NULL
        WINDOW keyed AS (PARTITION BY region_code, period_end ORDER BY arrived_at, line_pos)
        QUALIFY row_number() OVER keyed = 1
             OR {" OR ".join(f"{measure} IS DISTINCT FROM lag({measure}) OVER keyed" for measure in MEASURES)})
    SELECT region_code, period_end, row_number() OVER keyed AS version_number,
           {", ".join(MEASURES)}, arrived_at AS valid_from, lead(arrived_at) OVER keyed AS valid_to,
           file_name AS source_file
    FROM openings
    WINDOW keyed AS (PARTITION BY region_code, period_end ORDER BY arrived_at, line_pos)"""


_PRICE_TYPES = select_types(
    get_series_types("zip"), "region_code", "period_end", "county_code", "median_price"
)


def zip_price_trends(spark: SparkSession, archive: str) -> DataFrame:
    """Compute year-over-year ratio, trailing 12-month mean and county rank of monthly zip prices.

    Only the latest record per zip area and month is used, since it corrects the earlier ones.
    """
    struct_fields = ", ".join(cast_columns(_PRICE_TYPES))
    monthly_df = (
        with_pushdown_barrier(
            read_archive(spark, archive, "zip_series"), typed=f"struct({struct_fields})"
        )
        .select(POSITION_COLUMN, "typed.*")
        .dropna(subset=["region_code", "period_end"])
        .groupBy("region_code", trunc("period_end", "MONTH").alias("month_start"))
        .agg(
            *(
                max_by(column, POSITION_COLUMN).alias(column)
                for column in ("county_code", "median_price")
            )
        )
    )
    trends_df = with_year_trend(
        monthly_df, "region_code", "month_start", "median_price"
    )
    trends_df = materialize(trends_df, "trends")
    ranked_df = with_rank(
        trends_df, ["county_code", "month_start"], "median_price", "county_rank"
    )
    return ranked_df.withColumnRenamed("filled_months", "priced_months")


ZIP_PRICE_TRENDS_SQL = f"""
    WITH months AS (
        SELECT region_code, CAST(date_trunc('month', period_end) AS DATE) AS month_start,
               county_code, median_price
        FROM (SELECT row_pos, {terms.typed_select_list(_PRICE_TYPES)} FROM zip_series)
        WHERE region_code IS NOT NULL AND period_end IS NOT NULL
        QUALIFY row_pos = max(row_pos) OVER (PARTITION BY region_code, month_start))
    SELECT *,
           (SELECT now.median_price / past.median_price FROM months past
            WHERE past.region_code = now.region_code AND now.median_price > 0
              AND past.month_start = now.month_start - INTERVAL 1 YEAR AND past.median_price > 0
           ) AS year_ratio,
           CAST(count(median_price) OVER twelve AS INT) AS priced_months,
           avg(median_price) OVER twelve AS trailing_mean,
           if(county_code IS NULL OR median_price IS NULL, NULL, rank() OVER county) AS county_rank
    FROM months now
    WINDOW twelve AS (PARTITION BY region_code ORDER BY month_start
                      RANGE INTERVAL 11 MONTH PRECEDING),
           county AS (PARTITION BY county_code, month_start
                      ORDER BY median_price DESC NULLS LAST)"""
