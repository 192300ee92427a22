"""Row numbering, chunking and sorting queries for the large series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.cells import cast_columns, try_cast_cell
from filequay.operators.chunking import select_chunk, split_by_range, split_round_robin
from filequay.operators.numbering import with_row_number
from filequay.plans.conversions import split_csv
from filequay.plans.housing import (
    NAMED_SERIES_TYPES,
    SERIES_KEY,
    ZIP_PARTS,
    ZIP_SERIES_TYPES,
    select_types,
)
from filequay.queries.sql_terms import ROUND_ROBIN_ZIP, cast_cell, typed_select_list
from filequay.queries.workspace import POSITION_COLUMN, Workspace
from filequay.sinks.exports import write_csv_chunks, write_sorted_csv
from filequay.sources.archive import read_archive
from filequay.sources.csv_files import read_csv_cells, read_csv_chunks

_PRICE_COLUMNS = select_types(
    ZIP_SERIES_TYPES, "period_end", "region_code", "median_price"
)
_CITY_KEY = select_types(NAMED_SERIES_TYPES, *SERIES_KEY)


def _typed_keys(types: dict[str, str]) -> list[Column]:
    return [expr(try_cast_cell(name, cell_type)) for name, cell_type in types.items()]


def zip_chunk_export(spark: SparkSession, archive: str) -> DataFrame:
    """Split the zip series into four balanced CSV parts and return their rows."""
    workspace = Workspace(spark, archive)
    export = split_csv(
        spark,
        workspace.csv("zip_series"),
        workspace.output,
        ZIP_PARTS,
        infer_types=True,
    )
    return export.read().selectExpr(*cast_columns(ZIP_SERIES_TYPES), "part_id")


ZIP_CHUNK_EXPORT_SQL = (
    f"SELECT {typed_select_list(ZIP_SERIES_TYPES)}, part_id FROM {ROUND_ROBIN_ZIP}"
)


def select_one_chunk(spark: SparkSession, archive: str, part: int = 2) -> DataFrame:
    """Return one part of the zip series, e.g. for redelivery, without writing the others.

    Only row positions are sorted and assigned to parts; a semi join then selects the full records.
    """
    zip_df = read_archive(spark, archive, "zip_series")
    assignments_df = split_round_robin(
        zip_df.select(POSITION_COLUMN), ZIP_PARTS, [POSITION_COLUMN]
    )
    chunk_df = zip_df.join(
        select_chunk(assignments_df, part), POSITION_COLUMN, "left_semi"
    )
    return chunk_df.selectExpr(*cast_columns(ZIP_SERIES_TYPES))


SELECT_ONE_CHUNK_SQL = f"SELECT {typed_select_list(ZIP_SERIES_TYPES)} FROM {ROUND_ROBIN_ZIP} WHERE part_id = 2"


def file_order_row_numbers(spark: SparkSession, archive: str) -> DataFrame:
    """Number the zip series rows in file order, which cannot be derived from any CSV column."""
    zip_df = read_csv_cells(spark, Workspace(spark, archive).csv("zip_series"))
    return with_row_number(zip_df).selectExpr("rn", *cast_columns(_PRICE_COLUMNS))


FILE_ORDER_ROW_NUMBERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY row_pos) AS rn, {typed_select_list(_PRICE_COLUMNS)}
    FROM zip_series"""


def keyed_row_numbers(spark: SparkSession, archive: str) -> DataFrame:
    """Number all zip rows by county, month and position. The county key is heavily skewed."""
    key_types = select_types(ZIP_SERIES_TYPES, "county_code", "period_end")
    keys_df = read_archive(spark, archive, "zip_series").selectExpr(
        *cast_columns(key_types), POSITION_COLUMN
    )
    return with_row_number(keys_df, keys_df.columns).select(POSITION_COLUMN, "rn")


KEYED_ROW_NUMBERS_SQL = f"""
    SELECT row_pos, row_number() OVER (ORDER BY {cast_cell("county_code", "bigint")} NULLS FIRST,
                                       {cast_cell("period_end", "date")} NULLS FIRST, row_pos) AS rn
    FROM zip_series"""


def keyed_round_robin_split(spark: SparkSession, archive: str) -> DataFrame:
    """Split orders into four deterministic chunks, assigned round-robin in key order."""
    keys_df = read_archive(spark, archive, "orders").select("o_orderkey")
    return split_round_robin(keys_df, 4, ["o_orderkey"])


KEYED_ROUND_ROBIN_SPLIT_SQL = """
    SELECT o_orderkey, CAST((row_number() OVER (ORDER BY o_orderkey) - 1) % 4 + 1 AS INT) AS part_id
    FROM orders"""


def balanced_range_chunks(spark: SparkSession, archive: str) -> DataFrame:
    """Write the zip series as four nearly equal chunks in time order, to be loaded oldest first."""
    output_dir = Workspace(spark, archive).output
    period_types = select_types(ZIP_SERIES_TYPES, "period_end")
    zip_df = read_archive(spark, archive, "zip_series")
    chunks_df = split_by_range(
        zip_df, [*_typed_keys(period_types), POSITION_COLUMN], ZIP_PARTS
    )
    write_csv_chunks(chunks_df, output_dir, ZIP_PARTS)
    return read_csv_chunks(spark, output_dir).selectExpr(
        f"CAST({POSITION_COLUMN} AS BIGINT) AS {POSITION_COLUMN}",
        *cast_columns(period_types),
        "part_id",
    )


def sorted_series_export(spark: SparkSession, archive: str) -> DataFrame:
    """Export the city series sorted by region and month, and return each row's output position."""
    output_dir = Workspace(spark, archive).output
    write_sorted_csv(
        read_archive(spark, archive, "city_series"), output_dir, _typed_keys(_CITY_KEY)
    )
    numbered_df = with_row_number(
        read_csv_cells(spark, output_dir), column="sort_position"
    )
    return numbered_df.selectExpr("sort_position", *cast_columns(_CITY_KEY))


SORTED_SERIES_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY region_code NULLS FIRST, period_end NULLS FIRST)
           AS sort_position, *
    FROM (SELECT {typed_select_list(_CITY_KEY)} FROM city_series)"""
