"""Read the records of a large CSV file in parallel, keeping them in their input splits.

A task that starts mid-file cannot tell whether it is inside a quoted cell. That depends only on
the parity of the preceding quotes, which a single counting pass computes for every split. Only
records that cross a split boundary are then moved, to the split in which they end.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from filequay.functions.csv_text import FIRST_LINE, LAST_LINE, has_odd_quotes
from filequay.functions.paths import escape_glob
from filequay.functions.sql import matches
from filequay.operators.documents import assemble_lines
from filequay.operators.lookup import lookup_side, prepare_lookup_side
from filequay.operators.numbering import with_file_split
from filequay.sources.files import recursive_reader

# Error message prefix for a record that is not valid CSV.
MALFORMED_MESSAGE = "Malformed CSV record"

# A quoted cell still open after this many bytes is treated as a stray quote and not assembled.
MAX_CELL_BYTES = 2**30


def read_records_by_split(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read each raw ``record`` in file order, with ``is_first`` marking the first in each file."""
    lines = with_file_split(
        recursive_reader(spark).text(escape_glob(path), lineSep=line_end)
    )
    lines = lines.selectExpr("*", "xxhash64(__stretch) AS split")
    metrics = Observation()
    totals = (
        "count(*) AS splits",
        "sum(toggles) AS toggles",
        "any(starts_inside) AS straddled",
    )
    splits = lookup_side(_count_quotes(lines).observe(metrics, *map(expr, totals)))

    bounds = splits.drop("before", "toggles")
    merged = "NULL"
    if metrics.get["straddled"]:
        bounds = bounds.join(
            _assemble_cross_split_records(lines, splits, line_end), "split", "left"
        )
        merged = "whole"
    bounds, is_broadcast = prepare_lookup_side(
        bounds.withColumnRenamed("split", "own_split")
    )
    # Alias the lookup side and join on a condition so that the lines keep their ``_metadata``.
    joined_df = lines.join(bounds.alias("starts"), expr("split = own_split"))
    if not is_broadcast:
        joined_df = joined_df.repartition(
            metrics.get["splits"], "split"
        ).sortWithinPartitions("__id")
    keep_line = "(NOT starts_inside OR __id >= first_toggle) AND (__id >= open_from) IS NOT TRUE"
    records = joined_df.filter(keep_line).selectExpr(
        f"IF(starts_inside AND __id = first_toggle, {merged}, value) AS record",
        "__id = first_id AS is_first",
    )
    if not metrics.get["toggles"]:
        return records
    return records.withColumn("record", _merge_multiline_records(line_end)).filter(
        "record IS NOT NULL"
    )


def _count_quotes(lines: DataFrame) -> DataFrame:
    """Compute the quote state per split. A *toggle* line opens or closes a multiline cell."""
    is_toggle = has_odd_quotes("value")
    is_valid = f"{matches('value', FIRST_LINE)} OR {matches('value', LAST_LINE)}"
    malformed_error = f"raise_error(concat('{MALFORMED_MESSAGE}: ', left(value, 200)))"
    toggle_expr = (
        f"IF({is_toggle}, IF({is_valid}, __id, {malformed_error}), NULL) AS toggle"
    )
    by_file = "PARTITION BY __stretch.path"
    unclosed_error = f"raise_error(concat('{MALFORMED_MESSAGE}: a quote stays open in ', __stretch.path))"
    open_bytes = f"__stretch.start - min(__stretch.start) OVER ({by_file}, before)"
    within_limit = f"(before % 2 = 0 OR {open_bytes} <= {MAX_CELL_BYTES})"
    quotes_closed = f"sum(toggles) OVER ({by_file}) % 2 = 0 AND {within_limit}"
    return (
        lines.selectExpr("split", "__stretch", "__id", toggle_expr)
        .groupBy("split", "__stretch")
        .agg(
            expr("min(__id) AS first_line"),
            expr("count(toggle) AS toggles"),
            expr("min(toggle) AS first_toggle"),
            expr("max(toggle) AS last_toggle"),
        )
        .selectExpr(
            "*",
            f"sum(toggles) OVER ({by_file} ORDER BY __stretch.start) - toggles AS before",
        )
        .selectExpr(
            "* EXCEPT (__stretch, first_line, last_toggle)",
            "IF((before + toggles) % 2 = 1, last_toggle, NULL) AS open_from",
            "IF(__stretch.start = 0, first_line, -1) AS first_id",
            f"IF({quotes_closed}, before % 2 = 1, {unclosed_error}) AS starts_inside",
        )
    )


def _assemble_cross_split_records(
    lines: DataFrame, splits: DataFrame, line_end: str
) -> DataFrame:
    """Reassemble each cross-split record as ``whole``, keyed by the ``split`` in which it ends.

    Within a file, such a record is identified by the cumulative toggle count at its first line.
    """
    cumulative_toggles = """CASE
        WHEN starts_inside AND (toggles = 0 OR __id <= first_toggle) THEN before
        WHEN __id >= open_from THEN before + toggles END"""
    fragments = lookup_side(
        lines.join(splits, "split")
        .selectExpr(
            "__stretch.*",
            f"{cumulative_toggles} AS record",
            "IF(starts_inside AND __id = first_toggle, split, NULL) AS split",
            "__id",
            "value",
        )
        .filter("record IS NOT NULL")
    )
    by_split = assemble_lines(
        fragments, ["path", "record", "start"], "__id", "value", line_end
    )
    records = assemble_lines(
        by_split, ["path", "record"], "start", "document", line_end
    )
    end_splits = fragments.filter("split IS NOT NULL").select("path", "record", "split")
    return records.join(end_splits, ["path", "record"]).selectExpr(
        "split", "document AS whole"
    )


def _merge_multiline_records(line_end: str) -> Column:
    """Merge each multiline ``record`` into its first line, leaving continuation lines null.

    No built-in expression can access the next row without a shuffle, so this step uses an Arrow
    UDF, and only for sources that need it.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def join_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pending = []
        for batch in batches:
            lines = pa.concat_arrays([*pending, batch])
            quote_counts = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            offsets = np.append(0, np.flatnonzero(quote_counts % 2 == 0) + 1)
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), line_end)
            record_indices = np.full(offsets[-1], -1)
            record_indices[offsets[:-1]] = np.arange(len(records))
            yield records.take(pa.array(record_indices, mask=record_indices < 0))
            pending = [lines[offsets[-1] :]]

    return arrow_udf(join_lines, "string").asNondeterministic()("record")
