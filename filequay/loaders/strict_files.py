"""Load CSV files against the first file's schema, accepting or rejecting each file as a whole.

All files are validated in one pass and the valid ones are written in another, so the number of
Spark jobs does not grow with the number of files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from filequay.functions.paths import delivery_name
from filequay.functions.sql import literal, literal_array
from filequay.layout import EXTRA_FIELDS, Field, plan_fields
from filequay.loaders.feeds import MALFORMED_LINE, TYPE_MISMATCH
from filequay.loaders.report import LOADED, get_load_key, report
from filequay.operators.audit import CSV_PARTS, with_audit
from filequay.operators.inference import collect_types, infer_csv_line_types
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_row_number
from filequay.operators.records import IS_RECORD
from filequay.operators.storing import map_records_to_fields
from filequay.sinks.tables import Definition, Table
from filequay.sources.files import get_arrival_times, parse_csv_files, read_lines


def _infer_header_fields(file_lines: DataFrame) -> list[Field]:
    """Return a field with an inferred type for each header column, including duplicate names."""
    parsed = parse_csv_files(file_lines)
    header = parsed.select("names").first()
    types = collect_types(infer_csv_line_types(parsed, ignore_repeated_headers=False))
    return plan_fields([(name, types[name]) for name in header.names] if header else [])


def _deduplicate_fields(fields: list[Field]) -> list[Field]:
    names = [field.source for field in fields]
    return [
        field
        for index, field in enumerate(fields)
        if names.index(field.source) == index
    ]


def _validate_files(parsed: DataFrame, fields: list[Field]) -> DataFrame:
    """Return each file's ``status``: the first validation check it fails, or ``loaded``."""
    expected_header = literal_array(field.source for field in fields)
    check_exprs = [
        "file_name AS __file",
        f"names <> {expected_header} AS __differs",
        "kind AS __kind",
    ]
    checked = map_records_to_fields(parsed, _deduplicate_fields(fields), check_exprs)
    status = f"""CASE WHEN bool_or(__differs) THEN 'header_differs'
                      WHEN bool_or(__kind = 'broken') THEN '{MALFORMED_LINE}'
                      WHEN bool_or({EXTRA_FIELDS} IS NOT NULL) THEN '{TYPE_MISMATCH}'
                      ELSE '{LOADED}' END AS status"""
    return checked.groupBy(col("__file").alias("file_name")).agg(expr(status))


def load_csv_files_strictly(
    table: Table, folder: str, arrival_times: DataFrame | None = None
) -> DataFrame:
    """Load the valid files in ``folder`` and return ``file_name``, ``part_id`` and ``status``.

    ``part_id`` ranks files by ``arrival_times`` (``file_name``, ``arrived_at``; defaults to the
    modification times), then by name. The first file determines the header and types of a new
    table. Reloading the folder replaces its rows.
    """
    spark = table.spark
    arrival_times = (
        get_arrival_times(spark, folder) if arrival_times is None else arrival_times
    )
    file_order = with_row_number(arrival_times, ["arrived_at", "file_name"])
    file_order = file_order.selectExpr("file_name", "CAST(rn AS INT) AS part_id")
    lines = read_lines(spark, folder).withColumn(
        "file_name", expr(delivery_name("source_file"))
    )
    fields = table.fields
    if not table.exists and (first_file := file_order.filter("part_id = 1").first()):
        fields = _infer_header_fields(
            lines.filter(f"file_name = {literal(first_file.file_name)}")
        )

    parsed = parse_csv_files(lines)
    file_statuses = lookup_side(
        file_order.join(_validate_files(parsed, fields), "file_name", "right")
    )
    accepted = parsed.join(file_statuses, "file_name").filter(
        f"status = '{LOADED}' AND {IS_RECORD}"
    )
    lineage = ["source_file", "part_id AS __part"]
    records = map_records_to_fields(accepted, _deduplicate_fields(fields), lineage)
    rows = with_audit(
        records,
        CSV_PARTS,
        col("source_file"),
        "source_file",
        tags={"part_id": col("__part")},
    ).drop(EXTRA_FIELDS, "__part")
    table.ensure(
        Definition(rows.schema, "Records of the CSV files that were sound.", fields)
    )
    report(table, folder, rows=table.write_load(get_load_key(table, folder), rows))
    return file_statuses
