"""Load a folder of unknown files by detecting their format and inferring their schema."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, monotonically_increasing_id
from pyspark.sql.types import DataType, StructType, VariantType

from filequay.functions.paths import delivery_path
from filequay.functions.sql import literal, quote
from filequay.layout import Field, plan_fields
from filequay.loaders.csv_tables import RefusedSource, load_csv
from filequay.loaders.feeds import (
    CSV_TYPED,
    build_feed_definition,
    load_parsed,
    conform_lines,
    write_lines,
)
from filequay.loaders.report import LoadReport, get_load_key, report
from filequay.operators.audit import JSON_FEED, new_run_id
from filequay.operators.documents import JSON_ARRAY, assemble_lines, parse_documents
from filequay.operators.file_kinds import (
    CSV_LINES,
    CSV_MULTILINE,
    JSON_DOCUMENT,
    JSON_LINES,
    detect_file_formats,
)
from filequay.operators.inference import collect_types, infer_json_types
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_row_number
from filequay.operators.records import IS_RECORD, cell_by_name_expr, parse_json_lines
from filequay.session import materialize, temporary_work, new_work_folder
from filequay.sinks.tables import Table
from filequay.sources.files import parse_csv_files, read_lines

# A JSON document is parsed as a single value in one task, so larger documents are rejected.
MAX_DOCUMENT_BYTES = 2**29


def _infer_nested_types(parsed_df: DataFrame, names: list[str]) -> dict[str, DataType]:
    """Infer the full types of keys that hold objects or arrays.

    Only their values are written out for Spark's JSON schema inference, which excludes malformed
    lines. Values with keys that differ only in case cannot be structs and fall back to variant.
    """
    if not names:
        return {}
    spark = parsed_df.sparkSession
    folder = new_work_folder(spark, "nested")
    cell_exprs = ", ".join(cell_by_name_expr(literal(name)) for name in names)
    (
        parsed_df.filter(IS_RECORD)
        .selectExpr(f"posexplode(array({cell_exprs})) AS (place, cell)")
        .filter("cell IS NOT NULL")
        .selectExpr("place", """concat('{"value":', cell, '}')""")
        .write.partitionBy("place")
        .text(folder)
    )
    types = {}
    for index, name in enumerate(names):
        try:
            schema = spark.read.json(f"{folder}/place={index}").schema
        except AnalysisException as exc:
            if exc.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            schema = StructType()
        types[name] = (
            schema["value"].dataType if schema.names == ["value"] else VariantType()
        )
    return types


def _documents_to_lines(lines_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Collapse each valid document to one line, or one per array element; keep all other lines."""
    lines_df = lines_df.withColumn("delivery", expr(delivery_path("source_file")))
    doc_lines_df = lines_df.join(documents_df, "delivery", "left_semi")
    numbered_df = with_row_number(
        doc_lines_df, ["source_file", "split_start", "place"], "line_pos"
    )
    is_array = "startswith(ltrim(' \\t', document), '[')"
    arrays_df = assemble_lines(numbered_df, ["delivery"]).selectExpr(
        "delivery", f"IF({is_array}, document, concat('[', document, ']')) AS document"
    )
    valid_df = materialize(
        parse_documents(arrays_df, JSON_ARRAY).filter("content IS NOT NULL"), "valid"
    )
    elements_df = valid_df.selectExpr(
        "delivery AS source_file", "explode(content) AS line_text"
    )
    remaining_df = lines_df.join(
        lookup_side(valid_df.select("delivery")), "delivery", "left_anti"
    )
    return remaining_df.select(elements_df.columns).union(elements_df.fillna("null"))


def _load_nested_json(table: Table, folder: str, lines_df: DataFrame) -> LoadReport:
    run_id = new_run_id()
    parsed_df = parse_json_lines(lines_df.select("source_file", "line_text"))
    types = collect_types(infer_json_types(parsed_df))
    nested_types = _infer_nested_types(
        parsed_df, [name for name in types if types[name] in ("struct", "array")]
    )
    fields = plan_fields(dict.fromkeys(types, "string"), added_by=run_id)

    def cast_field(field: Field) -> Column:
        """Cast to the inferred type without validation, since inference covered every value."""
        text = col(quote(field.column))
        name = field.source
        return (
            from_json(text, nested_types[name])
            if name in nested_types
            else text.cast(types[name])
        )

    strings_df = conform_lines(parsed_df, fields, keep_empty=True)
    typed_df = strings_df.withColumns(
        {field.column: cast_field(field) for field in fields}
    )
    stored_types = dict(typed_df.dtypes)
    fields = [
        replace(field, stored_type=stored_types[field.column]) for field in fields
    ]
    table.define(
        build_feed_definition(
            table, typed_df, fields, "JSON records under their inferred types."
        )
    )
    n_written, n_rejected = write_lines(
        table, get_load_key(table, folder), typed_df, JSON_FEED, run_id
    )
    return report(table, folder, rows=n_written, rejected_lines=n_rejected)


def load_unknown_layout(table: Table, folder: str) -> LoadReport:
    """Create a table from CSV or JSON files, inferring the type of every column.

    Each file's format is detected from all its lines. CSV columns are the union of all headers.
    JSON may be line-delimited, or documents holding an object or an array of objects; nested values
    become structs and arrays at any depth. Malformed lines go to ``<name>_rejected``.

    Raises :class:`RefusedSource` if the folder has both CSV and JSON records. Multiline CSV cannot
    be validated line by line, so it is loaded or rejected as a whole by ``load_csv``.
    """
    if table.exists:
        raise ValueError(f"{table.full_name} already has a layout")
    with temporary_work(table.spark):
        lines_df = read_lines(table.spark, folder).withColumn(
            "place", monotonically_increasing_id()
        )
        csv_df = parse_csv_files(lines_df)
        formats_df = lookup_side(detect_file_formats(csv_df))
        largest_by_format = dict(
            formats_df.groupBy("kind")
            .agg(expr("max(struct(bytes, delivery))"))
            .collect()
        )
        json_formats = largest_by_format.keys() & {JSON_LINES, JSON_DOCUMENT}
        if json_formats and largest_by_format.keys() & {CSV_LINES, CSV_MULTILINE}:
            examples = sorted(
                f"{file.delivery} is {fmt}"
                for fmt, file in largest_by_format.items()
                if fmt
            )
            raise RefusedSource(f"The folder mixes formats: {'; '.join(examples)}")
        if CSV_MULTILINE in largest_by_format:
            return load_csv(table, folder)
        if not json_formats:
            return load_parsed(table, folder, csv_df.drop("place"), CSV_TYPED)
        if largest_doc := largest_by_format.get(JSON_DOCUMENT):
            if largest_doc.bytes > MAX_DOCUMENT_BYTES:
                raise RefusedSource(
                    f"{largest_doc.delivery} is too large for one JSON document"
                )
            lines_df = _documents_to_lines(
                lines_df, formats_df.filter(col("kind") == JSON_DOCUMENT)
            )
        return _load_nested_json(table, folder, lines_df)


def _walk_fields(
    path: list[str], data_type: DataType
) -> Iterator[tuple[list[str], DataType]]:
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_fields([*path, field.name], field.dataType)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the path, type, non-null count and total row count of each column and struct field."""
    columns = [
        (path, data_type) for path, data_type in _walk_fields([], df.schema) if path
    ]
    stat_exprs = (
        f"named_struct('column_path', {literal('.'.join(path))}, "
        f"'data_type', {literal(data_type.simpleString())}, "
        f"'filled_rows', count({'.'.join(map(quote, path))}))"
        for path, data_type in columns
    )
    stats_df = df.selectExpr(
        f"array({', '.join(stat_exprs)}) AS figures", "count(*) AS table_rows"
    )
    return stats_df.selectExpr("inline(figures)", "table_rows")
