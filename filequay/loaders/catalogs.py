"""Flatten JSON catalogs (documents that list names) and overwrite their target tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from filequay.functions.paths import delivery_path
from filequay.loaders.report import REFUSED, LoadReport, log, report
from filequay.operators.audit import JSON_DOCUMENTS, with_audit
from filequay.operators.documents import (
    JSON_ARRAY,
    JSON_MAP,
    array_rows,
    map_rows,
    parse_documents,
)
from filequay.sinks.tables import Table, overwrite_table
from filequay.sources.files import get_arrival_times, read_documents

_SHAPE_HANDLERS = {
    JSON_ARRAY: (array_rows, "One row per element of the JSON lists of metric names."),
    JSON_MAP: (
        map_rows,
        "One row per level and field of the JSON maps of field names.",
    ),
}


def _overwrite_catalog(
    table: Table,
    documents_df: DataFrame,
    shape: str,
    path: str,
    skip_invalid: bool,
    comment: str,
) -> LoadReport:
    flatten, default_comment = _SHAPE_HANDLERS[shape]
    observation = Observation()
    parsed_df = parse_documents(
        documents_df.drop("file_name"), shape, strict=not skip_invalid
    )
    observed_df = parsed_df.observe(
        observation, expr("count_if(content IS NULL) AS invalid")
    )
    audited_df = with_audit(flatten(observed_df), JSON_DOCUMENTS, col("source_path"))
    n_written = overwrite_table(audited_df, table, comment or default_comment)
    return report(
        table, path, rows=n_written, skipped_documents=observation.get["invalid"]
    )


def load_json_array(
    table: Table,
    path: str,
    name_prefix: str = "",
    skip_invalid: bool = False,
    comment: str = "",
) -> LoadReport:
    """Overwrite the table with one ``metric`` row per element of the JSON arrays at ``path``.

    A malformed document or schema mismatch fails the load and leaves the table unchanged. With
    ``skip_invalid``, such documents are skipped and counted instead.
    """
    documents_df = read_documents(table.spark, path, name_prefix)
    return _overwrite_catalog(
        table, documents_df, JSON_ARRAY, path, skip_invalid, comment
    )


def load_json_map(
    table: Table,
    path: str,
    name_prefix: str = "",
    skip_invalid: bool = False,
    comment: str = "",
) -> LoadReport:
    """Load objects of arrays as ``level`` and ``field`` rows; see :func:`load_json_array`."""
    documents_df = read_documents(table.spark, path, name_prefix)
    return _overwrite_catalog(
        table, documents_df, JSON_MAP, path, skip_invalid, comment
    )


def refresh_json_map(
    table: Table,
    folder: str,
    name_prefix: str = "",
    arrivals_df: DataFrame | None = None,
    comment: str = "",
) -> LoadReport:
    """Overwrite the table with the latest valid release in ``folder``, if there is one.

    Releases are ordered by ``arrivals_df`` (``file_name``, ``arrived_at``; defaults to file
    modification times), then by name. Applying them sequentially would give the same result, so all
    are validated in one pass and only the latest valid one is written. The ``<name>_releases``
    table records which were rejected.
    """
    spark = table.spark
    arrivals_df = (
        get_arrival_times(spark, folder) if arrivals_df is None else arrivals_df
    )
    documents_df = read_documents(spark, folder, name_prefix)
    status_df = parse_documents(documents_df, JSON_MAP).selectExpr(
        "file_name",
        f"{delivery_path('source_path')} AS source_path",
        f"IF(content IS NULL, '{REFUSED}', 'valid') AS status",
    )
    releases_table = table.companion("releases")
    observation = Observation()
    observed_df = status_df.join(arrivals_df, "file_name", "left").observe(
        observation,
        expr(f"count_if(status = '{REFUSED}') AS refused"),
        expr(
            "max(IF(status = 'valid', struct(arrived_at, file_name, source_path), NULL))"
            ".source_path AS newest"
        ),
    )
    overwrite_table(
        observed_df,
        releases_table,
        f"The releases offered to {table.name}, valid or refused.",
    )
    if observation.get["refused"]:
        log.warning(
            "Refused %d releases; see %s",
            observation.get["refused"],
            releases_table.name,
        )
    if observation.get["newest"]:
        return load_json_map(table, observation.get["newest"], comment=comment)
    if not table.exists:
        _overwrite_catalog(
            table,
            documents_df.limit(0),
            JSON_MAP,
            folder,
            skip_invalid=True,
            comment=comment,
        )
    return report(table, folder, REFUSED, reason="There is no valid release")
