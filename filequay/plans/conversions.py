"""Convert a CSV source to the loader input formats: CSV parts, JSON Lines or XML lines.

Cell values keep their original text representation. Rows are written without a shuffle unless
``num_files`` is set, which repartitions them into that many files.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.json_text import build_json_object
from filequay.functions.sql import quote
from filequay.layout import make_names_unique
from filequay.loaders.report import log
from filequay.operators.chunking import split_round_robin
from filequay.operators.inference import observe_type_masks
from filequay.session import temporary_work
from filequay.sinks.exports import write_csv_chunks, write_xml_lines
from filequay.sources.csv_files import (
    Header,
    parse_csv_cells,
    infer_fields,
    read_csv_chunks,
    read_csv_records,
    read_header,
)
from filequay.sources.csv_types import TypeSample, sample_column_types
from filequay.sources.files import read_lines
from filequay.storage import Storage


@dataclass
class Conversion:
    """Conversion result. ``source_rows`` is counted during the write, ``target_rows`` lazily."""

    path: str
    source_rows: int
    read: Callable[[], DataFrame]
    types: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def target_rows(self) -> int:
        return self.read().count()

    def report_counts(self) -> "Conversion":
        """Log the source and target row counts."""
        log.info(
            "%s: %d rows from %d records", self.path, self.target_rows, self.source_rows
        )
        return self


@contextmanager
def _open_source(
    spark: SparkSession, source: str, target: str
) -> Iterator[tuple[DataFrame, Header]]:
    """Yield the source's records and header after checking that it does not overlap ``target``."""
    storage = Storage(spark)
    source_prefix, target_prefix = (
        storage.qualified(path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The source {source} and the target {target} overlap")
    with temporary_work(spark):
        header = read_header(spark, source)
        yield read_csv_records(spark, source, header), header


def _observe_record_count(
    df: DataFrame, num_files: int | None = None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    output_df = df.repartition(num_files) if num_files else df
    return output_df.observe(observation, expr("count(*) AS records")), observation


def split_csv(
    spark: SparkSession,
    source: str,
    target: str,
    parts: int = 4,
    infer_types: bool = False,
) -> Conversion:
    """Split records round-robin, in file order, into CSV parts at ``target/part_id=<n>``.

    Existing parts are overwritten. With ``infer_types``, column types are inferred during the
    write and saved as a DDL string in ``target/_schema.ddl`` for downstream readers.
    """
    with _open_source(spark, source, target) as (raw_df, header):
        columns = make_names_unique(header.names) if infer_types else []
        observation = Observation()
        type_sample = (
            sample_column_types(raw_df, len(columns), source)
            if infer_types
            else TypeSample([])
        )
        flagged_df = raw_df.withColumn(
            "__may_widen", expr(type_sample.may_widen("record"))
        )
        parts_df = split_round_robin(
            parse_csv_cells(flagged_df, header, "__may_widen"), parts
        )
        observed_df = observe_type_masks(parts_df, columns, observation, "__may_widen")
        write_csv_chunks(observed_df.drop("__may_widen"), target, parts)
    types = dict(zip(columns, type_sample.types(observation.get["masks"])))
    if infer_types:
        schema = ", ".join(
            f"{quote(name)} {cell_type}" for name, cell_type in types.items()
        )
        Storage(spark).create_text(f"{target}/_schema.ddl", schema)
    return Conversion(
        target,
        observation.get["records"],
        lambda: read_csv_chunks(spark, target),
        types,
    )


def csv_to_jsonl(
    spark: SparkSession,
    source: str,
    target: str,
    replace: bool = True,
    num_files: int | None = None,
    hints: Mapping[str, str] | None = None,
) -> Conversion:
    """Write one JSON object per record, with inferred numeric columns as JSON numbers.

    Columns typed as ``string`` in ``hints`` remain strings even if they contain only digits. With
    ``replace=False``, files are appended to ``target``. File names are unique to each write, so a
    stream reading that directory picks up every export.
    """
    with _open_source(spark, source, target) as (raw_df, header):
        parsed_df = parse_csv_cells(raw_df, header)
        fields = infer_fields(raw_df, header, source)
        types = {
            name: inferred.cell_type
            for name, inferred in zip(parsed_df.columns, fields)
        }
        types |= {
            name: "string" for name in types if (hints or {}).get(name) == "string"
        }
        observed_df, observation = _observe_record_count(parsed_df, num_files)
        json_df = observed_df.selectExpr(f"{build_json_object(types)} AS value")
        json_df.write.mode("overwrite" if replace else "append").text(target)
    return Conversion(
        target, observation.get["records"], lambda: read_lines(spark, target), types
    )


def csv_to_xml_lines(
    spark: SparkSession,
    source: str,
    target: str,
    escape: bool = True,
    num_files: int | None = None,
) -> Conversion:
    """Write one ``<row>`` element per record, overwriting existing output.

    Without ``escape``, each line break in a cell produces an extra output line.
    """
    with _open_source(spark, source, target) as (raw_df, header):
        observed_df, observation = _observe_record_count(
            parse_csv_cells(raw_df, header), num_files
        )
        write_xml_lines(observed_df, target, escape)
    return Conversion(
        target, observation.get["records"], lambda: read_lines(spark, target)
    )
