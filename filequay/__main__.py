"""Command-line interface: ``python -m filequay --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

import filequay
from filequay.loaders.report import REFUSED, log
from filequay.plans.ingest import INGEST_MODES

_MAX_DISPLAY_ROWS = 100


def _table(spark: SparkSession, args: argparse.Namespace) -> filequay.Table:
    return filequay.Warehouse(spark, args.namespace, args.root).table(args.table)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare the landing files of the housing data set and fill its raw tables."""
    return filequay.run_ingest(
        spark,
        args.source,
        args.namespace,
        args.root,
        args.resume,
        args.only,
        args.escape_xml,
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a CSV source into CSV parts, JSON Lines or XML lines, replacing the target folder."""
    if args.to == "parts":
        conversion = filequay.split_csv(spark, args.source, args.target, args.parts)
    elif args.to == "jsonl":
        conversion = filequay.csv_to_jsonl(spark, args.source, args.target)
    else:
        conversion = filequay.csv_to_xml_lines(
            spark, args.source, args.target, not args.unescaped
        )
    conversion.report_counts()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a file or folder into a raw table in one batch."""
    loaders = {
        "csv": filequay.load_csv,
        "xml": filequay.load_xml_lines,
        "json-array": filequay.load_json_array,
        "json-map": filequay.load_json_map,
        "unknown": filequay.load_unknown_layout,
    }
    loaders[args.format](_table(spark, args), args.source)


def _load_parts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV parts, in the order given, under the first one's schema."""
    reports = filequay.load_csv_parts(_table(spark, args), args.source, args.on_rerun)
    if rejected_parts := [
        report.source for report in reports if report.status == REFUSED
    ]:
        sys.exit(f"Refused parts: {', '.join(rejected_parts)}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files that have landed in a folder since the last run."""
    stream = filequay.stream_json if args.format == "json" else filequay.stream_csv
    stream(_table(spark, args), args.source, evolve=args.evolve).run(
        full_refresh=args.full_refresh
    )


def _get_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the newest files below a folder."""
    return filequay.file_manifest(spark, args.source).orderBy(
        "modified_at", ascending=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filequay", description=filequay.__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job, writes_tables: bool = False, source_nargs: str | None = None
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", nargs=source_nargs)
        if writes_tables:
            subparser.add_argument("--namespace", required=True)
            subparser.add_argument(
                "--root", help="folder of the tables; default: the namespace's"
            )
        return subparser

    ingest = add_command("ingest", _ingest, writes_tables=True)
    ingest.add_argument("--resume", action="store_true", help="finish the last run")
    ingest.add_argument(
        "--only", nargs="+", choices=list(INGEST_MODES), metavar="TABLE"
    )
    ingest.add_argument("--escape-xml", action="store_true")

    convert = add_command("convert", _convert)
    convert.add_argument("target")
    convert.add_argument("--to", choices=["parts", "jsonl", "xml"], required=True)
    convert.add_argument("--parts", type=int, default=4)
    convert.add_argument(
        "--unescaped", action="store_true", help="copy cells into XML as they are"
    )

    load = add_command("load", _load, writes_tables=True)
    formats = ["csv", "xml", "json-array", "json-map", "unknown"]
    load.add_argument("--format", choices=formats, default="unknown")

    load_parts = add_command(
        "load-parts", _load_parts, writes_tables=True, source_nargs="+"
    )
    rerun_modes = ["replace", "append", "resume"]
    load_parts.add_argument("--on-rerun", choices=rerun_modes, default="replace")

    stream = add_command("stream", _stream, writes_tables=True)
    stream.add_argument("--format", choices=["json", "csv"], required=True)
    stream.add_argument(
        "--evolve", action="store_true", help="add a column for each new name"
    )
    stream.add_argument("--full-refresh", action="store_true")

    for table_parser in (load, load_parts, stream):
        table_parser.add_argument("--table", required=True)
    add_command("manifest", _get_manifest)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result = args.job(filequay.get_session(args.master), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


if __name__ == "__main__":
    main()
