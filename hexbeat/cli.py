"""Command-line interface. Run ``python -m hexbeat <command> --help`` for details on each command."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hexbeat.jobs import corrections, exports, ingest, report, town_reports
from hexbeat.operators.tiles import build_vector_tiles
from hexbeat.queries import inputs
from hexbeat.queries.catalog import catalog
from hexbeat.session import build_session
from hexbeat.sources.tables import SCHEMAS, read_incidents, read_vocabulary, read_zones
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Store
from hexbeat.streaming import charts, updates, zones
from hexbeat.streaming.feeds import read_table_stream

ZONE_STREAMS = {
    "zone-counts": zones.start_zone_counts,
    "change-alerts": zones.start_change_alerts,
    "zone-episodes": zones.start_zone_episodes,
}
STREAMS = (
    *ZONE_STREAMS,
    "chart-counts",
    "release-series",
    "update-intake",
    "corrected-series",
)

FOLDER_HELP = {
    "data": "folder of Parquet tables",
    "downloads": "landing folder of CSV downloads",
    "layers": "landing folder of shapefiles",
    "updates": "Parquet files with one batch of updates",
    "feed": "folder in which the stream's files land",
    "store": "folder of the stored tables",
    "output": "folder to publish under",
}


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed files and publish map, chart and summary data in every language."""
    print(
        report.run_report(
            spark,
            args.downloads,
            args.layers,
            read_vocabulary(spark, args.data),
            args.output,
        )
    )


def run_town_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed files and publish each town's own report."""
    vocabulary = read_vocabulary(spark, args.data)
    print(
        town_reports.run_town_reports(
            spark, args.downloads, args.layers, vocabulary, args.output
        )
    )


def run_ingest_downloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the records of new CSV downloads to a store."""
    ingest.ingest_downloads(spark, args.downloads, args.store)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace each publisher's stored incidents with its newest readable release."""
    ingest.refresh_releases(spark, args.downloads, args.store)


def run_ingest_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load shapefiles into one zone table."""
    ingest.ingest_layers(spark, args.layers, args.store)


def run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of updates to stored incidents and zone counts, which the first run loads."""
    store = Store(spark, args.store)
    zone_index = ShapeIndex(read_zones(spark, args.data))
    corrections.load_incidents(store, read_incidents(spark, args.data), zone_index)
    corrections.apply_updates(
        store,
        spark.read.schema(SCHEMAS["incident_updates"]).parquet(args.updates),
        zone_index,
    )


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a store's tables without their replaced rows, and print the one subfolder that is still in use."""
    store = Store(spark, args.store)
    store.compact()
    print(*store.live_folders())


def run_tiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the counted zones as vector tile files for a static web server."""
    zone_layer = read_zones(spark, args.data)
    vocabulary = read_vocabulary(spark, args.data)
    tiles = build_vector_tiles(
        inputs.counts(spark, args.data), zone_layer, vocabulary, args.zooms
    )
    print(exports.publish_tileset(tiles, args.output))


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current as files land."""
    _start_stream(spark, args).awaitTermination()


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    sink_args = args.store, args.interval
    if args.name == "release-series":
        return charts.start_release_series(spark, args.feed, *sink_args)
    if args.name == "update-intake":
        return updates.start_update_intake(
            read_table_stream(spark, "incident_updates", args.feed), *sink_args
        )
    if args.name == "corrected-series":
        stream_df = read_table_stream(spark, "incident_updates", args.feed)
        return updates.start_corrected_series(
            read_incidents(spark, args.data), stream_df, *sink_args
        )
    stream_df = read_table_stream(spark, "incidents", args.feed)
    if args.name == "chart-counts":
        return charts.start_chart_counts(stream_df, *sink_args)
    return ZONE_STREAMS[args.name](
        stream_df, ShapeIndex(read_zones(spark, args.data)), *sink_args
    )


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or publish all of them as Parquet."""
    result = catalog()[args.name].run(spark, args.data)
    if args.output:
        print(exports.publish_table(result, args.output))
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hexbeat", description="Incident analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=FOLDER_HELP[option]
            )
        return subparser

    add_command("report", run_report, "downloads", "layers", "data", "output")
    add_command(
        "town-reports", run_town_reports, "downloads", "layers", "data", "output"
    )
    add_command("ingest-downloads", run_ingest_downloads, "downloads", "store")
    add_command("refresh", run_refresh, "downloads", "store")
    add_command("ingest-layers", run_ingest_layers, "layers", "store")
    add_command("correct", run_correct, "data", "updates", "store")
    add_command("compact", run_compact, "store")
    add_command("tiles", run_tiles, "data", "output").add_argument(
        "--zooms", type=int, nargs="+", required=True
    )
    stream = add_command("stream", run_stream, "feed", "store")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--data",
        help="folder with the zones or starting incidents, for the streams that need them",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream stops once it has caught up",
    )
    query = add_command("query", run_query, "data")
    query.add_argument("name", choices=sorted(catalog()), metavar="name")
    query.add_argument("--output", help=FOLDER_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "stream"
        and args.name in (*ZONE_STREAMS, "corrected-series")
        and not args.data
    ):
        parser.error(f"the stream {args.name} needs --data")
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28}{query.purpose}")
        return
    logging.basicConfig(level=logging.WARNING)
    args.run(build_session(args.master), args)
