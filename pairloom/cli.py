"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pairloom.jobs import matching
from pairloom.jobs.match_store import MatchStore
from pairloom.jobs.pairing import run_pairing, time_layouts
from pairloom.jobs.resumable import ResumableMatch
from pairloom.operators.features import sets_of, vectors_of
from pairloom.plans.layouts import DEFAULT_GROUPS, SCHEMES
from pairloom.queries.catalogue import discover_queries
from pairloom.session import build_session
from pairloom.sources.lines import LINE_FORMATS
from pairloom.sources.sinks import FORMATS, WRITE_MODES
from pairloom.sources.synthetic import (
    DEFAULT_RECORD_COUNT,
    DEFAULT_RECORD_SIZE,
    synthetic_records,
)
from pairloom.streaming.job import StreamJob
from pairloom.streaming.matching import (
    CatalogMatches,
    LiveMatchTable,
    WatchAlerts,
    WindowMatches,
)
from pairloom.streaming.totals import DailyReducerLoad, LiveSparseVectors

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAM_JOBS = (
    "watch",
    "catalog",
    "window",
    "match-table",
    "reducer-load",
    "sparse-vectors",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. On an invalid value or path, print the error and return exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pairloom").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"pairloom {args.command}", args.master), args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"pairloom: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "pairloom", description="Pair records and find similar items."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for path_arg in path_args:
            sub.add_argument(path_arg)
        return sub

    pair = add_command("pair", _run_pair)
    compare = add_command("compare", _run_compare)
    pair.add_argument("scheme", choices=SCHEMES)
    pair.add_argument("--buckets", help="new folder for the gathered buckets")
    compare.add_argument("--schemes", nargs="+", choices=SCHEMES, default=SCHEMES)
    for sub in (pair, compare):
        sub.add_argument(
            "size", nargs="?", type=int, default=DEFAULT_RECORD_SIZE, help="letters"
        )
        sub.add_argument(
            "count", nargs="?", type=int, default=DEFAULT_RECORD_COUNT, help="records"
        )
        sub.add_argument(
            "group_count", nargs="?", type=int, default=DEFAULT_GROUPS, help="groups"
        )
        sub.add_argument("--groups", type=int, help="the group count, by name")
        sub.add_argument(
            "--prime", type=int, help="else the largest whose square divides count"
        )
        sub.add_argument("--seed", type=int, default=42)
        sub.add_argument(
            "--records", help="Parquet table of record_id and payload to use instead"
        )

    sets = add_command("match-sets", _match_sets, "input", "output")
    vectors = add_command("match-vectors", _match_vectors, "input", "output")
    for sub, threshold in ((sets, 0.8), (vectors, 0.9)):
        sub.add_argument("--threshold", type=float, default=threshold)
        sub.add_argument("--variant", choices=matching.VARIANTS, default="optimized")
        sub.add_argument("--format", choices=LINE_FORMATS, default="text")

    sub = add_command("match-texts", _match_texts, "input", "output")
    sub.add_argument("--threshold", type=float, default=0.8)
    sub.add_argument("--id", default="doc_id")
    sub.add_argument("--text", default="text")

    dense = add_command("match-dense", _match_dense, "input", "output")
    dense.add_argument("--format", choices=FORMATS, default="parquet")
    dense.add_argument("--mode", choices=WRITE_MODES, default="error")
    resumable = add_command("match-resumably", _match_resumably, "input", "output")
    resumable.add_argument(
        "--units", type=int, default=4, help="units of work in the whole job"
    )
    resumable.add_argument(
        "--max-units", type=int, help="stop after this many in this run"
    )
    for sub in (dense, resumable):
        sub.add_argument("--threshold", type=float, required=True)
        sub.add_argument("--dimensions", type=int, required=True)
        sub.add_argument("--id", default="item_id")
        sub.add_argument("--vector", default="embedding")

    sub = add_command("update-matches", _update_matches, "store")
    sub.add_argument("--threshold", type=float, default=0.8)
    sub.add_argument(
        "--catalog", help="Parquet table of item_id and tokens, to fill a new store"
    )
    sub.add_argument("--changes", help="Parquet table of changes to merge")

    sub = add_command("stream", _run_stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("input", help="folder in which Parquet files arrive")
    sub.add_argument("output")
    sub.add_argument(
        "--against", help="Parquet table of saved searches, or the catalog"
    )
    sub.add_argument("--threshold", type=float, default=0.8)
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--every", help="such as '1 minute'; by default stop when the input runs dry"
    )

    sub = add_command("query", _run_query)
    sub.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    sub.add_argument("folder")
    sub.add_argument(
        "--output", help="new folder for the result; by default a few rows are shown"
    )
    return parser


def _run_pair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy records to the keys of a layout, gather them, and report the cost."""
    run = run_pairing(
        _generate_records(spark, args), args.scheme, _get_group_count(args), args.prime
    )
    print(run.describe())
    if args.buckets:
        print(f"gather_ms: {run.write_buckets(args.buckets) * 1000:.0f}")


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Time layouts as they move every payload of the same records, and report what arrived."""
    for timing in time_layouts(
        _generate_records(spark, args), args.schemes, _get_group_count(args), args.prime
    ):
        print(timing.describe())


def _generate_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.records:
        return spark.read.parquet(args.records).select("record_id", "payload")
    return synthetic_records(spark, args.count, args.size, args.seed)


def _get_group_count(args: argparse.Namespace) -> int:
    return args.group_count if args.groups is None else args.groups


def _match_sets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match files of token sets by Jaccard score."""
    match_args = (args.input, args.output, args.threshold, args.variant, args.format)
    print(f"matches: {matching.match_set_files(spark, *match_args).count()}")


def _match_vectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match files of sparse vectors by cosine."""
    match_args = (args.input, args.output, args.threshold, args.variant, args.format)
    print(f"matches: {matching.match_vector_files(spark, *match_args).count()}")


def _match_texts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a table of texts by the words that they share."""
    texts_df = spark.read.parquet(args.input)
    matches_df = matching.match_texts(
        texts_df, args.id, args.text, args.output, args.threshold
    )
    print(f"matches: {matches_df.count()}")


def _match_dense(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a table of dense vectors by cosine."""
    source_args = (
        spark.read.parquet(args.input),
        args.id,
        args.vector,
        args.dimensions,
    )
    matches_df = matching.match_dense(
        *source_args, args.output, args.threshold, args.format, args.mode
    )
    print(f"matches: {matches_df.count()}")


def _match_resumably(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match dense vectors in stored units of work; run it again to resume."""
    vectors_df = vectors_of(
        spark.read.parquet(args.input), args.id, args.vector, args.dimensions
    )
    job = ResumableMatch(vectors_df, args.output, args.threshold, args.units)
    print(f"units done now: {job.run(args.max_units)}, left: {job.unfinished()}")


def _update_matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a stored match table from a catalog, or merge item changes into one."""
    store = MatchStore(spark, args.store, args.threshold)
    if args.catalog:
        store.load(spark.read.parquet(args.catalog), "item_id", "tokens")
    if args.changes:
        store.apply(spark.read.parquet(args.changes))
    print(f"matches: {store.matches.read().count()}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on arriving files; run it again to go on from its checkpoint."""
    job = _build_stream_job(spark, args)
    stream_df = job.feed.read(spark, args.input, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()
    print(f"rows: {job.result().count()}")


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job in ("watch", "catalog") and not args.against:
        raise ValueError(f"the {args.job} stream needs --against")
    match args.job:
        case "watch":
            searches_df = sets_of(
                spark.read.parquet(args.against), "watch_id", "tokens", "min_score"
            )
            return WatchAlerts(searches_df, args.output)
        case "catalog":
            catalog_df = sets_of(spark.read.parquet(args.against), "item_id", "tokens")
            return CatalogMatches(catalog_df, args.output, args.threshold)
        case "window":
            return WindowMatches(spark, args.output, args.threshold)
        case "match-table":
            return LiveMatchTable(spark, args.output, args.threshold)
        case "reducer-load":
            return DailyReducerLoad(spark, args.output)
        case _:
            return LiveSparseVectors(spark, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result_df = discover_queries()[args.name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
