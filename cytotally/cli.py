"""Run the trial analysis, update, clean or release its tables, start a stream, query or show results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import closing
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import (
    calibration,
    cleaning,
    dashboard,
    frequencies,
    load,
    maintenance,
    publishing,
    release,
    run,
    update,
)
from cytotally.plans.cohort import Cohort
from cytotally.plans.comparison import ALPHA
from cytotally.queries import (
    analysis,
    checks,
    inference,
    loading,
    modelling,
    over_time,
    participants,
    reporting,
    steps,
    streams,
)
from cytotally.queries.tables import read_lookups
from cytotally.runtime import build_session, get_session_scratch
from cytotally.schemas import (
    AMENDMENTS,
    BASELINE_DAY,
    DELIVERY,
    FEED,
    POPULATION_LABELS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
)
from cytotally.sources import csv_files, csv_lines
from cytotally.sources.store import Store
from cytotally.streaming import monitors, tables
from cytotally.streaming.runner import Pace

_QUERY_MODULES = (
    analysis,
    reporting,
    loading,
    checks,
    participants,
    over_time,
    inference,
    modelling,
    streams,
    steps,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
UPDATES = {
    "validated-load": (load.validated_load, DELIVERY),
    "lookups": (load.extend_lookups, DELIVERY),
    "append": (maintenance.append_samples, DELIVERY),
    "reload": (maintenance.reload_samples, DELIVERY),
    "frequencies": (frequencies.refresh_frequencies, DELIVERY),
    "feed": (maintenance.merge_feed, FEED),
    "amendments": (maintenance.merge_amendments, AMENDMENTS),
}
STREAMS = {
    "frequencies": tables.stream_frequencies,
    "changes": tables.stream_baseline_changes,
    "intake": monitors.stream_daily_intake,
}
COHORT_STREAMS = {
    "head-counts": monitors.stream_head_counts,
    "responders": monitors.stream_responder_monitor,
}


def _build_cohort(options: argparse.Namespace) -> Cohort:
    return Cohort(options.condition, options.treatment, options.sample_type)


def _build_settings(options: argparse.Namespace, **kwargs) -> run.Settings:
    return run.Settings(
        cohort=_build_cohort(options),
        baseline_day=options.day,
        alpha=options.alpha,
        strict=options.strict,
        populations=tuple(options.population or POPULATIONS),
        **kwargs,
    )


def _open_complete_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    store = Store(spark, options.store)
    run.require_complete_load(store)
    return store


def _run(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = Store(spark, options.store)
    settings = _build_settings(
        options, delivery=options.delivery, single_line=options.single_line
    )
    run.run_trial(store, settings, options.stage or run.STAGE_NAMES)
    return [run.get_run_status(store, side_outputs=True)]


def _publish(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    return [
        publishing.publish(
            Store(spark, options.store), options.output, _build_settings(options)
        )
    ]


def _refresh(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    feed = spark.read.schema(FEED.schema).parquet(options.feed)
    amendments = spark.read.schema(AMENDMENTS.schema).parquet(options.amendments)
    return [
        update.update_trial(
            Store(spark, options.store), feed, amendments, _build_settings(options)
        )
    ]


def _clean(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    source = _open_complete_store(spark, options)
    target = Store(spark, options.output)
    if target.root == source.root:
        raise ValueError("The cleaned tables need a store of their own.")
    samples = source.read(SAMPLES)
    subjects = source.read(SUBJECTS)
    lookups = read_lookups(spark, options.names)
    return [
        cleaning.clean_trial(
            target, samples, subjects, lookups, _build_settings(options)
        )
    ]


def _release(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = _open_complete_store(spark, options)
    release.save_release(store, options.secret_file.read_bytes(), options.group_size)
    print(*store.paths(release.RELEASE))
    return [store.read(release.RELEASE_REPORT)]


def _correct(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = Store(spark, options.store)
    calibration.save_corrected_frequencies(
        store, spark.read.schema(FEED.schema).parquet(options.feed), options.donor
    )
    return [store.read(calibration.DAILY_FACTORS)]


def _show(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = Store(spark, options.store)
    if options.view == "frequencies":
        return [dashboard.overview_table(store)]
    if options.view == "tests":
        return [dashboard.significance_table(store, options.significant_only)]
    if options.view == "subset":
        return list(dashboard.subset_view(store).values())
    return [dashboard.population_view(store, options.view, options.significant_only)]


def _update(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store, (job, source_table) = (
        _open_complete_store(spark, options),
        UPDATES[options.job],
    )
    if source_table != DELIVERY:
        source_df = spark.read.schema(source_table.schema).parquet(options.source)
    elif options.lenient:
        source_df = load.parse_raw_lines(
            store, csv_lines.read_lines(spark, options.source)
        )
    else:
        source_df = csv_files.read_csv(
            spark, options.source, DELIVERY, options.single_line
        )
    return [job(store, source_df)]


def _export(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = _open_complete_store(spark, options)
    maintenance.export_flat(store)
    print(*store.paths(maintenance.FLAT_EXPORT))
    return []


def _stream(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    store = _open_complete_store(spark, options)
    trigger = Pace(max_files=options.max_files, interval=options.interval)
    if options.job == "deliveries":
        return [
            tables.stream_deliveries(
                store, options.source, trigger, options.single_line
            )
        ]
    if options.job in STREAMS:
        return [STREAMS[options.job](store, options.source, pace=trigger)]
    return [
        COHORT_STREAMS[options.job](
            store, options.source, store.read(SUBJECTS), _build_cohort(options), trigger
        )
    ]


def _query(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    result = QUERIES[options.name](spark, options.tables)
    if not options.output:
        return [result]
    result.write.parquet(options.output)
    return []


def build_parser() -> argparse.ArgumentParser:
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", required=True, help="folder of the tables and reports"
    )
    cohort_args = argparse.ArgumentParser(add_help=False)
    cohort_args.add_argument("--condition", default=Cohort.condition)
    cohort_args.add_argument("--treatment", default=Cohort.treatment)
    cohort_args.add_argument("--sample-type", default=Cohort.sample_type)
    report_args = argparse.ArgumentParser(
        add_help=False, parents=[store_args, cohort_args]
    )
    report_args.add_argument(
        "--day", type=int, default=BASELINE_DAY, help="the day of the subset"
    )
    report_args.add_argument("--alpha", type=float, default=ALPHA)
    report_args.add_argument("--strict", action="store_true", help="stop at bad rows")
    report_args.add_argument(
        "--population",
        action="append",
        choices=POPULATIONS,
        help="plot and test only these",
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--single-line",
        action="store_true",
        help="a line break inside a field is an error",
    )

    parser = argparse.ArgumentParser(prog="cytotally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if not given to spark-submit"
    )
    parser.add_argument("--rows", type=int, default=40, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    command = subparsers.add_parser(
        "run", parents=[report_args, csv_args], help="run or resume the analysis"
    )
    command.add_argument("--delivery", help="the flat CSV file, or a folder of them")
    command.add_argument(
        "--stage", action="append", choices=run.STAGE_NAMES, help="only this stage"
    )
    command.set_defaults(handle=_run)

    command = subparsers.add_parser(
        "publish", parents=[report_args], help="write all reports under fixed names"
    )
    command.add_argument(
        "--output", required=True, help="the folder in which other programs look"
    )
    command.set_defaults(handle=_publish)

    command = subparsers.add_parser(
        "refresh", parents=[report_args], help="merge both feeds and redo the reports"
    )
    command.add_argument(
        "--feed", required=True, help="the laboratories' messages, as Parquet"
    )
    command.add_argument(
        "--amendments", required=True, help="the registry's changes, as Parquet"
    )
    command.set_defaults(handle=_refresh)

    command = subparsers.add_parser(
        "clean", parents=[report_args], help="repair typos and redo the reports"
    )
    command.add_argument(
        "--names",
        required=True,
        help="a store or folder with the three curated lookups",
    )
    command.add_argument(
        "--output",
        required=True,
        help="the store for the cleaned tables and their reports",
    )
    command.set_defaults(handle=_clean)

    command = subparsers.add_parser(
        "release", parents=[store_args], help="write a de-identified release"
    )
    command.add_argument(
        "--secret-file", required=True, type=Path, help="the key of the pseudonyms"
    )
    command.add_argument(
        "--group-size",
        type=int,
        default=release.MIN_GROUP_SIZE,
        help="fewest subjects alike",
    )
    command.set_defaults(handle=_release)

    command = subparsers.add_parser(
        "correct", parents=[store_args], help="remove day-to-day measurement effects"
    )
    command.add_argument(
        "--feed", required=True, help="the laboratories' messages, as Parquet"
    )
    command.add_argument(
        "--donor",
        default=calibration.CONTROL_DONOR,
        help="the control donor's subject id",
    )
    command.set_defaults(handle=_correct)

    command = subparsers.add_parser(
        "show", parents=[store_args], help="print saved results"
    )
    command.add_argument(
        "view", choices=["frequencies", "tests", "subset", *POPULATION_LABELS.values()]
    )
    command.add_argument("--significant-only", action="store_true")
    command.set_defaults(handle=_show)

    command = subparsers.add_parser(
        "update", parents=[store_args, csv_args], help="change the stored tables"
    )
    command.add_argument("job", choices=UPDATES)
    command.add_argument(
        "--source",
        required=True,
        help="a CSV delivery; Parquet for feed and amendments",
    )
    command.add_argument(
        "--lenient", action="store_true", help="set unreadable lines aside"
    )
    command.set_defaults(handle=_update)

    command = subparsers.add_parser(
        "export", parents=[store_args], help="write the tables as a flat CSV"
    )
    command.set_defaults(handle=_export)

    command = subparsers.add_parser(
        "stream",
        parents=[store_args, cohort_args, csv_args],
        help="start or resume a stream",
    )
    command.add_argument("job", choices=["deliveries", *STREAMS, *COHORT_STREAMS])
    command.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    command.add_argument(
        "--interval",
        help="keep running, with batches this far apart, such as '5 minutes'",
    )
    command.add_argument("--max-files", type=int, help="files per batch")
    command.set_defaults(handle=_stream)

    command = subparsers.add_parser(
        "query",
        help="run one query, without changing its tables",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument(
        "--tables", required=True, help="a store, or a folder of <table>.parquet files"
    )
    command.add_argument("--output", help="a new folder for the result as Parquet")
    command.set_defaults(handle=_query)
    return parser


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    for result in options.handle(spark, options):
        result.show(options.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cytotally").setLevel(logging.INFO)
    with build_session(options.master) as spark, closing(get_session_scratch(spark)):
        try:
            execute(spark, options)
        except (FileNotFoundError, ValueError, SparkRuntimeException) as exc:
            raise SystemExit(f"cytotally: {exc}") from exc
