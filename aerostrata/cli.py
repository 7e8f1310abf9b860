"""Collect weather and air-quality forecasts, refine them, and report on them."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerostrata.catalog import AREAS, get_all_queries, get_queries
from aerostrata.feeds import STANDARD_FEEDS
from aerostrata.plans import hourly, landing, resumable, silver, takeover
from aerostrata.plans.gold import ReportRules, read_findings
from aerostrata.plans.lake import Lake
from aerostrata.session import get_spark
from aerostrata.sources.tables import (
    RESPONSES_SCHEMA,
    SCHEMAS,
    collect_feed_definitions,
)
from aerostrata.sources.transports import HttpTransport, RecordedTransport
from aerostrata.streaming.inbox import run_available_now
from aerostrata.streaming.layers import refresh_job

# The cities that are polled unless others are given: name, latitude and longitude.
DEFAULT_CITIES = [
    ("Kyiv", 50.450, 30.524),
    ("Sevastopol", 44.616, 33.525),
    ("Donetsk", 48.015, 37.802),
]

_MAX_DISPLAY_ROWS = 50


def run(options: argparse.Namespace) -> None:
    """Fetch all feeds for all cities and update every layer. Schedule this once an hour."""
    lake = _build_lake(options)
    cities = lake.spark.createDataFrame(DEFAULT_CITIES, SCHEMAS["cities"])
    if options.cities:
        cities = lake.spark.read.schema(SCHEMAS["cities"]).parquet(options.cities)
    transport = HttpTransport(tasks=options.fetch_tasks)
    if options.recorded:
        transport = RecordedTransport(_read_responses(lake.spark, options.recorded))
    run_at = options.run_at or _gmt(datetime.now(UTC).isoformat(timespec="hours"))
    answers = hourly.run_hour(
        lake, cities, run_at, transport, options.strict, _rules(options)
    )
    answers.groupBy("feed", "status").count().show()
    _show_findings(lake, [run_at.date()])


def process(options: argparse.Namespace) -> None:
    """Take recorded responses, or a folder of JSON documents, through all four layers."""
    lake = _build_lake(options)
    if options.responses:
        responses = _read_responses(lake.spark, options.responses)
    else:
        folder = options.json_folder
        responses = landing.import_json_folder(
            lake.spark, folder, options.dates, options.escaped
        )
    hourly.process_responses(
        lake, responses, options.dates, options.strict, _rules(options)
    )


def adopt(options: argparse.Namespace) -> None:
    """Take over the landing and silver folders of a single-machine installation."""
    skipped = takeover.import_lake(
        _build_lake(options), options.landing, options.silver, _rules(options)
    )
    print(f"Skipped {skipped.count()} files outside the layout")


def extend(options: argparse.Namespace) -> None:
    """Fill an optional feed's columns in stored silver from its bronze table."""
    lake = _build_lake(options)
    feed = {feed.name: feed for feed in lake.merged_feeds}[options.feed]
    silver.add_optional_feed(lake, feed, lake.bronze(feed).read())


def rebuild(options: argparse.Namespace) -> None:
    """Rebuild all layers, taking each run from the rawest one that still holds it."""
    hourly.rebuild_history(_build_lake(options), options.dates, _rules(options))


def backfill(options: argparse.Namespace) -> None:
    """Recompute silver and the reports for a range of dates from stored bronze."""
    hourly.backfill(
        _build_lake(options), options.first, options.last, rules=_rules(options)
    )


def resume(options: argparse.Namespace) -> None:
    """Recompute silver and the reports for all dates, in steps that survive a stop."""
    lake = _build_lake(options)
    bronze = [lake.bronze(feed).read() for feed in lake.merged_feeds]
    ledger = resumable.Ledger(lake.spark, options.ledger)
    steps = resumable.bronze_to_gold(
        lake, bronze, ledger, options.dates_per_step, _rules(options)
    )
    for layer, dates in steps:
        print(f"Finished {layer} from {dates[0]} to {dates[-1]}")


def refresh(options: argparse.Namespace) -> None:
    """Bring all layers up to date with the response files that have arrived in a folder."""
    job = refresh_job(
        _build_lake(options), f"{options.lake}/refresh", options.inbox, _rules(options)
    )
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def findings(options: argparse.Namespace) -> None:
    """Show the published findings of some dates of a lake."""
    _show_findings(_build_lake(options), options.dates)


def query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, and show or store its result."""
    result = get_all_queries()[options.name](_get_spark_session(), options.tables)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def queries(_: argparse.Namespace) -> None:
    """List the named queries and what they are for."""
    for area in AREAS:
        print(area)
        for name, function in get_queries(area).items():
            print(f"  {name}: {function.__doc__}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aerostrata", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, about = function.__name__, function.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.set_defaults(command=function)
        return added

    lake, rules, strict = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="root folder of the four layers")
    lake.add_argument("--feeds", help="Parquet table of feed, url and indicators")
    lake.add_argument(
        "--required", nargs="+", help="feeds that an hour needs to reach silver"
    )
    lake.add_argument(
        "--optional", nargs="*", help="feeds that add columns; by default all others"
    )
    rules.add_argument(
        "--latest-runs-only",
        action="store_true",
        help="report each city's last run of a date",
    )
    rules.add_argument(
        "--null-label", help="band for missing wind speeds and temperatures"
    )
    strict.add_argument("--strict", action="store_true", help="fail on any bad input")

    sub = command(run, lake, rules, strict)
    sub.add_argument(
        "--cities", help="Parquet table of city_name, latitude and longitude"
    )
    sub.add_argument(
        "--run-at", type=_gmt, help="start of the run; by default the current hour"
    )
    sub.add_argument(
        "--recorded", help="answer from this table of responses instead of by HTTP"
    )
    sub.add_argument(
        "--fetch-tasks", type=int, default=8, help="tasks that send requests"
    )

    sub = command(process, lake, rules, strict)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of responses")
    source.add_argument(
        "--json-folder", help="folder of <date>/<feed>/<city>.json files"
    )
    sub.add_argument(
        "--escaped", action="store_true", help="the file names hold %%XX escapes"
    )
    sub.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="by default all"
    )

    sub = command(adopt, lake, rules)
    sub.add_argument(
        "--landing", required=True, help="folder of <date>/<feed>/<city>.json files"
    )
    sub.add_argument(
        "--silver", required=True, help="folder of <date>/<uuid>.parquet files"
    )

    command(extend, lake).add_argument("feed")

    sub = command(rebuild, lake, rules)
    sub.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="by default all"
    )

    sub = command(backfill, lake, rules)
    sub.add_argument("first", type=date.fromisoformat)
    sub.add_argument("last", type=date.fromisoformat)

    sub = command(resume, lake, rules)
    sub.add_argument(
        "--ledger", required=True, help="folder that records this job's progress"
    )
    sub.add_argument("--dates-per-step", type=int, default=31)

    sub = command(refresh, lake, rules)
    sub.add_argument(
        "--inbox", required=True, help="folder in which Parquet responses arrive"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    command(findings, lake).add_argument("dates", type=date.fromisoformat, nargs="+")

    sub = command(query)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="as listed by 'queries'"
    )
    sub.add_argument("--tables", required=True, help="folder of the input tables")
    sub.add_argument("--out", help="new folder for the whole result, as Parquet")

    command(queries)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_spark()


def _build_lake(options: argparse.Namespace) -> Lake:
    spark = _get_spark_session()
    feeds = STANDARD_FEEDS
    if options.feeds:
        feeds = tuple(
            collect_feed_definitions(
                spark.read.schema(SCHEMAS["feeds"]).parquet(options.feeds)
            )
        )
    roles = {"required": options.required, "optional": options.optional}
    given = {role: tuple(names) for role, names in roles.items() if names is not None}
    return Lake.under(spark, options.lake, feeds, **given)


def _rules(options: argparse.Namespace) -> ReportRules:
    return ReportRules(options.latest_runs_only, options.null_label)


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def _gmt(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _show_findings(lake: Lake, dates: Sequence[date]) -> None:
    per_date = (
        read_findings(lake.gold).filter(col("ds").isin(list(dates))).orderBy("ds")
    )
    per_date.show(len(dates), truncate=False, vertical=True)
