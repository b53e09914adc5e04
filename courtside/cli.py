"""The command line: ``courtside <command> --help`` describes each command."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.formulas import DEFAULT_EXPONENT
from courtside.jobs import available_jobs, parse_job_arguments, job_parameters
from courtside.league import LEAGUE_TABLES, StoredLeague
from courtside.plans.leaders.refresh import WEEKLY_LEADERS, refresh_leaders
from courtside.plans.leaders.report import DEFAULT_SEASON, report_lines, format_report
from courtside.plans.leaders.weekly import find_weekly_leaders
from courtside.plans.loading.corrections import apply_corrections
from courtside.plans.loading.load import get_expected_columns, load_sources
from courtside.plans.loading.publish import publish_league
from courtside.plans.prediction.matchups import (
    PREDICTIONS,
    predict_game,
    with_prediction_text,
)
from courtside.plans.profiling.summaries import preview_sources, summarize_sources
from courtside.scratch import removed_afterwards
from courtside.session import build_session
from courtside.sources.csv_files import csv_sources
from courtside.sources.drops import drop_sources
from courtside.sources.jdbc import SqlDatabase
from courtside.sources.raw import Sources, parquet_sources, read_source
from courtside.sources.schemas import SOURCE_COLUMNS, SourceColumns
from courtside.sources.store import Store
from courtside.sources.warehouse import CatalogDatabase
from courtside.streaming import box_scores, requests, results, standings
from courtside.streaming.feeds import read_feed
from courtside.views import register_league

# JDBC credentials are taken from these environment variables, which keeps them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "COURTSIDE_JDBC_USER",
    "password": "COURTSIDE_JDBC_PASSWORD",
}

# Each streaming job with the feeds that it reads.
STREAMS = {
    "box_score_load": (box_scores.start_box_score_load, ["games_details"]),
    "weekly_leaders": (box_scores.start_weekly_leaders, ["games_details"]),
    "team_ratings": (results.start_team_ratings, ["games"]),
    "score_check": (results.start_score_check, ["games", "games_details"]),
    "matchup_predictions": (requests.start_matchup_predictions, ["matchups"]),
    "latest_standings": (standings.start_latest_standings, ["ranking"]),
}

APPENDED_TABLES = (
    *LEAGUE_TABLES,
    PREDICTIONS,
    box_scores.LOAD_LOG,
    results.RECEIVED_GAMES,
    results.RECEIVED_LINES,
)

_MAX_DISPLAY_ROWS = 200


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load teams, players, games and box scores into five keyed tables; stored rows are never changed."""
    store = _create_store(spark, options)
    _show(
        load_sources(
            _create_sources(spark, options, get_expected_columns(store)),
            store,
            verify=options.verify,
        )
    )
    return 0


def correct(spark: SparkSession, options: argparse.Namespace) -> int:
    """Let later versions of box-score lines replace the stored ones, and refresh the stored leaders, if any."""
    database = _create_database(spark, options)
    delivery = _create_sources(spark, options, get_expected_columns(database))(
        "games_details"
    )
    replacements = apply_corrections(database, delivery)
    if database.has_table(WEEKLY_LEADERS):
        refresh_leaders(database, delivery)
    print(f"Lines replaced: {replacements.count()}")
    return 0


def compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite the small files that many loads or stream batches have appended as few, sorted ones."""
    database = _create_database(spark, options)
    for table in filter(database.has_table, APPENDED_TABLES):
        database.compact(table)
    return 0


def publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy a loaded league to a SQL database, with its keys; rows that are there already are skipped."""
    publish_league(
        StoredLeague(_create_database(spark, options)), _create_store(spark, options)
    )
    return 0


def leaders(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report the most productive players of each week of a season."""
    text = format_report(
        report_lines(
            find_weekly_leaders(spark, _create_store(spark, options), options.season)
        )
    )
    if options.output:
        text.write.text(options.output)
    else:
        for (line,) in text.toLocalIterator():
            print(line)
    return 0


def predict(spark: SparkSession, options: argparse.Namespace) -> int:
    """Predict one game; the teams may come from different seasons."""
    matchup = (
        options.home_season,
        options.home_team,
        options.away_season,
        options.away_team,
    )
    prediction = predict_game(
        spark, _create_store(spark, options), *matchup, options.exponent
    )
    answer = with_prediction_text(prediction).first()
    if answer is None:
        print(f"No prediction: {prediction.first()['status']}", file=sys.stderr)
        return 1
    print(answer["win_text"], answer["score_text"], sep="\n")
    return 0


def sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run Spark SQL on the five loaded tables; yearweek, pythagorean and log5 are available as functions."""
    register_league(spark, StoredLeague(_create_store(spark, options)))
    _write_or_show(spark.sql(options.query), options.output)
    return 0


def profile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Preview the five raw sources and summarize their columns."""
    sources = _create_sources(spark, options)
    previews = preview_sources(spark, sources).select("table_name", "place", "row_text")
    _write_or_show(previews, options.output and f"{options.output}/previews")
    _write_or_show(
        summarize_sources(spark, sources),
        options.output and f"{options.output}/columns",
    )
    return 0


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the ready-made jobs on a folder of Parquet sources."""
    job = available_jobs()[options.job]
    _write_or_show(
        job(spark, options.data_dir, **parse_job_arguments(job, options.set)),
        options.output,
    )
    return 0


def stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Keep tables current from Parquet files arriving in <feed_dir>/<source>."""
    start, feeds = STREAMS[options.job]
    streams = [
        read_feed(spark, f"{options.feed_dir}/{source}", source) for source in feeds
    ]
    start(*streams, _create_database(spark, options), options.every).awaitTermination()
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with removed_afterwards(spark):
        return options.command(spark, options)


def _create_sources(
    spark: SparkSession,
    options: argparse.Namespace,
    columns: SourceColumns = SOURCE_COLUMNS,
) -> Sources:
    if options.format == "parquet":
        return parquet_sources(spark, options.data_dir)
    if options.format == "drops":
        return drop_sources(read_source(spark, options.data_dir, "drop_lines"), columns)
    return csv_sources(spark, options.data_dir, columns)


def _create_database(
    spark: SparkSession, options: argparse.Namespace
) -> CatalogDatabase:
    return CatalogDatabase(spark, options.database, options.location)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.jdbc_url is None:
        return _create_database(spark, options)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return SqlDatabase(spark, options.jdbc_url, credentials, namespace=options.database)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    files, catalog, jdbc, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    files.add_argument(
        "data_dir",
        nargs="?",
        default=".",
        help="folder of the sources (default: the current one)",
    )
    files.add_argument("--format", choices=("csv", "parquet", "drops"), default="csv")
    catalog.add_argument(
        "--database",
        default="league",
        help="database or SQL namespace (default: %(default)s)",
    )
    catalog.add_argument(
        "--location",
        help="the database's folder (default: in Spark's warehouse folder)",
    )
    jdbc.add_argument(
        "--jdbc-url", help="use this SQL database instead of Spark's catalog"
    )
    output.add_argument(
        "--output", help="write to this new folder instead of the screen"
    )

    parser = argparse.ArgumentParser(
        prog="courtside", description="Basketball league analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command, *shared: argparse.ArgumentParser, **layout
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=summary,
            description=summary,
            **layout,
        )
        added.set_defaults(command=command)
        return added

    add(load, files, catalog, jdbc).add_argument(
        "--verify", action="store_true", help="check with a second pass"
    )
    add(correct, files, catalog)
    add(compact, catalog)
    add(publish, catalog).add_argument("jdbc_url")
    add(leaders, catalog, jdbc, output).add_argument(
        "--season", type=int, default=DEFAULT_SEASON
    )
    add(sql, catalog, jdbc, output).add_argument("query")
    add(profile, files, output)

    predicting = add(predict, catalog, jdbc)
    for venue in ("home", "away"):
        predicting.add_argument(f"{venue}_season", type=int)
        predicting.add_argument(
            f"{venue}_team", help="team code; case and accents do not matter"
        )
    predicting.add_argument("--exponent", type=float, default=DEFAULT_EXPONENT)

    jobs = available_jobs()
    listing = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        + "".join(f" [{each}]" for each in job_parameters(job))
        for name, job in jobs.items()
    )
    running = add(
        run,
        output,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    running.add_argument("job", choices=jobs, metavar="job")
    running.add_argument("data_dir")
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    streaming = add(stream, catalog)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("feed_dir")
    streaming.add_argument(
        "--every",
        help='keep running, at an interval such as "1 minute" (default: catch up, stop)',
    )
    return parser
