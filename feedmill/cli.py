"""CLI with one subcommand per job or report. Options are derived from function signatures."""

import argparse
import datetime
import inspect
import logging
import signal
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill import schemas
from feedmill.functions.rules import RuleError
from feedmill.jobs import (
    count_tables,
    current_tweets,
    distinct_sketches,
    erasure,
    quote_tables,
    raw_table,
    staged_files,
    staged_loads,
    topic_repair,
)
from feedmill.models import source_classifier, symbol_peers, themes, volume_forecast
from feedmill.plans.catalog import run_plan
from feedmill.reports import (
    cashtags,
    deliveries,
    hashtags,
    keywords,
    prices,
    staging,
    tweets,
)
from feedmill.reports import counts as count_reports
from feedmill.reports.feed import connection_health
from feedmill.reports.retweets import retweet_cascades
from feedmill.session import build_session
from feedmill.sources.staging import read_staged_files
from feedmill.sources.tables import (
    SchemaMismatchError,
    create_view,
    read_days,
    read_table,
    superseded_folders,
)
from feedmill.sources.topics import open_topic
from feedmill.streaming import (
    counts,
    export,
    feed,
    monitoring,
    staged_prices,
    template,
    warehouse,
)
from feedmill.streaming.running import StreamJob, StreamRun, Until

COMMANDS: tuple[Callable, ...] = (
    feed.watch_feed,
    feed.publish_feed,
    feed.route_feed,
    feed.route_feed_by_expression,
    feed.publish_under_changing_rule,
    export.export_tweets,
    export.deduplicate_messages,
    counts.count_sources,
    counts.count_panes,
    counts.count_sliding,
    counts.rank_sources,
    counts.find_sessions,
    counts.total_sources,
    template.launch_count_template,
    warehouse.run_tweet_flow,
    monitoring.find_trends,
    monitoring.measure_publish_delay,
    staged_prices.merge_staged_files,
    staged_loads.load_prices,
    staged_loads.load_tweets,
    staged_files.validate_files,
    staged_files.load_files,
    staged_files.recover_long_prices,
    raw_table.append_backlog,
    raw_table.compact_tweets,
    current_tweets.seed_keyed_tweets,
    current_tweets.upsert_tweets,
    current_tweets.write_latest_versions,
    erasure.erase_tweets,
    distinct_sketches.write_daily_sketches,
    distinct_sketches.estimate_distinct,
    topic_repair.quarantine_deliveries,
    topic_repair.replay_dead_letters,
    topic_repair.audit_lateness,
    topic_repair.replay_tweets,
    topic_repair.republish_lost,
    count_tables.recount_windows,
    count_tables.correct_counts,
    count_tables.fill_outages,
    count_tables.roll_up_counts,
    quote_tables.screen_quotes,
    quote_tables.upsert_quotes,
    quote_tables.write_price_versions,
    connection_health,
    deliveries.lateness_losses,
    deliveries.compare_clocks,
    deliveries.member_census,
    deliveries.backlog_by_minute,
    deliveries.latency_quantiles,
    deliveries.redeliveries,
    deliveries.loss_funnel,
    count_reports.reconcile_counts,
    count_reports.outage_report,
    count_reports.volume_spikes,
    staging.staging_buckets,
    tweets.totals_by_source_and_language,
    tweets.version_families,
    retweet_cascades,
    keywords.backtest_rules,
    keywords.suggest_keywords,
    keywords.frequent_terms,
    hashtags.top_hashtags,
    hashtags.central_hashtags,
    cashtags.prices_before_mentions,
    cashtags.buzz_and_returns,
    prices.fill_calendar,
    prices.missing_ranges,
    prices.prices_known_at,
    prices.rolling_stats,
    prices.monthly_bars,
    prices.worst_drawdowns,
    prices.correlations,
    prices.top_movers,
    source_classifier.train_source_model,
    source_classifier.predict_sources,
    volume_forecast.forecast_volume,
    symbol_peers.cluster_symbols,
    themes.daily_themes,
    create_view,
    superseded_folders,
    run_plan,
)

# Maps each table parameter name used by the commands to its schema.
TABLE_PARAMETERS = {
    "responses": schemas.FEED_RESPONSE,
    "rules": schemas.STREAM_RULE,
    "expressions": schemas.RULE_EXPRESSION,
    "notices": schemas.DELETION_NOTICE,
    "dead_letters": schemas.DEAD_LETTER,
    "tweets": schemas.RAW_TWEET,
    "counts": schemas.SOURCE_COUNT,
    "quotes": schemas.QUOTE,
    "versions": quote_tables.PRICE_VERSION,
    "objects": schemas.STAGED_OBJECT,
    "sketches": distinct_sketches.DAILY_SKETCH,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new session. Ctrl-C or SIGTERM stops it; streams can then be resumed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", level=logging.CRITICAL
    )
    logging.getLogger("feedmill").setLevel(logging.INFO)
    spark = build_session(options.local_cores, dict(options.conf))
    # PySpark's own signal handler calls into the JVM, which fails while blocked on a job.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    try:
        run_command(spark, options)
    except KeyboardInterrupt:
        sys.exit("feedmill: stopped")
    except (template.ParameterError, RuleError, SchemaMismatchError) as error:
        sys.exit(f"feedmill: {error}")
    finally:
        for query in spark.streams.active:
            query.stop()
        spark.stop()


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected command, then await its streaming job or save or print its result."""
    parameters = inspect.signature(options.function).parameters.values()
    result = options.function(
        **{p.name: _resolve_argument(spark, p, options) for p in parameters}
    )
    if isinstance(result, StreamJob):
        result.wait()
    elif isinstance(result, DataFrame) and options.save_as:
        result.write.parquet(options.save_as)
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, list):
        for line in result:
            print(line)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "feedmill", description="Tweet and price jobs on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_make_key_value_parser(str),
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            _add_options(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-as", help="new Parquet folder for the returned rows"
            )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is SparkSession:
        return
    if annotation is StreamRun:
        _add_stream_options(subparser)
    elif annotation is DataFrame and parameter.name == "objects":
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(flag, help="table with one row per staged file")
        source_group.add_argument(
            "--pattern", help="path pattern over real staging folders"
        )
    elif annotation is DataFrame:
        subparser.add_argument(flag, required=True, help="table or topic to read")
        if parameter.name == "tweets":
            subparser.add_argument(
                "--days",
                nargs=2,
                metavar=("FIRST", "LAST"),
                type=datetime.date.fromisoformat,
                help="read only these UTC days of a table that is stored by day",
            )
    elif annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **_get_argparse_kwargs(annotation))
    else:
        help_text = "default: %(default)s"
        subparser.add_argument(
            flag,
            default=parameter.default,
            help=help_text,
            **_get_argparse_kwargs(annotation),
        )


def _add_stream_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("how to run the stream")
    group.add_argument(
        "--checkpoint", required=True, help="shared folder; reuse it to resume"
    )
    group.add_argument(
        "--until", type=Until, choices=list(Until), default=StreamRun.until
    )
    group.add_argument(
        "--batch-limit", type=int, help="most files or records per micro-batch"
    )
    group.add_argument("--trigger-seconds", type=int, default=StreamRun.trigger_seconds)
    group.add_argument(
        "--disorder-seconds",
        type=lambda text: None if text == "any" else int(text),
        default=StreamRun.disorder_seconds,
        help="how long windows wait for input out of order, or 'any'; default: %(default)s",
    )


def _get_argparse_kwargs(annotation) -> dict:
    """Return the `add_argument` kwargs for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Mapping:
        return {
            "type": _make_key_value_parser(type_args[0]),
            "nargs": "+",
            "metavar": "KEY=VALUE",
        }
    if origin in (tuple, Sequence):
        return {"type": type_args[0], "nargs": "+"}
    converters = {
        datetime.date: datetime.date.fromisoformat,
        datetime.datetime: _utc_time,
    }
    return {"type": converters.get(annotation, annotation)}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if annotation is StreamRun:
        return StreamRun(
            **{name: getattr(options, name) for name in StreamRun.__annotations__}
        )
    value = getattr(options, parameter.name)
    if annotation is DataFrame and parameter.name == "deliveries":
        return open_topic(spark, value).read()
    if annotation is DataFrame and value is None:
        return read_staged_files(spark, options.pattern)
    if annotation is DataFrame and parameter.name == "tweets" and options.days:
        return read_days(spark, value, schemas.RAW_TWEET, *options.days)
    if annotation is DataFrame:
        return read_table(spark, value, TABLE_PARAMETERS[parameter.name])
    if typing.get_origin(annotation) is Mapping:
        return dict(value)
    return tuple(value) if isinstance(value, list) else value


def _make_key_value_parser(key_type: type) -> Callable[[str], tuple]:
    def key_and_value(text: str) -> tuple:
        key, value = text.split("=", 1)
        return key_type(key), value

    return key_and_value


def _utc_time(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)
