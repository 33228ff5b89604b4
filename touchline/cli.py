"""Run the library's jobs and queries.

A topic is a directory or kafka://host:port/name. A streaming job processes all available input and stops,
unless --interval is set. Restarting it with the same --checkpoint resumes from where it stopped.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.functions.clock import CLOCKS
from touchline.jobs import backfill, deliveries, season
from touchline.models import expected_goals
from touchline.plans.catalog import all_queries
from touchline.rules import DEFAULT_MATCH, DEFAULT_RULE, HOME_TEAM_ID, PressureRule
from touchline.session import build_session
from touchline.sources.match_files import MatchFolder
from touchline.sources.topics import KafkaTopic, open_topic, stream_log
from touchline.streaming import consumers, event_logs, live_tables, topology
from touchline.streaming.event_time import EventTimeMonitor
from touchline.streaming.producer import run_producer
from touchline.streaming.runner import StreamRun, await_queries
from touchline.streaming.sinks import watch_feed

Handler = Callable[[SparkSession, Namespace], None]


def _parse_window_ms(text: str) -> int | None:
    return None if text == "never" else int(text)


_RUN_OPTIONS = {
    "--output": {
        "required": True,
        "help": "folder for results; each job writes a sub-folder",
    },
    "--checkpoint": {"required": True, "help": "folder for positions and state"},
    "--interval": {
        "help": 'keep running, and look for input this often, e.g. "2 seconds"'
    },
}
_INPUT_OPTIONS = {
    "--input": {"required": True, "help": "folder of JSON match files"},
    "--manifest": {
        "help": "Parquet table that gives numbered files their match and delivery time"
    },
    "--match-from-name": {
        "action": "store_true",
        "help": "take a file's match id from its name",
    },
}
_RULE_OPTIONS = {
    "--window-ms": {
        "type": _parse_window_ms,
        "default": DEFAULT_RULE.window_ms,
        "help": "window length, or 'never'",
    },
    "--min-actions": {
        "type": int,
        "default": DEFAULT_RULE.min_actions,
        "help": "actions that raise an alert",
    },
    "--low-x": {
        "type": float,
        "default": DEFAULT_RULE.low_x,
        "help": "where the third at x = 0 ends",
    },
    "--high-x": {
        "type": float,
        "default": DEFAULT_RULE.high_x,
        "help": "where the third at x = 1 starts",
    },
    "--home-team": {
        "default": DEFAULT_RULE.home_team,
        "help": "team that attacks x = 1 in the first half",
    },
    "--clock": {"choices": list(CLOCKS), "help": "what times a window"},
}
_TOPIC_OPTIONS = {"--topic": {"required": True, "help": "the raw event topic"}}
_INSIGHT_TOPIC_OPTIONS = {
    "--insight-topic": {"required": True, "help": "the insight topic"}
}
_EVENTS_OPTIONS = {"--events": {"required": True, "help": "typed event log in Parquet"}}
_FIXTURES_OPTIONS = {
    "--fixtures": {"required": True, "help": "the schedule in Parquet"}
}
_TABLE_OPTIONS = {"--table": {"required": True, "help": "folder of the table to write"}}
_MODEL_OPTIONS = {"--model": {"required": True, "help": "folder of the saved model"}}
_HOME_ID_OPTIONS = {
    "--home-team-id": {
        "default": HOME_TEAM_ID,
        "help": "team id whose goals count as home goals",
    }
}
_DEFAULT_MATCH_OPTIONS = {
    "--default-match": {
        "default": DEFAULT_MATCH,
        "help": "key for files that name no match",
    }
}
_LOAD_OPTIONS = {
    "--quarantine": {"required": True, "help": "folder for rejected files"},
    "--load": {
        "required": True,
        "help": "name of this load; use it again only to repeat the load",
    },
}

_COMMANDS: dict[str, tuple[Handler, dict[str, dict]]] = {}


def _command(name: str, options: dict[str, dict]) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command(
    "publish", _INPUT_OPTIONS | _TOPIC_OPTIONS | _DEFAULT_MATCH_OPTIONS | _RUN_OPTIONS
)
def _handle_publish(spark: SparkSession, args: Namespace) -> None:
    """Validate match files and publish their events to the raw topic."""
    run_producer(
        _open_match_folder(spark, args),
        open_topic(spark, args.topic),
        _build_stream_run(args),
        args.default_match,
    )


_CONSUME_OPTIONS = {
    "--only": {
        "nargs": "+",
        "choices": consumers.CONSUMERS,
        "default": consumers.CONSUMERS,
    },
    "--insight-topic": {
        "help": "publish pressure alerts to this topic, in place of a text feed"
    },
    "--no-quarantine": {
        "action": "store_true",
        "help": "leave corrupt records to another process",
    },
}


@_command(
    "consume",
    _TOPIC_OPTIONS | _CONSUME_OPTIONS | _HOME_ID_OPTIONS | _RULE_OPTIONS | _RUN_OPTIONS,
)
def _handle_consume(spark: SparkSession, args: Namespace) -> None:
    """Run the score, shot, card and pressure consumers, or a subset of them."""
    insight_topic = (
        open_topic(spark, args.insight_topic) if args.insight_topic else None
    )
    consumer_args = (
        args.only,
        args.home_team_id,
        _build_pressure_rule(args),
        insight_topic,
        not args.no_quarantine,
    )
    await_queries(
        consumers.start_consumers(
            _read_record_stream(spark, args), _build_stream_run(args), *consumer_args
        ).values()
    )


@_command("insights", _INSIGHT_TOPIC_OPTIONS | _RUN_OPTIONS)
def _handle_insights(spark: SparkSession, args: Namespace) -> None:
    """Write a line for every insight on the insight topic."""
    await_queries(
        consumers.start_insight_feed(
            open_topic(spark, args.insight_topic).stream(), _build_stream_run(args)
        ).values()
    )


@_command(
    "system",
    _INPUT_OPTIONS
    | _TOPIC_OPTIONS
    | _INSIGHT_TOPIC_OPTIONS
    | _DEFAULT_MATCH_OPTIONS
    | _HOME_ID_OPTIONS
    | _RULE_OPTIONS
    | _RUN_OPTIONS,
)
def _handle_system(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from match files to the four feeds."""
    topics = (open_topic(spark, args.topic), open_topic(spark, args.insight_topic))
    # Matches in a Kafka partition share one offset sequence, so offsets cannot measure time within a match.
    rule = (
        _build_pressure_rule(args)
        if isinstance(topics[0], KafkaTopic)
        else _build_pressure_rule(args, topology.REPLAY_RULE.clock)
    )
    topology.run_system(
        _open_match_folder(spark, args),
        *topics,
        _build_stream_run(args),
        args.default_match,
        args.home_team_id,
        rule
    )


@_command(
    "watch",
    {
        "feed": {"help": "a consumer's output folder"},
        "--interval": _RUN_OPTIONS["--interval"],
    },
)
def _handle_watch(spark: SparkSession, args: Namespace) -> None:
    """Print a feed's lines to the console."""
    await_queries([watch_feed(spark, args.feed, args.interval)])


@_command("archive", _TOPIC_OPTIONS | _RUN_OPTIONS)
def _handle_archive(spark: SparkSession, args: Namespace) -> None:
    """Decode the raw topic into a typed event table partitioned by date."""
    await_queries(
        [
            event_logs.start_archive(
                _read_record_stream(spark, args), _build_stream_run(args)
            )
        ]
    )


@_command("scoreboard", _TOPIC_OPTIONS | _FIXTURES_OPTIONS | _RUN_OPTIONS)
def _handle_scoreboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each match's current score."""
    await_queries(
        [
            live_tables.start_scoreboard(
                _read_record_stream(spark, args),
                _read_fixtures(spark, args),
                _build_stream_run(args),
            )
        ]
    )


@_command("sessions", _TOPIC_OPTIONS | _RUN_OPTIONS)
def _handle_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each match's feed activity sessions."""
    await_queries(
        [
            live_tables.start_sessions(
                _read_record_stream(spark, args), _build_stream_run(args)
            )
        ]
    )


@_command("follow-ups", _TOPIC_OPTIONS | _INSIGHT_TOPIC_OPTIONS | _RUN_OPTIONS)
def _handle_follow_ups(spark: SparkSession, args: Namespace) -> None:
    """Join insights to the shots that followed them."""
    insights_df = open_topic(spark, args.insight_topic).stream()
    await_queries(
        [
            event_logs.start_follow_ups(
                insights_df, _read_record_stream(spark, args), _build_stream_run(args)
            )
        ]
    )


@_command("activity", _EVENTS_OPTIONS | _RUN_OPTIONS)
def _handle_activity(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each match's activity over a one-minute sliding window."""
    await_queries(
        [
            live_tables.start_activity(
                stream_log(spark, args.events, schemas.EVENTS_SCHEMA),
                _build_stream_run(args),
            )
        ]
    )


@_command("dedupe", _EVENTS_OPTIONS | _RUN_OPTIONS)
def _handle_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a typed event log."""
    await_queries(
        [
            event_logs.start_deduplicated_log(
                _read_event_stream(spark, args), _build_stream_run(args)
            )
        ]
    )


_EVENT_TIME_OPTIONS = {
    "--lateness-ms": {
        "type": int,
        "default": EventTimeMonitor.lateness_ms,
        "help": "how long to wait for stragglers",
    },
    "--flush": {
        "action": "store_true",
        "help": "the input has ended: process what is held back",
    },
}


@_command(
    "event-time", _EVENTS_OPTIONS | _EVENT_TIME_OPTIONS | _RULE_OPTIONS | _RUN_OPTIONS
)
def _handle_event_time(spark: SparkSession, args: Namespace) -> None:
    """Detect pressure in an out-of-order typed event log."""
    monitor = EventTimeMonitor(
        spark, _build_stream_run(args), _build_pressure_rule(args), args.lateness_ms
    )
    await_queries([monitor.start(_read_event_stream(spark, args))])
    if args.flush:
        monitor.flush()


@_command(
    "backfill", _EVENTS_OPTIONS | _TABLE_OPTIONS | _HOME_ID_OPTIONS | _RULE_OPTIONS
)
def _handle_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of all four feeds from a typed event log."""
    backfill.rebuild_feeds(
        _read_events(spark, args),
        args.table,
        args.home_team_id,
        _build_pressure_rule(args),
    )


@_command("validate", _INPUT_OPTIONS | _LOAD_OPTIONS)
def _handle_validate(spark: SparkSession, args: Namespace) -> None:
    """Count match files by status, and quarantine those that cannot be published."""
    match_folder = _open_match_folder(spark, args)
    validation_df = deliveries.validate_documents(
        match_folder.read(), args.quarantine, args.load, match_folder.label
    )
    validation_df.groupBy("status").count().show()


@_command("empty-files", _INPUT_OPTIONS | _LOAD_OPTIONS)
def _handle_empty_files(spark: SparkSession, args: Namespace) -> None:
    """Quarantine zero-byte match files, which the other jobs skip."""
    match_folder = _open_match_folder(spark, args)
    print(
        deliveries.validate_documents(
            match_folder.empty_files(), args.quarantine, args.load, match_folder.label
        ).count()
    )


@_command("merge", _INPUT_OPTIONS | _TABLE_OPTIONS | _LOAD_OPTIONS)
def _handle_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge match files into the table of each match's current events."""
    match_folder = _open_match_folder(spark, args)
    deliveries.merge_documents(
        match_folder.read(), args.table, args.quarantine, args.load, match_folder.label
    )


@_command(
    "season",
    _EVENTS_OPTIONS
    | _TOPIC_OPTIONS
    | _INPUT_OPTIONS
    | _FIXTURES_OPTIONS
    | _TABLE_OPTIONS,
)
def _handle_season(spark: SparkSession, args: Namespace) -> None:
    """Merge a typed event log, the raw topic and match files into one season archive."""
    match_folder = _open_match_folder(spark, args)
    source_dfs = (
        _read_events(spark, args),
        open_topic(spark, args.topic).read(),
        match_folder.read(),
    )
    season.build_season_archive(
        *source_dfs, _read_fixtures(spark, args), args.table, match_folder.label
    )


@_command("fit-shots", _EVENTS_OPTIONS | _MODEL_OPTIONS)
def _handle_fit_shots(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the expected-goals model."""
    expected_goals.fit_expected_goals(
        expected_goals.build_shot_features(_read_events(spark, args))
    ).save(args.model)


@_command("rate-shots", _EVENTS_OPTIONS | _MODEL_OPTIONS | _TABLE_OPTIONS)
def _handle_rate_shots(spark: SparkSession, args: Namespace) -> None:
    """Rate shots with a saved expected-goals model."""
    shots_df = expected_goals.build_shot_features(_read_events(spark, args))
    expected_goals.rate_shots(shots_df, PipelineModel.load(args.model)).write.parquet(
        args.table
    )


@_command("rate-live-shots", _TOPIC_OPTIONS | _MODEL_OPTIONS | _RUN_OPTIONS)
def _handle_rate_live_shots(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw topic and rate each shot alert with a saved expected-goals model."""
    await_queries(
        consumers.start_rated_shots(
            _read_record_stream(spark, args), args.model, _build_stream_run(args)
        ).values()
    )


_QUERY_OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder with the tables"},
    "--table": {
        "help": "write the result to this new Parquet folder, in place of showing its first rows"
    },
}


@_command("query", _QUERY_OPTIONS)
def _handle_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.table:
        result_df.write.parquet(args.table)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    args.handler(SparkSession.getActiveSession() or build_session(), args)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.output, args.checkpoint, args.interval)


def _build_pressure_rule(
    args: Namespace, default_clock: str = DEFAULT_RULE.clock
) -> PressureRule:
    thresholds = (args.window_ms, args.min_actions, args.low_x, args.high_x)
    return PressureRule(
        *thresholds, home_team=args.home_team, clock=args.clock or default_clock
    )


def _open_match_folder(spark: SparkSession, args: Namespace) -> MatchFolder:
    return MatchFolder(spark, args.input, args.manifest, args.match_from_name)


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.topic).stream()


def _read_fixtures(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FIXTURES_SCHEMA).parquet(args.fixtures)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.EVENTS_SCHEMA).parquet(args.events)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read all new files as one micro-batch. The job sorts it by ``seq``, so file order does not matter."""
    return stream_log(spark, args.events, schemas.EVENTS_SCHEMA, bounded=False)
