"""Streaming pipelines whose stages are connected by topics."""

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.rules import DEFAULT_MATCH, DEFAULT_RULE, HOME_TEAM_ID, PressureRule
from touchline.sources.match_files import MatchFolder
from touchline.sources.topics import Topic
from touchline.streaming.consumers import (
    CONSUMERS,
    PRESSURE,
    start_consumers,
    start_insight_feed,
)
from touchline.streaming.producer import build_producer_stages
from touchline.streaming.runner import StreamRun, run_stages

# A file's events are all published at once, so windows use the replay clock to simulate playback timing.
REPLAY_RULE = replace(DEFAULT_RULE, clock="replay")


def run_insight_chain(
    records_df: DataFrame,
    insights: Topic,
    run: StreamRun,
    rule: PressureRule = DEFAULT_RULE,
) -> None:
    """Detect pressure and publish it to ``insights``; then read only that topic and render it as a feed."""
    run_stages(
        run,
        lambda: start_consumers(
            records_df, run, [PRESSURE], rule=rule, insights=insights
        ).values(),
        lambda: start_insight_feed(insights.stream(), run).values(),
    )


def run_system(
    input_folder: MatchFolder,
    events: Topic,
    insights: Topic,
    run: StreamRun,
    default_match: str = DEFAULT_MATCH,
    home_team_id: str = HOME_TEAM_ID,
    rule: PressureRule = REPLAY_RULE,
) -> None:
    """Run the full pipeline: match file ingestion into the raw topic, its four consumers, and the insight feed."""
    run_stages(
        run,
        *build_producer_stages(input_folder, events, run, default_match),
        lambda: start_consumers(
            events.stream(), run, CONSUMERS, home_team_id, rule, insights
        ).values(),
        lambda: start_insight_feed(insights.stream(), run).values(),
    )
