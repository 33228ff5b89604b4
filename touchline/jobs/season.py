"""Build the season archive: deduplicated events for all fixtures, from the event log, raw topic and match files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from touchline.functions.events import (
    event_digest,
    is_goal,
    is_home,
    is_type,
    has_type,
    side,
)
from touchline.jobs.deliveries import LabelTransform, as_given, parse_keyed_documents
from touchline.operators import codec
from touchline.operators.clubs import select_fixture_clubs
from touchline.operators.documents import (
    filter_accepted,
    explode_document_events,
    get_rejected_documents,
)
from touchline.operators.joins import join_lookup
from touchline.schemas import EVENT_JSON_KEYS
from touchline.sources import files


def build_season_archive(
    events: DataFrame,
    records: DataFrame,
    documents: DataFrame,
    fixtures: DataFrame,
    archive_path: str,
    label: LabelTransform = as_given,
) -> None:
    """Atomically replace the archive at ``archive_path`` with a new version containing four tables.

    ``events`` holds each fixture's distinct events that have a type, with their competition, side, club,
    ``source`` and number of ``copies``. For match files, only each match's latest delivery is used.
    ``set_aside`` holds events with no matching fixture. ``corrupt_records`` and ``rejected_documents`` hold
    input that failed to parse or has no ``match_id``, along with its raw text.
    """
    spark = events.sparkSession

    def write_tables(version_path: str) -> None:
        decoded = files.materialize(
            codec.decode_events(records).drop("record_value"), "records"
        )
        parsed = parse_keyed_documents(documents, label)
        codec.corrupt(decoded).write.parquet(f"{version_path}/corrupt_records")
        get_rejected_documents(parsed).write.parquet(
            f"{version_path}/rejected_documents"
        )

        sources = {
            "log": events,
            "topic": codec.to_event_log(decoded),
            "files": _get_latest_events(parsed),
        }
        typed_events = reduce(
            DataFrame.unionByName,
            (
                df.select("match_id", *EVENT_JSON_KEYS, lit(name).alias("source"))
                for name, df in sources.items()
            ),
        ).filter(has_type())
        join_lookup(
            typed_events, fixtures.select("match_id"), ["match_id"], "anti"
        ).write.parquet(f"{version_path}/set_aside")
        _deduplicate_events(
            join_lookup(
                typed_events, select_fixture_clubs(fixtures), ["match_id"], "inner"
            )
        ).write.parquet(f"{version_path}/events")

    with files.scratch_scope(spark):
        files.write_table_version(spark, archive_path, write_tables)


def read_season_table(
    spark: SparkSession, archive_path: str, table: str = "events"
) -> DataFrame:
    """Read one table from the latest version of the archive."""
    return spark.read.parquet(
        f"{files.get_latest_version_path(spark, archive_path)}/{table}"
    )


def fixture_totals(archived_events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Aggregate archived events by fixture and side, with zero totals for sides that have no events."""
    aggregations = {
        "events": count("*"),
        "repeats": F.sum(col("copies") - 1),
        "shots": count_if(is_type("SHOT")),
        "goals": count_if(is_goal()),
        "players": count_distinct("from_player.id"),
    }
    totals = archived_events.groupBy("match_id", "side").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    stacked_sides = stack(
        lit(2), lit("home"), "home_club_id", lit("away"), "away_club_id"
    ).alias("side", "club_id")
    sides = select_fixture_clubs(fixtures).select(
        "match_id", "competition_id", stacked_sides
    )
    return sides.join(totals, ["match_id", "side"], "left").fillna(
        0, list(aggregations)
    )


def _get_latest_events(parsed: DataFrame) -> DataFrame:
    latest_document_id = F.max(struct("delivered_at", "document_id"))[
        "document_id"
    ].alias("document_id")
    return explode_document_events(
        parsed.join(
            filter_accepted(parsed).groupBy("match_id").agg(latest_document_id),
            "document_id",
            "semi",
        )
    )


def _deduplicate_events(fixture_events: DataFrame) -> DataFrame:
    """Deduplicate events and sort within partitions to enable data skipping by competition or match."""
    club = (
        when(is_home(), col("home_club_id"))
        .otherwise(col("away_club_id"))
        .alias("club_id")
    )
    event = struct(
        "match_id", "competition_id", side(is_home()), club, *EVENT_JSON_KEYS, "source"
    )
    preferred_event = min_by(event, "source").alias("event")
    deduplicated = fixture_events.groupBy(event_digest()).agg(
        preferred_event, count("*").alias("copies")
    )
    return deduplicated.select("event.*", "copies").sortWithinPartitions(
        "competition_id", "match_id", "event_index"
    )
