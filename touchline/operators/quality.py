"""Data quality checks for the event log and the raw topic, and scores corrected for the issues found."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    sign,
    struct,
    when,
    zeroifnull,
)

from touchline.functions import wire
from touchline.functions.clock import utc_date
from touchline.functions.counts import count_flags
from touchline.functions.events import (
    event_digest,
    is_goal,
    is_home,
    is_type,
    has_type,
    match_key,
    alias_columns,
)
from touchline.operators.codec import decode_events
from touchline.operators.ordered import (
    KeyOrder,
    running_max,
    match_order,
    previous_row,
    total,
)
from touchline.rules import ACTION_TYPES, HOME_TEAM


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count, for each match, the data quality issues that silently affect scores, clocks and pressure alerts."""
    checks = {
        "untyped": ~has_type(),
        "no_team": col("team.name").isNull(),
        "side_conflicts": is_home() != col("team.name").eqNullSafe(HOME_TEAM),
        "odd_period": ~col("period_no").isin(1, 2),
        "unplaced": is_type(*ACTION_TYPES) & col("start_loc.x").isNull(),
        "off_pitch": ~col("start_loc.x").between(0, 1)
        | ~col("start_loc.y").between(0, 1),
        "no_clock": col("end_loc.time").isNull(),
    }
    flagged = events.select(
        "seq",
        match_key(),
        "published_at",
        *(check.alias(name) for name, check in checks.items()),
    )
    with_max_ts = match_order(events).scan(
        flagged, newest=running_max(col("published_at"))
    )
    late_count = count_if(col("published_at") < col("newest")).alias("late")
    return with_max_ts.groupBy("match_id").agg(
        count("*").alias("events"), *count_flags(*checks), late_count
    )


def topic_health(records: DataFrame) -> DataFrame:
    """Report the raw topic's volume, key skew and null or corrupt records per partition and UTC day."""
    group_keys = ["partition_no", "record_day"]
    per_key = (
        decode_events(records)
        .withColumn("record_day", utc_date("record_ts"))
        .groupBy(*group_keys, "record_key")
        .agg(
            count("*").alias("count"),
            count_if(col("status") == wire.NULL).alias("null_records"),
            count_if(col("status") == wire.CORRUPT).alias("corrupt_records"),
            F.sum(zeroifnull(octet_length("record_value"))).alias("value_bytes"),
        )
    )
    has_key = col("record_key").isNotNull()
    top_key = F.min(
        when(has_key, struct((-col("count")).alias("minus_count"), "record_key"))
    )
    return per_key.groupBy(*group_keys).agg(
        F.sum("count").alias("records"),
        F.sum(when(has_key, 0).otherwise(col("count"))).alias("keyless"),
        *(
            F.sum(name).alias(name)
            for name in ("null_records", "corrupt_records", "value_bytes")
        ),
        count("record_key").alias("matches"),
        top_key["record_key"].alias("top_key"),
        zeroifnull(-top_key["minus_count"]).alias("top_key_records"),
    )


def missing_event_ranges(events: DataFrame) -> DataFrame:
    """Find the gaps in ``event_index`` between 1 and each match's maximum index."""
    indexed = events.filter(col("match_id").isNotNull() & (col("event_index") >= 1))
    order = KeyOrder.measure(indexed, ["match_id"], ["event_index"])
    lagged = order.scan(
        indexed.select("match_id", "event_index").distinct(),
        before=previous_row("event_index"),
    )
    previous_index = zeroifnull("before.event_index")
    gaps = lagged.select(
        "match_id",
        (previous_index + 1).alias("first_missing"),
        (col("event_index") - 1).alias("last_missing"),
        (col("event_index") - 1 - previous_index).alias("missing"),
    )
    return gaps.filter(col("missing") > 0)


def with_publication_no(events: DataFrame, /, **columns: Column) -> DataFrame:
    """Return each event's ``seq``, ``match_id`` and ``columns``, with its publication number within the match key.

    A publication starts at the key's first row and at each event with index 1, unless that event has
    the same ``published_at`` as an earlier one with index 1, in which case it is a retry.
    """
    event_rows = events.select(
        "seq", match_key(), lit(True).alias("is_event"), *alias_columns(columns)
    )
    markers = (
        events.filter(col("event_index") == 1)
        .groupBy(match_key(), "published_at")
        .agg(F.min("seq").alias("seq"))
        .select("seq", "match_id", lit(False).alias("is_event"))
    )
    # Union in a marker row for each kick-off, sorted immediately before the kick-off event.
    order = match_order(events).then_by("is_event")
    lagged = order.scan(
        event_rows.unionByName(markers, allowMissingColumns=True),
        before=previous_row("is_event"),
    )
    numbered = order.scan(
        lagged, publication_no=total(col("before").isNull() | ~col("is_event"))
    )
    return numbered.filter("is_event").select(
        "seq", "match_id", "publication_no", *columns
    )


def split_reused_match_ids(events: DataFrame) -> DataFrame:
    """Split publications that share a match key and compute the score of each."""
    flags = {
        "events": lit(True),
        "goals_home": is_goal() & is_home(),
        "goals_away": is_goal() & ~is_home(),
    }
    publications = with_publication_no(events, **flags).groupBy(
        "match_id", "publication_no"
    )
    return publications.agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        *count_flags(*flags),
    )


def score_without_resends(events: DataFrame) -> DataFrame:
    """Compute each match's score before and after deduplicating resent events."""
    is_home_goal = col("home")
    is_away_goal = col("away")
    deduplicated = (
        events.filter(has_type())
        .groupBy(
            match_key(),
            event_digest(),
            (is_goal() & is_home()).alias("home"),
            (is_goal() & ~is_home()).alias("away"),
        )
        .count()
    )

    def count_with_duplicates(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    scores = deduplicated.groupBy("match_id").agg(
        count("*").alias("events"),
        F.sum(col("count") - 1).alias("resends"),
        count_with_duplicates(is_home_goal).alias("raw_home"),
        count_with_duplicates(is_away_goal).alias("raw_away"),
        count_if(is_home_goal).alias("goals_home"),
        count_if(is_away_goal).alias("goals_away"),
    )
    raw_result = sign(col("raw_home") - col("raw_away"))
    return scores.withColumn(
        "result_changed", raw_result != sign(col("goals_home") - col("goals_away"))
    )
