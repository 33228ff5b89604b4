"""Player statistics across all matches. Players are keyed by id; names are for display only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    min_by,
    posexplode,
    struct,
    when,
)

from touchline.functions.clock import clock_seconds, format_clock
from touchline.functions.counts import event_flags
from touchline.functions.events import has_subtype, is_type, has_type
from touchline.operators.ordered import SLICE, KeyOrder, running_row_number


def player_totals(events: DataFrame) -> DataFrame:
    """Aggregate totals per player, labelled with the player's most frequent name."""
    flag_columns = ("passes", "carries", "shots", "goals", "cards")
    metrics = ["passes", "passes_received", *flag_columns[1:]]
    typed_events = events.filter(has_type()).select(
        "match_id", "from_player", "to_player", *event_flags(*flag_columns)
    )
    mentions = typed_events.select(
        "*", posexplode(array("from_player", "to_player")).alias("role", "player")
    )
    is_from_player = col("role") == 0
    appearances = (
        mentions.filter(col("player.id").isNotNull())
        .groupBy(
            col("player.id").alias("player_id"),
            col("player.name").alias("name"),
            "match_id",
        )
        .agg(
            count("*").alias("mentions"),
            count_if(col("passes") & ~is_from_player).alias("passes_received"),
            *(
                count_if(col(name) & is_from_player).alias(name)
                for name in flag_columns
            ),
        )
    )
    # Grouping sets produce each player's per-name and per-match rows in a single aggregation.
    subtotals = appearances.groupingSets(
        [["player_id", "name"], ["player_id", "match_id"]],
        "player_id",
        "name",
        "match_id",
    ).agg(
        (grouping("name") == 0).alias("by_name"),
        *(F.sum(name).alias(name) for name in ("mentions", *metrics)),
    )
    most_frequent = F.min(
        when(col("name").isNotNull(), struct(-col("mentions"), "name"))
    )
    return subtotals.groupBy("player_id").agg(
        most_frequent["name"].alias("player_name"),
        count("match_id").alias("matches"),
        *(F.sum(when(col("by_name"), col(name))).alias(name) for name in metrics),
    )


def player_card_history(events: DataFrame) -> DataFrame:
    """Deduplicate resent cards, then number each player's cards within the season and within the match."""
    card_events = events.filter(
        is_type("CARD")
        & col("from_player.id").isNotNull()
        & col("match_id").isNotNull()
    )
    card_events = card_events.withColumn("player_id", col("from_player.id"))
    deduplicated = card_events.groupBy(
        "player_id", "match_id", "event_index", "period_no"
    ).agg(
        F.min("seq").alias("seq"),
        min_by(clock_seconds(), "seq").alias("seconds"),
        min_by(has_subtype("RED"), "seq").alias("is_red"),
    )
    season_order = KeyOrder.measure(card_events, ["player_id"], ["seq"])
    season_cards = season_order.scan(deduplicated, card_no=running_row_number()).drop(
        SLICE
    )
    match_cards = KeyOrder.measure(
        card_events, ["player_id", "match_id"], ["seq"]
    ).scan(season_cards, match_card_no=running_row_number())
    return match_cards.select(
        "seq",
        "player_id",
        "match_id",
        format_clock(col("seconds")),
        "card_no",
        "match_card_no",
        "is_red",
        (col("is_red") | (col("match_card_no") >= 2)).alias("sent_off"),
    )
