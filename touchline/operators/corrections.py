"""Change detection between consecutive deliveries of a match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, unix_micros, when, zeroifnull

from touchline.functions.events import is_goal, is_home
from touchline.functions.wire import event_json
from touchline.operators.documents import filter_accepted, explode_document_events
from touchline.operators.ordered import KeyOrder, previous_row
from touchline.sources.files import materialize

_EVENT_MATCH_KEY = [
    "document_id",
    "event_index",
    "occurrence_no",
    "match_id",
    "previous_id",
]


def redelivery_corrections(parsed: DataFrame) -> DataFrame:
    """Return the events each accepted document added, removed or changed since the match's previous delivery.

    Events are joined on ``event_index`` and their occurrence number within that index. They are compared
    as canonical JSON, so formatting and unknown fields are ignored. ``home_change`` and ``away_change``
    are the score deltas. ``parsed`` must be a materialized table of deduplicated documents with non-null IDs.
    """
    deliveries = filter_accepted(parsed).select(
        "match_id", "document_id", unix_micros("delivered_at").alias("delivered")
    )
    order = KeyOrder.measure(deliveries, ["match_id"], ["delivered", "document_id"])
    redeliveries = order.scan(deliveries, before=previous_row("document_id")).filter(
        col("before").isNotNull()
    )
    pairs = materialize(
        redeliveries.select(
            "document_id", col("before.document_id").alias("previous_id")
        ),
        "deliveries",
    )

    def get_snapshot(version: str, id_col: str) -> DataFrame:
        document_ids = pairs.select(col(id_col).alias("document_id"))
        events = explode_document_events(
            parsed.join(document_ids, "document_id", "semi")
        ).filter(~col("is_null"))
        occurrence = row_number().over(
            Window.partitionBy("document_id", "event_index").orderBy("seq")
        )
        goals = {"home": is_goal() & is_home(), "away": is_goal() & ~is_home()}
        payload = struct(
            event_json().alias("value"),
            *(goal.cast("int").alias(side) for side, goal in goals.items()),
        )
        numbered = events.withColumns(
            {"occurrence_no": occurrence.cast("bigint"), version: payload}
        )
        return (
            numbered.withColumnRenamed("document_id", id_col)
            .join(pairs, id_col)
            .select(*_EVENT_MATCH_KEY, version)
        )

    def compute_score_delta(side: str) -> Column:
        return (zeroifnull(f"new.{side}") - zeroifnull(f"old.{side}")).alias(
            f"{side}_change"
        )

    old_value = col("old.value")
    new_value = col("new.value")
    change_type = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    joined = get_snapshot("old", "previous_id").join(
        get_snapshot("new", "document_id"), _EVENT_MATCH_KEY, "full"
    )
    return joined.filter(~old_value.eqNullSafe(new_value)).select(
        *_EVENT_MATCH_KEY,
        change_type.alias("change"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        compute_score_delta("home"),
        compute_score_delta("away"),
    )
