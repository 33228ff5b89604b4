"""Consumer group lag per topic partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
)

from touchline.operators.joins import join_lookup
from touchline.operators.ordered import KeyOrder, running_max, total

_PARTITION_KEY = ["topic", "partition_no"]
_MIN_OFFSET = -(2**63)


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's record lag and oldest pending timestamp for every partition of its topics.

    ``records`` has ``topic``, ``partition_no``, ``log_offset`` and ``record_ts``. A group's position comes from
    its commit with the highest ``commit_id``. Without a committed offset, it starts from the earliest record.
    """
    last_offsets = records.groupBy(*_PARTITION_KEY).agg(
        F.max("log_offset").alias("last_offset")
    )
    committed = commits.groupBy("group_id", *_PARTITION_KEY).agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )
    subscriptions = join_lookup(
        committed.select("group_id", "topic").distinct(),
        last_offsets,
        ["topic"],
        "inner",
    )
    positions = subscriptions.join(committed, ["group_id", *_PARTITION_KEY], "full")
    positions = positions.withColumn(
        "log_offset", coalesce("next_offset", lit(_MIN_OFFSET))
    )
    backlog = _backlog_at_offsets(
        positions.select(*_PARTITION_KEY, "log_offset").distinct(), records
    )
    return join_lookup(positions, backlog, [*_PARTITION_KEY, "log_offset"]).select(
        "group_id",
        *_PARTITION_KEY,
        "next_offset",
        "last_offset",
        "lag_records",
        "oldest_pending_ts"
    )


def _backlog_at_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the backlog at or after each offset. Offsets have gaps, so records are counted in one reverse scan.

    The offsets are unioned with the records as marker rows, so one sliced sort serves any number of consumers.
    """
    log_entries = records.select(
        *_PARTITION_KEY, "log_offset", "record_ts", lit(1).alias("records")
    )
    with_markers = log_entries.unionByName(
        offsets.withColumn("records", lit(0)), allowMissingColumns=True
    )
    order = (
        KeyOrder.measure(records, _PARTITION_KEY, ["log_offset"])
        .then_by("records")
        .backward()
    )
    backlog = order.scan(
        with_markers,
        lag_records=total(col("records")),
        age=running_max(-unix_micros("record_ts")),
    )
    oldest_pending_ts = timestamp_micros(-col("age")).alias("oldest_pending_ts")
    return backlog.filter(col("records") == 0).select(
        *_PARTITION_KEY, "log_offset", "lag_records", oldest_pending_ts
    )
