"""A producer that watches a directory of match files and publishes their events to the raw topic.

It runs in two stages because files are not necessarily discovered in delivery order. The ingestion stage
parses files into a typed table in size-limited micro-batches. The publisher stage reads all new rows from
that table and sorts them by delivery time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.wire import event_json
from touchline.operators import documents
from touchline.rules import DEFAULT_MATCH
from touchline.sources.match_files import MatchFolder
from touchline.sources.topics import Topic, stream_log
from touchline.streaming.runner import Stage, StreamRun, get_idempotency_key, run_stages
from touchline.streaming.sinks import append_rows, append_and_read_rows

PRODUCER, PUBLISHER = "producer", "publisher"


def run_producer(
    source: MatchFolder,
    topic: Topic,
    run: StreamRun,
    default_match: str = DEFAULT_MATCH,
) -> None:
    """Publish each file once, keyed by its match. A rejected file goes whole to ``producer/quarantine``.

    Files that are waiting together are published in order of delivery, each with its events in order.
    """
    run_stages(run, *build_producer_stages(source, topic, run, default_match))


def build_producer_stages(
    source: MatchFolder, topic: Topic, run: StreamRun, default_match: str
) -> list[Stage]:
    """Return the stages of :func:`run_producer` so they can be combined with other stages."""
    return [
        lambda: [_start_ingestion(source, run)],
        lambda: [_start_publisher(source.spark, topic, run, default_match)],
    ]


def _start_ingestion(source: MatchFolder, run: StreamRun) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = source.label(
            documents.clear_accepted_body(documents.parse_documents(batch_df))
        )
        stored = append_and_read_rows(parsed, _get_parsed_table_path(run), batch_id)
        append_rows(
            documents.get_rejected_documents(stored),
            f"{run.folder(PRODUCER)}/quarantine",
            batch_id,
        )

    return run.start(PRODUCER, source.stream(), write_batch, cache=False)


def _start_publisher(
    spark: SparkSession, topic: Topic, run: StreamRun, default_match: str
) -> StreamingQuery:
    def publish_batch(parsed: DataFrame, batch_id: int) -> None:
        records = documents.explode_document_events(parsed, default_match).select(
            col("match_id").alias("record_key"),
            when(~col("is_null"), event_json()).alias("record_value"),
            col("delivered_at").alias("record_ts"),
            unix_micros("delivered_at").alias("delivered"),
            "document_id",
            "seq",
        )
        topic.publish(
            records,
            ["delivered", "document_id", "seq"],
            get_idempotency_key(parsed, batch_id),
        )

    parsed_stream = stream_log(
        spark,
        _get_parsed_table_path(run),
        documents.PARSED_DOCUMENTS_SCHEMA,
        bounded=False,
    )
    return run.start(
        PUBLISHER,
        documents.filter_accepted(parsed_stream).drop("body"),
        publish_batch,
        cache=False,
    )


def _get_parsed_table_path(run: StreamRun) -> str:
    return f"{run.folder(PRODUCER)}/parsed"
