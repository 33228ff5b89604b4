"""Ingestion queries for match files, JSON records and topic logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.jobs import deliveries, season
from touchline.operators import codec, corrections
from touchline.operators.documents import explode_document_events, parse_documents
from touchline.schemas import INSIGHT_JSON_KEYS
from touchline.sources.files import create_scratch_folder
from touchline.sources.match_files import MatchFolder
from touchline.sources.tables import (
    LOG_ORDER,
    TOPIC_TABLES,
    read_events,
    read_fixtures,
    read_records,
    read_table,
)
from touchline.sources.topics import FileTopic
from touchline.streaming.producer import run_producer
from touchline.streaming.runner import StreamRun


def scan_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the match documents as files and parse each valid file into one typed row per event."""
    inbox = MatchFolder.export(
        read_table(spark, data_dir, "match_documents"),
        create_scratch_folder(spark, "inbox"),
    )
    events = explode_document_events(inbox.label(parse_documents(inbox.read())))
    return events.select(
        "document_id", "seq", "match_id", "is_null", *codec.flat_event_columns()
    )


def validate_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file for publishing and quarantine the invalid ones."""
    documents = read_table(spark, data_dir, "match_documents")
    return deliveries.validate_documents(
        documents, create_scratch_folder(spark, "quarantine"), "all"
    )


def publish_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the match documents as files, run the producer on them and return the resulting raw log."""
    scratch_dir = create_scratch_folder(spark, "producer")
    inbox = MatchFolder.export(
        read_table(spark, data_dir, "match_documents"), f"{scratch_dir}/inbox"
    )
    topic_log = FileTopic(spark, f"{scratch_dir}/events")
    run_producer(inbox, topic_log, StreamRun.under(scratch_dir))
    return topic_log.read().select("record_key", "log_offset", "record_value")


def merge_redelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the documents in two batches, newer batch first, and return each match's current events."""
    scratch_dir = create_scratch_folder(spark, "deliveries")
    older, newer = _split_at_midpoint(
        read_table(spark, data_dir, "match_documents"), "document_id"
    )
    for batch_id, documents in {"newer": newer, "older": older}.items():
        deliveries.merge_documents(
            documents, f"{scratch_dir}/events", f"{scratch_dir}/quarantine", batch_id
        )
    keys = ["match_id", "seq", "document_id"]
    events = deliveries.read_current_events(spark, f"{scratch_dir}/events").select(
        *keys, *codec.flat_event_columns()
    )
    return events.select(
        *keys, "event_index", "team_name", "type_name", "subtype_names", "end_time"
    )


def redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed by each redelivery, so that announced goals can be retracted."""
    return corrections.redelivery_corrections(
        deliveries.parse_keyed_documents(read_table(spark, data_dir, "match_documents"))
    )


def build_season_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored log, raw topic and match files into one archive and return totals for every fixture."""
    archive_dir = create_scratch_folder(spark, "season")
    fixtures = read_fixtures(spark, data_dir)
    records = read_records(spark, data_dir, "event_records")
    documents = read_table(spark, data_dir, "match_documents")
    season.build_season_archive(
        read_events(spark, data_dir), records, documents, fixtures, archive_dir
    )
    return season.fixture_totals(season.read_season_table(spark, archive_dir), fixtures)


def decode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic, distinguishing null records from corrupt ones."""
    decoded = codec.decode_events(read_records(spark, data_dir, "event_records"))
    metadata_columns = ["partition_no", "log_offset", "record_key"]
    return decoded.select(
        *metadata_columns, "status", *codec.flat_event_columns(), "corrupt_record"
    )


def normalize_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw topic's subtypes to one schema, whether they arrived as a single object or an array."""
    return codec.normalize_subtypes(read_records(spark, data_dir, "event_records"))


def encode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored events as JSON records keyed by match."""
    return codec.encode_events(read_table(spark, data_dir, "match_events")).drop(
        "record_ts"
    )


def decode_insight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the insight topic, distinguishing null records from corrupt ones."""
    decoded = codec.decode_insights(read_table(spark, data_dir, "insight_records"))
    return decoded.select(
        "log_offset", "record_key", "status", *INSIGHT_JSON_KEYS, "corrupt_record"
    )


def encode_insight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the insight topic as standard four-field records, keyed by the match ID in each payload."""
    return codec.standardize_insights(read_table(spark, data_dir, "insight_records"))


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both topics to file logs in two batches each and return each record's position within its key."""
    scratch_dir = create_scratch_folder(spark, "logs")
    topic_dfs = []
    for topic, table in TOPIC_TABLES.items():
        topic_log = FileTopic(spark, f"{scratch_dir}/{topic}")
        for batch_no, records in enumerate(
            _split_at_midpoint(read_table(spark, data_dir, table), "log_offset")
        ):
            topic_log.publish(records, LOG_ORDER, f"addition-{batch_no}")
        columns = [
            "partition_no",
            "log_offset",
            "record_key",
            "key_position",
            "record_value",
        ]
        topic_dfs.append(topic_log.read().select(lit(topic).alias("topic"), *columns))
    return reduce(DataFrame.union, topic_dfs)


def _split_at_midpoint(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` in two at the midpoint of the value range of ``column``."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    in_lower_half = col(column) <= ((min_value or 0) + (max_value or 0)) // 2
    return df.filter(in_lower_half), df.filter(~in_lower_half)
