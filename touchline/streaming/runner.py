"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.session import get_parallelism, filter_unset_settings, temporary_settings
from touchline.sources import files

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

Stage = Callable[[], Iterable[StreamingQuery]]


@dataclass(frozen=True)
class StreamRun:
    """Output, checkpoint and trigger settings for streaming jobs. Each job gets its own subdirectories.

    Attributes:
        output: The root directory for results.
        checkpoint: The root directory for offsets and state. A job restarted with the same directory resumes.
        interval: The trigger interval, such as ``"5 seconds"``. If unset, a job processes all
            available input and stops.
    """

    output: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def under(cls, base_dir: str) -> "StreamRun":
        """Create a run with its output and checkpoints under ``base_dir``."""
        return cls(f"{base_dir}/output", f"{base_dir}/checkpoint")

    def folder(self, job_name: str) -> str:
        """Return the output directory for ``job_name``."""
        return f"{self.output}/{job_name}"

    def start(
        self,
        job_name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        cache: bool = True,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``write_batch``, which must be idempotent.

        If ``cache`` is set, the batch is cached and fully evaluated first. Stateful queries require this
        because Spark only commits state for the partitions that are read.
        """
        spark = stream.sparkSession
        checkpoint_dir = f"{self.checkpoint}/{job_name}"
        if files.list_folder(spark, self.folder(job_name)) and not files.exists(
            spark, checkpoint_dir
        ):
            raise ValueError(
                f"{self.folder(job_name)} was written from another checkpoint than {checkpoint_dir}"
            )

        # Spark disables AQE in stateful queries, but ``write_batch`` needs it to handle skew.
        aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with files.scratch_scope(spark), temporary_settings(
                batch_df.sparkSession, aqe_conf
            ):
                try:
                    if not cache or batch_df.persist().count():
                        write_batch(batch_df, batch_id)
                finally:
                    batch_df.unpersist()

        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**get_trigger_options(self.interval))
            .foreachBatch(process_batch)
        )
        with temporary_settings(
            spark,
            filter_unset_settings(spark, _get_streaming_conf(spark, checkpoint_dir)),
        ):
            return writer.start(
                queryName=checkpoint_dir, checkpointLocation=checkpoint_dir
            )


def get_trigger_options(interval: str | None) -> dict[str, object]:
    """Return options for a ``processingTime`` trigger if ``interval`` is set, otherwise for ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_stages(run: StreamRun, *stages: Stage) -> None:
    """Run ``stages`` concurrently if ``run`` has a trigger interval, otherwise sequentially to completion."""
    if run.interval:
        await_queries(query for stage in stages for query in stage())
    else:
        for stage in stages:
            await_queries(stage())


def get_idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a key for publishing a micro-batch to a topic that is stable across retries and unique across jobs."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:012d}"


def _get_streaming_conf(spark: SparkSession, checkpoint_dir: str) -> dict[str, object]:
    """Return streaming defaults: off-heap state in RocksDB, since state never expires, and one partition per core.

    On a local or mounted file system a plain rename is atomic, so it replaces Spark's default
    checkpoint rename, which spawns several processes.
    """
    is_local_fs = files.get_filesystem_scheme(spark, checkpoint_dir) == "file"
    return {
        **(
            {
                "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_FILE_MANAGER
            }
            if is_local_fs
            else {}
        ),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": get_parallelism(spark),
    }
