"""A Parquet table that supports upserts, replacing all rows for a key without rewriting other keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64

from touchline.operators.joins import join_lookup
from touchline.sources import files

# Rows are sorted by their key's hash bucket, so Parquet can skip buckets that contain no requested key.
_NUM_BUCKETS = 2**14


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table partitioned by ``batch``. Reads return each key's rows from its latest batch.

    A batch holds the rows of the keys it changed and is written atomically, only once. A retried micro-batch
    or load is therefore idempotent, and can read the table as it was before its first attempt.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    schema: str

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, optionally for only the keys in ``keys_of``."""
        batch_ids = [
            batch_id
            for batch_id in self._batches()
            if before is None or batch_id < before
        ]
        return self._newest(
            batch_ids, None if keys_of is None else keys_of.select(*self.key).distinct()
        ).drop("batch")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` as batch ``version`` (the next batch by default), replacing all rows for its keys."""
        latest_version = max(self._batches(), default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._empty().schema)
        )
        bucketed_df = (
            df.withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )
        files.write_once(self.spark, self._path(version), bucketed_df.write.parquet)

    def version(self) -> int | None:
        """Return the latest batch id, or ``None`` if there are no batches."""
        return max(self._batches(), default=None)

    def superseded(self) -> list[str]:
        """Return batch folders that may be deleted, as neither new readers nor a retry of the last batch need them."""
        earlier_batch_ids = self._batches()[:-1]
        active_batch_ids = set(
            self._newest(earlier_batch_ids).agg(collect_set("batch")).first()[0]
        )
        return [
            self._path(batch_id)
            for batch_id in earlier_batch_ids
            if batch_id not in active_batch_ids
        ]

    def _batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in files.list_folder(self.spark, self.folder)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), _NUM_BUCKETS).cast("int")

    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )

    def _newest(
        self, batch_ids: list[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from its latest batch in ``batch_ids``, optionally filtered to ``keys_df``."""
        if not batch_ids:
            return self._empty().withColumn("batch", lit(None).cast("bigint"))
        reader = self.spark.read.schema(f"{self.schema}, bucket int, batch bigint")
        df = reader.option("basePath", self.folder).parquet(*map(self._path, batch_ids))
        if keys_df is not None:
            buckets_sql = (
                ", ".join(map(str, keys_df.agg(collect_set(self._bucket())).first()[0]))
                or "NULL"
            )
            df = join_lookup(
                df.filter(f"bucket IN ({buckets_sql})"), keys_df, self.key, "semi"
            )
        if len(batch_ids) > 1:
            batch_col = col("batch")
            latest_batch_df = (
                df.filter(batch_col > batch_ids[0])
                .groupBy(*self.key)
                .agg(F.max(batch_col).alias("_newest"))
            )
            df = join_lookup(df, latest_batch_df, self.key).filter(
                batch_col == coalesce("_newest", batch_col)
            )
        return df.drop("bucket", "_newest")
