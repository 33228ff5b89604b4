"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last return their input columns, including any extra columns regardless of name. Texts are
evaluated in full, without truncation, and are never modified. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.frames import store_with_cleanup
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.language import filter_by_language_score, train_language_model
from touchline.llm.mixing import mix_sources
from touchline.llm.queries import RECIPE, SHARDS, read_corpus_table
from touchline.llm.sharding import shard_documents
from touchline.sources.tables import ensure_parallelism

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` column and filter documents by ``MIN_LANGUAGE_SCORE``.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are scored normally, but if
    every ``lang`` is null there is no training data and all rows are dropped. Duplicate rows are kept or
    dropped together.
    """
    docs = ensure_parallelism(docs)
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the lowest ID (nulls last).

    Null texts and texts with no words never match another row, so they are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    Null is treated as its own source and duplicate rows count separately. Null texts and texts with no words
    are never sampled.
    """
    return mix_sources(docs, RECIPE).resampled()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates and nulls, balancing shards by bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_with_cleanup(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
