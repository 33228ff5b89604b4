"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    unhex,
)

from touchline.llm import warc
from touchline.llm.chunk_dedup import remove_repeated_passages
from touchline.llm.decontamination import find_contamination
from touchline.llm.jaccard import similarity_components
from touchline.llm.language import identify_language, train_language_model
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.mixing import MixConfig, mix_sources
from touchline.llm.search import quantize, top_inner_products
from touchline.llm.sharding import shard_documents, text_size
from touchline.llm.spans import total_length
from touchline.llm.toxicity import (
    sample_labelled_docs,
    mark_cues,
    score_toxicity,
    train_toxicity_model,
)
from touchline.sources.files import create_scratch_folder
from touchline.sources.tables import ensure_parallelism

SHARDS = 16
RECIPE = MixConfig(weights=(5, 2, 1), total_share=1.0, max_passes=3, shards=SHARDS)
TOXIC_FROM = 0.3
BOILERPLATE_FROM = 10


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record, then read the archive back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archive")
    warc.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, crawl="touchline"
    )

    def get_header(name: str) -> Column:
        return warc.header_field(col("record"), name)

    def extract_page_id(name: str) -> Column:
        return regexp_extract(get_header(name), r":page:(-?\d+)>", 1).try_cast("long")

    return warc.read_archive(spark, archive_dir).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        get_header("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Target-URI").alias("target_uri"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences of at least three words, whole texts and boilerplate, keeping first occurrences."""
    deduped_df = remove_repeated_lines(
        _read_texts(spark, data_dir), boilerplate_from=BOILERPLATE_FROM
    )
    return deduped_df.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of three quarters of the documents, then score every document."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    train_df = sample_labelled_docs(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(
        ensure_parallelism(docs), train_toxicity_model(mark_cues(train_df))
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return mix_sources(docs, RECIPE).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        text_size(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    sharded_df = shard_documents(
        doc_metadata, SHARDS, size=col("size"), group=col("digest")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report the bytes removed from each document."""
    deduped_df = remove_repeated_passages(
        ensure_parallelism(_read_texts(spark, data_dir))
    )
    removed_bytes = total_length(col("removed_spans"))
    return deduped_df.select(
        "doc_id",
        "text",
        (removed_bytes > 0).alias("has_repeats"),
        removed_bytes.alias("removed_bytes"),
        "removed_spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, at eight bits of precision."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and hash of the matching item IDs."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, then predict every document's language."""
    docs = ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    is_held_out = _assign_fold(3) == 1
    predictions = identify_language(
        docs.drop("lang"), train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return similarity_components(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


QUERIES = (
    archived_pages,
    deduplicated_lines,
    toxicity_scores,
    source_mix,
    document_shards,
    deduplicated_passages,
    nearest_vectors,
    benchmark_contamination,
    document_languages,
    near_duplicate_groups,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
