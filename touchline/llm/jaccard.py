"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with the same shingle set are deduplicated into one *node*, so exact duplicates add no further work.
2. Nodes that share a PartEnum signature are candidates. Pairs are never materialized: a signature's nodes go into
   a candidate bucket (``pool``) keyed by their minimum node id, so every candidate pair shares at least one bucket.
3. Buckets are split into small blocks. A task computes the pairwise overlaps in a block and returns a spanning
   forest of its edges, which fully resolves small buckets and connects most of a large one.
4. Larger blocks of each bucket are then compared pairwise, skipping those already known to be connected. A large
   group of near-duplicates thus takes linear work, and no edge that could merge two components is missed.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from touchline.llm import partenum
from touchline.llm.components import connected_components
from touchline.llm.frames import (
    salted_join,
    store,
    store_bucketed,
    store_with_cleanup,
    with_first_occurrence,
)
from touchline.llm.rows import pack_rows, row_key, unpack_rows
from touchline.llm.words import (
    WHITESPACE,
    batch_texts,
    split_words,
    count_unique_values,
    window_hashes,
)

_COMMON_SHINGLES = 2**18
_COMMONNESS_SLOTS = 2**23
_BYTES_PER_COUNT = 2**24
_TEXTS_PER_BATCH = 256
_MATRIX_COLUMNS = 2048

# First-pass blocks only need to connect a bucket, and their cost is quadratic, so they are smaller by this factor.
_FIRST_BLOCKS_PER_BLOCK = 8
# One in this many nodes is also assigned to a second first-pass block, to connect the blocks.
_NODES_PER_BRIDGE = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Document matching criteria, plus per-task block sizes that do not affect results.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, or a single shingle of all its words
    if it has fewer. A-Z are lowercased and words are split on ASCII whitespace. Two sets match if their Jaccard
    similarity is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_documents: int = 512
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_documents, self.block_shingles) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other settings positive"
            )


def similarity_components(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's connected component.

    A text that is null or has no words has no shingles and matches nothing. Matching uses only the text, so
    duplicate rows get the same result and rows that merely share an id do not match. Rows with a null id match
    normally; ``component_id`` is null only if every id in the component is null. Long texts are not truncated,
    other columns pass through, and empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    groups = store_with_cleanup(
        docs.sparkSession,
        "similar",
        lambda: _find_duplicate_groups(_build_nodes(texts, rule), rule),
    )
    rows = pack_rows(docs, set=_summarize_shingle_set(rule)).select("row", "set.*")
    component_ids = groups.select("digest", col("leader.key.doc_id").alias("least_id"))
    counts = groups.select("digest", col("copies").alias("count"))
    labelled = salted_join(
        rows, component_ids, "digest", col("row.doc_id"), "left", counts
    )
    min_doc_id = when(col("size") > 0, col("least_id"))
    return unpack_rows(
        labelled,
        n_shingles=col("size"),
        component_id=coalesce(min_doc_id, "row.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep exactly one row per component: the lowest ``doc_id``, with nulls last and ties broken by content.

    Rows without words match nothing, so they are all kept.
    """
    nodes = _build_nodes(docs, rule)
    groups = store_with_cleanup(
        docs.sparkSession, "similar", lambda: _find_duplicate_groups(nodes, rule)
    )
    duplicates = groups.filter(col("precedence") != col("leader")).select("node")
    representatives = nodes.filter(col("size") > 0).join(
        duplicates, "node", "left_anti"
    )
    blank_docs = docs.filter(~coalesce("text", lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return unpack_rows(representatives).union(blank_docs)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in batch_texts(texts):
        words = split_words(chunk, WHITESPACE)
        hashes = words.hashes()
        shingles = window_hashes(hashes, width)
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start >= width:
                yield count_unique_values(shingles[start : end - width + 1])[0]
            else:
                yield window_hashes(hashes[start:end], max(end - start, 1))


def _summarize_shingle_set(rule: SimilarityRule) -> Column:
    @arrow_udf("struct<digest: binary, size: long>")
    def summarize(texts: pa.Array) -> pa.Array:
        summaries = [
            (xxh3_128_digest(shingles), len(shingles))
            for shingles in shingle_sets(texts, rule.shingle_words)
        ]
        return pa.array(
            summaries, pa.struct({"digest": pa.binary(), "size": pa.int64()})
        )

    return summarize("text")


def _build_nodes(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build one ``node`` per distinct shingle set, with its count of ``copies`` and lowest-``precedence`` ``row``."""
    precedence = struct(isnull("doc_id").alias("unnamed"), row_key(docs).alias("key"))
    rows = pack_rows(
        docs, precedence=precedence, set=_summarize_shingle_set(rule)
    ).select("row", "precedence", "set.*")
    first_row_aggs = F.min("precedence").alias("precedence"), min_by(
        "row", "precedence"
    ).alias("row")
    distinct = rows.groupBy("digest").agg(
        F.max("size").alias("size"), count("*").alias("copies"), *first_row_aggs
    )
    return store_bucketed(
        distinct.withColumn("node", monotonically_increasing_id()), "digest", "sets"
    )


def _find_duplicate_groups(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return nodes that have exact or near duplicates, with their component's minimum precedence as ``leader``."""
    texts = nodes.filter(col("size") > 0).select("node", "digest", "size", "row.text")
    roots = _find_components(texts, rule)
    members = roots.union(roots.select(col("root").alias("node"), "root").distinct())
    grouped = (
        nodes.drop("row")
        .join(members, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
    )
    grouped = store(grouped.withColumn("root", coalesce("root", "node")), "grouped")
    return with_first_occurrence(grouped, "root", "precedence").withColumnRenamed(
        "first", "leader"
    )


def _find_components(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Map each connected ``node`` to its component's ``root``, omitting the roots themselves."""
    load = greatest(col("size") / rule.block_shingles, lit(1 / rule.block_documents))
    members = store(
        _build_candidate_buckets(texts, rule).join(
            texts.select("node", "digest", load.alias("load")), "node"
        ),
        "pools",
    )
    blocks_needed = ceil(F.sum("load") * _FIRST_BLOCKS_PER_BLOCK).cast("int")
    buckets = members.groupBy("pool").agg(
        blocks_needed.alias("blocks"), count("*").alias("count")
    )
    large_buckets = store(buckets.filter(col("blocks") > 1), "large-pools")
    counts = large_buckets.select("pool", "count")
    candidates = salted_join(
        members,
        large_buckets.select("pool", "blocks"),
        "pool",
        col("node"),
        "left",
        counts,
    )

    blocks = coalesce("blocks", lit(1))
    bridge = pmod(F.hash("pool", "node"), blocks * _NODES_PER_BRIDGE)
    block_ids = array_distinct(
        array(_block(blocks), when(bridge < blocks, bridge).otherwise(_block(blocks)))
    )
    assignments = candidates.select(
        "digest", "pool", explode(block_ids).alias("meeting")
    )
    roots = connected_components(_verify(assignments, texts, rule))
    if large_buckets.isEmpty():
        return roots
    assignments = _assign_block_pairs(
        candidates.filter(col("blocks") > 1).drop("blocks"), roots, counts
    )
    return connected_components(roots.union(_verify(assignments, texts, rule)))


def _build_candidate_buckets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(pool, node)`` rows such that nodes with a signature in common share at least one bucket."""
    # Nearly all signatures are unique, and one shuffle drops those. Frequent (negative) signatures could
    # cause skew, so they are also partitioned by node and bypass the filter.
    window = Window.partitionBy("signature", when(col("signature") < 0, col("node")))
    counted = _compute_signatures(texts, rule).withColumn(
        "sharers", count("*").over(window)
    )
    shared = store(
        counted.filter((col("sharers") > 1) | (col("signature") < 0)).drop("sharers"),
        "signatures",
    )
    return (
        with_first_occurrence(shared, "signature", "node", min_rows=2)
        .select(col("first").alias("pool"), "node")
        .distinct()
    )


def _compute_signatures(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(node, signature)`` rows. A signature is negative if it contains no rare shingle."""
    frequency_table = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_table(texts, rule)
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows_with_shingles(batches, rule, "node")
        while batch := list(islice(rows, _TEXTS_PER_BATCH)):
            signatures = []
            for _, shingles in batch:
                slots = shingles.view(np.int64) & (_COMMONNESS_SLOTS - 1)
                hashes, ranks = partenum.signatures(
                    shingles, frequency_table.value[slots], rule.threshold
                )
                positive = (hashes >> np.uint64(1)).view(np.int64)
                signatures.append(np.where(ranks > 0, ~positive, positive))
            nodes = np.repeat(
                [node for node, _ in batch], [len(hashes) for hashes in signatures]
            )
            yield pa.record_batch(
                {"node": nodes, "signature": np.concatenate(signatures)}
            )

    return texts.select("node", "text").mapInArrow(
        generate_signatures, "node long, signature long"
    )


def _build_frequency_table(texts: DataFrame, rule: SimilarityRule) -> np.ndarray:
    """Build a fixed-size table of log-scale frequencies (from 1) of the top shingles, indexed by low hash bits.

    Every document is scanned, but a task reports only shingles that repeat within one chunk of its input.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_chunk in (
            chunk
            for batch in batches
            for chunk in batch_texts(batch["text"], _BYTES_PER_COUNT)
        ):
            shingles = np.concatenate(
                [*shingle_sets(pa.array(text_chunk), rule.shingle_words)]
            ).view(np.int64)
            shingles.sort()
            values, repeats = count_unique_values(
                shingles[1:][shingles[1:] == shingles[:-1]]
            )
            yield pa.record_batch({"shingle": values, "repeats": repeats})

    partial_counts = texts.select("text").mapInArrow(
        count_repeats, "shingle long, repeats long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("repeats").alias("repeats"))
    top_shingles = (
        totals.orderBy(desc("repeats"), "shingle").limit(_COMMON_SHINGLES).toArrow()
    )
    table = np.zeros(_COMMONNESS_SLOTS, np.uint8)
    log_counts = (1 + np.log2(top_shingles["repeats"].to_numpy())).astype(np.uint8)
    np.maximum.at(
        table, top_shingles["shingle"].to_numpy() & (_COMMONNESS_SLOTS - 1), log_counts
    )
    return table


def _assign_block_pairs(
    members: DataFrame, roots: DataFrame, counts: DataFrame
) -> DataFrame:
    """Assign nodes to block pairs that cover all node pairs in a bucket, except those within its largest component.

    Nodes outside that component (``core``) fill the first blocks, each of which is paired with every other block.
    """
    members = store(
        members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        "members",
    )
    component_loads = members.groupBy("pool", "root").agg(F.sum("load").alias("load"))
    plans = component_loads.groupBy("pool").agg(
        F.max(struct("load", "root"))["root"].alias("core"),
        ceil(F.max("load")).cast("int").alias("core_blocks"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1))
        .cast("int")
        .alias("stray_blocks"),
        count("*").alias("components"),
    )
    plans = store(plans.filter(col("components") > 1), "plans")
    non_core_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    in_core = col("root") == col("core")
    own_block = when(in_core, non_core_blocks + _block(core_blocks)).otherwise(
        _block(non_core_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    joined = salted_join(members, plans, "pool", col("node"), counts=counts)
    assignments = joined.select(
        "digest", "pool", own_block.alias("own"), explode(other_blocks).alias("other")
    )
    pair_id = shiftleft(least("own", "other").cast("long"), 32) + greatest(
        "own", "other"
    )
    return assignments.filter(col("own") != col("other")).select(
        "digest", "pool", pair_id.alias("meeting")
    )


def _block(blocks: Column) -> Column:
    return pmod(xxhash64("pool", "node"), blocks).cast("int")


def _verify(seats: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return a spanning forest of verified matches for each ``(pool, meeting)`` group of candidates in ``seats``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _iter_rows_with_shingles(batches, rule, "pool", "meeting", "node"),
            key=lambda row: row[:2],
        ):
            *_, nodes, sets = zip(*group, strict=True)
            nodes = np.array(nodes)
            roots = nodes[
                _label_components(_build_adjacency_matrix(sets, rule.threshold))
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )

    # The texts are stored bucketed by digest, so the join shuffles only the assignments and only candidate texts move.
    candidates = (
        texts.join(seats.hint("shuffle_hash"), "digest")
        .drop("digest", "size")
        .repartition("pool", "meeting")
    )
    return candidates.sortWithinPartitions("pool", "meeting", "node").mapInArrow(
        verify_partition, "node long, root long"
    )


def _build_adjacency_matrix(
    sets: tuple[np.ndarray, ...], threshold: Fraction
) -> np.ndarray:
    """Flag matching pairs of sets by multiplying the incidence matrix of their shared shingles by its transpose."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    _, doc_freqs = count_unique_values(shingles)
    row_indices = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]

    overlap = np.zeros((len(sets), len(sets)))
    offset = 0
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        counts = doc_freqs[start : start + _MATRIX_COLUMNS]
        col_indices = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[row_indices[offset : offset + len(col_indices)], col_indices] = 1
        overlap += incidence @ incidence.T
        offset += len(col_indices)
    return (
        overlap * threshold.denominator
        >= (sizes[:, None] + sizes - overlap) * threshold.numerator
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _iter_rows_with_shingles(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule, *columns: str
) -> Iterator[tuple]:
    """Yield each row's values for ``columns``, followed by the shingle set of its text."""
    for batch in batches:
        values = (batch[name].to_pylist() for name in columns)
        yield from zip(
            *values, shingle_sets(batch["text"], rule.shingle_words), strict=True
        )
