"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled and repeated over multiple passes until its target is reached. The resulting
sequence is split into blocks of words, which gives the source an exact block quota. A binary tree then recursively
bisects the output shards, splitting all quotas at each node by sampling without replacement. Using only counts,
this gives shards balanced block counts and the same source distribution as a global shuffle. Each shard takes a
disjoint range from a permutation of each source's blocks, then shuffles its documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.frames import (
    let,
    salted_join,
    get_shuffle_partitions,
    store,
    integer_divide,
    with_cumulative_offset,
)
from touchline.llm.hypergeometric import sample_multivariate_hypergeometric
from touchline.llm.rows import assign_node_ids, unpack_rows, join_source_rows

# A prime larger than any block count, so multiplying by it modulo the count permutes the blocks.
_PRIME = 2**63 - 25
_DRAWS_PER_ROW = 4096
_LEVELS_PER_STAGE = 5


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are measured in words, delimited by ASCII whitespace.

    ``weights`` maps sources to weights; unlisted sources are excluded. It can also be a sequence, which is
    cycled over the sources in code point order, nulls last. ``total_share`` is the fraction of the total word
    count to allocate among the sources by weight. Each source is capped at ``max_passes`` times its size, and
    any shortfall is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_passes: int = 3
    shards: int = 16
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.total_share)
        ):
            raise ValueError(
                "there must be weights, and they and total_share must be finite and not negative"
            )
        if min(self.max_passes, self.shards, self.block_words) < 1:
            raise ValueError("max_passes, shards and block_words must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by :func:`mix_sources`. It is computed from sizes and materializes no text."""

    docs: DataFrame
    nodes: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one row per document draw, with ``pass_no``, ``shard``, ``position`` and ``words``.

        Positions are zero-based within each shard. Texts are never truncated. ``words`` is the number of words
        counted towards the target, which equals ``size`` except in a source's last draw.
        """
        sorted_df = self._in_order(self.draws)
        return unpack_rows(
            sorted_df,
            **{
                name: col(name)
                for name in ("pass_no", "shard", "position", "size", "words")
            }
        )

    def resampled(self) -> DataFrame:
        """Return the input rows unchanged, once per draw that covers at least half of the document."""
        return unpack_rows(
            self._in_order(self.draws.filter(2 * col("words") >= col("size")))
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``places`` per input row."""
        placements = sort_array(collect_list(struct("shard", "position"))).alias(
            "places"
        )
        usage_df = self.draws.groupBy("node").agg(
            F.sum("words").alias("taken"), placements
        )
        return self.nodes.join(usage_df, "node", "left").select(
            "node.key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("places", array()).alias("places"),
        )

    def _in_order(self, draws: DataFrame) -> DataFrame:
        """Join the texts by key in a single shuffle, then sort each partition by shard and position."""
        return join_source_rows(draws, self.docs).sortWithinPartitions(
            "shard", "position"
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample documents so that each ``source`` meets its target, rounded to a whole word.

    The result depends only on the input rows and the config. Null is treated as a regular source. Null texts and
    texts without words have size 0 and are never sampled. Every row counts as a document, including duplicates and
    rows without an ID. Long texts are counted in full, other columns pass through, and empty input gives an empty mix.

    A source's documents are never collected into one task; targets and tree nodes hold only a few numbers per source.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = store(
        assign_node_ids(
            docs, source=struct(col("source").alias("name")), size=word_count
        ),
        "sizes",
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    sources = store(_with_targets(source_totals, config), "sources")

    doc_offsets = with_cumulative_offset(
        doc_sizes, col("size"), col("node"), config.seed, within=["source"]
    )
    nodes = salted_join(
        doc_offsets, sources.drop("count"), "source", col("node"), counts=sources
    )
    nodes = store(nodes.drop("source"), "lined-up")
    passes = nodes.withColumn(
        "pass_no", explode(sequence(lit(0), lit(config.max_passes - 1)))
    )
    start = col("pass_no") * col("source_size") + col("offset")
    words = least("size", col("quota_words") - start).alias("words")
    block = integer_divide(start, config.block_words).alias("block")
    sampled_df = passes.select(
        "node", "size", "pass_no", words, "source_no", block
    ).filter(col("words") > 0)

    block_assignments = _draw_blocks(
        split_quotas(sources, config.shards, config.seed), config.seed
    )
    # Spark estimates the block table's size from its rows before the explode, and would broadcast it at any size.
    draws = store(
        sampled_df.join(block_assignments.hint("shuffle_hash"), ["source_no", "block"]),
        "draws",
    )
    shuffled_df = with_cumulative_offset(
        draws, lit(1), struct("node", "pass_no"), config.seed + 1, within=["shard"]
    )
    return MixPlan(docs, nodes, shuffled_df.withColumnRenamed("offset", "position"))


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``blocks`` of each ``source_no`` (zero-based and contiguous) across ``num_shards`` shards.

    Each output row assigns a ``shard`` a range of the source's ``blocks``, with start ``first_draw`` and length
    ``draws``. A source's draws sum to its block count, and the totals of any two shards differ by at most one.
    """
    num_sources = sources.count()
    running_total = F.sum("blocks").over(Window.orderBy("source_no")).alias("so_far")
    prefix_sums = concat(array(lit(0)), sort_array(collect_list("so_far"))).alias("all")
    # ``held`` counts a node's blocks and ``earlier`` those of preceding shards, both as prefix sums over the sources.
    tree = (
        sources.select(running_total)
        .agg(prefix_sums)
        .withColumns({"shard": lit(0), "width": lit(num_shards)})
    )
    tree = tree.withColumns(
        {"held": col("all"), "earlier": transform("all", lambda blocks: blocks * 0)}
    )

    shard, width, counts, offsets = (
        col(name) for name in ("shard", "width", "held", "earlier")
    )
    left_width = shiftright(width + 1, 1)

    def build_children(left: Column) -> Column:
        right = zip_with(counts, left, lambda a, b: a - b)
        right_offsets = zip_with(offsets, left, lambda a, b: a + b)
        nodes = (shard, left_width, left, offsets), (
            shard + left_width,
            width - left_width,
            right,
            right_offsets,
        )
        names = ("shard", "width", "held", "earlier")
        return array(
            *(
                struct(*(value.alias(name) for value, name in zip(node, names)))
                for node in nodes
            )
        )

    left_blocks = integer_divide(counts[num_sources] * left_width, width)
    left = sample_multivariate_hypergeometric(
        counts, num_sources, left_blocks, xxhash64(lit(seed), shard, width)
    )
    for level in range((num_shards - 1).bit_length()):
        tree = (
            tree.repartition("shard")
            if level and level % _LEVELS_PER_STAGE == 0
            else tree
        )
        tree = tree.select("all", inline(let(left, build_children))).filter(width > 0)

    def get_source_quota(_: Column, source_no: Column) -> Column:
        totals = {"blocks": col("all"), "first_draw": offsets, "draws": counts}
        quota_fields = (
            (total[source_no + 1] - total[source_no]).alias(name)
            for name, total in totals.items()
        )
        return struct(source_no.alias("source_no"), *quota_fields)

    return tree.select(
        "shard", inline(transform(F.slice(counts, 1, num_sources), get_source_quota))
    ).filter(col("draws") > 0)


def _draw_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Return ``source_no``, ``block`` and ``shard`` for every draw, using a permutation of each source's blocks."""
    last_draw = col("first_draw") + col("draws") - 1
    batches = quotas.withColumn(
        "run", explode(sequence("first_draw", last_draw, lit(_DRAWS_PER_ROW)))
    )
    # An explicit partition count stops AQE from coalescing these few rows before they explode into many.
    batches = batches.repartition(get_shuffle_partitions(batches), "source_no", "run")
    draws = batches.withColumn(
        "draw",
        explode(sequence("run", least(last_draw, col("run") + _DRAWS_PER_ROW - 1))),
    )
    permuted = col("draw").cast("decimal(38, 0)") * _PRIME + xxhash64(
        lit(seed), "source_no"
    )
    return draws.select(
        "source_no", pmod(permuted, "blocks").cast("long").alias("block"), "shard"
    )


def _with_targets(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_no``, ``target``, ``quota_words`` and ``blocks`` to the per-source totals."""
    source_no = (
        row_number().over(Window.orderBy(col("source.name").asc_nulls_last())) - 1
    )
    sources = source_totals.withColumn("source_no", source_no).withColumn(
        "weight", _source_weight(config.weights)
    )
    weight = col("weight")
    cap = col("source_size") * config.max_passes

    # Water-filling: sources saturate in order of cap / weight. Assuming all preceding sources are saturated gives
    # a lower bound on the words per unit of weight, which is exact for the first unsaturated source.
    running_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source_no"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = F.sum("source_size").over(full_window) * config.total_share - (
        F.sum(cap).over(running_window) - cap
    )
    level = try_divide(
        remaining,
        F.sum(weight).over(full_window) - (F.sum(weight).over(running_window) - weight),
    )
    levels = sources.withColumn("level", when(weight > 0, level).otherwise(0.0))
    targets = levels.withColumn(
        "target", least(cap.cast("double"), F.max("level").over(full_window) * weight)
    )
    quota_words = F.round("target").cast("long")
    num_blocks = integer_divide(
        quota_words + config.block_words - 1, config.block_words
    )
    return targets.withColumns({"quota_words": quota_words, "blocks": num_blocks}).drop(
        "weight", "level"
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    source_keys = array(
        *(struct(lit(name).cast("string").alias("name")) for name in weights)
    )
    weight_by_source = map_from_arrays(
        source_keys, lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_by_source, "source"), lit(0.0))
