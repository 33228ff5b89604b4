"""Seeded sampling without replacement, as column expressions over counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import let

# By Hoeffding's bound, outcomes beyond this multiple of sqrt(n) from the mean have probability below 1e-21.
_TAIL_CUTOFF = 5


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from ``total`` items containing ``successes`` successes.

    Each outcome's log-probability is derived from the previous one. Taking the argmax after adding Gumbel
    noise (the Gumbel-max trick) gives an exact sample without a normalizing constant.
    """

    def sample(params: Column) -> Column:
        total = params[0]
        successes = params[1]
        draws = params[2]
        mean = successes / greatest(total, lit(1)) * draws
        max_deviation = _TAIL_CUTOFF * sqrt(
            least(successes, total - successes, draws, total - draws)
        )
        lower_bound = greatest(
            lit(0), successes + draws - total, floor(mean - max_deviation)
        )
        upper_bound = least(successes, draws, ceil(mean + max_deviation))

        def build_state(
            log_prob: Column, score: Column, outcome: Column, best: Column | None = None
        ) -> Column:
            candidate = struct(score.alias("score"), outcome.alias("outcome"))
            best = candidate if best is None else greatest(best, candidate)
            return struct(log_prob.alias("log_chance"), best.alias("best"))

        def update_state(acc: Column, k: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(params[3], k), 12) + 0.5) / 2**52
            pmf_ratio = (
                (successes - k)
                / (k + 1)
                * (draws - k)
                / (total - successes - draws + k + 1)
            )
            log_prob = acc["log_chance"]
            return build_state(
                log_prob + log(pmf_ratio), log_prob - log(-log(uniform)), k, acc["best"]
            )

        initial_state = build_state(lit(0.0), lit(float("-inf")), lower_bound)
        return aggregate(
            sequence(lower_bound, upper_bound), initial_state, update_state
        )["best"]["outcome"]

    return let(array(total, successes, draws, seed).cast("array<long>"), sample)


def sample_multivariate_hypergeometric(
    cum_counts: Column, num_categories: int, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement from a population with ``num_categories`` categories.

    Both ``cum_counts`` and the result are cumulative counts by category, starting at 0. The category range is
    bisected repeatedly, with one hypergeometric sample splitting each range's draws between its halves.
    """

    def count_before(category: Column) -> Column:
        return cum_counts[least(category, lit(num_categories))]

    def bisect_ranges(cum_draws: Column, half_width: Column) -> Column:
        def insert_midpoint(start: Column, index: Column) -> Column:
            low, mid, high = (
                count_before((2 * index + step) * half_width) for step in range(3)
            )
            left_draws = sample_hypergeometric(
                high - low,
                mid - low,
                cum_draws[index + 1] - start,
                xxhash64(seed, half_width, index),
            )
            return when(
                index + 1 < size(cum_draws), array(start, start + left_draws)
            ).otherwise(array(start))

        return flatten(transform(cum_draws, insert_midpoint))

    half_widths = lit(
        [2**level for level in reversed(range(max(num_categories - 1, 1).bit_length()))]
    )
    return F.slice(
        aggregate(half_widths, array(lit(0), draws).cast("array<long>"), bisect_ranges),
        1,
        num_categories + 1,
    )
