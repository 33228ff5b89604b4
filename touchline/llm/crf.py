"""Forward-backward algorithm for a linear-chain conditional random field (CRF) with the tags *in* and *out*.

A tag sequence's score is the sum of ``unary_scores`` over tokens tagged *in*, plus ``transition_scores`` where a
token and its predecessor are both *in*. Any two-tag transition matrix can be expressed this way. A transition
score of 0 makes adjacent tokens independent, so multiple texts can be batched into one chain.
"""

import numpy as np

_MAX_SCORE = 30.0
_SHORT_CHAIN_LENGTH = 64


def compute_marginals(
    unary_scores: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token is *in*, and that both tokens of each adjacent pair are."""
    unary, transition = (
        np.exp(values.clip(-_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
        for values in (unary_scores, transition_scores)
    )
    ones = np.ones_like(unary)
    forward = _forward_odds(unary * transition, unary, ones)
    backward = _forward_odds(
        (unary * np.roll(transition, -1))[::-1], unary[::-1], ones
    )[::-1]
    odds = forward * backward / unary
    pair_weights = transition[1:] * forward[:-1] * backward[1:]
    return odds / (1 + odds), pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )


def _forward_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x = (a * x + b) / (c * x + 1)`` along the chain, starting from ``x = 0``.

    This is the forward recursion on the odds of *in*. Two steps compose into one of the same form, so the chain
    is halved recursively until it is short. All terms are positive, so there is no catastrophic cancellation.
    """
    odds = np.zeros(len(a) + 1)
    if len(a) <= _SHORT_CHAIN_LENGTH:
        x = 0.0
        for step, (p, q, r) in enumerate(
            zip(a.tolist(), b.tolist(), c.tolist(), strict=True), start=1
        ):
            odds[step] = x = (p * x + q) / (r * x + 1)
        return odds[1:]
    (a1, b1, c1), (a2, b2, c2) = (
        [term[part] for term in (a, b, c)]
        for part in (slice(0, -1, 2), slice(1, None, 2))
    )
    scale = 1 / (c2 * b1 + 1)
    odds[2::2] = _forward_odds(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    previous_odds = odds[:-1:2]
    odds[1::2] = (a[::2] * previous_odds + b[::2]) / (c[::2] * previous_odds + 1)
    return odds[1:]
