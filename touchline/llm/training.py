"""Distributed training of online learners with iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from touchline.llm.frames import eager_shuffle_cleanup

# Fixed, so that a model does not depend on the cluster that trained it.
_NUM_LEARNERS = 8

UpdateFn = Callable[[np.ndarray, pa.RecordBatch], None]


def train_with_parameter_mixing(
    examples: DataFrame, state: np.ndarray, update_fn: UpdateFn, epochs: int
) -> np.ndarray:
    """Train for ``epochs`` passes over materialized ``examples`` and return the new ``state`` (one row per feature).

    Examples are partitioned across learners and sorted by their random ``lot`` column. Each learner calls
    ``update_fn`` on every batch to update its own copy of the state in place. After each epoch, a feature's
    deltas are averaged over the learners that changed it and applied to the global state.
    """
    partitioned = examples.repartitionById(
        _NUM_LEARNERS, pmod("lot", _NUM_LEARNERS).cast("int")
    ).sortWithinPartitions("lot")
    for _ in range(epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        with eager_shuffle_cleanup(examples.sparkSession):
            updates = partitioned.mapInArrow(
                _make_learner(broadcast_state, update_fn),
                "features binary, changes binary",
            ).collect()
        broadcast_state.destroy()
        delta_sum = np.zeros_like(state)
        update_counts = np.zeros((len(state), 1), state.dtype)
        for update in updates:
            feature_indices = np.frombuffer(update.features, np.int32)
            delta_sum[feature_indices] += np.frombuffer(
                update.changes, state.dtype
            ).reshape(-1, state.shape[1])
            update_counts[feature_indices] += 1
        state = state + delta_sum / np.maximum(update_counts, 1)
    return state


def _make_learner(broadcast_state: Broadcast, update_fn: UpdateFn):
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value.copy()
        for batch in batches:
            update_fn(state, batch)
        state -= broadcast_state.value
        feature_indices = np.flatnonzero(state.any(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {
                "features": [feature_indices.tobytes()],
                "changes": [state[feature_indices].tobytes()],
            }
        )

    return train_partition
