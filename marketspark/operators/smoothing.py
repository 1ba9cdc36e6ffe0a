"""Exponential smoothing over full histories, using aggregates and window functions.

The recurrence y[t] = decay * y[t - 1] + x[t] looks sequential, but it is a weighted sum:
y[t] = sum of x[s] * decay ** (t - s). Each history is therefore split into blocks that are summed
independently. Earlier blocks contribute through one carry-in value, computed by a single prefix
scan over the block totals. The history is never truncated.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

# Maximum block length in steps: the number of minutes in a day.
BLOCK_STEPS = 1440

# Weights within a block shrink to decay ** BLOCK_STEPS, which must stay well above double underflow.
MIN_DECAY = 0.7


class DecayTerm(NamedTuple):
    """An expression to sum and its per-step decay factor."""

    term: Column
    decay: float


def add_decayed_sums(
    df: DataFrame, key: Sequence[str], terms: Mapping[str, DecayTerm]
) -> DataFrame:
    """Add a column per entry in `terms` with its decayed sum per key, through the current step.

    `df` must have three columns that locate each row in its key's history:
        step: an integer position. Rows with the same step are summed.
        block: the sort key of the row's block, which spans at most BLOCK_STEPS steps.
        block_end: the step at which the row's block ends.
    """
    if any(not MIN_DECAY <= decay < 1 for _, decay in terms.values()):
        raise ValueError(f"a decay must be at least {MIN_DECAY} and below 1")

    # Decay every term to the end of its block, so that terms within a block can be summed directly.
    steps_to_end = col("block_end") - col("step")
    weights = {name: F.pow(decay, steps_to_end) for name, (_, decay) in terms.items()}
    weighted_sums = {
        name: F.sum(term * weights[name]) for name, (term, _) in terms.items()
    }

    block_totals = df.groupBy(*key, "block", "block_end").agg(
        array(*weighted_sums.values()).cast("array<double>").alias("carried")
    )
    decays = [decay for _, decay in terms.values()]

    def carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each block's totals with the decayed sum of the key's earlier blocks."""
        current_key = previous_end = running_sums = None
        for batch in batches:
            blocks = batch.to_pylist()
            for block in blocks:
                if (row_key := [block[name] for name in key]) != current_key:
                    current_key, previous_end, running_sums = (
                        row_key,
                        block["block_end"],
                        [0.0] * len(decays),
                    )
                elapsed_steps, previous_end = (
                    block["block_end"] - previous_end,
                    block["block_end"],
                )
                carry_in = [
                    value * decay**elapsed_steps
                    for value, decay in zip(running_sums, decays)
                ]
                running_sums = [
                    carry + block_total
                    for carry, block_total in zip(carry_in, block["carried"])
                ]
                block["carried"] = carry_in
            yield pa.RecordBatch.from_pylist(blocks, batch.schema)

    sorted_totals = block_totals.repartition(*key).sortWithinPartitions(*key, "block")
    block_carries = sorted_totals.mapInArrow(carry_forward, block_totals.schema).drop(
        "block_end"
    )
    block_window = Window.partitionBy(*key, "block").orderBy("step")
    decayed_sums = {
        name: (col("carried")[index] + weighted_sum.over(block_window)) / weights[name]
        for index, (name, weighted_sum) in enumerate(weighted_sums.items())
    }
    return (
        df.join(block_carries, [*key, "block"])
        .withColumns(decayed_sums)
        .drop("carried")
    )
