"""Level-wise regression tree training from gradient and Hessian histograms.

Implements the second-order method of Chen and Guestrin, "XGBoost", 2016. Samples are binned once
and packed into blocks without a shuffle. Each tree level then takes one pass, in which every task
aggregates its own blocks. The result has one row per node, feature and bin, so the amount of data
shuffled and collected does not grow with the number of samples.

Results do not depend on partitioning or row order: thresholds come from exact counts rather than
a quantile sketch, and gradients are summed as fixed-point integers.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, count, posexplode, rint

# Values are counted in log-scale cells about 3% wide. The scale is linear below _FINEST_VALUE.
_CELLS_PER_E_FOLD = 32
_FINEST_VALUE = 1e-6

# Maximum sample weight for which the sums are guaranteed not to overflow int64.
MAX_HESSIAN = 8

# A gain below this fraction of the parent node's score is treated as rounding noise.
_LEAST_GAIN = 1e-9

# A block is flushed once it holds this many samples.
BLOCK_SAMPLES = 60_000

# Approximate maximum number of samples that one task aggregates per pass.
TASK_SAMPLES = 2_000_000

_BLOCK = "numbers binary, gradients binary, hessians binary"
_CELL = ("tree_no", "node_no", "feature_no", "bin")
_SUMS = ("coarse", "fine", "hessian")


class Node(NamedTuple):
    """A tree node's sums and prediction. At a split node, values <= `threshold` go left."""

    gradient_sum: float
    hessian_sum: float
    weight: float
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None


# Nodes keyed by ID: the root is 1, and node k has the children 2k and 2k + 1.
Tree = dict[int, Node]


class TreeParams(NamedTuple):
    """Hyperparameters for tree growth, regularization and shrinkage."""

    depth: int
    min_hessian: float
    penalty: float
    learning_rate: float


@dataclass(frozen=True)
class Bins:
    """Candidate split thresholds per feature, the sample count and the largest absolute target."""

    thresholds: dict[str, list[float]]
    size: int
    largest_target: float

    @classmethod
    def of(
        cls, samples: DataFrame, features: Sequence[str], target: str, bins: int
    ) -> Self:
        """Discretize each feature into at most `bins` bins of roughly equal frequency."""
        values = samples.select(
            posexplode(array(*features, F.abs(target))).alias("no", "x")
        )
        cell = rint(asinh(col("x") / _FINEST_VALUE) * _CELLS_PER_E_FOLD).alias("cell")
        cell_stats = values.groupBy("no", cell).agg(count("*"), F.min("x"), F.max("x"))
        cells = np.array(sorted(cell_stats.collect())).reshape(-1, 5)

        thresholds = {}
        for feature_idx, feature in enumerate(features):
            counts, lows, highs = cells[cells[:, 0] == feature_idx, 2:].T
            ends = np.unique(
                counts.cumsum().searchsorted(counts.sum() * np.arange(1, bins) / bins)
            )
            ends = ends[ends < len(counts) - 1]
            thresholds[feature] = ((highs[ends] + lows[ends + 1]) / 2).tolist()
        counts, _, highs = cells[cells[:, 0] == len(features), 2:].T
        return cls(thresholds, int(counts.sum()), float(highs.max(initial=0)))

    @property
    def width(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.thresholds.values())) + 1

    def numbers(self, samples: pa.RecordBatch) -> np.ndarray:
        """Return the bin index (count of thresholds below the value) per feature and sample."""
        bin_indices = [
            np.searchsorted(edges, samples[feature].to_numpy(zero_copy_only=False))
            for feature, edges in self.thresholds.items()
        ]
        return np.array(bin_indices, np.min_scalar_type(self.width))

    def units(self) -> tuple[float, float]:
        """Return the fixed-point units: a coarse one for gradients and a fine one for remainders.

        Boosting never increases the sum of squared gradients, so the targets bound all later sums.
        """
        scale = 2.0 ** ((self.size * MAX_HESSIAN).bit_length() - 62)
        coarse = scale * 2.0 ** math.frexp(self.largest_target)[1]
        return coarse, coarse * scale


class _Block(NamedTuple):
    """A block of samples: bin indices (`numbers`) per feature, `gradients`, `hessians` per tree."""

    numbers: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


def binned_blocks(
    samples: DataFrame,
    bins: Bins,
    gradient: Column,
    draws: Sequence[Column] = (),
    bounds: Sequence[int] = (),
) -> DataFrame:
    """Bin `samples` and pack them into blocks for tree training, one block per row.

    Each column in `draws` defines one tree, in which a sample's weight is the number of ascending
    `bounds` that its draw meets or exceeds. Without draws there is one tree with unit weights.

    Every task emits full histograms on each pass, however few samples it holds. Small partitions
    are therefore coalesced, without a shuffle, into only as many task waves as the data needs.
    """

    def bin_batch(batch: pa.RecordBatch) -> _Block:
        hessians = np.ones((1, len(batch)))
        if "draws" in batch.schema.names:
            draw_values = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
            hessians = sum((draw_values >= bound).view(np.uint8) for bound in bounds).T
        return _Block(
            bins.numbers(batch), np.array(batch["gradient"]), hessians.astype(np.uint8)
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(bin_batch(batch))
            if (size := size + len(batch)) >= BLOCK_SAMPLES:
                yield _serialize_block(buffer)
                buffer, size = [], 0
        if buffer:
            yield _serialize_block(buffer)

    columns = [*bins.thresholds, gradient.cast("double").alias("gradient")]
    columns += [array(*draws).alias("draws")] if draws else []
    num_cores = samples.sparkSession.sparkContext.defaultParallelism
    num_waves = max(math.ceil(bins.size / (num_cores * TASK_SAMPLES)), 1)
    return (
        samples.select(*columns)
        .coalesce(num_waves * num_cores)
        .mapInArrow(pack_blocks, _BLOCK)
    )


def update_gradients(blocks: DataFrame, bins: Bins, trees: Sequence[Tree]) -> DataFrame:
    """Return `blocks` with the predictions of `trees` added to their gradients."""

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_block([block])
            for block in _deserialize_blocks(batches, bins, trees)
        )

    return blocks.mapInArrow(update_partition, _BLOCK)


def build_tree_sql(
    tree: Tree, value: Callable[[int, Node], str], node_id: int = 1
) -> str:
    """Build a SQL expression that routes a sample through `tree` and returns its leaf's `value`."""
    node = tree[node_id]
    if node.feature is None:
        return value(node_id, node)
    children = (build_tree_sql(tree, value, 2 * node_id + side) for side in (0, 1))
    return _build_branch_sql(node.feature, node.threshold, *children)


def grow_trees(
    blocks: DataFrame,
    bins: Bins,
    growth: TreeParams,
    features_for: Callable[[int, int], Sequence[str]] | None = None,
    earlier: Sequence[Tree] = (),
) -> list[Tree]:
    """Grow all trees for the output of `binned_blocks` together, with one pass per level.

    Predictions from the `earlier` trees are added to the gradients. If given, `features_for` maps
    a 1-based tree ID and a node ID to the features that the node may split on.
    """
    trees: dict[int, Tree] = {}
    for level in range(growth.depth):
        histograms = (
            _compute_histograms(blocks, bins, earlier, trees, level)
            .toArrow()
            .to_pandas()
        )
        for (tree_id, node_id), histogram in histograms.groupby(["tree_no", "node_no"]):
            tree_id, node_id = int(tree_id), int(node_id)
            allowed_features = (
                features_for(tree_id, node_id) if features_for else bins.thresholds
            )
            nodes = _find_best_split(
                histogram.to_numpy()[:, 2:], bins, growth, allowed_features
            )
            trees.setdefault(tree_id, {}).update(
                zip((node_id, 2 * node_id, 2 * node_id + 1), nodes)
            )
    return [dict(sorted(trees[tree_id].items())) for tree_id in sorted(trees)]


def _build_branch_sql(feature: str, threshold: float, left: str, right: str) -> str:
    return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


def _serialize_block(parts: Sequence[_Block]) -> pa.RecordBatch:
    fields = ([np.concatenate(arrays, axis=-1).tobytes()] for arrays in zip(*parts))
    return pa.record_batch(dict(zip(_Block._fields, fields)))


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], bins: Bins, earlier: Sequence[Tree]
) -> Iterator[_Block]:
    """Deserialize each block and add the predictions of the `earlier` trees to its gradients."""
    for batch in batches:
        for fields in zip(*batch.columns):
            dtypes = np.min_scalar_type(bins.width), np.float64, np.uint8
            bin_ids, gradients, hessians = map(
                np.frombuffer, (f.as_py() for f in fields), dtypes
            )
            size = len(gradients)
            bin_ids = bin_ids.reshape(-1, size)
            predictions = np.zeros(size)
            for tree in earlier:
                for node_id, rows in _assign_rows_to_leaves(
                    tree, bins, bin_ids, np.arange(size)
                ):
                    predictions[rows] += tree[node_id].weight
            yield _Block(bin_ids, gradients + predictions, hessians.reshape(-1, size))


def _assign_rows_to_leaves(
    tree: Tree, bins: Bins, numbers: np.ndarray, rows: np.ndarray, node_id: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID and the subset of a block's `rows` that reach it."""
    if not tree or (node := tree[node_id]).feature is None:
        yield node_id, rows
        return
    bin_ids = numbers[list(bins.thresholds).index(node.feature)].take(rows)
    goes_left = bin_ids <= bins.thresholds[node.feature].index(node.threshold)
    for side, mask in enumerate((goes_left, ~goes_left)):
        yield from _assign_rows_to_leaves(
            tree, bins, numbers, rows.compress(mask), 2 * node_id + side
        )


def _compute_histograms(
    blocks: DataFrame,
    bins: Bins,
    earlier: Sequence[Tree],
    trees: Mapping[int, Tree],
    level: int,
) -> DataFrame:
    """Sum gradients and Hessians per feature and bin for every node at one `level` of `trees`."""
    (coarse, fine), shape = bins.units(), (len(bins.thresholds), len(_SUMS), bins.width)

    def accumulate_block(
        block: _Block, totals: dict[tuple[int, int], np.ndarray]
    ) -> None:
        rounded = np.rint(block.gradients / coarse)
        parts = np.array(
            [rounded, np.rint((block.gradients - rounded * coarse) / fine)], np.int64
        )
        for tree_id, hessians in enumerate(block.hessians, 1):
            in_bag = np.flatnonzero(hessians > 0)
            for node_id, rows in _assign_rows_to_leaves(
                trees.get(tree_id, {}), bins, block.numbers, in_bag
            ):
                if node_id < 2 ** level or not len(rows):
                    continue
                counts = hessians.take(rows).astype(np.int64)
                terms = *(part.take(rows) * counts for part in parts), counts
                histogram = totals.setdefault(
                    (tree_id, node_id), np.zeros(shape, np.int64)
                )
                for feature_histogram, feature_bins in zip(histogram, block.numbers):
                    bin_ids = feature_bins.take(rows).astype(np.intp)
                    for sums, term in zip(feature_histogram, terms):
                        np.add.at(sums, bin_ids, term)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, cells = {}, []
        for block in _deserialize_blocks(batches, bins, earlier):
            accumulate_block(block, totals)
        for node_key, histogram in totals.items():
            feature_ids, bin_ids = np.nonzero(histogram[:, -1])
            sums = histogram[feature_ids, :, bin_ids].T
            cells.append(np.broadcast_arrays(*node_key, feature_ids, bin_ids, *sums))
        if cells:
            yield pa.record_batch(
                dict(zip(_CELL + _SUMS, map(np.concatenate, zip(*cells))))
            )

    partials = blocks.mapInArrow(
        aggregate, ", ".join(f"{name} bigint" for name in _CELL + _SUMS)
    )
    return partials.groupBy(*_CELL).sum(*_SUMS)


def _find_best_split(
    histogram: np.ndarray,
    bins: Bins,
    growth: TreeParams,
    allowed_features: Sequence[str],
) -> list[Node]:
    """Return the best split's node and two children, or just a leaf. Ties go to the first split."""
    features, (coarse, fine) = list(bins.thresholds), bins.units()
    bin_sums = np.zeros((len(features), histogram[:, 1].max() + 1, 3), np.int64)
    bin_sums[histogram[:, 0], histogram[:, 1]] = histogram[:, 2:]
    left = bin_sums.cumsum(axis=1)
    total = np.broadcast_to(left[0, -1], left.shape)
    sums = np.stack([total, left, total - left])

    gradients = sums[..., 0] * coarse + sums[..., 1] * fine
    hessians = sums[..., 2].astype(float)
    steps = gradients / np.where(hessians > 0, hessians + growth.penalty, 1)
    parent_score, *child_scores = gradients * steps
    gains = sum(child_scores) - parent_score
    meets_min_hessian = (hessians[1:] >= max(growth.min_hessian, 1)).all(axis=0)
    is_allowed = np.isin(features, list(allowed_features))[:, None]
    gains *= meets_min_hessian & is_allowed & (gains > _LEAST_GAIN * parent_score)

    feature_id, bin_id = np.unravel_index(gains.argmax(), gains.shape)
    best = np.stack([gradients, hessians, -growth.learning_rate * steps])[
        ..., feature_id, bin_id
    ]
    node, *children = (Node(*stats) for stats in best.T.tolist())
    if not (gain := float(gains.max())) > 0:
        return [node]
    feature = features[feature_id]
    split = {
        "feature": feature,
        "threshold": bins.thresholds[feature][bin_id],
        "gain": gain,
    }
    return [node._replace(**split), *children]
