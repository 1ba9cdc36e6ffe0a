"""Second-order gradient-boosted trees and random forests, trained on all stocks together.

The number of training tasks scales with the data, and the resulting trees are the same on any
cluster. Predictions are plain SQL expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit, xxhash64

from marketspark.models.features import PRICE_FEATURES
from marketspark.models.histograms import (
    MAX_HESSIAN,
    Bins,
    TreeParams,
    Node,
    Tree,
    update_gradients,
    binned_blocks,
    grow_trees,
    build_tree_sql,
)
from marketspark.session import cached, checkpoint_to_shared_dir

FOREST_NAME = "random_forest"
BOOSTED_NAME = "boosted_trees"

# Daily returns are mostly noise, so shallow trees with many samples per leaf generalize best.
FOREST_SETTINGS = {
    "trees": 16,
    "depth": 4,
    "min_hessian": 50,
    "bins": 32,
    "feature_share": 0.8,
    "seed": 7,
}
BOOSTED_SETTINGS = {
    "trees": 6,
    "depth": 2,
    "min_hessian": 50,
    "bins": 32,
    "penalty": 10.0,
    "learning_rate": 0.35,
}

# After this many boosting rounds, the predictions are folded into the gradients and checkpointed,
# so no pass over the data evaluates more trees than this.
TREES_PER_STAGE = 16


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts the sum of the weights of the leaves a sample reaches."""

    name: str
    settings: dict
    trees: list[Tree]

    def predict(self, samples: DataFrame, output_col: str) -> DataFrame:
        return samples.withColumn(output_col, _build_prediction_column(self.trees))

    def save(self) -> dict:
        trees = [
            {node_id: node._asdict() for node_id, node in tree.items()}
            for tree in self.trees
        ]
        return {"name": self.name, "settings": self.settings, "trees": trees}

    @classmethod
    def load(cls, document: dict) -> "TreeModel":
        trees = [
            {int(node_id): Node(**node) for node_id, node in tree.items()}
            for tree in document["trees"]
        ]
        return cls(document["name"], document["settings"], trees)


def fit_boosted(
    samples: DataFrame, features: Sequence[str] = PRICE_FEATURES, **settings
) -> TreeModel:
    """Fit boosted trees to predict `next_return`. `settings` override `BOOSTED_SETTINGS`.

    The loss is half the squared error. Each tree takes a Newton step from the prediction of the
    previous trees, which starts at 0.
    """
    settings = BOOSTED_SETTINGS | settings
    tree_params = TreeParams(*(settings[name] for name in TreeParams._fields))
    if not 0 < tree_params.learning_rate <= 1 or tree_params.penalty < 0:
        raise ValueError(
            "the learning rate lies above 0 and up to 1, and no penalty is negative"
        )
    with cached(samples.select(*features, "next_return")) as train_df:
        bins = Bins.of(train_df, features, "next_return", settings["bins"])
        trees = []
        with cached(binned_blocks(train_df, bins, -col("next_return"))) as blocks:
            stage_trees = []
            for _ in range(settings["trees"] if bins.size else 0):
                if len(stage_trees) == TREES_PER_STAGE:
                    blocks, stage_trees = (
                        checkpoint_to_shared_dir(
                            update_gradients(blocks, bins, stage_trees)
                        ),
                        [],
                    )
                stage_trees += grow_trees(
                    blocks, bins, tree_params, earlier=stage_trees
                )
                trees.append(stage_trees[-1])
    return TreeModel(BOOSTED_NAME, settings, trees)


def fit_forest(
    samples: DataFrame, features: Sequence[str] = PRICE_FEATURES, **settings
) -> TreeModel:
    """Fit a random forest to predict `next_return`. `settings` override `FOREST_SETTINGS`.

    A sample's bootstrap count for each tree is derived from a hash of the sample's key.
    """
    settings = FOREST_SETTINGS | settings
    num_trees = settings["trees"]
    seed = settings["seed"]
    tree_params = TreeParams(
        settings["depth"], settings["min_hessian"], 0, learning_rate=1 / num_trees
    )

    def sample_features(tree_no: int, node_id: int) -> list[str]:
        subset_size = math.ceil(settings["feature_share"] * len(features))
        return Random(f"{seed} {tree_no} {node_id}").sample(list(features), subset_size)

    key = xxhash64("stock_id", "date_id", lit(seed)).alias("key")
    with cached(samples.select(*features, "next_return", key)) as train_df:
        bins = Bins.of(train_df, features, "next_return", settings["bins"])
        bootstrap_hashes = [
            xxhash64("key", lit(tree_no)) for tree_no in range(1, num_trees + 1)
        ]
        bootstrap_df = binned_blocks(
            train_df,
            bins,
            -col("next_return"),
            bootstrap_hashes,
            _compute_poisson_thresholds(),
        )
        with cached(bootstrap_df) as blocks:
            trees = grow_trees(blocks, bins, tree_params, sample_features)
    return TreeModel(FOREST_NAME, settings, trees)


def _build_prediction_column(trees: Sequence[Tree]) -> Column:
    """Return a column that sums the weights of the leaves a sample reaches, in tree order.

    A chain of additions would compile a forest into one method too large for the JVM to optimize.
    """
    tree_exprs = [
        build_tree_sql(tree, lambda _, leaf: f"{leaf.weight!r}D") for tree in trees
    ]
    return aggregate(array(*map(expr, tree_exprs)), lit(0.0), lambda acc, x: acc + x)


def _compute_poisson_thresholds() -> list[int]:
    """Return CDF thresholds that map a uniform 64-bit hash to a Poisson(1) bootstrap count."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_HESSIAN)
    )
    return [int((probability - 0.5) * 2**64) for probability in cdf]
