"""Verify tree training, including recomputing every published node from the training samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from marketspark.models import histograms, trees
from marketspark.models.histograms import Bins, TreeParams, binned_blocks, grow_trees
from marketspark.plans import training
from marketspark.queries.market_data import MarketData
from marketspark.queries.models import second_order_boosted_trees
from marketspark.session import checkpoint_to_shared_dir
from tests.support import assert_unpickles_without_package
from tests.test_models import rmse, load_train_test_split


def verify_and_get_leaf_weights(
    nodes: dict, samples: pd.DataFrame, gradients: pd.Series, node_no=1
) -> pd.Series:
    """Recursively verify a node and its descendants, and return each sample's leaf weight."""
    node = nodes[node_no]
    gradient_sum = gradients[samples.index].sum()
    sample_count = len(samples)
    assert (node.gradient_sum, node.hessian_sum) == pytest.approx(
        (gradient_sum, sample_count), rel=1e-9
    )
    assert node.weight == pytest.approx(
        -node.learning_rate * gradient_sum / (sample_count + node.penalty)
    )
    if node.feature is None:
        assert node.threshold is node.gain is None and 2 * node_no not in nodes
        return pd.Series(node.weight, samples.index)

    parent_and_children = (nodes[i] for i in (node_no, 2 * node_no, 2 * node_no + 1))
    parent_score, *child_scores = (
        n.gradient_sum**2 / (n.hessian_sum + n.penalty) for n in parent_and_children
    )
    assert 0 < node.gain == pytest.approx(sum(child_scores) - parent_score)
    branches = samples.groupby(samples[node.feature] > node.threshold)
    return pd.concat(
        verify_and_get_leaf_weights(nodes, subset, gradients, 2 * node_no + is_right)
        for is_right, subset in branches
    )


@pytest.mark.parametrize("market", ["sample_market", "awkward_market"])
def test_published_nodes_match_values_recomputed_from_samples(
    spark, request, monkeypatch, market
):
    monkeypatch.setattr(trees, "TREES_PER_STAGE", 2)
    data_dir = request.getfixturevalue(market)
    published_nodes = second_order_boosted_trees(spark, data_dir).collect()
    train, _ = load_train_test_split(data_dir)
    gradients = -train.next_return
    for tree_no in range(1, trees.BOOSTED_SETTINGS["trees"] + 1):
        nodes = {
            node.node_no: node for node in published_nodes if node.tree_no == tree_no
        }
        gradients = gradients + verify_and_get_leaf_weights(nodes, train, gradients)
    assert rmse(gradients) < rmse(train.next_return)


def test_reported_rmse_matches_written_forecasts(spark, awkward_market, tmp_path):
    store = MarketData(spark, awkward_market).warehouse_copy()
    metrics = training.train_and_publish(store, "boosted", str(tmp_path)).first()
    forecasts = (
        store.read(training.get_holdout_tables("boosted")[0]).toArrow().to_pandas()
    )
    test = load_train_test_split(awkward_market)[1].merge(
        forecasts, on=["stock_id", "date_id"], how="outer"
    )
    errors = (test.predicted_close / test.price - 1 - test.next_return).to_numpy()
    assert tuple(metrics) == ("boosted_trees", len(test), pytest.approx(rmse(errors)))


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Targets that jump at a value of `b`, with a constant feature and one absurd target."""
    rng = np.random.default_rng(4)
    a, b, noise = rng.normal(size=(3, 2000))
    targets = (b > 0.5) + noise / 10 + 1e12 * (a == a.max())
    columns = {"a": a, "b": b, "flat": 0.0, "next_return": targets}
    return pd.DataFrame(columns | {"stock_id": np.arange(2000), "date_id": 1})


def test_split_maximizes_gain_over_all_thresholds(spark, planted):
    inliers = planted.query("next_return < 9")
    samples = spark.createDataFrame(inliers)
    features = ["flat", "a", "b"]
    root = trees.fit_boosted(samples, features, trees=1, depth=1, min_hessian=1).trees[
        0
    ][1]

    def score_split(feature: str, threshold: float) -> float:
        branches = inliers.next_return.groupby(inliers[feature] <= threshold)
        return (
            branches.sum() ** 2 / (branches.size() + trees.BOOSTED_SETTINGS["penalty"])
        ).sum()

    thresholds = Bins.of(samples, features, "next_return", 32).thresholds
    assert list(map(len, thresholds.values())) == [0, 31, 31]
    best_split = max(
        ((name, t) for name in features for t in thresholds[name]),
        key=lambda s: score_split(*s),
    )
    assert (
        (root.feature, root.threshold)
        == best_split
        == ("b", pytest.approx(0.5, abs=0.06))
    )


@pytest.mark.parametrize("fit", [trees.fit_boosted, trees.fit_forest])
def test_trees_are_bitwise_identical_across_partitionings(spark, planted, fit):
    samples = checkpoint_to_shared_dir(spark.createDataFrame(planted))
    model_a, model_b = (
        fit(samples.repartition(n), ["a", "b"], trees=2, depth=2) for n in (3, 64)
    )
    assert model_a.trees == model_b.trees and any(
        len(tree) > 1 for tree in model_a.trees
    )


def make_step_function_samples(spark, num_samples: int):
    """Return samples whose target steps from 0 to 1 at `x` = 5, along with their bins."""
    samples = spark.range(num_samples, numPartitions=1).selectExpr(
        "id AS stock_id",
        "1 AS date_id",
        "double(id % 10) AS x",
        "double(x >= 5) AS next_return",
    )
    return samples, Bins.of(samples, ["x"], "next_return", 32)


def test_binned_blocks_pack_all_samples_into_few_rows(spark):
    samples, bins = make_step_function_samples(spark, 2 * histograms.BLOCK_SAMPLES + 10)
    blocks = binned_blocks(samples, bins, -col("next_return"))
    assert blocks.count() == 3
    (tree,) = grow_trees(blocks, bins, TreeParams(2, 1, 0, 1))
    half = bins.size / 2
    assert [node[:2] for node in tree.values()] == [
        (-half, 2 * half),
        (0, half),
        (-half, half),
    ]
    assert_unpickles_without_package(binned_blocks, grow_trees, bins, tree)


def test_blocks_store_bootstrap_counts_per_tree(spark):
    samples, bins = make_step_function_samples(spark, 1000)
    draws = [col("stock_id") % 10, lit(2), lit(9)]
    blocks = binned_blocks(samples, bins, -col("next_return"), draws, bounds=[2, 8])
    assert blocks.count() == 1
    roots = [tree[1][:2] for tree in grow_trees(blocks, bins, TreeParams(1, 1, 0, 1))]
    assert roots == [(-700, 1000), (-500, 1000), (-1000, 2000)]


def test_later_trees_reuse_blocks_and_fit_residuals(spark):
    samples, bins = make_step_function_samples(spark, 1000)
    blocks = binned_blocks(samples, bins, -col("next_return"))
    params = TreeParams(1, 1, 0, 0.5)
    first = grow_trees(blocks, bins, params)
    second = grow_trees(blocks, bins, params, earlier=first)
    assert [tree[3].weight for tree in first + second] == [0.5, 0.25]
    assert (
        grow_trees(histograms.update_gradients(blocks, bins, first), bins, params)
        == second
    )


def test_split_threshold_is_exact_with_more_than_256_bins(spark):
    samples = spark.range(400).selectExpr(
        "pow(1.1, id) AS x", "double(id >= 300) AS next_return"
    )
    bins = Bins.of(samples, ["x"], "next_return", 400)
    blocks = binned_blocks(samples, bins, -col("next_return"))
    (tree,) = grow_trees(blocks, bins, TreeParams(1, 1, 10, 1))
    assert 1.1**299 < tree[1].threshold < 1.1**300
    assert tree[1].gain == pytest.approx(100**2 / 110 - 100**2 / 410)


@pytest.mark.parametrize("waves", [1, 2])
def test_task_count_depends_on_sample_count_not_input_partitions(
    spark, monkeypatch, waves
):
    monkeypatch.setattr(histograms, "TASK_SAMPLES", 100)
    cores = spark.sparkContext.defaultParallelism
    params = TreeParams(2, 1, 0, 1)
    samples, bins = make_step_function_samples(spark, 100 * cores * waves)
    baseline_blocks, coalesced_blocks = (
        binned_blocks(df, bins, -col("next_return"))
        for df in (samples, samples.repartition(6 * cores))
    )
    assert (
        coalesced_blocks.select(spark_partition_id()).distinct().count()
        == cores * waves
    )
    assert grow_trees(coalesced_blocks, bins, params) == grow_trees(
        baseline_blocks, bins, params
    )
