"""An exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. `build_shingle_sets` sorts the shingles of each distinct text by ascending frequency. Texts with
   mostly unique shingles cannot match and are pruned. The rest are assigned a prefix length.
2. Similar texts are partitioned together into cells of bounded size.
3. An inverted index of prefix shingles finds the cells where a text has enough prefix matches.
4. Each task compares one cell with a bounded batch of the texts that probe it. It returns link
   counts and a spanning forest, so the pairs of a large group are never materialised as rows.

When only the components are needed, large groups of near-duplicates are first clustered by
comparing each text with two cells. Each text then searches for matches outside its own cluster
only, so the cost is linear rather than quadratic in the group size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from marketspark.llm.batches import select_id_and_text
from marketspark.llm.prefix_filter import MATCH_CHOICES, compare_sets
from marketspark.llm.shingle_sets import build_shingle_sets, text_digest
from marketspark.operators.components import connected_components
from marketspark.operators.skew import lookup_join, salted_join, split_keys_by_weight
from marketspark.session import checkpoint_to_shared_dir

BLOCK_BYTES = 4 * 1024**2
# Approximate number of shingles per cell. Each text adds `TEXT_OVERHEAD_WEIGHT` to its shingle
# count, which also bounds the number of texts per cell.
CELL_CAPACITY = 2**21
TEXT_OVERHEAD_WEIGHT = 2**12

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    cell_capacity: int = CELL_CAPACITY,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns, for each input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component), `n_links` (the number of directly linked rows) and `digest` (the text's
    SHA-256). If `count_links` is false, `n_links` is omitted and the same components are found with
    fewer comparisons.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than `shingle_words`
    words forms a single shingle. Null and blank texts have no shingles and are never linked.
    Duplicate rows are treated like any other exact duplicates. Rows with a null id are matched, but
    null is ignored when choosing the smallest id. Shingles are compared by their 64-bit hashes.
    `cell_capacity` affects task size only, never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    documents = select_id_and_text(documents)
    rational_threshold = Fraction(threshold).limit_denominator(10**6)
    text_bytes = octet_length("text").alias("bytes")
    digests_df = checkpoint_to_shared_dir(
        documents.select("doc_id", text_digest(), text_bytes)
    )
    total_bytes = digests_df.agg(F.sum("bytes")).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), 2 * parallelism)

    sets = _settled(
        build_shingle_sets(documents, rational_threshold, shingle_words, n_blocks)
    )
    find_links = all_links if count_links else spanning_links
    links_df = _settled(
        find_links(sets.filter(col("matches") > 0), rational_threshold, cell_capacity)
    )

    is_blank = col("size") == 0
    per_text_df = sets.drop("shingles").join(
        _assign_components(links_df, sets), "node", "left"
    )
    joined_df = salted_join(digests_df, per_text_df, "digest", "doc_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_blank, col("doc_id"))
        .otherwise(coalesce("component_id", "first_id"))
        .alias("component_id"),
        when(is_blank, 0)
        .otherwise(col("copies") - 1 + zeroifnull("links"))
        .alias("n_links"),
        "digest",
    )
    return joined_df if count_links else joined_df.drop("n_links")


def deduplicate_by_component(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate `documents`, keeping the smallest id in each `jaccard_join` component.

    Rows with the same id and text are reduced to one. Blank texts with distinct ids are all kept.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    canonical_df = jaccard_join(documents, count_links=False, **options).filter(
        is_canonical
    )
    canonical_keys_df = canonical_df.select(
        concat_ws(" ", "doc_id", lower(F.hex("digest"))).alias("key")
    )
    join_key = concat_ws(" ", "doc_id", sha2(coalesce("text", lit("")), 256))
    return (
        documents.select(join_key.alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", to_json(col("row").dropFields("text"))).alias("row"))
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )


def all_links(sets: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Return each `node`'s `links` count and spanning forest `root`, per comparison batch."""
    unclustered_df = _add_anchors(sets).withColumn("cluster", lit(None).cast("bigint"))
    return _find_cross_cluster_links(unclustered_df, threshold, capacity)


def spanning_links(sets: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Like `all_links`, but skip most links between texts that are already transitively connected."""
    anchored_df = _add_anchors(sets)
    assigned_df = _settled(
        _assign_cells(
            _filter_oversized_groups(capacity, anchored_df, "anchor"), capacity
        )
    )
    if assigned_df.isEmpty():
        return all_links(sets, threshold, capacity)

    # An anchor's cells form a binary tree. Each text probes its own cell and the parent cell.
    parent_cell = xxhash64("anchor", shiftright("part", 1))
    probe_cell = explode(array_distinct(array("cell", parent_cell))).alias("cell")
    probes_df = assigned_df.select("node", probe_cell, "weight")
    local_links_df = _settled(
        _compare_in_cells(assigned_df.drop("part"), probes_df, threshold, capacity)
    )

    components_df = connected_components(
        local_links_df.select("node", "root").toDF("a", "b")
    )
    weighted_df = checkpoint_to_shared_dir(
        components_df.join(assigned_df.select("node", "weight"), "node")
    )
    clusters_df = _filter_oversized_groups(capacity, weighted_df, "component").select(
        "node", "component"
    )
    clustered_df = anchored_df.join(clusters_df.toDF("node", "cluster"), "node", "left")
    clustered_df = clustered_df.withColumn("anchor", coalesce("cluster", "anchor"))
    return local_links_df.unionByName(
        _find_cross_cluster_links(clustered_df, threshold, capacity)
    )


def _add_anchors(sets: DataFrame) -> DataFrame:
    """Add each text's cell `weight` and its `anchor`, the minimum of its more frequent shingles.

    Texts are partitioned into cells by anchor, and near-duplicates are likely to share one. This
    only reduces the number of probes: the index finds matches in any cell.
    """
    frequent_shingles = F.slice(
        "shingles", (col("probe_slack") + 1).cast("int"), size("shingles")
    )
    return sets.drop("digest", "first_id").withColumns(
        {
            "anchor": array_min(frequent_shingles),
            "weight": size("shingles") + TEXT_OVERHEAD_WEIGHT,
        }
    )


def _filter_oversized_groups(capacity: int, texts_df: DataFrame, key: str) -> DataFrame:
    """Return the texts whose `key` group has a total weight above the cell capacity."""
    totals_df = texts_df.groupBy(key).agg(F.sum("weight").alias("total"))
    return lookup_join(
        texts_df, totals_df.filter(col("total") > capacity).select(key), key, "node"
    )


def _assign_cells(anchored_df: DataFrame, capacity: int) -> DataFrame:
    split_df = split_keys_by_weight(
        anchored_df, "anchor", "node", col("weight"), capacity
    )
    return split_df.withColumn("cell", xxhash64("anchor", "part"))


def _select_indexed_texts(assigned_df: DataFrame) -> DataFrame:
    """Return the texts that could match a text of equal or greater size."""
    return assigned_df.filter(col("index_slack") >= 0)


def _find_cross_cluster_links(
    anchored_df: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Find links between texts that do not share a `cluster`. A null cluster means unclustered."""
    assigned_df = _settled(_assign_cells(anchored_df, capacity).drop("part"))
    return _compare_in_cells(
        assigned_df,
        _settled(_find_cell_probes(assigned_df, threshold)),
        threshold,
        capacity,
    )


def _compare_in_cells(
    assigned_df: DataFrame, probes_df: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Find links by comparing each cell with its probes (node, cell, weight) in bounded batches."""
    probes_df = _settled(
        split_keys_by_weight(probes_df, "cell", "node", col("weight"), capacity).drop(
            "weight"
        )
    )
    index_side_df = _select_indexed_texts(assigned_df).join(
        probes_df.select("cell", "part").distinct(), "cell"
    )
    probe_side_df = assigned_df.drop("cell").join(probes_df, "node")
    schema = "node bigint, root bigint, links bigint"
    return (
        index_side_df.withColumn("is_visitor", lit(False))
        .unionByName(probe_side_df.withColumn("is_visitor", lit(True)))
        .groupBy("cell", "part")
        .applyInArrow(lambda group: compare_sets(group, threshold), schema)
    )


def _find_cell_probes(assigned_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the cells where each text has enough prefix matches. The larger text of a pair probes.

    An index entry's `level` is the smallest required match count whose prefix includes it. Each
    shingle has a separate posting list per cluster, so a text never scans its own cluster's entries.
    """
    max_prefix_length = (col("index_slack") + MATCH_CHOICES[-1]).cast("int")
    indexed_shingles = posexplode(F.slice("shingles", 1, max_prefix_length)).alias(
        "pos", "shingle"
    )
    entries_df = _select_indexed_texts(assigned_df).select("*", indexed_shingles)
    index_df = entries_df.groupBy(
        xxhash64("shingle", "cluster").alias("list"), "cell"
    ).agg(
        F.min(col("pos") + 1 - col("index_slack")).alias("level"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    prefix = F.slice("shingles", 1, (col("probe_slack") + col("matches")).cast("int"))
    probes_df = assigned_df.select(
        *("node", "size", "matches", "weight", "cluster"),
        col("cell").alias("home"),
        explode(prefix).alias("shingle"),
    )
    clustered_df = entries_df.filter(isnotnull("cluster"))
    shingle_clusters_df = clustered_df.select(
        "shingle", col("cluster").alias("holder")
    ).distinct()
    is_other_cluster = ~col("holder").eqNullSafe(col("cluster"))
    cluster_probes_df = lookup_join(
        probes_df, shingle_clusters_df, "shingle", "home"
    ).filter(is_other_cluster)
    probes_df = probes_df.unionByName(cluster_probes_df, allowMissingColumns=True)
    probes_df = probes_df.withColumn("list", xxhash64("shingle", "holder"))
    return (
        salted_join(probes_df, index_df, "list", "home")
        .filter(col("level") <= col("matches"))
        .filter(col("smallest") <= col("size"))
        .filter(
            col("largest") * threshold.denominator >= col("size") * threshold.numerator
        )
        .groupBy("node", "cell", "matches", "weight")
        .count()
        .filter(col("count") >= col("matches"))
        .select("node", "cell", "weight")
    )


def _assign_components(links_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Return `node`, `links` and `component_id` for each text with at least one link."""
    components_df = connected_components(links_df.select("node", "root").toDF("a", "b"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = checkpoint_to_shared_dir(
        link_counts_df.join(components_df, "node").join(
            sets.select("node", "first_id"), "node"
        )
    )
    component_ids_df = linked_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(linked_df, component_ids_df, "component", "node").select(
        "node", "links", "component_id"
    )


def _settled(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and let Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this setting at creation, so select("*") is needed to pick it up.
        return checkpoint_to_shared_dir(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
