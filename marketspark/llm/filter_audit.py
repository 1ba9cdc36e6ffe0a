"""Measure how many documents each filter removes, for every possible filter order.

Filters are evaluated independently, so one failure bitmask per document determines the outcome of
every order. The corpus is aggregated to a count per bitmask, and the results for all orders are
derived from that small table.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    getbit,
    isnull,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from marketspark.operators.skew import lookup_join
from marketspark.session import checkpoint_to_shared_dir

# A predicate on a document's text and word array that is true if the document fails.
type Rule = Callable[[Column, Column], Column]

# With n filters, the report has n! * n rows for each part.
MAX_FILTERS = 7

_WORD = r"[^\x20\x09-\x0D]+"
_DOCUMENT = ("doc_id", "digest", "part")


def audit_filters(
    documents: DataFrame,
    rules: Mapping[str, Rule],
    dedup_filter_name: str,
    part: Column | str,
    ids_by_label: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per corpus `part`, `filter_order` and `step` of that order.

    The filters are the named `rules` plus an exact-duplicate filter, `dedup_filter_name`, which
    fails a document if one with a smaller `doc_id` has the same text. An order is written as the
    concatenated filter names. `ids_by_label` maps each label, such as "good", to a DataFrame of
    the `doc_id`s that have it. The counts are:

        kept: documents remaining after the step
        removed: documents removed at the step
        redundant: documents that fail the step's filter but were removed earlier
        unique_fails: documents that fail only the step's filter
        <label>_lost: labelled documents removed at the step
        shapley: `removed` for the step's filter, summed over all orders

    See `compute_filter_failures` for the handling of nulls and duplicate rows. Each label's ids are
    deduplicated, and null ids match no label. An empty corpus has no parts and yields no rows.
    """
    filter_names = [*rules, dedup_filter_name]
    if len(set(filter_names)) < len(filter_names) or len(filter_names) > MAX_FILTERS:
        raise ValueError(
            f"an audit takes at most {MAX_FILTERS} filters, of different names"
        )
    failures = compute_filter_failures(documents, list(rules.values()), part)
    for label, ids in ids_by_label.items():
        labelled_ids = (
            ids.select("doc_id").distinct().withColumn(f"is_{label}", lit(True))
        )
        failures = failures.join(labelled_ids, "doc_id", "left")
    failure_counts = failures.groupBy("part", "failed").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            _sum_where(col(f"is_{label}"), "n_rows").alias(f"{label}_lost")
            for label in ids_by_label
        ),
    )
    return _build_ordering_report(
        failure_counts, filter_names, [f"{label}_lost" for label in ids_by_label]
    )


def compute_filter_failures(
    documents: DataFrame, rules: Sequence[Rule], part: Column | str
) -> DataFrame:
    """Return each document's `doc_id`, `part` and bitmask of `failed` filters.

    Bit i corresponds to rule i. The next bit is set if a document with a smaller id, in any part,
    has the same text. Words are split on ASCII whitespace. A null text or part is treated as empty,
    and a rule that returns null counts as passed. Identical rows share an id, so they do not flag
    each other as duplicates; `n_rows` counts them. A null id is never smaller or greater than another.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        _digest(text).alias("digest"),
        concat_ws("", part).alias("part"),
        text.alias("text"),
    )
    failure_bits = [
        when(rule(col("text"), col("words")), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules)
    ]
    tokenized = texts.withColumn("words", regexp_extract_all("text", lit(_WORD), 0))
    rule_results = checkpoint_to_shared_dir(
        tokenized.select(*_DOCUMENT, sum(failure_bits, lit(0)).alias("failed"))
    )
    duplicates = _find_duplicate_texts(texts, rule_results.select("digest"))
    return (
        rule_results.select(*_DOCUMENT, "failed", lit(1).alias("n_rows"))
        .union(duplicates.select(*_DOCUMENT, lit(1 << len(rules)), lit(0)))
        .groupBy(*_DOCUMENT)
        .agg(bit_or("failed").alias("failed"), F.sum("n_rows").alias("n_rows"))
        .drop("digest")
    )


def _digest(text: Column) -> Column:
    return xxhash64(text)


def _find_duplicate_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the rows of `texts` that have the same digest and text as a row with a smaller id.

    Only texts with a repeated digest are shuffled. Comparing with each text's minimum id is enough,
    so the right side of the join is that one row, replicated for each salt. To limit skew, a group
    of n rows uses sqrt(n) salts, so no task gets more than about sqrt(n) of them from either side.
    """
    repeated_digests = digests.groupBy("digest").count().filter(col("count") > 1)
    salt_counts = repeated_digests.select("digest", floor(sqrt("count")).alias("salts"))
    candidates = checkpoint_to_shared_dir(
        lookup_join(texts, salt_counts, "digest", "doc_id")
    )

    min_ids = (
        candidates.groupBy("digest", "salts", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    )
    salted = candidates.withColumn("salt", pmod(xxhash64("doc_id"), col("salts")))
    key_conditions = [
        col(f"own.{name}") == col(f"other.{name}")
        for name in ("digest", "salt", "text")
    ]
    has_smaller_id = col("other.doc_id") < col("own.doc_id")
    return salted.alias("own").join(
        min_ids.alias("other"), [*key_conditions, has_smaller_id], "left_semi"
    )


def _build_ordering_report(
    failure_counts: DataFrame, filter_names: Sequence[str], loss_cols: Sequence[str]
) -> DataFrame:
    """Build the audit report from the row counts per part and failure bitmask."""
    orders = [
        "".join(map(str, order)) for order in permutations(range(len(filter_names)))
    ]
    filter_indices = split(col("order"), "").cast("array<int>")
    steps = (
        failure_counts.withColumn("order", explode(split(lit(" ".join(orders)), " ")))
        .withColumn("order", filter_indices)
        .select("*", posexplode("order").alias("place", "filter_no"))
    )

    def fails_filter(index: Column) -> Column:
        return getbit("failed", index) == 1

    # Position in the order of the first filter that a document fails; null if it passes all.
    removal_position = (
        nullif(array_position(transform("order", fails_filter), True), lit(0)) - 1
    )
    position = col("place")
    fails_step = fails_filter(col("filter_no"))
    order_name = array_join(
        transform("order", lambda index: get(lit(filter_names), index)), ""
    )
    grouped = steps.withColumns(
        {"exit": removal_position, "filter_order": order_name}
    ).groupBy("part", "filter_order", (position + 1).alias("step"), "filter_no")
    removed_at_step = col("exit") == position
    counts = grouped.agg(
        _sum_where(isnull("exit") | (col("exit") > position), "n_rows").alias("kept"),
        _sum_where(removed_at_step, "n_rows").alias("removed"),
        _sum_where(fails_step & ~removed_at_step, "n_rows").alias("redundant"),
        _sum_where(fails_step & (bit_count("failed") == 1), "n_rows").alias(
            "unique_fails"
        ),
        *(
            _sum_where(removed_at_step, loss_col).alias(loss_col)
            for loss_col in loss_cols
        ),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter_no"))
    return counts.withColumn("shapley", shapley).drop("filter_no")


def _sum_where(condition: Column, name: str) -> Column:
    return F.sum(when(condition, col(name)).otherwise(0))
