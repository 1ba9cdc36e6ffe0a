"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

1. Lexicon and pattern voters (labelling functions) vote on every document. If labels are provided,
   additional word and stem lexicons are induced from them, covering languages that the default
   voters do not.
2. A label model estimates the voters' accuracies and correlations from all documents' votes.
3. A logistic regression is trained on the resulting posterior labels. It selects its own terms as
   features, so it also generalizes to abuse that no voter lists.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    xxhash64,
)

from marketspark.llm.batches import select_id_and_text, map_texts, split_text_batches
from marketspark.llm.label_model import LabelModel, fit_label_model
from marketspark.llm.optimisation import Adam, sigmoid
from marketspark.llm.terms import (
    TERM_KINDS,
    hash_to_buckets,
    find_marker_terms,
    compute_term_usage,
    extract_terms,
)
from marketspark.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    InducedVoter,
    LexiconVoter,
    Voter,
)
from marketspark.llm.words import flatten_lists, to_list_array, tokenize_words
from marketspark.session import broadcast_if_small, checkpoint_to_shared_dir

# Distinct vote patterns are collected to the driver, so their cardinality must stay bounded.
MAX_VOTERS = 20
MAX_EXAMPLES = 20_000

_BASE_LOG_ODDS = -4.0
_INDUCED_LOG_ODDS = 2.0
_RIDGE_PENALTY = 0.3
_PRESENCE_PENALTY = 0.5
_TRAINING_STEPS = 400

# A sparse matrix in COO format: row indices, column indices and values.
_SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier (`terms`, `weights`, `bias`) and the weak supervision used to train it."""

    terms: pa.Table
    weights: np.ndarray
    bias: float
    voter_names: tuple[str, ...]
    label_model: LabelModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a classifier on `documents`, with optional 0/1 `labels` (doc_id, toxic) for a subset.

    Voting and the label model use all documents, and lexicon induction uses all labelled ones. The
    classifier is trained on at most `max_examples` distinct texts, sampled by hash with up to half
    from each class. There is no limit on the number of toxic marker terms used as features.

    Null labels and labels for unknown ids are ignored, and an id with conflicting labels is toxic.
    Null texts are treated as empty, and duplicate texts count once. If no text is toxic, all scores
    are low.
    """
    documents = select_id_and_text(documents)
    toxic_lexicons = [
        voter for voter in voters if isinstance(voter, LexiconVoter) and voter.lean > 0
    ]
    known_labels_df = documents.select("doc_id", lit(0.0).alias("label")).limit(0)
    if labels is not None:
        label = F.max(col("toxic").cast("double")).alias("label")
        known_labels_df = broadcast_if_small(
            labels.groupBy("doc_id").agg(label).dropna()
        )
        voters = [*voters, *_induce_voters(documents.join(known_labels_df, "doc_id"))]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, the drawn lexicons included"
        )

    content_hash = xxhash64("text").alias("content")
    votes_df = checkpoint_to_shared_dir(
        documents.select(
            "doc_id", content_hash, _vote_bitmask("text", voters).alias("votes")
        )
        .join(known_labels_df, "doc_id", "left")
        .groupBy("content", "votes")
        .agg(F.max("label").alias("label"))
    )
    label_model = _fit_to_votes(votes_df, voters)
    sample_df = _sample_balanced(votes_df, label_model, max_examples)
    examples_df = (
        documents.select(content_hash, "text")
        .join(broadcast(sample_df), "content")
        .distinct()
    )
    examples_df = checkpoint_to_shared_dir(examples_df)

    terms = _add_lexicon_terms(find_marker_terms(examples_df, 0.6, 1.0), toxic_lexicons)
    weights, bias = _fit_regression(examples_df, terms)
    return ToxicityModel(
        terms, weights, bias, tuple(v.name for v in voters), label_model
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts score equally low."""

    def score(texts: pa.Array) -> pa.Array:
        rows, cols, values = _build_features(
            *_build_usage_matrix(texts, model.terms), len(model.terms)
        )
        logits = (
            np.bincount(rows, values * model.weights[cols], len(texts)) + model.bias
        )
        return pa.array(sigmoid(logits))

    return map_texts(text, score, "double")


def _induce_voters(labelled_df: DataFrame) -> Iterator[InducedVoter]:
    """Yield one lexicon voter per term kind, built from the labelled toxic texts' marker terms."""
    examples_df = labelled_df.groupBy("text").agg(F.max("label").alias("target"))
    markers = find_marker_terms(examples_df, min_precision=0.75, min_use=1.5)
    for kind in TERM_KINDS:
        terms = markers.filter(pc.field("kind") == kind)["bucket"].to_numpy()
        name = f"drawn stems of {kind}" if kind else "drawn words"
        yield InducedVoter(
            name, terms, _INDUCED_LOG_ODDS, kind, min_hits=2, words_per_hit=200
        )


def _vote_bitmask(text: str, voters: Sequence[Voter]) -> Column:
    """Pack each text's votes into a bitmask with one bit per voter."""

    def vote(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        return pa.array(
            sum(voter.fires(texts, words) << bit for bit, voter in enumerate(voters))
        )

    return map_texts(text, vote, "bigint")


def _unpack_votes(votes: pa.Array, n_voters: int) -> np.ndarray:
    return (votes.to_numpy()[:, None] >> np.arange(n_voters) & 1).astype(bool)


def _fit_to_votes(votes_df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = _unpack_votes(patterns["votes"], len(voters))
    initial_posterior = sigmoid(
        votes @ [float(voter.lean) for voter in voters] + _BASE_LOG_ODDS
    )
    counts = patterns["count"].to_numpy()
    labels = patterns["label"].to_numpy()
    return fit_label_model(votes, counts, labels, initial_posterior)


def _sample_balanced(
    votes_df: DataFrame, label_model: LabelModel, max_examples: int
) -> DataFrame:
    """Return a class-balanced sample of `content` hashes with their posterior `target`.

    The `weight` column holds importance weights that restore the original class ratio.
    """

    @arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(votes, len(label_model.parents)))
        )

    target = coalesce("label", posterior("votes"))
    targets_df = checkpoint_to_shared_dir(
        votes_df.select("content", target.alias("target"))
    )
    is_toxic = col("target") >= 0.5
    max_per_class = max(max_examples // 2, 1)
    class_counts = targets_df.agg(count_if(~is_toxic), count_if(is_toxic)).first()
    class_weights = [max(count / max_per_class, 1) for count in class_counts]
    clean_df, toxic_df = (
        targets_df.filter(condition)
        .orderBy("content")
        .limit(max_per_class)
        .withColumn("weight", lit(weight))
        for condition, weight in zip(
            (~is_toxic, is_toxic), (w / min(class_weights) for w in class_weights)
        )
    )
    return clean_df.union(toxic_df)


def _add_lexicon_terms(markers: pa.Table, lexicons: Sequence[LexiconVoter]) -> pa.Table:
    """Add the lexicons' terms with their `lean`, so terms absent from the corpus still count."""
    precisions = {
        (row["kind"], row["bucket"]): row["precision"] for row in markers.to_pylist()
    }
    prior_log_odds = {
        (voter.kind, bucket): voter.lean
        for voter in lexicons
        for bucket in hash_to_buckets(pa.array(voter.terms, "string")).to_pylist()
    }
    keys = sorted(precisions.keys() | prior_log_odds.keys())
    return pa.table(
        {
            "kind": pa.array([kind for kind, _ in keys], "int32"),
            "bucket": pa.array([bucket for _, bucket in keys], "int64"),
            "precision": pa.array([precisions.get(key, 0) for key in keys], "double"),
            "lean": pa.array([prior_log_odds.get(key, 0) for key in keys], "double"),
        }
    )


def _build_usage_matrix(texts: pa.Array, terms: pa.Table) -> _SparseMatrix:
    """Build the sparse text-by-term matrix of length-normalized term usage, sorted by text."""
    words, usage_per_kind = tokenize_words(texts), []
    for kind in TERM_KINDS:
        kind_buckets = pc.if_else(pc.equal(terms["kind"], kind), terms["bucket"], None)
        buckets = hash_to_buckets(extract_terms(words.vocabulary, kind))
        usage_per_kind.append(
            compute_term_usage(
                words, pc.index_in(buckets, kind_buckets, skip_nulls=True)
            )
        )
    rows, cols, usage = map(np.concatenate, zip(*usage_per_kind))
    order = np.argsort(rows, kind="stable")
    return rows[order], cols[order].astype(np.int32), usage[order].astype(np.float32)


def _build_features(
    rows: np.ndarray, cols: np.ndarray, usage: np.ndarray, n_terms: int
) -> _SparseMatrix:
    """Expand each `_build_usage_matrix` entry into a usage feature and a binary presence feature.

    The presence feature lets a few explicit insults affect the score regardless of text length.
    """
    values = np.concatenate([usage, np.ones(len(usage))])
    return (
        np.tile(rows, 2),
        np.concatenate([cols, cols + n_terms], dtype=np.int64),
        values,
    )


def _fit_regression(
    examples_df: DataFrame, terms: pa.Table
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize cross-entropy against the posterior labels.

    A term's usage weight is a shared coefficient times its squared precision, plus a per-term
    component regularized towards its `lean`. Rare terms therefore borrow strength from terms of
    similar precision. Presence weights have no shared component, carry an L1 penalty and are
    constrained to be non-negative, because a long text contains most terms.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows, cols, usage = _build_usage_matrix(batch["text"], terms)
            sizes = np.bincount(rows, minlength=len(batch))
            passthrough_columns = {
                name: batch[name] for name in ("content", "target", "weight")
            }
            feature_columns = {
                "numbers": to_list_array(cols, sizes),
                "uses": to_list_array(usage, sizes),
            }
            yield pa.record_batch(passthrough_columns | feature_columns)

    schema = "content bigint, target double, weight double, numbers array<int>, uses array<float>"
    table = examples_df.mapInArrow(featurize, schema).toArrow().sort_by("content")
    targets = table["target"].to_numpy()
    sample_weights = table["weight"].to_numpy()
    (cols, sizes), (values, _) = flatten_lists(table["numbers"]), flatten_lists(
        table["uses"]
    )
    rows, cols, values = _build_features(
        np.arange(len(table)).repeat(sizes), cols, values, len(terms)
    )

    usage_priors = terms["precision"].to_numpy() ** 2, terms["lean"].to_numpy()
    squared_precision, prior_log_odds = (
        np.pad(prior, (0, len(terms))) for prior in usage_priors
    )
    initial_params = {
        "own": prior_log_odds,
        "shared": np.ones(1),
        "bias": np.full(1, _BASE_LOG_ODDS),
    }
    params = {name: value.copy() for name, value in initial_params.items()}
    optimizer = Adam(params)
    presence_slice = slice(len(terms), None)
    for learning_rate in np.linspace(0.2, 0, _TRAINING_STEPS):
        weights = params["own"] + params["shared"] * squared_precision
        logits = np.bincount(rows, values * weights[cols], len(table)) + params["bias"]
        errors = (sigmoid(logits) - targets) * sample_weights
        weight_grads = np.bincount(
            cols, values * errors[rows], len(squared_precision)
        ).astype(float)
        weight_grads[presence_slice] += _PRESENCE_PENALTY
        grads = {
            "own": weight_grads,
            "shared": weight_grads @ squared_precision,
            "bias": errors.sum(),
        }
        optimizer.step(
            {
                name: grads[name]
                + _RIDGE_PENALTY * (params[name] - initial_params[name])
                for name in params
            },
            learning_rate,
        )
        params["own"][presence_slice] = params["own"][presence_slice].clip(min=0)
    return weights, params["bias"].item()
