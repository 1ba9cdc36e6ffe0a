"""Detect and redact credentials in text.

Matches of the three strict patterns are always reported. Looser patterns produce candidates:
strings that look machine-generated or are assigned to a secret-like name. A character-level CNN
scores each candidate in context. Scores are calibrated on a holdout set, which is also used to
choose a decision threshold that meets the target recall.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketspark.llm.batches import select_id_and_text, map_texts, split_text_batches
from marketspark.llm.char_cnn import (
    CONTEXT_CHARS,
    WINDOW_CHARS,
    CharCnn,
    Excerpt,
    encode,
    train,
    fine_tune,
)
from marketspark.llm.optimisation import Adam, sigmoid
from marketspark.llm.secret_examples import generate_synthetic_findings
from marketspark.session import tallied

# Maps each finding kind to its regex and the minimum length of the `value` group.
STRICT_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{16,})"), 16),
}
MODEL_KIND = "model"
KINDS = (*STRICT_PATTERNS, MODEL_KIND)

CANDIDATE_PATTERNS = (
    # A long token containing a digit or a lowercase-to-uppercase transition.
    re.compile(
        r"(?<![\w+/.-])(?=[\w+/.-]{12})(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))"
        r"(?P<value>[\w+/.-]*[\w+/](?:={1,2}(?![\w\"']))?)",
        re.ASCII,
    ),
    # A value assigned to a secret-like name.
    re.compile(
        r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']? *[:=] *["']?"""
        r"""(?P<value>[^\s"',;]{8,})""",
        re.IGNORECASE | re.ASCII,
    ),
    # A password embedded in a URL.
    re.compile(r"://[^\s/:@]+:(?P<value>[^\s/@]{4,})@"),
)
# Every match of the patterns above also matches this prefilter, so other texts can be skipped.
_PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{16}"
_HARMLESS = re.compile(r"[\d.+/-]+|[\w.-]+\.(?:com|org|net|edu|gov)", re.IGNORECASE)
_CARD_NUMBER = re.compile(r"(?<!\d\.)\b[2-6]\d{15,18}\b", re.ASCII)

NUM_SYNTHETIC_FINDINGS = 24_000
REDACTION_MARKER = "[SECRET]"

# Approximate number of input windows per training shard, regardless of dataset size.
WINDOWS_PER_SHARD = 4_096

_TRAINING_STEPS = 1_400
_EPOCHS = 3
_LEAST_EPOCH_STEPS = 100
_EPOCH_RATE = 0.005
# Quantization steps for fixed-point weight summation and for the logit histogram.
_WEIGHT_UNIT, _LOGIT_UNIT = 2.0**-24, 2.0**-10
_LABELLED_SCHEMA = pa.schema(
    dict.fromkeys(Excerpt._fields, "string") | {"is_secret": "bool"}
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "int64", "end": "int64", "score": "f8"})
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int

    def excerpt(self, text: str) -> Excerpt:
        before = text[max(self.start - CONTEXT_CHARS, 0) : self.start]
        after = text[self.end : self.end + CONTEXT_CHARS]
        return Excerpt(before, text[self.start : self.end], after)


@dataclass(frozen=True)
class SecretModel:
    """A character CNN with its Platt scaling `slope` and `shift` and its decision threshold."""

    network: CharCnn
    slope: float
    shift: float
    threshold: float

    def probabilities(self, excerpts: list[Excerpt]) -> np.ndarray:
        """Return the calibrated probability that each excerpt's value is a secret."""
        return sigmoid(self.slope * self.network.logits(excerpts) + self.shift).round(5)


def label_findings_by_rules(documents_df: DataFrame) -> DataFrame:
    """Return the candidates that rules can label, as `before`, `value`, `after`, `is_secret`.

    Secret assignments and access keys are labelled positive. Other numbers, hostnames and email
    addresses are labelled negative. Manually reviewed findings can supplement or replace these.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = [
                excerpt._asdict() | {"is_secret": is_secret}
                for _, text in _prefilter_texts(batch["text"])
                for excerpt, is_secret in _label_candidates(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)

    schema = "before string, value string, after string, is_secret boolean"
    return select_id_and_text(documents_df).mapInArrow(label_batches, schema)


def fit_secret_model(
    findings_df: DataFrame,
    min_recall: float = 0.98,
    *,
    num_synthetic: int = NUM_SYNTHETIC_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train on `findings_df` (before, value, after, is_secret) and `num_synthetic` generated ones.

    The network is pretrained on the synthetic examples, then fine-tuned on the deduplicated
    findings. Rows with a null value or label are dropped, and null context is treated as empty.
    A quarter of all values is held out to calibrate the scores and choose the threshold, which is
    lowered from 0.5 as needed for an expected recall of `min_recall` on unseen secrets.
    """
    columns = [*Excerpt._fields, "is_secret"]
    valid_df = (
        findings_df.select(*columns)
        .dropna(subset=["value", "is_secret"])
        .fillna("")
        .distinct()
    )
    valid_df = valid_df.withColumn("is_secret", col("is_secret").cast("boolean"))
    is_held_out = crc32(col("value").cast("binary")) % 4 == 0
    num_windows = greatest(ceil(length("value") / WINDOW_CHARS), lit(1))
    aggregates = {
        "windows": F.sum(when(~is_held_out, num_windows)),
        "classes": collect_set(struct(is_held_out, "is_secret")),
    }
    synthetic_by_holdout = {False: [], True: []}
    for example in generate_synthetic_findings(num_synthetic, seed):
        synthetic_by_holdout[zlib.crc32(example[0].value.encode()) % 4 == 0].append(
            example
        )

    with tallied(valid_df, **aggregates) as (valid_df, stats):
        classes = {
            (split, label)
            for split, examples in synthetic_by_holdout.items()
            for _, label in examples
        }
        if len(classes.union(map(tuple, stats["classes"]))) < 4:
            raise ValueError(
                "too few findings: training and calibration each need both labels"
            )
        network = train(
            *_unzip_examples(synthetic_by_holdout[False]), _TRAINING_STEPS, seed
        )
        num_shards = math.ceil((stats["windows"] or 0) / WINDOWS_PER_SHARD)
        for epoch in range(_EPOCHS if num_shards else 0):
            replay_examples = synthetic_by_holdout[False][epoch::_EPOCHS]
            network = _train_epoch(
                network,
                valid_df.filter(~is_held_out),
                num_shards,
                replay_examples,
                epoch,
                seed,
            )
        histogram = _compute_logit_histogram(network, valid_df.filter(is_held_out))

    excerpts, labels = _unzip_examples(synthetic_by_holdout[True])
    synthetic_rows = np.stack(
        [network.logits(excerpts), labels, np.ones(len(labels))], axis=1
    )
    logits, labels, counts = np.concatenate([histogram, synthetic_rows]).T
    is_secret = labels == 1
    slope, shift = _fit_platt_scaling(logits, is_secret, counts)
    scores = sigmoid(slope * logits[is_secret] + shift).round(5)
    counts = counts[is_secret]
    order = scores.argsort()
    num_lower = counts[order].cumsum() - counts[order]
    # An unseen secret's score is equally likely to fall in any of the n + 1 gaps around these scores.
    max_misses = math.floor((1 - min_recall) * (counts.sum() + 1))
    threshold = scores[order][num_lower < max_misses].max(initial=0.0)
    return SecretModel(network, slope, shift, min(float(threshold), 0.5))


def find_secrets(text: Column | str, model: SecretModel) -> Column:
    """Scan the full text and return an array of findings: `kind`, `start`, `end`, model `score`.

    Offsets are in code points, and `end` is exclusive. Findings are sorted by start, then by
    `KINDS` order. Different kinds may overlap, but model findings contained in a strict finding
    are omitted. Null or empty text yields an empty array, and identical texts yield identical
    findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = _scan(texts, model)
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))], _FINDINGS_TYPE
        )

    finding_type = "struct<kind:string, start:bigint, end:bigint, score:double>"
    return map_texts(text, scan_batch, f"array<{finding_type}>")


def redact_secrets(
    text: Column | str, model: SecretModel, marker: str = REDACTION_MARKER
) -> Column:
    """Replace each run of overlapping or adjacent findings with `marker`. Null text stays null.

    A hex string is more often a checksum or a number than a secret, so it is redacted only if its
    score reaches the model's threshold or it is a payment card number.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, findings in _scan(texts, model).items():
            original = texts[row].as_py()
            parts = []
            cursor = 0
            for kind, start, end, score in findings:
                if (
                    kind == "hex"
                    and score < model.threshold
                    and not _is_card_number(original, start)
                ):
                    continue
                if start > cursor or not parts:
                    parts += [original[cursor:start], marker]
                cursor = max(cursor, end)
            redacted[row] = "".join(parts) + original[cursor:]
        return pa.array(redacted, "string")

    return coalesce(map_texts(text, redact_batch, "string"), text)


def _is_card_number(text: str, start: int) -> bool:
    """Return whether a payment card number with a valid Luhn checksum begins at `start`."""
    if not (match := _CARD_NUMBER.match(text, start)):
        return False
    weighted_digits = (
        int(digit) << i % 2 for i, digit in enumerate(reversed(match[0]))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _find_candidates(text: str) -> list[_Span]:
    """Return strict matches and any loose matches not contained in one, sorted by offset."""
    spans = {
        _Span(kind, *match.span("value"))
        for kind, (pattern, min_length) in STRICT_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    }
    for pattern in CANDIDATE_PATTERNS:
        spans.update(
            _Span(MODEL_KIND, *match.span("value")) for match in pattern.finditer(text)
        )

    candidates, strict_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    ):
        if span.kind != MODEL_KIND:
            strict_end = max(strict_end, span.end)
        if span.kind != MODEL_KIND or span.end > strict_end:
            candidates.append(span)
    return candidates


def _label_candidates(text: str) -> Iterator[tuple[Excerpt, bool]]:
    secret_end = 0
    for span in _find_candidates(text):
        excerpt = span.excerpt(text)
        if span.kind in ("assign", "access"):
            secret_end = max(secret_end, span.end)
            yield excerpt, True
        elif span.start >= secret_end and _HARMLESS.fullmatch(excerpt.value):
            yield excerpt, False


def _scan(
    texts: pa.Array, model: SecretModel
) -> dict[int, list[tuple[str, int, int, float]]]:
    """Return findings keyed by row index, omitting rows with no findings."""
    locations, excerpts, findings_by_row = [], [], {}
    for row, text in _prefilter_texts(texts):
        for span in _find_candidates(text):
            locations.append((row, span))
            excerpts.append(span.excerpt(text))
    for (row, span), score in zip(locations, model.probabilities(excerpts).tolist()):
        if span.kind != MODEL_KIND or score >= model.threshold:
            findings_by_row.setdefault(row, []).append((*span, score))
    return findings_by_row


def _unzip_examples(
    examples: list[tuple[Excerpt, bool]],
) -> tuple[list[Excerpt], np.ndarray]:
    return [excerpt for excerpt, _ in examples], np.array(
        [label for _, label in examples], bool
    )


def _rows_to_examples(rows: pa.Table | pa.RecordBatch) -> list[tuple[Excerpt, bool]]:
    excerpts = map(Excerpt, *(rows[name].to_pylist() for name in Excerpt._fields))
    return list(zip(excerpts, rows["is_secret"].to_pylist()))


def _to_labelled_windows(
    examples: list[tuple[Excerpt, bool]],
) -> tuple[np.ndarray, np.ndarray]:
    excerpts, labels = _unzip_examples(examples)
    windows, excerpt_indices = encode(excerpts)
    return windows, labels[excerpt_indices]


def _train_epoch(
    network: CharCnn,
    findings_df: DataFrame,
    num_shards: int,
    replay_examples: list[tuple[Excerpt, bool]],
    epoch: int,
    seed: int,
) -> CharCnn:
    """Fine-tune a copy of `network` on each shard of the findings and average the weights.

    This is iterative parameter mixing (McDonald, Hall and Mann, 2010). Every shard also trains on
    `replay_examples` to avoid forgetting secret formats that are absent from the findings. Shards
    are assigned by hash, so the result does not depend on input partitioning.
    """
    replay_data = _to_labelled_windows(replay_examples)
    learning_rates = tuple(
        _EPOCH_RATE * (1 - completed / _EPOCHS) for completed in (epoch, epoch + 1)
    )

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard_data = _to_labelled_windows(sorted(_rows_to_examples(shard)))
        windows, labels = map(np.concatenate, zip(shard_data, replay_data))
        seeds = seed, epoch, key[0].as_py()
        weights = fine_tune(
            network, windows, labels, learning_rates, _LEAST_EPOCH_STEPS, seeds
        ).flat()
        quantized_weights = np.rint(weights / _WEIGHT_UNIT).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(quantized_weights)), "units": quantized_weights}
        )

    mean_weights_df = (
        findings_df.withColumn(
            "shard", pmod(xxhash64(*findings_df.columns), lit(num_shards))
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place bigint, units bigint")
        .groupBy("place")
        .agg((F.sum("units") / count("*") * _WEIGHT_UNIT).alias("weight"))
    )
    return network.with_flat(
        mean_weights_df.toArrow().sort_by("place")["weight"].to_numpy()
    )


def _compute_logit_histogram(network: CharCnn, findings_df: DataFrame) -> np.ndarray:
    """Return a histogram of the findings as (logit, label, count) rows.

    Logits are rounded down, which bounds the number of rows and errs on the side of recall.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts, labels = _unzip_examples(_rows_to_examples(batch))
            logits = np.floor(network.logits(excerpts) / _LOGIT_UNIT) * _LOGIT_UNIT
            yield pa.record_batch({"logit": logits, "is_secret": labels})

    scores_df = findings_df.mapInArrow(score_batches, "logit double, is_secret boolean")
    return np.array(
        sorted(scores_df.groupBy(scores_df.columns).count().collect())
    ).reshape(-1, 3)


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and shift that calibrate `logits`, weighted by `counts` (Platt, 1999)."""
    num_positive = counts[labels].sum()
    num_negative = counts[~labels].sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.stack([logits, np.ones_like(logits)])
    params = np.array([1.0, 0.0])
    adam = Adam({"line": params})
    for learning_rate in np.linspace(0.05, 0, 300):
        adam.step(
            {"line": inputs @ (counts * (sigmoid(params @ inputs) - targets))},
            learning_rate,
        )
    return tuple(params.tolist())
