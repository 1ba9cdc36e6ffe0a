import math
import struct
from collections import Counter
from random import Random

import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, transform

from marketspark.llm.fingerprints import (
    CHARACTERS,
    OVERSAMPLING_FACTOR,
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from marketspark.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    create_documents_df,
    prose,
    words,
)


def spark_hash(*parts: bytes) -> int:
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def reference_order_minhash(
    text: str, k: int, tuple_size: int, entry_bits: int
) -> list[list[int]]:
    """Hash occurrence-numbered k-mers to entries in rounds; return each entry's first few in text order."""
    hashes = (
        [0] * (k - 1)
        + [spark_hash(word.encode()) for word in text.split()]
        + [0] * (k - 1)
    )
    occurrences, ranks, kmer_ids = Counter(), [], []
    for pos in range(len(hashes) - k + 1):
        kmer = (
            spark_hash(*(struct.pack("<q", value) for value in hashes[pos : pos + k]))
            >> 31
        )
        occurrences[kmer] += 1
        kmer_ids.append((kmer, pos))
        ranks.append(
            spark_hash(struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer]))
            >> 31
        )
    n_samples = OVERSAMPLING_FACTOR * tuple_size << entry_bits
    samples = []
    tuples = []
    for round_index in range(math.ceil(n_samples / len(ranks))):
        for rank, kmer_id in zip(ranks, kmer_ids):
            sample_hash = spark_hash(
                struct.pack("<q", rank), struct.pack("<q", round_index)
            )
            sort_key = (
                sample_hash % 2 ** (64 - entry_bits - n_samples.bit_length()) >> 31
            )
            samples.append(
                (sample_hash >> 64 - entry_bits, round_index, sort_key, kmer_id)
            )
    for entry in range(-(2 ** (entry_bits - 1)), 2 ** (entry_bits - 1)):
        candidates = [
            pos for bucket, _, _, (_, pos) in sorted(samples) if bucket >= entry
        ][: OVERSAMPLING_FACTOR * tuple_size]
        selected = list(dict.fromkeys(candidates))[:tuple_size]
        tuples.append([ranks[pos] for pos in sorted(selected)])
    return tuples


def estimate_similarities(
    spark, original: str, texts: list[str], sketch: OrderMinHash
) -> list[float]:
    similarity = fingerprint_similarity(
        sketch.fingerprint(lit(original)), sketch.fingerprint("text")
    )
    return evaluate_on_texts(spark, similarity, texts)


def test_fingerprint_matches_reference_implementation(spark):
    random = Random(1)
    sketch = OrderMinHash(k=4, tuple_size=3, entry_bits=4)
    texts = ["", "one", "a b " * 50, "a " * 30 + "b " + "a " * 30, prose(random, 400)]
    rows = [(text, reference_order_minhash(text, 4, 3, 4)) for text in texts]
    df = create_small_df(spark, rows, "text string, tuples array<array<bigint>>")
    expected = transform("tuples", lambda ranks: F.hash(ranks))
    assert all(
        a == b for a, b in df.select(sketch.fingerprint("text"), expected).collect()
    )


def test_similarity_decreases_with_more_edits(spark):
    original = words(Random(2), 2_000)
    edited = [
        " ".join(
            word if pos % interval else "edit" for pos, word in enumerate(original, 1)
        )
        for interval in (10_000, 100, 20, 8, 1)
    ]
    similarities = estimate_similarities(
        spark, " ".join(original), edited, OrderMinHash(entry_bits=8)
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_moved_and_repeated_passages_lower_similarity_despite_same_kmers(spark):
    first, second = (prose(Random(seed), 1_000) for seed in (3, 4))
    variants = [f"{second} {first}", f"{first} {second} {first} {second}"]
    moved, repeated = estimate_similarities(
        spark, f"{first} {second}", variants, OrderMinHash(entry_bits=8)
    )
    assert 0.35 < moved < 0.65
    assert 0.15 < repeated < 0.35


def test_supports_character_tokens(spark):
    text = "".join(words(Random(5), 100))
    sketch = OrderMinHash(k=8, token_pattern=CHARACTERS)
    assert (
        estimate_similarities(spark, text, [f"{text[:200]}漢{text[200:]}"], sketch)[0]
        > 0.8
    )


def test_edge_case_and_long_texts_have_full_length_fingerprints(spark):
    long_text = "again and " * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text + prose(Random(6), 50_000),
    ]
    fingerprints = evaluate_on_texts(
        spark, fingerprint_to_hex(OrderMinHash().fingerprint("text")), texts
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[-3] == fingerprints[-2]
    )
    assert len(set(fingerprints)) == len(texts) - 3
    assert evaluate_on_texts(spark, OrderMinHash().fingerprint("text"), []) == []


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    create_documents_df(spark, [(1, "text")]).select(
        OrderMinHash().fingerprint("text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_single_character_edit_in_cjk_text_keeps_similarity_high(spark):
    text = "".join(map(chr, Random(7).choices(range(0x4E00, 0x5A00), k=2_000)))
    assert (
        estimate_similarities(
            spark, text, [f"{text[:900]}漢{text[901:]}"], OrderMinHash()
        )[0]
        > 0.9
    )


def test_short_text_entries_are_independent(spark):
    random, sketch = Random(8), OrderMinHash()
    contexts = [(prose(random, 6), prose(random, 5)) for _ in range(200)]
    rows = [
        (f"{prefix} this {suffix}", f"{prefix} that {suffix}")
        for prefix, suffix in contexts
    ]
    pairs_df = create_small_df(spark, rows, "one string, other string")
    similarity = fingerprint_similarity(
        sketch.fingerprint("one"), sketch.fingerprint("other")
    )
    mean, stddev = (
        pairs_df.select(similarity.alias("x")).agg(avg("x"), F.stddev("x")).first()
    )
    assert stddev < 1.2 * math.sqrt(mean * (1 - mean) / 64)
