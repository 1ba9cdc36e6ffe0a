"""Bloom filters built with Spark, and filter cascades for exact membership tests."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from marketspark.session import checkpoint_to_shared_dir

MAX_FILTER_BYTES = 16 * 1024**2
# False positive rate of cascade levels after the first. 1/2 would save bits but need more levels.
LATER_LEVEL_ERROR_RATE = 1 / 16
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with its bit array stored in `words`.

    Each hash maps to `probes` bit positions by double hashing on its two 32-bit halves.
    """

    words: np.ndarray
    probes: int

    def may_hold(self, hash_col: Column) -> Column:
        """Test a bigint hash for membership, with possible false positives but no false negatives."""
        filter_bytes = lit(self.words.astype("<i8").tobytes())

        def is_set(bit: Column) -> Column:
            byte_value = conv(
                F.hex(substring(filter_bytes, shiftright(bit, 3) + 1, 1)), 16, 10
            )
            return getbit(byte_value.cast("int"), bit % 8) == 1

        return forall(
            _bit_positions(hash_col, self.probes, 64 * len(self.words)), is_set
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the set."""
        indices = np.arange(len(hashes))
        filter_bytes = self.words.astype("<i8", copy=False).view(np.uint8)
        for probe in range(self.probes):
            bits = (
                (hashes & _LOW_32_BITS_MASK) + probe * (hashes >> 32 | 1)
            ) & 8 * len(filter_bytes) - 1
            is_set = (
                filter_bytes[bits.view(np.int64) >> 3] >> (bits.astype(np.uint8) & 7)
                & 1
            )
            matches = np.flatnonzero(is_set.view(bool))
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def filter_size_bytes(n_keys: int, error_rate: float) -> int:
    """Return a power-of-two byte size for `n_keys` with a false positive rate <= `error_rate`."""
    n_bits = max(64, -n_keys * math.log2(error_rate) / math.log(2))
    return 2 ** math.ceil(math.log2(n_bits)) // 8


def build_filter(hashes: DataFrame, n_keys: int, n_bytes: int) -> BloomFilter:
    """Build a filter from the single bigint column of `hashes`.

    Only the bit array, of size `n_bytes`, is collected to the driver.
    """
    probes = max(1, min(12, int(8 * n_bytes / max(n_keys, 1) * math.log(2))))
    nonzero_words = (
        hashes.select(
            explode(_bit_positions(hashes[0], probes, 8 * n_bytes)).alias("bit")
        )
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, bit % 64)")).alias("word"))
        .toArrow()
    )
    words = np.zeros(n_bytes // 8, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(words, probes)


def _bit_positions(hash_col: Column, probes: int, n_bits: int) -> Column:
    start = hash_col.bitwiseAND(_LOW_32_BITS_MASK)
    stride = shiftrightunsigned(hash_col, 32).bitwiseOR(1)
    offsets = sequence(start, start + (probes - 1) * stride, stride)
    return transform(offsets, lambda offset: (offset % n_bits).cast("int"))


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for keys from a known universe (Larisch et al., "CRLite", 2017).

    The first level stores the member keys, the second stores the first level's false positives
    (non-members), the third stores the second level's false positives (members), and so on until
    no false positives remain.
    """

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Test a key from the universe for membership, decided by the first level to reject it."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            matches_level = level.may_hold(xxhash64(lit(depth), key))
            is_member = when(matches_level, is_member).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes the keys in `members` from the rest of `universe`.

    Both inputs have a single non-null string column, `key`, and may contain duplicates. Only the
    universe keys that pass the first level are shuffled. The cascade uses a few bytes per member
    key and grows only logarithmically with the size of the universe.
    """
    included_keys = checkpoint_to_shared_dir(members.distinct())
    n_keys = included_keys.count()
    n_universe = universe.agg(approx_count_distinct("key")).first()[0]
    # At this rate, the first level yields about as many false positives as it has keys.
    error_rate = min(LATER_LEVEL_ERROR_RATE, math.sqrt(2) * n_keys / max(n_universe, 1))

    levels, candidates = [], universe
    while n_keys:
        n_bytes = filter_size_bytes(n_keys, error_rate)
        hash_col = xxhash64(lit(len(levels)), "key")
        levels.append(build_filter(included_keys.select(hash_col), n_keys, n_bytes))
        false_positives = candidates.filter(levels[-1].may_hold(hash_col))
        if candidates is universe:
            false_positives = false_positives.distinct().join(
                included_keys, "key", "left_anti"
            )
        included_keys, candidates, error_rate = (
            checkpoint_to_shared_dir(false_positives),
            included_keys,
            LATER_LEVEL_ERROR_RATE,
        )
        n_keys = included_keys.count()
    return BloomCascade(tuple(levels))
