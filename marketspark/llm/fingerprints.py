"""Order MinHash fingerprints, implemented with built-in DataFrame functions only.

Plain MinHash treats a text as a set, so it misses reordered and repeated passages. Order MinHash
numbers the occurrences of each k-mer, selects the few with the smallest hashes, and hashes them in
text order. Fingerprint similarity decreases as the edit distance grows (Marçais et al.,
"Locality-sensitive hashing for the edit distance", 2019).

Each fingerprint entry needs its own random permutation of the k-mers. In each round, a new hash
assigns every k-mer to one entry, and an entry selects the first k-mers assigned to it (Dahlgaard,
Knudsen and Thorup, "Fast similarity sketching", 2017). A long text fills all entries in one round
and a short one takes many, so the cost does not scale with the number of entries times the length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# Thai, kana and Chinese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u9FFF\x{20000}-\x{323AF}"
WORDS = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTERS = r"(?s)."

# On average, each entry is assigned this many times the number of k-mers it needs.
OVERSAMPLING_FACTOR = 4

# A k-mer is packed into one bigint: its hash in the high bits and its position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of 2 ** `entry_bits` entries, each from `tuple_size` k-mers of `k` tokens.

    A token is a match of `token_pattern`, such as `WORDS` or `CHARACTERS`.
    """

    k: int = 5
    tuple_size: int = 2
    entry_bits: int = 6
    token_pattern: str = WORDS

    def __post_init__(self) -> None:
        if (
            self.k < 2
            or not 1 <= self.tuple_size <= 8
            or not 1 <= self.entry_bits <= 12
        ):
            raise ValueError(
                "k must be 2 or more, tuple_size 1 to 8, and entry_bits 1 to 12"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the deterministic fingerprint of a whole text as an array of ints.

        The tokens are padded at both ends so that short texts also produce k-mers. Null texts and
        texts with no tokens have the same fingerprint as the empty string.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.token_pattern), 0)
        padding = array_repeat(lit(0).cast("bigint"), self.k - 1)
        hashes = concat(
            padding, transform(tokens, lambda token: xxhash64(token)), padding
        )
        kmers = sort_array(_evaluate_once(hashes, self._kmers))

        def build_entries(unique_kmers: Column) -> Column:
            return _evaluate_once(
                self._dealt(unique_kmers),
                lambda assignments: self._entries(unique_kmers, assignments),
            )

        return _evaluate_once(
            _evaluate_once(kmers, _hash_with_occurrence), build_entries
        )

    def _kmers(self, hashes: Column) -> Column:
        def build_kmer(position: Column) -> Column:
            return _pack_position(
                xxhash64(*(hashes[position + i] for i in range(self.k))), position
            )

        return transform(sequence(lit(0), size(hashes) - self.k), build_kmer)

    def _dealt(self, unique_kmers: Column) -> Column:
        """Assign k-mers to entries, returning sorted bigints that pack (entry, round, hash, index)."""
        min_assignments = OVERSAMPLING_FACTOR * self.tuple_size << self.entry_bits
        round_shift = 64 - self.entry_bits - min_assignments.bit_length()
        round_mask = (1 << min_assignments.bit_length()) - 1 << round_shift

        def assign_round(round_no: Column) -> Column:
            def pack_assignment(kmer: Column, index: Column) -> Column:
                hashed = xxhash64(_unpack_hash(kmer), round_no).bitwiseAND(
                    ~(round_mask | _POSITION_MASK)
                )
                return hashed.bitwiseOR(shiftleft(round_no, round_shift)).bitwiseOR(
                    index
                )

            return transform(unique_kmers, pack_assignment)

        rounds = sequence(lit(0), ceil(min_assignments / size(unique_kmers)) - 1)
        return sort_array(flatten(transform(rounds, assign_round)))

    def _entries(self, unique_kmers: Column, assignments: Column) -> Column:
        """For each entry, hash the first distinct k-mers assigned to it, in text order."""
        count = size(assignments)
        half_entries = 2 ** (self.entry_bits - 1)

        def get_entry_id(offset: Column, default: int) -> Column:
            return coalesce(
                shiftright(get(assignments, offset), 64 - self.entry_bits), lit(default)
            )

        def get_entry_starts(offset: Column) -> Column:
            n_starts = get_entry_id(offset, half_entries - 1) - get_entry_id(
                offset - 1, -half_entries - 1
            )
            return array_repeat(offset, n_starts.cast("int"))

        def hash_entry(start: Column) -> Column:
            # In the rare case that an entry has too few k-mers, it borrows from the next entry.
            candidates = F.slice(
                assignments, start + 1, OVERSAMPLING_FACTOR * self.tuple_size
            )
            indices = transform(
                candidates, lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int")
            )
            selected_indices = F.slice(array_distinct(indices), 1, self.tuple_size)
            selected_kmers = transform(
                selected_indices, lambda i: _to_position_hash_struct(unique_kmers[i])
            )
            return F.hash(sort_array(selected_kmers)["hash"])

        entry_starts = flatten(transform(sequence(lit(0), count), get_entry_starts))
        return transform(entry_starts, hash_entry)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints, or null if either is null."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return array_size(F.filter(matches, lambda is_match: is_match)) / array_size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per entry."""
    hex_entries = transform(
        fingerprint, lambda entry: F.hex(entry.bitwiseAND(0xFFFFFFFF))
    )
    return lower(
        array_join(transform(hex_entries, lambda digits: lpad(digits, 8, "0")), "")
    )


def _hash_with_occurrence(kmers: Column) -> Column:
    """Rehash each of the sorted `kmers` with its occurrence number, making repeats distinct."""
    count = size(kmers)

    def is_run_boundary(index: Column) -> Column:
        return ~_unpack_hash(get(kmers, index)).eqNullSafe(
            _unpack_hash(get(kmers, index - 1))
        )

    def number_occurrences(bounds: Column) -> Column:
        runs = sequence(lit(1), size(bounds) - 1)
        return flatten(
            transform(runs, lambda run: sequence(lit(1), bounds[run] - bounds[run - 1]))
        )

    def rehash(kmer: Column, occurrence: Column) -> Column:
        # Spark sorts an array much faster if its elements are non-nullable.
        position = coalesce(kmer.bitwiseAND(_POSITION_MASK), lit(0))
        return _pack_position(xxhash64(_unpack_hash(kmer), occurrence), position)

    bounds = F.filter(sequence(lit(0), count), is_run_boundary)
    return zip_with(kmers, _evaluate_once(bounds, number_occurrences), rehash)


def _pack_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _to_position_hash_struct(kmer: Column) -> Column:
    return struct(
        kmer.bitwiseAND(_POSITION_MASK).alias("position"),
        _unpack_hash(kmer).alias("hash"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per array element."""
    return transform(array(value), lambda x: func(x))[0]
