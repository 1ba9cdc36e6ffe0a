"""Compute corpus-wide key counts and return them to each block using a multi-stage shuffle.

Each key maps to one bucket, and there are about as many buckets as blocks. If every block wrote to
every bucket, the row count would be quadratic in the corpus size, and a hot key present in all
blocks would send one row per block to a single task. Counts are therefore aggregated in stages.
Each relay sums the counts from a few senders for a range of buckets, forwards the partial sums to
narrower ranges, and propagates the totals back. No task reads from or writes to more than `fan_out`
others, and each handles about one block's worth of keys.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketspark.llm.words import flatten_lists, to_list_array, segment_sums

# Each extra stage reshuffles the keys, which pays off once rows would hold only hundreds of keys.
MAX_FAN_OUT = 1024

_MAX_COUNT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of the shuffle from blocks to buckets, followed by `hops_left` more stages.

    Each row has a `sender`, a `target` key range, the sender's `keys` as offsets into that range,
    and their `counts`. Requests and responses share this schema.
    """

    fan_out: int
    hops_left: int

    @classmethod
    def first(cls, n_blocks: int, max_fan_out: int = MAX_FAN_OUT) -> Self:
        """Return the first stage of the shortest shuffle plan for blocks numbered from 0."""
        if max_fan_out < 2:
            raise ValueError("a relay takes at least two senders")
        n_stages = 1
        while max_fan_out**n_stages < n_blocks:
            n_stages += 1
        return cls(
            next(n for n in range(1, max_fan_out + 1) if n**n_stages >= n_blocks),
            n_stages - 1,
        )

    @property
    def columns(self) -> str:
        """The DDL schema of this stage's rows."""
        offset_type = "bigint" if self.hops_left else "int"
        return f"sender bigint, target bigint, keys array<{offset_type}>, counts array<int>"

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to count keys: a bucket number followed by 32 bits of the hash.

        Collisions are rare and only overestimate the counts of the colliding hashes.
        """
        return hashes % (self.fan_out * self._span)

    def questions(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one request row per target from a sender's sorted, distinct `keys` and `counts`."""
        targets, sizes = np.unique(keys // self._span, return_counts=True)
        routing_cols = {"sender": np.full(len(targets), sender), "target": targets}
        return pa.table(routing_cols | self._lists(keys, counts, sizes))

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Return the request rows with counts summed over all senders, dropping singleton keys."""
        relays = requests_df.withColumn("relay", expr(f"sender div {self.fan_out}"))
        relays = relays.groupBy("relay", "target")
        if not self.hops_left:
            return relays.applyInArrow(
                lambda requests: self._settled(requests), self.columns
            )
        next_stage = self._onward
        partial_sums_df = relays.applyInArrow(
            lambda requests: self._handed_on(requests), next_stage.columns
        )
        cogroup_keys = {
            "home": col("sender"),
            "range": expr(f"target div {self.fan_out}"),
        }
        grouped_responses = (
            next_stage.answers(partial_sums_df)
            .withColumns(cogroup_keys)
            .groupBy(*cogroup_keys)
        )
        return relays.cogroup(grouped_responses).applyInArrow(
            lambda requests, responses: self._passed_back(requests, responses),
            self.columns,
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the global count of each of a sender's `keys` in `responses`, defaulting to 1."""
        repeated_keys, counts, _ = self._contents(responses)
        return np.append(counts, 1)[
            pc.index_in(keys, pa.array(repeated_keys)).fill_null(-1).to_numpy()
        ]

    @property
    def _span(self) -> int:
        return self.fan_out**self.hops_left << 32

    @property
    def _onward(self) -> Self:
        return replace(self, hops_left=self.hops_left - 1)

    def _settled(self, requests: pa.Table) -> pa.Table:
        keys, counts, sizes = self._contents(requests)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        return self._answered(requests, keys, np.bincount(codes, counts)[codes], sizes)

    def _handed_on(self, requests: pa.Table) -> pa.Table:
        keys, counts, _ = self._contents(requests)
        keys, codes = np.unique(keys, return_inverse=True)
        return self._onward.questions(
            requests["relay"][0].as_py(), keys, np.bincount(codes, counts)
        )

    def _passed_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, sizes = self._contents(requests)
        return self._answered(
            requests, keys, self._onward.totals(keys, responses), sizes
        )

    def _answered(
        self,
        requests: pa.Table,
        keys: np.ndarray,
        totals: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.Table:
        is_repeated = totals > 1
        sizes = segment_sums(is_repeated, sizes)
        routing_cols = {name: requests[name] for name in ("sender", "target")}
        list_cols = self._lists(keys[is_repeated], totals[is_repeated], sizes)
        return pa.table(routing_cols | list_cols).filter(sizes > 0)

    def _lists(self, keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> dict:
        offsets = (keys % self._span).astype(np.int64 if self.hops_left else np.int32)
        counts = counts.clip(max=_MAX_COUNT).astype(np.int32)
        return {
            "keys": to_list_array(offsets, sizes),
            "counts": to_list_array(counts, sizes),
        }

    def _contents(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode `table` into absolute keys, their counts, and the number of keys per row."""
        offsets, sizes = flatten_lists(table["keys"])
        range_starts = np.repeat(table["target"].to_numpy() * self._span, sizes)
        offsets = offsets if self.hops_left else offsets.view(np.uint32)
        return range_starts + offsets, flatten_lists(table["counts"])[0], sizes
