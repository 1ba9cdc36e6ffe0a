from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from marketspark.llm.key_counts import ShuffleStage


@pytest.mark.parametrize(("max_fan_out", "hops"), [(23, 1), (5, 2), (3, 3)])
def test_each_block_receives_exact_global_counts(spark, max_fan_out, hops):
    stage = ShuffleStage.first(23, max_fan_out)
    random = np.random.default_rng(1)
    assert stage.hops_left == hops - 1
    hash_pool = random.integers(-(2**63), 2**63, 3000)
    # The first block is empty; every other block contains the minimum and maximum int64 hash.
    hashes = [
        hash_pool[:0],
        *(np.r_[-(2**63), 2**63 - 1, random.choice(hash_pool, 200)] for _ in range(22)),
    ]
    blocks = list(map(stage.keys_of, hashes))
    requests = [
        stage.questions(n, *np.unique(b, return_counts=True))
        for n, b in enumerate(blocks)
    ]
    assert max(map(len, requests)) <= max_fan_out

    requests_df = spark.createDataFrame(
        pa.concat_tables(requests).combine_chunks(), stage.columns
    )
    responses = stage.answers(requests_df).toArrow()
    expected = Counter(np.concatenate(hashes))
    for block_id, block_hashes in enumerate(hashes):
        totals = stage.totals(
            blocks[block_id], responses.filter(pc.field("sender") == block_id)
        )
        assert totals.tolist() == [expected[value] for value in block_hashes]


@pytest.mark.parametrize(
    ("n_blocks", "expected"),
    [
        (1, ShuffleStage(1, 0)),
        (1024, ShuffleStage(1024, 0)),
        (1025, ShuffleStage(33, 1)),
        (25_000_000, ShuffleStage(293, 2)),
    ],
)
def test_fan_out_is_bounded_for_any_block_count(n_blocks, expected):
    assert ShuffleStage.first(n_blocks) == expected
