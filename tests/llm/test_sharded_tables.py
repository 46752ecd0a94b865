from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from erario.llm import sharded_tables
from erario.llm.sharded_tables import (
    TableLayout,
    AccessMode,
    BlockSource,
    attach_lookup_results,
)

N_BLOCKS = 300


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1))
def test_distinct_keys_handles_hash_collisions(pairs):
    keys = np.array(pairs).T
    first_indices, inverse_indices = sharded_tables.distinct_keys(
        keys, keys.sum(axis=0) % 3
    )
    assert len(first_indices) == len(set(pairs))
    assert np.array_equal(keys[:, first_indices][:, inverse_indices], keys)


@pytest.mark.parametrize("most_waiting", [10, N_BLOCKS])
def test_lookup_returns_hot_and_rare_key_totals_for_every_block(
    spark, monkeypatch, most_waiting
):
    def make_entries(block):
        block_id = block["block"][0].as_py()
        return np.array([[0, 0, 1 + block_id % 7, 100 + block_id], [1, 2, block_id, 1]])

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(sharded_tables, "HELPING_BYTES", 500)
    monkeypatch.setattr(sharded_tables, "MOST_WAITING_BLOCKS", most_waiting)
    layout = TableLayout(5, 1, [np.add], answer_width=1)
    blocks = session.range(N_BLOCKS).toDF("block")
    table, lookup_results = layout.build(
        BlockSource(blocks, make_entries, AccessMode.ADDS_AND_ASKS),
        lambda rows: rows,
        n_parts=2,
    )

    joined_blocks = (
        attach_lookup_results(blocks, lookup_results, "answer").toArrow().to_batches(1)
    )
    totals = Counter()
    for key, value in np.hstack(
        [make_entries(block) for block in joined_blocks]
    ).T.tolist():
        totals[key] += value
    for block in joined_blocks:
        keys = make_entries(block)[:1]
        assert layout.values_for(keys, block["answer"]).tolist() == [
            [totals[key] for key in keys[0]]
        ]
    assert (
        dict(
            np.hstack(
                [layout.entries(shard) for shard in table.toArrow().to_batches(1)]
            ).T.tolist()
        )
        == totals
    )


def test_hot_shard_is_coalesced_into_bounded_chunks(monkeypatch):
    monkeypatch.setattr(sharded_tables, "HELPING_BYTES", 800)
    rows = pa.table({"role": np.repeat([AccessMode.ADDS, AccessMode.ASKS], 5000)})
    assert [
        len(chunk) for chunk in sharded_tables._coalesce_batches(rows.to_batches(10))
    ] == [100] * 100
