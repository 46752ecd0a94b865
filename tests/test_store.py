from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from erario import files
from erario.operators.responses import EDUCATION_EXPENSES
from erario.plans.load.facts import append_facts, reports_to_load
from erario.plans.maintenance.housekeeping import (
    compact_table,
    list_unreferenced_folders,
)
from erario.plans.maintenance.migration import RowCountMismatchError, import_tables
from erario.scratch import get_scratch_root, staged
from erario.sources.exports import working_copy
from erario.sources.store import Transaction
from erario.tables import FISCAL_FACTS, REPORT_RESPONSES
from tests.builders import make_fact, make_df, write_export
from tests.support import get_physical_plan, collect_sorted_rows

FACTS = [
    make_fact(1, 1, "1", period=202301),
    make_fact(2, 1, "2", period=202302),
    make_fact(7, 2, "3", period=None),
]


@pytest.fixture
def filled(spark, store):
    with store.transaction() as transaction:
        transaction.append(FISCAL_FACTS, make_df(spark, FISCAL_FACTS, FACTS))
    return store


def test_rows_round_trip_and_reads_prune_partitions_and_columns(filled):
    assert collect_sorted_rows(filled.read(FISCAL_FACTS)) == FACTS
    plan = get_physical_plan(
        filled.read(FISCAL_FACTS, ["id_tempo", "valor"]).filter(
            F.col("id_tempo") == 202302
        )
    )
    assert "= 202302)]" in plan.partition("PartitionFilters")[2]
    assert "ReadSchema: struct<valor:decimal(20,2)>" in plan


def test_reads_are_snapshot_isolated_from_partition_replacement(spark, filled):
    snapshot_df = filled.read(FISCAL_FACTS)
    with filled.transaction() as transaction:
        transaction.replace_partitions(
            FISCAL_FACTS, [202301], make_df(spark, FISCAL_FACTS, [make_fact(8, 1, "4")])
        )
        assert collect_sorted_rows(filled.read(FISCAL_FACTS)) == FACTS
    assert collect_sorted_rows(snapshot_df) == FACTS
    assert collect_sorted_rows(filled.read(FISCAL_FACTS), "id_fato") == [
        (2,),
        (7,),
        (8,),
    ]


def test_concurrent_transactions_conflict_on_second_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.marks["winner"] = "slow"
        with store.transaction() as quick_transaction:
            quick_transaction.marks["winner"] = "quick"
    assert store.snapshot().marks == {"winner": "quick"}


def test_working_copy_does_not_modify_source_export(spark, tmp_path):
    export = write_export(tmp_path, {FISCAL_FACTS: FACTS})
    contents_before = {path: path.read_bytes() for path in tmp_path.iterdir()}
    working_store = working_copy(spark, export)
    with working_store.transaction() as transaction:
        transaction.replace_partitions(
            FISCAL_FACTS, [202301], make_df(spark, FISCAL_FACTS, [make_fact(8, 1, "4")])
        )
    assert collect_sorted_rows(working_store.read(FISCAL_FACTS), "id_fato") == [
        (2,),
        (7,),
        (8,),
    ]
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == contents_before


def test_empty_batch_writes_nothing(spark, filled, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    with filled.transaction() as transaction:
        append_facts(
            transaction,
            reports_to_load(
                transaction, make_df(spark, REPORT_RESPONSES, []), EDUCATION_EXPENSES
            ),
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(filled):
    old_folders = filled.snapshot().folders(FISCAL_FACTS)
    assert list_unreferenced_folders(filled, FISCAL_FACTS) == []
    compact_table(filled, FISCAL_FACTS)
    assert collect_sorted_rows(filled.read(FISCAL_FACTS)) == FACTS
    assert list_unreferenced_folders(filled, FISCAL_FACTS) == sorted(old_folders)


def test_working_copy_accepts_store_as_source(spark, filled):
    assert (
        collect_sorted_rows(working_copy(spark, filled.root).read(FISCAL_FACTS))
        == FACTS
    )


def test_migration_is_not_committed_on_row_count_mismatch(spark, store, monkeypatch):
    original_append = Transaction.append
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda self, table, df: original_append(self, table, df.limit(2)),
    )
    with pytest.raises(RowCountMismatchError):
        import_tables(store, {FISCAL_FACTS: make_df(spark, FISCAL_FACTS, FACTS)})
    assert store.snapshot().version == 0


def test_staged_writes_to_scratch_root_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0]
        assert get_scratch_root(spark).removeprefix("file:") in path
        assert staged_df.count() == 3
    assert not files.exists(spark, path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
