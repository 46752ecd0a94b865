"""Tests that the cost of replaces, upserts and deletes scales with the data changed.

Some tests deliberately corrupt files to verify that they are not read.
"""

import json
import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from erario.cli import main
from erario.plans.compliance.audit_load import load_and_audit
from erario.plans.load import changes
from erario.plans.load.dimensions import upsert_cities
from erario.plans.load.star import load_reports
from erario.plans.maintenance.deletes import delete_cities_cascade
from erario.plans.maintenance.migration import import_tables
from erario.sources.buckets import BUCKET_BYTES_SETTING, prune_folders
from erario.sources.store import Store
from erario.streaming.batches import read_stream
from erario.streaming.monitors import stream_city_totals
from erario.streaming.refresh import (
    refresh_facts,
    stream_municipality_upsert,
    stream_refresh_star,
)
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
    confirmations_table,
)
from tests.builders import cell, entry, make_fact, make_df, page, pull
from tests.support import collect_sorted_rows

CITY_IDS = range(1, 401)


def report(load_seq, city, amount="1", period=1, label="Creche"):
    return pull(
        load_seq,
        city,
        [cell(label, amount), cell(f"Ensino {city}", amount)],
        (2023, period),
    )


def make_registry_page(load_seq, **name_overrides):
    return page(
        load_seq,
        [
            entry(city, name_overrides.get(f"city_{city}", f"Cidade {city}"))
            for city in CITY_IDS
        ],
    )


def list_table_files(store, table="*"):
    return set(Path(store.root).glob(f"{getattr(table, 'name', table)}/**/*.parquet"))


def places(paths):
    """Return the distinct combinations of partition and bucket directories in the given paths."""
    return {
        tuple(part for part in path.parts if part.startswith(("id_tempo=", "bucket=")))
        for path in paths
    }


@contextmanager
def ruined_except(store, table, keys):
    """Temporarily corrupt all table files outside the buckets containing `keys`, and yield the intact files."""
    table_dir = Path(store.root, table.name)
    intact_files = {
        file
        for name in store.snapshot().locate(table, keys).folders
        for file in (table_dir / name).glob("*.parquet")
    }
    backups = {
        path: path.read_bytes()
        for path in list_table_files(store, table) - intact_files
    }
    assert len(backups) >= len(intact_files)
    for path in backups:
        path.write_bytes(b"ruined")
    yield intact_files
    for path, content in backups.items():
        path.write_bytes(content)


def session_with_bucket_bytes(spark, n_bytes):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, n_bytes)
    return session


@pytest.fixture(scope="module")
def session(spark):
    return session_with_bucket_bytes(spark, 4000)


def replace_reports(store, *responses):
    with store.transaction() as transaction:
        load_reports(
            transaction, make_df(store.spark, REPORT_RESPONSES, responses), "replace"
        )


def load_registry_page(store, registry_page):
    with store.transaction() as transaction:
        upsert_cities(
            transaction, make_df(store.spark, REGISTRY_RESPONSES, [registry_page])
        )


def test_pruning_keeps_matching_folders_at_every_bucket_granularity():
    partition_paths = [
        "id_tempo=1",
        "id_tempo=1/bucket=1-of-2",
        "id_tempo=1/bucket=5-of-8",
        "id_tempo=1/bucket=1-of-8",
    ]
    partition_paths += [
        "id_tempo=2/bucket=1-of-4",
        "id_tempo=__HIVE_DEFAULT_PARTITION__/bucket=5-of-8",
    ]
    folders = [f"write=v1/{path}" for path in partition_paths]
    assert prune_folders(FISCAL_FACTS, folders, [(1, 5)]) == folders[:3]
    assert (
        prune_folders(FISCAL_FACTS, folders, [(None, 5)]) == folders[:3] + folders[4:]
    )


def test_micro_batch_write_volume_does_not_scale_with_store_size(spark, tmp_path):
    session = session_with_bucket_bytes(spark, 60_000)

    def measure_bytes_written(n_cities):
        store = Store(session, f"{tmp_path}/{n_cities}")
        landing_dir = f"{tmp_path}/landing-{n_cities}"
        cities = session.range(n_cities).selectExpr(
            "id AS id_ibge", "string(id) AS nome_municipio", "'SP' AS uf"
        )
        facts = session.range(4 * n_cities).selectExpr(
            "id AS id_fato", "id div 4 AS id_ibge", "202301 AS id_tempo"
        )
        import_tables(
            store,
            {CITIES: cities, FISCAL_FACTS: facts.withColumn("valor", facts.id_fato)},
        )
        existing_files = list_table_files(store)
        make_df(session, REPORT_RESPONSES, [report(1, 7)]).write.parquet(landing_dir)
        refresh_facts(store, read_stream(session, landing_dir, REPORT_RESPONSES))
        assert store.read(FISCAL_FACTS).count() == 4 * n_cities - 2
        return sum(
            path.stat().st_size for path in list_table_files(store) - existing_files
        )

    assert measure_bytes_written(48_000) < 1.5 * measure_bytes_written(3_000)


def test_growing_table_is_bucketed_and_unbucketed_folders_split_on_rewrite(
    session, tmp_path
):
    store = Store(session, str(tmp_path))
    for batch in (range(300), range(300, 310)):
        with store.transaction() as transaction:
            transaction.append(
                FISCAL_FACTS,
                make_df(
                    session, FISCAL_FACTS, [make_fact(n, n, str(n)) for n in batch]
                ),
            )
    assert {
        "bucket=" in folder for folder in store.snapshot().folders(FISCAL_FACTS)
    } == {False, True}
    assert store.read(FISCAL_FACTS).count() == 310
    with store.transaction() as transaction:
        changes.remove_rows(
            transaction, FISCAL_FACTS, make_df(session, "id_ibge long", [(5,), (305,)])
        )
    assert all("bucket=" in folder for folder in store.snapshot().folders(FISCAL_FACTS))
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato") == [
        (n,) for n in range(310) if n % 300 != 5
    ]


def test_confirmation_log_is_compacted_at_folder_threshold(spark, store, monkeypatch):
    monkeypatch.setattr(changes, "FOLDERS_BEFORE_FOLDING", 2)
    for load_seq in range(4):
        load_registry_page(store, page(load_seq, [entry(1, "Alfa")]))
    assert collect_sorted_rows(store.read(confirmations_table(CITIES))) == [(1, 3)]


def test_manifest_without_sizes_or_buckets_supports_reads_and_writes(spark, store):
    import_tables(
        store,
        {
            FISCAL_FACTS: make_df(
                spark, FISCAL_FACTS, [make_fact(1, 1, "1"), make_fact(2, 2, "2")]
            )
        },
    )
    folders = [
        folder.partition("fato_fiscal/")[2]
        for folder in store.snapshot().folders(FISCAL_FACTS)
    ]
    manifest = {
        "version": 2,
        "marks": {},
        "tables": {FISCAL_FACTS.name: {"folders": folders}},
    }
    Path(store.root, "_manifests/00000002.json").write_text(json.dumps(manifest))
    with store.transaction() as transaction:
        changes.remove_rows(
            transaction, FISCAL_FACTS, make_df(spark, "id_ibge long", [(1,)])
        )
    assert collect_sorted_rows(store.read(FISCAL_FACTS)) == [make_fact(2, 2, "2")]
