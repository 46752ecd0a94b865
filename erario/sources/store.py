"""Transactional Parquet store, written by loads and read by reports.

Spark cannot update Parquet in place or write several tables atomically, so every write goes to a new
folder and a small versioned manifest lists the folders that make up each table. A job's changes become
visible atomically when its manifest is written, and a failed job leaves the previous state intact.
Files are never modified or deleted. A store supports only one writer job at a time.

    root/_manifests/00000002.json
    root/dim_municipio/write=v2-3fa1c09b77d2/part-*.parquet
    root/fato_fiscal/write=v2-90be1a4c55e0/id_tempo=202301/bucket=5-of-8/part-*.parquet
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import files
from erario.operators.constraints import conform_to_schema
from erario.operators.groups import union_all
from erario.sources import buckets
from erario.tables import Table

# Estimated on-disk row size, used until actual file sizes are available.
_ESTIMATED_ROW_BYTES = 16


@dataclass
class _TableManifest:
    """A table's folders and their byte sizes, plus any linked external table and its replaced partitions."""

    folders: dict[str, int] = field(default_factory=dict)
    linked: str | None = None
    unlinked_partitions: list[int] = field(default_factory=list)
    last_id: int | None = field(default=None, compare=False)
    n_buckets: int = field(default=1, compare=False)

    def __post_init__(self):
        # Older manifests list their folders without sizes.
        if isinstance(self.folders, list):
            self.folders = dict.fromkeys(self.folders, 0)


@dataclass(frozen=True)
class BucketSlice:
    """Complete buckets of a table and their ``rows``, with lineage columns, within ``partitions`` (None for all)."""

    table: Table
    rows: DataFrame
    folders: list[str]
    partitions: list[int] | None


class Snapshot:
    """A point-in-time view of a store. ``marks`` holds the progress that restartable jobs commit with their data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        manifests = files.list_names(spark, f"{root}/_manifests")
        manifest = (
            json.loads(files.read_text(spark, f"{root}/_manifests/{manifests[-1]}"))
            if manifests
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, object] = manifest.get("marks", {})
        self._tables = {
            name: _TableManifest(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }

    def _contents(self, table: Table) -> _TableManifest:
        return self._tables.setdefault(table.name, _TableManifest())

    def _scan(
        self,
        table: Table,
        columns: Sequence[str],
        folders: Collection[str],
        partitions: list[int] | None = None,
    ) -> DataFrame:
        metadata = self._contents(table)
        base_path = f"{self.root}/{table.name}"
        dfs = []
        # A single scan can't mix folders with and without a bucket partition level.
        for depth in sorted({folder.count("/") for folder in folders}):
            reader = self.spark.read.schema(table.traced_schema).option(
                "basePath", base_path
            )
            dfs.append(
                reader.parquet(
                    *(
                        f"{base_path}/{folder}"
                        for folder in folders
                        if folder.count("/") == depth
                    )
                )
            )
        if metadata.linked:
            linked = self.spark.read.schema(table.traced_schema).parquet(
                metadata.linked
            )
            if metadata.unlinked_partitions:
                partition_col = F.col(table.partition_by)
                linked = linked.filter(
                    partition_col.isNull()
                    | ~partition_col.isin(metadata.unlinked_partitions)
                )
            dfs.append(
                linked
                if partitions is None
                else linked.filter(F.col(table.partition_by).isin(partitions))
            )
        if not dfs:
            dfs.append(self.spark.createDataFrame([], table.traced_schema).limit(0))
        return union_all(df.select(*columns) for df in dfs)

    def has(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return bool(self._contents(table).folders or self._contents(table).linked)

    def read(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Read ``columns``, defaulting to the table's declared columns. An unwritten table reads as empty."""
        return self._scan(
            table, columns or table.columns, self._contents(table).folders
        )

    def _places_among(
        self, table: Table, rows: DataFrame, n_buckets: int
    ) -> list[tuple[int, int]]:
        """Return the distinct (partition, bucket ID) pairs in ``rows``, limited to existing partitions."""
        metadata = self._contents(table)
        partition_col = table.partition_by
        values = {
            buckets.parse_folder_scope(table, folder).partition
            for folder in metadata.folders
        } - {None}
        existing_partitions = (
            self.read(table, [partition_col]).distinct()
            if metadata.linked
            else sorted(values)
        )
        partition_buckets = rows.select(
            partition_col, buckets.bucket_id_column(table, n_buckets)
        ).distinct()
        return partition_buckets.filter(
            F.col(partition_col).isin(existing_partitions)
        ).collect()

    def partitions_among(self, table: Table, rows: DataFrame) -> list[int]:
        """Return the existing partitions that occur in ``rows``; the table's partition count bounds the result."""
        return sorted(partition for partition, _ in self._places_among(table, rows, 1))

    def locate(self, table: Table, keys: DataFrame) -> BucketSlice:
        """Return the buckets containing all rows that match ``keys``, without listing any other folder.

        ``keys`` must include the table's bucketing column. If it also has the partition column, partitions are
        pruned too. The data collected to the driver is bounded by the number of buckets, not the number of keys.
        """
        metadata, partitions, targets = self._contents(table), None, [(None, 0)]
        if self.has(table) and table.partition_by in keys.columns:
            targets = self._places_among(table, keys, metadata.n_buckets)
            partitions = sorted({partition for partition, _ in targets})
        elif metadata.folders and metadata.n_buckets > 1:
            targets = (
                keys.select(
                    F.lit(None), buckets.bucket_id_column(table, metadata.n_buckets)
                )
                .distinct()
                .collect()
            )
        folders = buckets.prune_folders(table, metadata.folders, targets)
        return BucketSlice(
            table,
            self._scan(table, table.traced_columns, folders, partitions),
            folders,
            partitions,
        )

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's data folders within the store."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._contents(table).folders
        ]


class Transaction(Snapshot):
    """A set of changes that is visible only to this transaction's own reads until committed.

    Threads may write concurrently if they target different tables or only append.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._marks_before, self._tables_before = deepcopy((self.marks, self._tables))

    def make_room(
        self,
        table: Table,
        rows: DataFrame,
        at_most: float = math.inf,
        size: str | None = None,
    ) -> None:
        """Increase the table's bucket count, if needed, before writing ``rows``.

        ``size`` names a column with the number of rows each input row represents (one by default).
        Rows are counted only if the upper bound ``at_most`` could exceed the current bucket capacity.
        """
        if (
            table.bucket_by
            and buckets.compute_bucket_count(self.spark, at_most * _ESTIMATED_ROW_BYTES)
            > self._contents(table).n_buckets
        ):
            counts = rows.groupBy(*table.partitioning).agg(
                F.sum(size or F.lit(1)).alias("n_rows")
            )
            self._grow(
                table,
                _ESTIMATED_ROW_BYTES
                * counts.agg(F.zeroifnull(F.max("n_rows"))).first()[0],
            )

    def _grow(self, table: Table, partition_bytes: int) -> None:
        metadata = self._contents(table)
        metadata.n_buckets = max(
            metadata.n_buckets,
            buckets.compute_bucket_count(self.spark, partition_bytes),
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        metadata = self._contents(table)
        write_dir = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        rows = conform_to_schema(rows, table)
        partition_cols = table.partitioning
        if metadata.n_buckets > 1:
            rows = rows.withColumn(
                buckets.BUCKET_COLUMN,
                buckets.bucket_name_column(table, metadata.n_buckets),
            )
            partition_cols = [*partition_cols, buckets.BUCKET_COLUMN]
        if partition_cols or not table.key:
            # Rebalance to split large partitions across tasks and avoid small files for sparse log tables.
            rows = rows.hint("rebalance", *partition_cols)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        path = f"{self.root}/{table.name}/{write_dir}"
        rows.write.partitionBy(*partition_cols).parquet(path)
        metadata.folders.update(
            files.get_parquet_bytes_by_folder(self.spark, path, len(partition_cols))
        )
        if table.bucket_by:
            self._grow(
                table, buckets.get_max_partition_bytes(table, metadata.folders.copy())
            )

    def create(self, table: Table, rows: DataFrame) -> None:
        """Create or replace a table from external rows. New surrogate IDs continue from their highest ID."""
        self._tables[table.name] = _TableManifest()
        self.make_room(table, rows)
        self.append(table, rows)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which may be derived from the table itself."""
        self._take_out(table, list(self._contents(table).folders), None)
        self.append(table, rows)

    def replace(self, bucket_slice: BucketSlice, rows: DataFrame) -> None:
        """Replace a bucket slice with ``rows``, which may be derived from that slice."""
        self._take_out(
            bucket_slice.table, bucket_slice.folders, bucket_slice.partitions
        )
        self.append(bucket_slice.table, rows)

    def drop_partitions(self, table: Table, values: Iterable[int]) -> None:
        """Drop partitions from a table without rewriting any data."""
        folders, values = self._contents(table).folders, set(values)
        self._take_out(
            table,
            [
                name
                for name in folders
                if buckets.parse_folder_scope(table, name).partition in values
            ],
            values,
        )

    def replace_partitions(
        self, table: Table, values: Iterable[int], rows: DataFrame
    ) -> None:
        """Replace the given partitions with ``rows``, which may be derived from those partitions."""
        self.drop_partitions(table, values)
        self.append(table, rows)

    def _take_out(
        self,
        table: Table,
        folders: Iterable[str],
        linked_partitions: Iterable[int] | None,
    ) -> None:
        """Remove data from the manifest, first recording the highest surrogate ID so that IDs are never reused."""
        if table.surrogate:
            self.last_id(table)
        metadata = self._contents(table)
        for folder in folders:
            del metadata.folders[folder]
        if linked_partitions is None:
            metadata.linked, metadata.unlinked_partitions = None, []
        elif metadata.linked:
            metadata.unlinked_partitions = sorted(
                {*metadata.unlinked_partitions, *linked_partitions}
            )

    def link(self, table: Table, path: str) -> None:
        """Create a table as a copy-on-write clone of the Parquet data at ``path``, which is never modified.

        The source is not bucketed, so the first change to a partition copies the whole partition into the store.
        """
        self._tables[table.name] = _TableManifest(linked=path)
        if (
            buckets.compute_bucket_count(
                self.spark, files.get_total_bytes(self.spark, path)
            )
            > 1
        ):
            self.make_room(table, self.read(table))

    def last_id(self, table: Table) -> int:
        """Return the highest surrogate ID so far. It is queried once, then maintained like a database sequence."""
        metadata = self._contents(table)
        if metadata.last_id is None:
            metadata.last_id = (
                self.read(table).agg(F.zeroifnull(F.max(*table.key))).first()[0]
            )
        return metadata.last_id

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve the table's next ``count`` surrogate IDs and return the first."""
        first_id = self.last_id(table) + 1
        self._contents(table).last_id += count
        return first_id

    def commit(self) -> None:
        """Commit the changes, if any. Raises ``FileExistsError`` if another job has committed concurrently."""
        unchanged = (
            self._tables_before.get(name, _TableManifest()) == current
            for name, current in self._tables.items()
        )
        if self.marks == self._marks_before and all(unchanged):
            return
        version = self.version + 1
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        manifest = json.dumps(
            {"version": version, "marks": self.marks, "tables": tables}, indent=1
        )
        files.create_text_file(
            self.spark, f"{self.root}/_manifests/{version:08d}.json", manifest
        )


class Store:
    """A directory of versioned tables, created on the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table, columns)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        transaction = Transaction(self.spark, self.root)
        yield transaction
        transaction.commit()
