"""Layered Parquet tables with atomic multi-table commits.

A commit writes its rows to new partitions, ``<root>/<layer>/<table>/commit=<id>/bucket=<n>``, then
publishes one manifest listing the active partitions. Files are never overwritten or deleted, so an
interrupted job leaves the tables unchanged, a booking never appears without its history, and a
DataFrame keeps reading the snapshot it was created from. Only one writer is supported at a time.

Tables updated by key are hash-partitioned into more buckets as they grow. A small change reads and
rewrites only the buckets containing its keys, regardless of the table's size or age. A change that
touches most buckets copies the unchanged rows without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import partial
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stayspark.concurrency import run_concurrently
from stayspark.model.table import Table, schema_of
from stayspark.operators.conform import conform, generated_columns
from stayspark.operators.joins import (
    bloom_prefilter,
    semi_join_batch,
    union_all,
    anti_join_parts,
    exclude_existing_keys,
)
from stayspark.shared_folder import checkpoint, new_scratch_path
from stayspark.sources.files import empty_dataframe, table_path, verify_tables
from stayspark.sources.folder import HadoopDirectory
from stayspark.sources.manifest import (
    TableEntry,
    Manifest,
    bucket_of,
    read_latest_manifest,
    publish_manifest,
)

BUCKET_BYTES = 64 * 2**20
MAX_FOLDERS_PER_BUCKET = 8
FILES_PER_BUCKET = 8
# At this limit, buckets grow in size instead, which keeps the manifest and bucket lists small.
MAX_BUCKETS = 2**14
# The core layer is mostly random hex IDs, which the default Snappy codec cannot compress.
COMPRESSION_BY_LAYER = {"core": "zstd"}


@dataclass(frozen=True)
class TableChange:
    """A pending write that brings a table up to date with the upstream tables in ``follows``."""

    table: Table | str
    rows: DataFrame
    follows: tuple[Table, ...] = field(default=(), kw_only=True)


class Append(TableChange):
    """Append rows. Their keys must not already exist in the table."""


class Replace(TableChange):
    """Overwrite the whole table. Reports need only a ``layer.name``, not a ``Table`` definition."""


@dataclass(frozen=True)
class Merge(TableChange):
    """Upsert rows by primary key, and delete the keys of rows that match ``drop_when``."""

    drop_when: Column | None = None


class JobStep(NamedTuple):
    """A numbered step of a job, such as a micro-batch, that must be committed exactly once."""

    job: str
    number: int


class Warehouse:
    """The tables stored under ``root``, which defaults to a new path in the checkpoint directory.

    Threads sharing a warehouse must hold the ``writing`` lock from the first read that a commit
    depends on until the commit completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        self.writing = RLock()
        self._bucket_bytes = bucket_bytes
        self._manifests = HadoopDirectory(spark, f"{self.root}/manifests")
        self._current = read_latest_manifest(self._manifests)

    def table_names(self) -> list[str]:
        """List all published tables as ``layer.name``."""
        return sorted(self._current.tables)

    def has(self, table: Table | str) -> bool:
        """Return whether the table has been published."""
        return _table_name(table) in self._current.tables

    def is_current(self, table: Table | str, *sources: Table) -> bool:
        """Return whether the table was derived from the current versions of ``sources``."""
        return self.has(table) and self._entry(
            table
        ).follows == self._current.versions_of(sources)

    def last_step(self, job: str) -> int:
        """Return the job's last committed step number, or -1 if there is none."""
        return self._current.progress.get(job, -1)

    def is_done(self, step: JobStep) -> bool:
        """Return whether the step has already been committed."""
        return step.number <= self.last_step(step.job)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table with its schema. A declared table is empty until it is first written."""
        return self._scan(table)

    def read_for(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read a table, pruned to the buckets for the ``bucket_column`` values in ``keys``."""
        entry = self._entry(table)
        return self._scan(
            table, _collect_bucket_ids(keys, entry) if entry.buckets > 1 else None
        )

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join the table to ``keys`` on its ``bucket_column``."""
        join_cols = [table.bucket_column]
        return semi_join_batch(
            bloom_prefilter(self.read_for(table, keys), keys, join_cols),
            keys,
            join_cols,
        )

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose primary key is not yet in the table."""
        if not self.has(table):
            return df
        return exclude_existing_keys(df, self.read_for(table, df), table.primary_key)

    def append_unseen(self, table: Table, df: DataFrame) -> Append:
        """Build an ``Append`` that skips existing primary keys, making reruns idempotent."""
        return Append(table, self.unseen(table, df))

    def attach(self, data_dir: str, *tables: Table) -> "Warehouse":
        """Register missing tables from the files in ``data_dir`` without copying them.

        The files are validated against the declared schemas. Later changes never modify them.
        """
        with self.writing:
            missing = [table for table in tables if not self.has(table)]
            verify_tables(self.spark, data_dir, *missing)
            entries = {
                t.full_name: _new_entry(t, table_path(data_dir, t)) for t in missing
            }
            if entries:
                self._publish(self._current.with_new_rows(entries))
        return self

    def commit(self, *changes: TableChange, step: JobStep | None = None) -> None:
        """Write changes to distinct tables concurrently, then publish them atomically."""
        names = [_table_name(change.table) for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"A commit changes each table once, but got {names}")
        with self.writing:
            if step and self.is_done(step):
                return
            entries = run_concurrently(
                self.spark, (partial(self._write, change) for change in changes)
            )
            manifest = self._current.with_new_rows(
                dict(zip(names, entries)),
                {_table_name(change.table): change.follows for change in changes},
            )
            progress = {step.job: step.number} if step else {}
            self._publish(replace(manifest, progress=manifest.progress | progress))

    def publish(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(Replace(table, df))
        return self.read(table)

    def maintain(self, *tables: Table | str) -> None:
        """Rebucket tables that have outgrown their bucket count and compact fragmented buckets."""
        with self.writing:
            for table in tables:
                entry = self._entry(table)
                if self._wanted_buckets(entry) > entry.buckets:
                    self.compact(table)
                elif fragmented_buckets := _find_buckets_to_compact(entry):
                    self.compact(table, fragmented_buckets)

    def maintain_after(self, *changes: TableChange) -> None:
        """Run ``maintain`` on a commit's tables, unless it would cause an unnecessary rewrite.

        A merge rebuckets its own table once that is worthwhile. Attached files stay in place until
        the partitions appended to them need compaction anyway.
        """
        for change in changes:
            entry = self._entry(change.table)
            if _find_buckets_to_compact(entry) or not (
                isinstance(change, Merge) or entry.attached
            ):
                self.maintain(change.table)

    def compact(
        self, table: Table | str, buckets: Collection[int] | None = None
    ) -> None:
        """Rewrite the given buckets (all by default) into one directory each."""
        with self.writing:
            entry = self._rewrite(table, buckets, self._scan(table, buckets))
            self._publish(self._current.with_tables({_table_name(table): entry}))

    def _entry(self, table: Table | str) -> TableEntry:
        if self.has(table):
            return self._current.tables[_table_name(table)]
        if isinstance(table, Table):
            return _new_entry(table)
        raise LookupError(f"{self.root} has no {table}, only {self.table_names()}")

    def _scan(
        self, table: Table | str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        entry = self._entry(table)
        path = self._path(table)
        schema = StructType.fromJson(entry.schema)
        dfs = []
        if entry.attached:
            generated_cols = {name: expr(sql) for name, sql in entry.generated.items()}
            attached = self.spark.read.schema(schema).parquet(entry.attached)
            dfs.append(attached.withColumns(generated_cols))
        if partition_paths := [
            f"{path}/{folder}" for folder in entry.folders_of(buckets)
        ]:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*partition_paths)
            )
            dfs.append(df.filter(col("bucket").isin(*buckets)) if buckets else df)
        return union_all(dfs or [empty_dataframe(self.spark, schema)]).select(
            *schema.names
        )

    def _write(self, change: TableChange) -> TableEntry:
        """Write a change's data files and return the table's updated manifest entry."""
        table, df = change.table, change.rows
        if isinstance(table, str):
            return self._add(table, TableEntry(df.schema.jsonValue()), df)
        if isinstance(change, Merge):
            return self._merge(change)
        entry = self._entry(table)
        if isinstance(change, Replace):
            entry = replace(_new_entry(table), buckets=entry.buckets)
        return self._add(table, entry, conform(df, table))

    def _merge(self, change: Merge) -> TableEntry:
        table = change.table
        entry = self._entry(change.table)
        delete_flag = lit(change.drop_when).cast("boolean").alias("_dropped")
        source = checkpoint(conform(change.rows, table, delete_flag))
        desired_bucket_count = self._wanted_buckets(entry)
        buckets = _collect_bucket_ids(
            source, replace(entry, buckets=desired_bucket_count)
        )
        if not buckets:
            return entry
        if entry.buckets == 1 and len(buckets) == desired_bucket_count:
            # Initial bucketing shuffles the table, so defer it until a merge could skip a bucket.
            buckets = {0}
        elif desired_bucket_count > entry.buckets:
            buckets = None
        target = self._scan(table, buckets)
        unchanged_bulk, unchanged_rest = anti_join_parts(
            target, source, table.primary_key
        )
        to_shuffle = unchanged_rest.unionByName(
            source.filter("_dropped IS NOT TRUE").drop("_dropped")
        )
        # Skipping the shuffle adds a file per bucket, which only pays off if most buckets change.
        num_touched = len(buckets) if buckets else entry.buckets
        if (
            1 < entry.buckets < 2 * num_touched
            and _max_files_per_bucket(target) < FILES_PER_BUCKET
        ):
            return self._rewrite(table, buckets, to_shuffle, staying=unchanged_bulk)
        return self._rewrite(table, buckets, unchanged_bulk.unionByName(to_shuffle))

    def _rewrite(
        self,
        table: Table | str,
        buckets: Collection[int] | None,
        df: DataFrame,
        staying: DataFrame | None = None,
    ) -> TableEntry:
        """Replace the given buckets, or all if ``None``, in which case their count may grow."""
        entry = self._entry(table)
        replaced = set(entry.folders_of(buckets))
        retained = {
            folder: size
            for folder, size in entry.folders.items()
            if folder not in replaced
        }
        bucket_count = self._wanted_buckets(entry) if buckets is None else entry.buckets
        base_entry = replace(
            entry, attached=None, folders=retained, buckets=bucket_count
        )
        return self._add(table, base_entry, df, staying)

    def _add(
        self,
        table: Table | str,
        entry: TableEntry,
        df: DataFrame,
        staying: DataFrame | None = None,
    ) -> TableEntry:
        """Write new partitions. ``staying`` adds already bucketed rows, which skip the shuffle."""
        commit_dir = f"commit=v{self._current.version + 1:06d}-{uuid4().hex[:12]}"
        path = f"{self._path(table)}/{commit_dir}"
        codec = COMPRESSION_BY_LAYER.get(_table_name(table).partition(".")[0])
        if entry.buckets > 1:
            bucketed = df.withColumn("bucket", _bucket_expr(entry)).hint(
                "rebalance", "bucket"
            )
            if staying is not None:
                bucketed = staying.withColumn(
                    "bucket", _bucket_expr(entry)
                ).unionByName(bucketed)
            output = bucketed.sortWithinPartitions("bucket", *entry.sort_by)
            output.write.partitionBy("bucket").parquet(path, compression=codec)
        else:
            output = df.sortWithinPartitions(*entry.sort_by) if entry.sort_by else df
            output.write.parquet(f"{path}/bucket=0", compression=codec)
        sizes = HadoopDirectory(self.spark, path).sizes("bucket=*")
        new_partitions = {
            f"{commit_dir}/{bucket}": size for bucket, size in sizes.items()
        }
        return replace(entry, folders=entry.folders | new_partitions)

    def _wanted_buckets(self, entry: TableEntry) -> int:
        """Return a power-of-two bucket count, keeping total rebucketing cost below two rewrites."""
        attached_bytes = (
            HadoopDirectory(self.spark, entry.attached).size() if entry.attached else 0
        )
        min_buckets = math.ceil(
            (attached_bytes + sum(entry.folders.values())) / self._bucket_bytes
        )
        if entry.bucket_by is None or min_buckets <= entry.buckets:
            return entry.buckets
        return min(2 ** (min_buckets - 1).bit_length(), MAX_BUCKETS)

    def _publish(self, manifest: Manifest) -> None:
        publish_manifest(self._manifests, manifest)
        self._current = manifest

    def _path(self, table: Table | str) -> str:
        return "/".join([self.root, *_table_name(table).split(".")])


def _table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.full_name


def _bucket_expr(entry: TableEntry) -> Column:
    return pmod(xxhash64(col(entry.bucket_by).cast("string")), entry.buckets)


def _collect_bucket_ids(df: DataFrame, entry: TableEntry) -> set[int]:
    return {bucket for (bucket,) in df.select(_bucket_expr(entry)).distinct().collect()}


def _max_files_per_bucket(df: DataFrame) -> int:
    file_counts = Counter(
        bucket_of(file.rpartition("/")[0]) for file in df.inputFiles()
    )
    return max(file_counts.values(), default=0)


def _find_buckets_to_compact(entry: TableEntry) -> list[int]:
    folder_counts = Counter(map(bucket_of, entry.folders))
    return [
        bucket
        for bucket in folder_counts
        if folder_counts[bucket] > MAX_FOLDERS_PER_BUCKET
    ]


def _new_entry(table: Table, attached: str | None = None) -> TableEntry:
    return TableEntry(
        schema=schema_of(table.fields).jsonValue(),
        bucket_by=table.bucket_column,
        sort_by=list(table.sort_by),
        generated=generated_columns(table),
        attached=attached,
    )
