"""Versioned tables with atomic commits, so an interrupted job never exposes partial results.

Each write goes to a new folder, and a numbered JSON commit file then lists the active folders.
Data is never overwritten, which also lets a job read the table it is replacing.
Assumes a single writer per output.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    max_by,
    pmod,
    substring_index,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from wattspan.functions.periods import DayFrequency, SecondFrequency
from wattspan.session import estimate_task_count
from wattspan.sources.dataset import empty_dataframe
from wattspan.sources.files import Folder
from wattspan.sources.scratch import PARQUET_OPTIONS, cached, new_scratch_path

_DEFAULT_PARTITION = "all"
_REVISION_COL = "_revision"
_TASK_COL = "_task"
RETAINED_VERSIONS = 2
# Each open file buffers a row group. Past this limit, a task falls back to sorting remaining rows.
_OPEN_FILES_PER_TASK = 24

# Shuffle bucket width by key type. Rows adjacent in time compress to half the size of scattered
# ones, and a skewed meter is still spread across tasks.
_TIME_BUCKET_WIDTHS = {
    "date": DayFrequency(32),
    "timestamp_ntz": SecondFrequency(3 * 3600),
}


class MergeRule(NamedTuple):
    """Rule for merging rows by ``keys``: keep the highest ``newest`` if set, otherwise sum."""

    keys: Sequence[str]
    newest: str | None = None

    def apply(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        def aggregate_column(name: str) -> Column:
            return max_by(name, zeroifnull(self.newest)) if self.newest else F.sum(name)

        keys = [*self.keys, *extra_keys]
        agg_exprs = (
            aggregate_column(name).alias(name)
            for name in df.columns
            if name not in keys
        )
        return df.groupBy(keys).agg(*agg_exprs).select(df.columns)

    def in_tasks(
        self,
        df: DataFrame,
        sizes: dict[str, int],
        partition: Column | None = None,
        *extra_keys: str,
    ) -> DataFrame:
        """Run ``apply`` in tasks of bounded size, given estimated row counts per partition.

        With a ``partition`` expression, each task gets few partitions and so writes few files.
        """
        n_rows = sum(sizes.values())
        n_tasks = estimate_task_count(df.sparkSession, n_rows * len(df.columns))
        if n_tasks == 1:
            return self.apply(df, *extra_keys)

        # Partitions get consecutive offset ranges. Unmatched rows are hashed over the full range.
        index = (
            lit(0)
            if partition is None
            else _partition_index(list(sizes), df, partition)
        )
        start = get(lit([0, 0, *itertools.accumulate(sizes.values())]), index)
        size = get(lit([max(n, 1) for n in (n_rows, *sizes.values())]), index)
        offset = start + pmod(
            xxhash64(*(_bucket_key(df.schema[key]) for key in self.keys)), size
        )
        assigned_df = df.withColumn(_TASK_COL, (offset * n_tasks / n_rows).cast("int"))
        return self.apply(
            assigned_df.repartitionById(n_tasks, _TASK_COL), _TASK_COL, *extra_keys
        ).drop(_TASK_COL)


class CommitLog:
    """The numbered commit files of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self.root = path, Folder(spark, path)
        self._commits = Folder(spark, f"{path}/_commits")
        self._count = 0

    def latest(self) -> dict:
        """Return the latest commit, or ``{}``. Uses exponential search to avoid listing files."""
        stride = 1
        while stride:
            if self._commits.contains(f"{self._count + stride}.json"):
                self._count += stride
                stride *= 2
            else:
                stride //= 2
        return (
            json.loads(self._commits.read_text(f"{self._count}.json"))
            if self._count
            else {}
        )

    def new_folder(self) -> str:
        """Return a folder name for the version after the one last returned by ``latest``."""
        return self.root.new_name(f"v{self._count + 1}")

    def recent(self, n: int) -> list[dict]:
        self.latest()
        versions = range(max(self._count - n, 0) + 1, self._count + 1)
        return [
            json.loads(self._commits.read_text(f"{version}.json"))
            for version in versions
        ]

    def commit(self, content: dict) -> None:
        self._commits.publish_text(f"{self._count + 1}.json", json.dumps(content))


class VersionedTable:
    """A Parquet table whose writes are atomic and touch only the partitions that change.

    ``partition`` is a low-cardinality date or integer expression. Passing a ``batch`` ID makes a
    write idempotent: it is skipped if that batch is already committed. String IDs identify
    deliveries in any order; integer IDs are a stream's increasing micro-batch IDs.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self._partition = partition
        self._versions = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._versions.latest())

    def holds(self, batch: str | int | None) -> bool:
        return _is_batch_committed(self._versions.latest(), batch)

    def deliveries(self) -> list[str]:
        return self._versions.latest().get("deliveries", [])

    def partitions(self) -> list[str]:
        return sorted(self._versions.latest().get("folders", ()))

    def facts(self) -> dict:
        """Return the table metadata recorded in the latest commit."""
        return self._versions.latest().get("facts", {})

    def partitions_of(self, df: DataFrame) -> list[str]:
        if self._partition is None:
            return [_DEFAULT_PARTITION]
        return [str(row[0]) for row in df.select(self._partition).distinct().collect()]

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot. If none exists, return no rows with the schema of ``like``."""
        snapshot = self._versions.latest()
        if not snapshot:
            if like is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return like.filter(lit(False))
        schema = StructType.fromJson(snapshot["schema"])
        merge_rule = snapshot.get("facts", {}).get("fold")
        direct_folders = []
        merge_folders = []
        sizes = _merge_on_read_sizes(snapshot, partitions)
        for name, folders in snapshot["folders"].items():
            if partitions is None or name in partitions:
                (merge_folders if name in sizes else direct_folders).extend(folders)
        df = self._read(direct_folders, schema)
        if merge_folders:
            df = df.union(
                MergeRule(*merge_rule).in_tasks(
                    self._read(merge_folders, schema), sizes
                )
            )
        return df.drop(_REVISION_COL)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: str | int | None = None,
        facts: dict | None = None,
    ) -> None:
        """Write ``df``, replacing the existing data in ``partitions`` (all by default)."""
        snapshot = self._versions.latest()
        if _is_batch_committed(snapshot, batch):
            return
        snapshot["folders"] = {
            name: folders
            for name, folders in snapshot.get("folders", {}).items()
            if partitions is not None and name not in partitions
        }
        if any(
            (name == _DEFAULT_PARTITION) != (self._partition is None)
            for name in snapshot["folders"]
        ):
            raise ValueError(
                f"{self.path} holds a table that is partitioned in another way"
            )
        snapshot["facts"] = snapshot.get("facts", {}) | (facts or {})
        if isinstance(batch, int):
            snapshot["last_batch"] = batch
        elif batch is not None:
            snapshot.setdefault("deliveries", []).append(batch)
        self._commit(snapshot, self._write(df, self._partition), df.schema)

    def append(self, df: DataFrame, batch: str | int | None = None) -> None:
        self.replace(df, (), batch)

    def accumulate(
        self,
        df: DataFrame,
        merge_rule: MergeRule,
        batch: str | int | None,
        facts: dict | None = None,
    ) -> list[str]:
        """Append ``df`` as merge-on-read deltas and return the affected partitions.

        A partition is compacted only once its delta rows outnumber its base rows, which limits
        total write amplification to 3x.
        """
        incoming_sizes, sizes = self._sizes(df), self.facts().get("sizes", {})
        if uncounted := (incoming_sizes.keys() - sizes.keys()).intersection(
            self.partitions()
        ):
            sizes |= {
                name: (n, 0) for name, n in self._sizes(self.read(uncounted)).items()
            }
        for name, n_rows in incoming_sizes.items():
            n_base, n_delta = sizes.get(name, (0, 0))
            n_delta += n_rows
            sizes[name] = (
                (n_base + n_delta, 0) if n_delta > n_base else (n_base, n_delta)
            )
        to_compact = [name for name in incoming_sizes if not sizes[name][1]]
        # Deltas appended to existing partitions are merged on read, so they need no shuffle.
        delta_partitions = sorted(
            (incoming_sizes.keys() - to_compact).intersection(self.partitions())
        )
        is_delta = _partition_index(delta_partitions, df, self._partition) > 0
        base_df = self.read(to_compact, like=df).unionByName(
            df.filter(~is_delta), allowMissingColumns=True
        )
        base_sizes = {
            name: sum(sizes[name])
            for name in sorted(incoming_sizes.keys() - delta_partitions)
        }
        output_df = merge_rule.in_tasks(
            base_df, base_sizes, self._partition
        ).unionByName(df.filter(is_delta))
        self.replace(
            output_df,
            to_compact,
            batch,
            (facts or {}) | {"fold": merge_rule, "sizes": sizes},
        )
        return list(incoming_sizes)

    def amend(
        self, df: DataFrame, keys: Sequence[str], facts: dict | None = None
    ) -> None:
        """Upsert using merge-on-read: new rows supersede older rows with the same keys."""
        if not self.exists():
            self.replace(df, facts=facts)
            return
        revision = self.facts().get("revision", 0) + 1
        facts = (facts or {}) | {"revision": revision}
        with cached(df.withColumn(_REVISION_COL, lit(revision))) as updates_df:
            self.accumulate(
                updates_df, MergeRule(keys, newest=_REVISION_COL), None, facts
            )

    @contextmanager
    def appending(self, df: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged rows. On success, append them with only ``columns``."""
        snapshot = self._versions.latest()
        new_folders = self._write(df, self._partition)
        yield self._read(new_folders.values(), df.schema)
        self._commit(snapshot, new_folders, df.select(*columns).schema)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
        batch: str | int | None = None,
        facts: dict | None = None,
    ) -> None:
        """Upsert ``df`` into ``partitions``, replacing existing rows with matching ``keys``."""
        if self.exists():
            existing_df = self.read(partitions).withColumn("_age", lit(1))
            row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
            ranked_df = (
                df.withColumn("_age", lit(0))
                .unionByName(existing_df)
                .withColumn("_place", row_number)
            )
            df = ranked_df.filter(col("_place") == 1).drop("_age", "_place")
        self.replace(df, partitions, batch, facts)

    def compact(self) -> None:
        """Rewrite merge-on-read partitions, merging their deltas and dropping superseded rows."""
        snapshot = self._versions.latest()
        merge_rule = self.facts().get("fold")
        if sizes := _merge_on_read_sizes(snapshot):
            schema = StructType.fromJson(snapshot["schema"])
            folders = [
                folder for name in sizes for folder in snapshot["folders"].pop(name)
            ]
            partition = substring_index(
                substring_index("_metadata.file_path", "/part=", -1), "/", 1
            )
            df = self._read(folders, schema).withColumn("part", partition)
            df = MergeRule(*merge_rule).in_tasks(df, sizes, col("part"), "part")
            self._commit(snapshot, self._write(df, col("part")), schema)

    def retired_folders(self, n_retained: int = 1) -> list[str]:
        """List version or partition folders unreferenced by the last ``n_retained`` versions."""
        if n_retained < 1:
            raise ValueError("at least one version must be kept")
        snapshots = self._versions.recent(n_retained)
        root = self._versions.root
        unreferenced = []
        referenced = {
            name
            for snapshot in snapshots
            for names in snapshot["folders"].values()
            for name in names
        }
        referenced_versions = {name.split("/")[0] for name in referenced}
        for version in set(root.names("v*-*")) - referenced:
            if version in referenced_versions:
                partitions = Folder(self.spark, f"{self.path}/{version}").names(
                    "part=*"
                )
                unreferenced += {
                    f"{version}/{partition}" for partition in partitions
                } - referenced
            else:
                unreferenced.append(version)
        return sorted(unreferenced)

    def release(self, n_retained: int = RETAINED_VERSIONS) -> list[str]:
        """Delete unreferenced folders this process wrote and return those left by earlier runs."""
        remove = self._versions.root.remove_own
        return [
            f"{self.path}/{name}"
            for name in self.retired_folders(n_retained)
            if not remove(name)
        ]

    def _sizes(self, df: DataFrame) -> dict[str, int]:
        return {
            str(name): n for name, n in df.groupBy(self._partition).count().collect()
        }

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit(
        self, snapshot: dict, new_folders: dict[str, str], schema: StructType
    ) -> None:
        folders = snapshot.setdefault("folders", {})
        for name, folder in new_folders.items():
            folders.setdefault(name, []).append(folder)
        self._versions.commit(snapshot | {"schema": schema.jsonValue()})

    def _write(self, df: DataFrame, partition: Column | None) -> dict[str, str]:
        folder = self._versions.new_folder()
        target_path = f"{self.path}/{folder}"
        if partition is None:
            df.write.options(**PARQUET_OPTIONS).parquet(target_path)
            return {_DEFAULT_PARTITION: folder}
        writer = df.withColumn("part", partition).write.options(**PARQUET_OPTIONS)
        writer.partitionBy("part").parquet(target_path, compression="zstd")
        partition_folders = Folder(self.spark, target_path).names("part=*")
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_folders
        }


def split_by_partition(df: DataFrame, partition: Column) -> dict[str, DataFrame]:
    """Split ``df`` by ``partition`` in one pass, so each result scans only its own files."""
    staging_table = VersionedTable(
        df.sparkSession, new_scratch_path(df.sparkSession, "parts"), partition
    )
    with _unsorted_writes(df.sparkSession):
        staging_table.replace(df)
    return {name: staging_table.read([name]) for name in staging_table.partitions()}


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid sorting and spilling task input."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), _OPEN_FILES_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _merge_on_read_sizes(
    snapshot: dict, partitions: Collection[str] | None = None
) -> dict[str, int]:
    """Return the ingested row count of each partition that must be merged on read."""
    facts = snapshot.get("facts", {})
    return {
        name: sum(facts.get("sizes", {}).get(name, ()))
        for name, folders in snapshot["folders"].items()
        if facts.get("fold")
        and len(folders) > 1
        and (partitions is None or name in partitions)
    }


def _partition_index(names: list[str], df: DataFrame, partition: Column) -> Column:
    """Return the 1-based index of each row's partition in ``names``, or 0 if absent."""
    if not names:
        return lit(0)
    values = lit(names).try_cast(ArrayType(df.select(partition).schema[0].dataType))
    return zeroifnull(array_position(values, partition)).cast("int")


def _bucket_key(field: StructField) -> Column:
    bucket_width = _TIME_BUCKET_WIDTHS.get(field.dataType.simpleString())
    return bucket_width.slot(col(field.name)) if bucket_width else col(field.name)


def _is_batch_committed(snapshot: dict, batch: str | int | None) -> bool:
    if isinstance(batch, int):
        return batch <= snapshot.get("last_batch", -1)
    return batch in snapshot.get("deliveries", ())
