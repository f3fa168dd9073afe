"""Read and write the tables in a job's output directory."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from wattspan.session import run_concurrently
from wattspan.sources.files import Folder
from wattspan.sources.scratch import new_scratch_path
from wattspan.sources.versioned import VersionedTable

log = logging.getLogger("wattspan")

_MAX_LOGGED_ROWS = 20


class Outputs:
    """Named output tables under ``folder``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "job"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Outputs:
        return Outputs(self.spark, self.path(name))

    def table(self, name: str, partition: Column | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), partition)

    def table_names(self) -> list[str]:
        folder = Folder(self.spark, self.folder)
        return [name for name in folder.names("*") if self.table(name).partitions()]

    def release(self) -> None:
        """Delete the data this process wrote for table versions that are no longer retained."""
        for name in self.table_names():
            self.table(name).release()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back so downstream steps don't recompute it."""
        table = self.table(name)
        table.replace(df)
        log.info("wrote %s", table.path)
        return table.read()

    def write_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Call ``write`` concurrently for a few independent tables."""
        return run_concurrently(
            self.spark, (partial(self.write, *table) for table in tables.items())
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report table and log its first rows."""
        stored_df = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            for row in stored_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return stored_df
