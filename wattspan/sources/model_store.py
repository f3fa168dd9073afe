"""Model storage keyed by name, where the latest complete version supersedes earlier ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    lit,
    localtimestamp,
    size,
    struct,
    to_json,
)

from wattspan.sources.dataset import SCHEMAS, empty_dataframe
from wattspan.sources.versioned import VersionedTable

VERSION_KEYS = ["model_name", "model_id"]


def is_complete() -> Column:
    """Check that a model has features and trees, testing one field of each for column pruning."""
    return col("features.center").isNotNull() & col("nodes.tree_no").isNotNull()


def get_latest_model_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("model_name").agg(F.max("model_id").alias("model_id"))


def get_current_models(df: DataFrame) -> DataFrame:
    """Return the complete version with the highest ``model_id`` for each model name.

    Aggregating only the key columns avoids shuffling every full version of a model to one task.
    """
    return df.join(
        get_latest_model_ids(df.filter(is_complete())), VERSION_KEYS, "left_semi"
    )


class ModelStore:
    """A table of model versions (trees, scaler and ordered feature names), plus a metadata table.

    Each batch is appended atomically without rewriting existing data. Superseded versions remain
    in storage until ``compact`` rewrites the table without them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._saves = VersionedTable(spark, f"{path}/saves")
        self._broken = VersionedTable(spark, f"{path}/broken_saves")
        self._metadata = VersionedTable(spark, f"{path}/metadata")
        self._nothing = empty_dataframe(spark, SCHEMAS["saved_models"])

    def models(self) -> DataFrame:
        return self._all_saves().join(self.ids(), VERSION_KEYS, "left_semi")

    def models_with(self, nodes_expr: Column) -> DataFrame:
        """Return the current models, replacing ``nodes`` with ``nodes_expr`` before any shuffle."""
        # Spark would push a semi join below the projection. Unique IDs make an inner join safe.
        return (
            self._all_saves()
            .withColumn("nodes", nodes_expr)
            .join(self.ids(), VERSION_KEYS)
        )

    def ids(self) -> DataFrame:
        """Return the current ``model_id`` for each stored ``model_name``."""
        return get_latest_model_ids(self._all_saves())

    def metadata(self) -> DataFrame:
        """Return the JSON ``metadata`` of the current models that were written by ``save``."""
        return self._all_metadata().join(self.ids(), VERSION_KEYS, "left_semi")

    def broken_saves(self) -> DataFrame:
        return self._broken.read(like=self._nothing)

    def upsert(self, df: DataFrame) -> None:
        """Upsert models with preassigned IDs. Quarantine incomplete ones and skip stale ones."""
        df = self._nothing.unionByName(df, allowMissingColumns=True)
        invalid_df = df.filter(~is_complete()).join(
            self.broken_saves(), VERSION_KEYS, "left_anti"
        )
        self._broken.append(invalid_df)
        incoming_ids_df = get_latest_model_ids(df.filter(is_complete()))
        stored_ids_df = self.ids().withColumnRenamed("model_id", "stored_id")
        newer_ids_df = incoming_ids_df.join(stored_ids_df, "model_name", "left").filter(
            col("stored_id").isNull() | (col("model_id") > col("stored_id"))
        )
        self._saves.append(df.join(newer_ids_df, VERSION_KEYS, "left_semi"))

    def save(
        self, df: DataFrame, build_metadata: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Save newly fitted models, one per name, under the next ID and return their metadata.

        The models are computed and written once. ``build_metadata`` receives the written models
        and returns metadata for each name. They are committed only after the metadata is stored.
        """
        ids_df = (
            self._all_saves()
            .select("model_id")
            .union(self._all_metadata().select("model_id"))
        )
        model_id = lit((ids_df.agg(F.max("model_id")).first()[0] or 0) + 1).cast("long")
        versioned_df = df.withColumns(
            {"model_id": model_id, "saved_at": localtimestamp()}
        )
        with self._saves.appending(versioned_df, self._nothing.columns) as staged_df:
            metadata_df = build_metadata(staged_df)
            metadata_json = to_json(struct("*")).alias("metadata")
            self._metadata.append(
                metadata_df.select(
                    "model_name", model_id.alias("model_id"), metadata_json
                )
            )
        return metadata_df

    def compact(self) -> None:
        self._saves.replace(self.models())

    def _all_saves(self) -> DataFrame:
        return self._saves.read(like=self._nothing)

    def _all_metadata(self) -> DataFrame:
        return self._metadata.read(
            like=self._nothing.select(*VERSION_KEYS, lit("").alias("metadata"))
        )


def describe_models(df: DataFrame) -> DataFrame:
    """Summarize each model's identifiers, feature names, and tree, node and leaf counts."""
    return df.select(
        "model_name",
        "model_id",
        "saved_at",
        "base_score",
        array_join("features.feature_name", ",").alias("feature_names"),
        size(array_distinct("nodes.tree_no")).alias("n_trees"),
        size("nodes.tree_no").alias("n_nodes"),
        size(array_compact("nodes.leaf_value")).alias("n_leaves"),
    )
