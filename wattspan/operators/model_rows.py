"""Model serialization between table rows (``base_score``, ``features``, ``nodes``) and arrays.

Rows are queryable with SQL: ``features`` holds the scaler parameters and ordered feature names,
and ``nodes`` holds the trees. Node 0 is the root of each tree, and leaves have null split fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wattspan.operators.trees import Trees

MODEL_COLUMNS = ("base_score", "features", "nodes")


class Model(NamedTuple):
    names: Sequence[str]
    center: np.ndarray
    spread: np.ndarray
    trees: Trees

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return self.trees.predict((inputs - self.center) / self.spread)

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row_index: int) -> Model:
        """Deserialize a model. Nodes may be compressed, unordered or non-contiguously numbered."""
        features, nodes = table["features"][row_index].values, _to_struct_array(
            table["nodes"][row_index]
        )

        def get_field(name: str, fill_value=0) -> np.ndarray:
            return nodes.field(name).fill_null(fill_value).to_numpy()

        def build_node_ids(field_name: str) -> np.ndarray:
            return (get_field("tree_no").astype(np.int64) << 32) + get_field(field_name)

        nodes = nodes.take(np.argsort(build_node_ids("node_no"), kind="stable"))
        node_ids = build_node_ids("node_no")
        trees = Trees(
            base_score=table["base_score"][row_index].as_py(),
            tree=get_field("tree_no"),
            feature=get_field("feature_no", fill_value=-1),
            threshold=get_field("threshold"),
            left=np.searchsorted(node_ids, build_node_ids("left_no")),
            right=np.searchsorted(node_ids, build_node_ids("right_no")),
            value=get_field("leaf_value"),
            roots=np.flatnonzero(get_field("node_no") == 0),
        )
        center, scale = (
            features.field(name).to_numpy() for name in ("center", "spread")
        )
        return cls(features.field("feature_name").to_pylist(), center, scale, trees)

    def as_row(self) -> dict[str, pa.Array]:
        trees = self.trees
        root_offsets = trees.roots[trees.tree]
        is_leaf = trees.feature < 0
        nodes = {
            "tree_no": pa.array(trees.tree, pa.int32()),
            "node_no": pa.array(
                np.arange(len(root_offsets)) - root_offsets, pa.int32()
            ),
            "feature_no": pa.array(trees.feature, pa.int32(), mask=is_leaf),
            "threshold": pa.array(trees.threshold, mask=is_leaf),
            "left_no": pa.array(trees.left - root_offsets, pa.int32(), mask=is_leaf),
            "right_no": pa.array(trees.right - root_offsets, pa.int32(), mask=is_leaf),
            "leaf_value": pa.array(trees.value, mask=~is_leaf),
        }
        return {
            "base_score": pa.array([trees.base_score]),
            "features": build_scaler_array(self.names, self.center, self.spread),
            "nodes": to_single_row_list_array(nodes),
        }


def packed_nodes() -> Column:
    """Serialize ``nodes`` to compressed Arrow IPC to reduce their size in shuffles and sorts."""

    def serialize_batch(node_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_nodes(nodes.values) if nodes.is_valid else None
                for nodes in node_lists
            ],
            pa.binary(),
        )

    return arrow_udf(serialize_batch, "binary")("nodes")


def _serialize_nodes(nodes: pa.StructArray) -> bytes:
    batch = pa.RecordBatch.from_struct_array(nodes)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _to_struct_array(nodes: pa.BinaryScalar | pa.ListScalar) -> pa.StructArray:
    if not isinstance(nodes, pa.BinaryScalar):
        return nodes.values
    reader = pa.ipc.open_stream(
        nodes.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return reader.read_next_batch().to_struct_array()


def build_scaler_array(
    feature_names: Sequence[str], center: np.ndarray, scale: np.ndarray
) -> pa.ListArray:
    """Build the ``features`` column for a single model."""
    return to_single_row_list_array(
        {"feature_name": list(feature_names), "center": center, "spread": scale}
    )


def to_single_row_list_array(fields: dict) -> pa.ListArray:
    """Convert ``fields`` to a single-row column containing a list of structs."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def to_feature_matrix(table: pa.Table, feature_names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in feature_names]).astype(
        float, copy=False
    )
