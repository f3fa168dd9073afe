import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import brute_force_components
from tests.support import create_df, collect_sorted
from wattspan.llm.buckets import link_bucket_members
from wattspan.llm.components import connected_components, local_connected_components


def group_by_label(labels) -> set[frozenset]:
    labels = dict(labels)
    return {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }


def expected_labels(edges: list[tuple]) -> dict:
    undirected = {*edges, *(edge[::-1] for edge in edges)}
    return brute_force_components(
        [node for edge in edges for node in edge], lambda *pair: pair in undirected
    )


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_local_components_match_brute_force(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == expected_labels(edges)


def test_contraction_preserves_chain_star_and_pair_components(spark):
    node_ids = random.Random(1).sample(range(10_000), 300)
    edges = list(zip(node_ids[:99], node_ids[1:100]))
    edges += [(node_ids[100], leaf) for leaf in node_ids[101:200]]
    edges += list(zip(node_ids[200::2], node_ids[201::2])) * 2
    labels = collect_sorted(
        connected_components(
            create_df(spark, edges, "a long, b long"), links_per_task=30
        )
    )
    assert len(labels) == 300
    assert group_by_label(labels) == group_by_label(expected_labels(edges))


def test_bucket_tiling_preserves_all_edges(spark):
    def find_consecutive_pairs(members, bounds):
        assert np.diff(bounds).max() < 60
        node_ids = members["node"].to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            yield np.argwhere(
                node_ids[start:end, None] + 1 == node_ids[start:end]
            ).T + start

    nodes = [node for node in range(200) if node % 50]
    members = create_df(
        spark, [(7, node) for node in nodes] + [(8, 50)], "bucket long, node long"
    )
    labels = collect_sorted(
        link_bucket_members(members, find_consecutive_pairs, tile_rows=12)
    )
    assert group_by_label(labels) == {
        frozenset(range(i + 1, i + 50)) for i in (0, 50, 100, 150)
    }
