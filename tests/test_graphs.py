import random
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadlake.actions import create_small_df
from quadlake.operators import graphs
from quadlake.operators.graphs import (
    MAX_LOCAL_NODES,
    find_connected_components,
    resolve_ancestor_roots,
)
from tests.helpers import assert_same_rows


def test_chains_resolve_to_root_and_cycles_to_null(strained):
    chain_edges = [(node, node - 1) for node in range(1, 301)]
    star_edges = [(node, 0) for node in range(400, 600)]
    cyclic_edges = [
        (700, 700),
        (701, 702),
        (702, 703),
        (703, 701),
        (704, 703),
        (705, 704),
    ]
    parents_df = create_small_df(
        strained, chain_edges + star_edges + cyclic_edges, "node int, parent int"
    )
    assert_same_rows(
        resolve_ancestor_roots(parents_df),
        [
            *((node, 0, node) for node, _ in chain_edges),
            *((node, 0, 1) for node, _ in star_edges),
            *((node, None, None) for node, _ in cyclic_edges),
        ],
    )


@pytest.mark.parametrize("max_local_nodes", [1, MAX_LOCAL_NODES])
def test_long_path_and_star_each_form_one_component(strained, max_local_nodes):
    path = random.Random(0).sample(range(60), 60)
    star_edges = [(999, node) for node in range(500, 700)]
    edges = [*pairwise(path), *star_edges, *star_edges[:5], (800, 800), (801, None)]
    components_df = find_connected_components(
        create_small_df(strained, edges, "a int, b int"), max_local_nodes
    )
    expected = [
        *((node, 0) for node in path),
        *((node, 500) for _, node in star_edges),
        (999, 500),
    ]
    assert_same_rows(components_df, expected)


def test_small_graph_stays_partitioned_and_is_merged_by_star_steps(spark):
    edges_df = spark.range(0, 40, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    with patch.object(graphs, "_star_step", wraps=graphs._star_step) as star_step:
        assert_same_rows(
            find_connected_components(edges_df), [(node, 0) for node in range(41)]
        )
    assert star_step.called


def groups_of(edges):
    """Return the connected components that have at least two nodes."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    "nodes", [st.integers(-12, 12), st.text("aZ\uffff😀", max_size=2)]
)
@settings(deadline=None)
@given(data=st.data(), max_nodes=st.sampled_from([1, 5, MAX_LOCAL_NODES]))
def test_edge_contraction_preserves_components_and_points_to_smaller_nodes(
    nodes, data, max_nodes
):
    edges = data.draw(st.lists(st.tuples(nodes, nodes), min_size=1))
    batches = pa.table(list(zip(*edges)), ["node", "neighbour"]).to_batches(3)
    contracted = graphs._contract_edges(batches, max_nodes)
    star_edges = [
        tuple(row.values()) for batch in contracted for row in batch.to_pylist()
    ]
    assert groups_of(star_edges) == groups_of(edges)
    assert all(neighbour < node for node, neighbour in star_edges)
    if max_nodes > len(edges):
        assert {neighbour for _, neighbour in star_edges} == set(
            map(min, groups_of(edges))
        )
