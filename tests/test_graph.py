"""Test graph algorithms against brute-force results on difficult topologies: chains, cycles and hubs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from ledgerlake.graph.communities import find_trading_communities
from ledgerlake.graph.components import find_trading_groups
from ledgerlake.graph.distance import compute_fraud_distance
from ledgerlake.graph.importance import compute_business_pagerank
from ledgerlake.graph.ownership import find_ultimate_owners
from ledgerlake.graph.rings import _spread, find_trading_rings
from ledgerlake.sources.tables import read_table
from tests.support import (
    at,
    collect_by_key,
    create_dataframe,
    invoice,
    rows,
    fetch_sql_rows,
)


def _invoices(spark, edges):
    return create_dataframe(
        spark, "invoices", [invoice(n, *edge) for n, edge in enumerate(edges)]
    )


def _compute_reachability(edges) -> dict[int, set[int]]:
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for source, target in edges:
            reachable[source] |= reachable[target]
    return reachable


def _random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def test_connected_components_span_long_chains(spark):
    edges = _random_edges(0, 80, 50) + list(
        pairwise(Random(0).sample(range(100, 300), 200))
    )
    reachable = _compute_reachability(edges + [edge[::-1] for edge in edges])
    groups = find_trading_groups(_invoices(spark, edges)).drop("group_amount")
    assert collect_by_key(groups) == {
        node: (min(group), len(group)) for node, group in reachable.items()
    }


def test_fraud_distance_is_unbounded_and_breaks_ties_by_lowest_id(spark):
    edges = [(0, 1), (40, 39), *pairwise(range(1, 40)), (50, 51), (60, None)]
    reviews = create_dataframe(
        spark, "risk_reviews", [(n, n, at("2024-01-20"), True) for n in (0, 1)]
    )
    expected = {
        node: min((node, 0), (40 - node, 40)) for node in range(41)
    } | dict.fromkeys((50, 51, 60), (None, None))
    assert (
        collect_by_key(compute_fraud_distance(_invoices(spark, edges), reviews))
        == expected
    )


def test_rings_are_strongly_connected_components(spark):
    bridged_cycles = [
        (30, 31),
        (31, 32),
        (32, 30),
        (32, 33),
        (33, 34),
        (34, 35),
        (35, 34),
        (35, 34),
    ]
    graphs = {
        10: _random_edges(1, 16, 26) + bridged_cycles,
        20: [(30, 31), (31, 30), (31, 1)],
    }
    expected = Counter()
    for amount, edges in graphs.items():
        reachable = _compute_reachability(edges)
        rings = {
            node: {other for other in reachable[node] if node in reachable[other]}
            for node in reachable
        }
        expected.update(
            (amount, node, min(ring), len(ring))
            for node, ring in rings.items()
            if len(ring) > 1
        )
    invoices = _invoices(
        spark, [(*edge, amount) for amount, edges in graphs.items() for edge in edges]
    )
    assert rows(find_trading_rings(invoices).drop("issue_date_yearmonth")) == expected


def test_long_ring_converges_in_logarithmic_iterations(spark):
    members = Random(0).sample(range(10_000), 3000)
    with patch("ledgerlake.graph.rings._spread", wraps=_spread) as spread_spy:
        result = find_trading_rings(_invoices(spark, pairwise([*members, members[0]])))
    assert collect_by_key(
        result.select("business_id", "ring_id", "ring_size")
    ) == dict.fromkeys(members, (min(members), 3000))
    assert spread_spy.call_count <= len(members).bit_length() + 2


def test_bidirectional_chains_are_contracted_in_few_iterations(spark):
    members = Random(1).sample(range(100, 10_000), 2000)
    chains = members[:1500], members[1500:]
    edges = [
        edge
        for chain in chains
        for pair in pairwise(chain)
        for edge in (pair, pair[::-1])
    ]
    bridge = [(chains[0][700], 1), (1, 2), (2, 3), (3, 2), (3, 4), (4, chains[1][0])]
    with patch("ledgerlake.graph.rings._spread", wraps=_spread) as spread_spy:
        result = find_trading_rings(_invoices(spark, edges + bridge))
    expected = Counter(
        (node, min(ring), len(ring)) for ring in (*chains, [2, 3]) for node in ring
    )
    assert rows(result.select("business_id", "ring_id", "ring_size")) == expected
    assert spread_spy.call_count <= 60


def test_ultimate_owners_match_parent_traversal(spark):
    rng = Random(3)
    cyclic_path = rng.sample(range(200, 270), 70)
    parents = {node: rng.randrange(130) for node in range(120)} | dict(
        pairwise([*cyclic_path, cyclic_path[33]])
    )

    def find_owner(node: int) -> int:
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    profiles = [
        (node, node, at("2020-01-01"), None, None, None, parent)
        for node, parent in parents.items()
    ]
    owners = find_ultimate_owners(
        create_dataframe(spark, "business_profiles", profiles)
    )
    assert collect_by_key(owners) == {node: find_owner(node) for node in parents}


@pytest.mark.parametrize("max_flows_per_shard", [1000, 3])
def test_pagerank_matches_amount_weighted_stationary_distribution(
    spark, odd_dir, max_flows_per_shard
):
    from_clause = "FROM invoices WHERE amount_usd > 0 AND issuer_id <> receiver_id"
    flows = fetch_sql_rows(
        odd_dir, f"SELECT issuer_id, receiver_id, amount_usd::DOUBLE {from_clause}"
    )
    nodes = sorted({node for flow in flows for node in flow[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for issuer, receiver, amount in flows:
        weights[nodes.index(issuer), nodes.index(receiver)] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    ranks = collect_by_key(
        compute_business_pagerank(
            read_table(spark, odd_dir, "invoices"),
            max_flows_per_shard=max_flows_per_shard,
        )
    )
    assert ranks == pytest.approx(dict(zip(nodes, expected)), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_hub_node_does_not_merge_communities(spark):
    cliques = [range(start, start + 7) for start in (10, 20, 30, 40)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 2
    edges += [(99, node) for clique in cliques for node in clique] + [
        (10, 20),
        (30, 40),
        (7, 7),
        (8, None),
    ]
    result = collect_by_key(find_trading_communities(_invoices(spark, edges)))
    assert all(
        result[node][0] == clique[0] and result[node][2] > 0.8
        for clique in cliques
        for node in clique
    )
    assert (result[7], result[8]) == ((7, 1, None), (8, 1, None))


def test_communities_have_high_modularity(spark, medium_dir):
    result = collect_by_key(
        find_trading_communities(read_table(spark, medium_dir, "invoices"))
    )
    members = defaultdict(list)
    for business, (community, size, _) in result.items():
        members[community, size].append(business)
    assert all(
        label == (min(businesses), len(businesses))
        for label, businesses in members.items()
    )

    edges = fetch_sql_rows(
        medium_dir,
        "SELECT issuer_id, receiver_id FROM invoices WHERE issuer_id <> receiver_id",
    )
    internal_fraction = sum(
        result[issuer][0] == result[receiver][0] for issuer, receiver in edges
    ) / len(edges)
    volumes = Counter(result[node][0] for edge in edges for node in edge)
    random_baseline = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_fraction > 0.5 and internal_fraction - random_baseline > 0.45
