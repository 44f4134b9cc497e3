"""Tests for graph jobs on worst-case topologies and on code paths that only large datasets reach."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

from chainlog.graph import communities, cycles, forests, pagerank, sweeps, taint
from chainlog.operators.directory import get_labeled_addresses
from chainlog.sources.tables import read_table
from tests.brute_force import basics, louvain
from tests.brute_force import wallets as brute_force
from tests.support import builders
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples
from tests.support.datasets import Dataset, create_table_df


def read_raw_events(spark, data):
    return read_table(spark, data.folder, "raw_events")


def test_finds_components_and_roots_of_long_chains_and_stars(spark, tmp_path):
    ascending = range(1, 300)
    shuffled = Random(1).sample(range(1000, 1300), 300)
    star_edges = [(9999, leaf) for leaf in range(5000, 5200)]
    data = Dataset.write(
        tmp_path,
        raw_events=builders.payments(
            [*pairwise(ascending), *pairwise(shuffled), *star_edges]
        ),
    )
    assert_df_rows_equal(
        forests.find_wallet_networks(read_raw_events(spark, data)),
        brute_force.wallet_components(data),
    )
    assert_df_rows_equal(
        forests.trace_funding_roots(read_raw_events(spark, data)),
        brute_force.first_funder_roots(data),
    )


def test_star_converges_in_one_iteration_when_hub_has_highest_id(spark, monkeypatch):
    find_roots_spy = Mock(wraps=forests.find_roots)
    monkeypatch.setattr(forests, "find_roots", find_roots_spy)
    edges_df = spark.range(50).selectExpr("id AS low", "99L AS high")
    assert_df_rows_equal(
        forests.connected_components(edges_df), [(node, 0) for node in [*range(50), 99]]
    )
    assert find_roots_spy.call_count == 1


def test_connected_components_of_sparse_random_graph(spark):
    rng = Random(3)
    edges = [sorted(rng.sample(range(600), 2)) for _ in range(450)]
    labels = {node: node for edge in edges for node in edge}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    components_df = forests.connected_components(
        spark.createDataFrame(edges, "low BIGINT, high BIGINT")
    )
    assert_df_rows_equal(components_df, list(labels.items()))


def test_linked_cycles_form_separate_groups(spark, tmp_path):
    rings = [range(1, 9), range(20, 23), range(30, 32), range(40, 44)]
    edges = [pair for ring in rings for pair in pairwise([*ring, ring[0]])]
    edges += [(3, 15), (15, 20), (21, 30), (40, 30), (50, 1), (31, 51), (1, 2), (5, 2)]
    events = builders.payments(edges) + builders.payments(
        [(1, 2), (2, 1)], token=0xBB, first_id=100
    )
    data = Dataset.write(tmp_path, raw_events=events)
    assert_df_rows_equal(
        cycles.find_circular_payment_groups(read_raw_events(spark, data)),
        brute_force.circular_flow_groups(data),
    )


def test_dense_core_is_pruned_while_long_cycle_converges(spark, monkeypatch):
    rng = Random(4)
    core_nodes = range(3000)
    original_materialize = cycles.materialize_measured
    state_sizes = []
    edges = [
        pair
        for _ in range(4)
        for pair in pairwise(rng.sample(core_nodes, len(core_nodes)))
    ]
    edges += pairwise([7, *range(5000, 5040), 9])

    def materialize_and_count(df, **aggregates):
        materialized_df, metrics = original_materialize(df, **aggregates)
        state_sizes.extend([materialized_df.count()] if "improved" in metrics else [])
        return materialized_df, metrics

    monkeypatch.setattr(cycles, "materialize_measured", materialize_and_count)
    components_df = cycles.strongly_connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    )
    assert_df_rows_equal(
        components_df, [(node, 0) for node in [*core_nodes, *range(5000, 5040)]]
    )
    assert state_sizes[-1] < state_sizes[0] / 10


def test_cycle_detection_handles_wallet_id_collisions(spark, monkeypatch):
    original_node_id = cycles._number
    monkeypatch.setattr(
        cycles,
        "_number",
        lambda address, seed: original_node_id(address, seed) if seed else "0L",
    )
    groups_df = cycles.find_circular_payment_groups(
        create_table_df(
            spark, "raw_events", builders.payments([(1, 2), (2, 1), (2, 3)])
        )
    )
    assert_df_rows_equal(
        groups_df.drop("token"),
        [(builders.address(wallet), builders.address(1), 2, 2) for wallet in (1, 2)],
    )


def test_pagerank_with_sharded_hubs(spark, awkward):
    assert_df_rows_equal(
        pagerank.pagerank(read_raw_events(spark, awkward), shard_edges=3),
        brute_force.wallet_pagerank(awkward),
    )


def test_taint_propagates_across_slices(spark, awkward):
    phishing_df = get_labeled_addresses(
        read_table(spark, awkward.folder, "wallet_labels"), "phishing"
    )
    holdings_df = taint.compute_tainted_holdings(
        read_raw_events(spark, awkward), phishing_df, slice_transfers=12
    )
    assert_df_rows_equal(holdings_df, brute_force.proportional_taint(awkward))


def test_taint_replays_each_transfer_once_in_dense_graph(spark, tmp_path, monkeypatch):
    rng = Random(2)
    original_replay = taint._replay
    replayed_count = spark.sparkContext.accumulator(0)
    transfers = [
        (*rng.sample(range(2, 9), 2), rng.randrange(1, 10**70)) for _ in range(79)
    ]
    labels = [{"wallet_address": builders.address(1), "wallet_label": "phishing"}]
    events = builders.payments(
        [*transfers[:10], (1, 2, 10**69), *transfers]
    ) + builders.payments(transfers, 0xBB, 1000)
    data = Dataset.write(tmp_path, raw_events=events, wallet_labels=labels)

    def count_and_replay(transfer_legs, opening_balances):
        replayed_count.add(int(transfer_legs["incoming"].sum()))
        return original_replay(transfer_legs, opening_balances)

    monkeypatch.setattr(taint, "_replay", count_and_replay)
    phishing_df = get_labeled_addresses(
        read_table(spark, data.folder, "wallet_labels"), "phishing"
    )
    assert_df_rows_equal(
        taint.compute_tainted_holdings(read_raw_events(spark, data), phishing_df, 10),
        brute_force.proportional_taint(data),
    )
    assert replayed_count.value == 80


def test_hub_does_not_merge_planted_communities(spark):
    cliques = [range(start, start + 6) for start in range(100, 700, 100)]
    internal_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    bridge_edges = [(first[0], second[1]) for first, second in pairwise(cliques)]
    hub_edges = [(wallet, 7) for clique in cliques for wallet in clique] * 5 + [
        (900, 7)
    ]
    events_df = create_table_df(
        spark,
        "raw_events",
        builders.payments(internal_edges + bridge_edges + hub_edges),
    )
    expected = [
        (wallet, clique[0], 6, False) for clique in cliques for wallet in clique
    ]
    expected += [(7, 7, 2, True), (900, 7, 2, False)]
    assert_df_rows_equal(
        communities.detect_wallet_communities(events_df, hub_partners=20).drop(
            "internal_share"
        ),
        [
            (builders.address(wallet), builders.address(community), *rest)
            for wallet, community, *rest in expected
        ],
    )


def test_modularity_sweeps_avoid_edge_shuffle_and_match_across_shard_counts(
    spark, monkeypatch
):
    rng = Random(5)
    materialize_spy = Mock(wraps=sweeps.materialize_measured)
    undirected_edges = [
        (*pair, float(rng.randint(1, 3)))
        for pair in rng.sample(list(combinations(range(0, 40, 2), 2)), 29)
    ]
    edges = [
        *undirected_edges,
        *((b, a, weight) for a, b, weight in undirected_edges),
        (2, 2, 4.0),
        (50, 50, 2.0),
    ]
    edges_df = spark.createDataFrame(
        edges, "node BIGINT, neighbour BIGINT, weight DOUBLE"
    )
    monkeypatch.setattr(sweeps, "materialize_measured", materialize_spy)
    labels = collect_tuples(sweeps.optimize_modularity(edges_df))
    assert (
        1
        < len({label for _, label in labels})
        < len(labels)
        == len({edge[0] for edge in edges})
    )
    assert_df_rows_equal(sweeps.optimize_modularity(edges_df, shard_edges=6), labels)
    plan = materialize_spy.call_args.args[0]._jdf.queryExecution().executedPlan()
    assert "hashpartitioning" not in plan.toString()


def test_community_modularity_is_close_to_sequential_louvain(spark, sample):
    rows = {
        row.address: row
        for row in collect_records(
            communities.detect_wallet_communities(read_raw_events(spark, sample))
        )
    }
    payments = [payment.parties for payment in basics.payments(sample)]
    total_counts = Counter(party for parties in payments for party in parties)
    internal_counts = Counter(
        party
        for a, b in payments
        if rows[a].community == rows[b].community
        for party in (a, b)
    )
    assert {address: row.internal_share for address, row in rows.items()} == {
        a: internal_counts[a] / total_counts[a] for a in total_counts
    }

    edges = [
        parties
        for parties in payments
        if not any(rows[party].is_hub for party in parties)
    ]
    actual_modularity = louvain.modularity(
        edges, {address: row.community for address, row in rows.items()}
    )
    assert actual_modularity >= 0.95 * louvain.modularity(
        edges, louvain.detect_communities(edges)
    )
