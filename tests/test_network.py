"""Test graph algorithms against brute-force implementations on a synthetic graph with edge-case topologies."""

import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from mailtremor.network import brokers, paths
from mailtremor.network.brokers import estimate_betweenness
from mailtremor.network.communities import communities
from mailtremor.network.components import components
from mailtremor.network.cores import core_levels
from mailtremor.network.graph import Graph
from mailtremor.network.influence import page_rank
from mailtremor.network.neighbourhoods import person_profiles
from mailtremor.network.paths import build_keyword_cascades, compute_shortest_distances
from mailtremor.operators.emails import filter_by_years
from mailtremor.plans import estimates, network
from mailtremor.sources import scratch
from tests import brute_force
from tests.builders import make_email, emails, table
from tests.comparison import to_sorted_rows, run_sql


def _edges() -> brute_force.Edges:
    rng = random.Random(11)
    teams = [[f"team{team} {member}" for member in range(12)] for team in range(5)]
    edges = [tuple(rng.sample(team, 2)) for team in teams for _ in range(45)]
    edges += [("hub", person) for team in teams for person in team[:5]]
    edges += [(f"fan {i}", "hub") for i in range(20)]
    edges += pairwise([teams[0][0], *(f"tail {i}" for i in range(3))])
    edges += combinations(["Éa", "clique", "Clique", "clique ", "z"], 2)
    return [*edges, ("ping", "pong"), ("pong", "ping")]


EDGES = _edges()
INVALID_EDGES = [
    ("hub", "hub"),
    ("hub", None),
    (None, "hub"),
    ("", "hub"),
    ("alone", ""),
]


def build_graph(spark, edges, **options) -> Graph:
    rows = [
        make_email(str(i), None, "", *edge)
        for i, edge in enumerate([*edges, *INVALID_EDGES])
    ]
    return Graph.of_mail(emails(spark, rows), **options)


@pytest.fixture(scope="module")
def graph(spark) -> Graph:
    test_graph = build_graph(spark, EDGES, links_per_task=10)
    assert test_graph.hubs.any
    return test_graph


def collect_column_as_dict(df, column: str) -> dict:
    rows = df.select("person", column).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def assert_betweenness_close(estimated: dict, edges) -> None:
    exact = brute_force.betweenness(edges)
    assert estimated.keys() == exact.keys()
    for person, value in exact.items():
        assert abs(estimated[person] - value) <= (
            0.01 + value / 10 if value else 0
        ), person


def test_page_rank(spark, graph):
    root = Path(scratch.get_shared_root(spark))
    existing_paths = set(root.iterdir())
    scores = collect_column_as_dict(page_rank(graph), "score")
    assert len(set(root.iterdir()) - existing_paths) <= 2
    assert scores == pytest.approx(brute_force.page_rank(EDGES), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_components(graph):
    expected = brute_force.components(EDGES)
    sizes = Counter(expected.values())
    assert to_sorted_rows(components(graph)) == sorted(
        (person, name, sizes[name]) for person, name in expected.items()
    )


def test_long_chain_is_one_component(spark):
    chain = build_graph(spark, list(pairwise(f"link {i:04}" for i in range(3_000))))
    assert components(chain).select("component", "members").distinct().collect() == [
        ("link 0000", 3_000)
    ]


def test_triangles(graph):
    assert collect_column_as_dict(
        person_profiles(graph), "triangles"
    ) == brute_force.triangles(EDGES)


def test_core_numbers(spark, graph):
    assert collect_column_as_dict(
        core_levels(graph), "core"
    ) == brute_force.core_numbers(EDGES)
    with_long_tail = EDGES + list(pairwise(["z", *(f"link {i}" for i in range(12))]))
    assert collect_column_as_dict(
        core_levels(build_graph(spark, with_long_tail)), "core"
    ) == brute_force.core_numbers(with_long_tail)


def test_betweenness(graph):
    assert_betweenness_close(
        collect_column_as_dict(estimate_betweenness(graph), "betweenness"), EDGES
    )


def test_sampled_sources_span_node_range_with_fewer_pairs_than_nodes(graph):
    nodes = sorted(row.node for row in graph.nodes.collect())
    source_indices = [
        nodes.index(row.node)
        for row in brokers._sample_endpoints(graph, 30).filter("side").collect()
    ]
    assert {4 * index // len(nodes) for index in source_indices} == {0, 1, 2, 3}


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame materialized by the graph searches."""
    sizes = []

    def materialize_spy(df, **aggregates):
        materialized_df, metrics = scratch.materialize_and_measure(
            df, **aggregates, rows_stored=count("*")
        )
        sizes.append(metrics["rows_stored"])
        return (materialized_df, metrics) if aggregates else materialized_df

    for module in (brokers, paths):
        monkeypatch.setattr(module, "materialize", materialize_spy)
        monkeypatch.setattr(module, "materialize_and_measure", materialize_spy)
    return sizes


@pytest.mark.parametrize(
    ("bridge", "paired"), [("ab", False), ("ab", True), ("axyb", False)]
)
def test_hub_neighbours_are_not_replicated_per_sampled_pair(
    spark, stored_sizes, bridge, paired
):
    edges = [
        *pairwise(bridge),
        *((hub, f"{hub}{i}") for hub in "ab" for i in range(5_000)),
    ]
    edges += [
        (f"{hub}{i}", f"{hub}{i + 1}")
        for hub in "ab"
        for i in range(0, 5_000 * paired, 2)
    ]
    scores = collect_column_as_dict(
        estimate_betweenness(build_graph(spark, edges)).filter("betweenness > 0"),
        "betweenness",
    )
    assert scores == pytest.approx(
        {person: 0.75 if person in "ab" else 0.5 for person in bridge}, abs=0.02
    )
    assert max(stored_sizes) < 4 * (brokers.SAMPLED_PAIRS + len(edges))


def test_graph_queries_on_generated_emails(spark, small_tables):
    edges_sql = "SELECT sender, recipient FROM emails WHERE sender <> recipient AND sender <> '' AND recipient <> ''"
    edges = to_sorted_rows(run_sql(edges_sql, small_tables))
    scores = collect_column_as_dict(
        network.influence_scores(spark, small_tables), "score"
    )
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=0.001)
    assert collect_column_as_dict(
        network.core_numbers(spark, small_tables), "core"
    ) == brute_force.core_numbers(edges)
    assert (
        brute_force.modularity(
            edges,
            collect_column_as_dict(
                network.mail_communities(spark, small_tables), "community"
            ),
        )
        >= 0.4
    )
    assert_betweenness_close(
        collect_column_as_dict(
            estimates.approx_network_brokers(spark, small_tables), "betweenness"
        ),
        edges,
    )


def test_communities_do_not_stop_early_below_target_modularity(graph):
    result_df = communities(graph, sweeps_per_level=1, min_gain=100, wanted=0.7)
    assert (
        brute_force.modularity(EDGES, collect_column_as_dict(result_df, "community"))
        >= 0.7
    )


def test_shortest_distances_on_chain_materialize_each_node_once(spark, stored_sizes):
    chain = build_graph(spark, list(pairwise(map(str, range(21)))))
    distances_df = compute_shortest_distances(
        chain, table(spark, "source string", [("0",)])
    )
    assert collect_column_as_dict(distances_df, "hops") == {
        str(i): i for i in range(21)
    }
    assert stored_sizes == [6, 6, 6, 2]


def test_communities_recover_ground_truth_teams(graph):
    rows = communities(graph).collect()
    community = {row.person: row.community for row in rows}
    ground_truth = {
        person: person.split()[0].replace("fan", "hub") for person in community
    }
    assert brute_force.modularity(EDGES, community) >= 0.95 * brute_force.modularity(
        EDGES, ground_truth
    )

    component = brute_force.components(EDGES)
    assert community.keys() == component.keys()
    for row in rows:
        members = [person for person in community if community[person] == row.community]
        assert (row.community, row.members) == (min(members), len(members))
        assert component[row.person] == component[row.community]


def test_star_graph_is_one_community(spark):
    star = build_graph(spark, [("centre", f"ray {i}") for i in range(200)])
    assert communities(star).select("community", "members").distinct().collect() == [
        ("centre", 201)
    ]


def test_communities_are_detected_despite_dominant_edge_weight(spark):
    rng = random.Random(1)
    edges = [("a", "b")] * 3_000 + [
        tuple(map(str, rng.sample(range(500), 2))) for _ in range(1_500)
    ]
    assert (
        brute_force.modularity(
            edges,
            collect_column_as_dict(communities(build_graph(spark, edges)), "community"),
        )
        >= 0.4
    )


def test_single_edge_graph(spark):
    pair = build_graph(spark, [("a", "b")])
    assert collect_column_as_dict(page_rank(pair), "score") == pytest.approx(
        brute_force.page_rank([("a", "b")]), rel=0.001
    )
    assert collect_column_as_dict(core_levels(pair), "core") == {"a": 1, "b": 1}
    assert collect_column_as_dict(estimate_betweenness(pair), "betweenness") == {
        "a": 0,
        "b": 0,
    }
    assert collect_column_as_dict(communities(pair), "community") == {
        "a": "a",
        "b": "a",
    }


def test_empty_graph(spark):
    empty_graph = build_graph(spark, [])
    for algorithm in (
        page_rank,
        components,
        communities,
        core_levels,
        estimate_betweenness,
        person_profiles,
    ):
        assert algorithm(empty_graph).isEmpty()


def test_distances_follow_edge_direction_and_break_ties_by_name(spark):
    edges = [
        ("b", "x"),
        ("a", "x"),
        ("x", "y"),
        ("b", "a"),
        ("b", "z"),
        ("y", "z"),
        ("unreached", "a"),
    ]
    sources_df = table(spark, "source string", [("a",), ("b",), ("no mail",)])
    assert to_sorted_rows(
        compute_shortest_distances(
            build_graph(spark, edges, links_per_task=2), sources_df
        )
    ) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("no mail", 0, "no mail"),
        ("x", 1, "a"),
        ("y", 2, "a"),
        ("z", 1, "b"),
    ]


def test_deep_cascade_is_traced_to_its_origin(spark):
    rows = [
        make_email(
            str(n),
            f"2001-03-01T{n // 60:02}:{n % 60:02}:00",
            "the audit",
            f"p{n}",
            f"p{n + 1}",
        )
        for n in range(300)
    ]
    rows += [
        make_email(f"echo {n}", f"2001-03-02T00:00:{n:02}", "audit", "p299", "p0")
        for n in range(40)
    ]
    keywords_df = table(
        spark,
        "month string, token string, acceleration bigint",
        [("2001-03", "audit", 1)],
    )
    cascade = build_keyword_cascades(
        filter_by_years(emails(spark, rows)), keywords_df, rows_per_task=10
    ).collect()
    assert {(row.person, row.origin, row.depth) for row in cascade} == {
        (f"p{n}", "p0", n) for n in range(300)
    }
