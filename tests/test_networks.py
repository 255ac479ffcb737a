"""Test tree and graph algorithms against brute-force results and graphs with known structure."""

import random
from collections import Counter
from itertools import combinations

from releasewake.operators.forests import node_depths, subtree_sizes
from releasewake.operators.graphs import (
    connected_components,
    k_core,
    page_rank,
    propagate_labels,
)
from releasewake.plans.networks.authors import build_reply_edges
from releasewake.plans.networks.circles import author_circles, circle_members
from tests.comparing import assert_rows_equal


def make_edge_case_graph():
    """Build a parent map with a long chain, hub, random branches, orphans and tailed cycles."""
    rng = random.Random(0)
    parents = {0: None} | {node: node - 1 for node in range(1, 300)}
    parents |= {node: rng.choice([7, rng.randrange(node)]) for node in range(300, 600)}
    parents |= {600: 9_999, 601: 600, 602: 602, 603: 604, 604: 603, 605: 607, 606: 605}
    return (
        parents | {node: node - 1 for node in range(607, 680)} | {680: None, 681: 9_999}
    )


def get_path_to_root(parents, node):
    """Return the node and its ancestors, or an empty list if the path enters a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if len(path) > len(parents):
            return []
        path.append(parents[path[-1]])
    return path


def conversations(subreddit, year, *groups):
    """Build comment rows in which each author replies to every author in the same group."""
    base_row = {"subreddit": subreddit, "year": year, "month": 6}
    return [
        {
            **base_row,
            "author": author,
            "id": f"{author}{year}",
            "parent_id": f"t1_{other}{year}",
        }
        for group in groups
        for author in group
        for other in group
    ]


def test_node_depths_handles_chains_of_any_length(spark):
    parents = make_edge_case_graph()
    paths = {node: get_path_to_root(parents, node) for node in parents}
    depths_df = node_depths(
        spark.createDataFrame(parents.items(), "id int, parent int")
    )
    assert_rows_equal(
        depths_df.select("id", "root.id", "depth"),
        [
            (n, path[-1], len(path) - 1) if path else (n, None, None)
            for n, path in paths.items()
        ],
    )


def test_subtree_sizes_count_all_descendants(spark):
    parents, distances = make_edge_case_graph(), {}
    for node in parents:
        for distance, ancestor in enumerate(get_path_to_root(parents, node)[1:], 1):
            distances.setdefault(ancestor, []).append(distance)
    assert_rows_equal(
        subtree_sizes(spark.createDataFrame(parents.items(), "id int, parent int")),
        [
            (node, depths.count(1), len(depths), max(depths))
            for node, depths in distances.items()
        ],
    )


def test_connected_components_of_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(100), 100)
    chains = [nodes[:70], nodes[70:98], nodes[98:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [edges[0], edges[1][::-1], (nodes[5], nodes[5])]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "src int, dst int")),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_page_rank_redistributes_rank_of_dangling_nodes(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3), (1, 5)]
    out_degree, ranks = Counter(src for src, _ in edges), dict.fromkeys(range(6), 1 / 6)
    for _ in range(7):
        dangling_share = (
            sum(rank for node, rank in ranks.items() if not out_degree[node]) / 6
        )
        contribs = {
            n: sum(ranks[a] / out_degree[a] for a, b in edges if b == n) for n in ranks
        }
        ranks = {
            node: 0.15 / 6 + 0.85 * (dangling_share + contribs[node]) for node in ranks
        }
    ranks_df = page_rank(spark.createDataFrame(edges, "src int, dst int"), iterations=7)
    assert_rows_equal(ranks_df.select("node", "rank"), ranks.items())


def test_k_core_prunes_ladder_and_keeps_clique(spark):
    ladder = [(node, node + step) for node in range(2, 16) for step in (1, 2)]
    clique = list(combinations(range(4), 2))
    rows = [("a", *edge) for edge in {*clique, *ladder}] + [
        ("b", *edge) for edge in ladder
    ]
    rows += [("settled", *edge) for edge in clique]
    nodes_df = k_core(
        spark.createDataFrame(rows, "name string, src int, dst int"), ["name"], 3
    )
    assert nodes_df.count() == 18 + 16 + 4
    expected = [(name, node, 3) for name in ("a", "settled") for node in range(4)]
    assert_rows_equal(nodes_df.dropna().drop("degree"), expected)


def test_label_propagation_runs_until_convergence(spark):
    # Each node's heaviest edges go to the previous three, so labels advance one node per iteration.
    chain = [
        ("slope", a, b, 2 ** (30 - b))
        for b in range(30)
        for a in range(max(b - 3, 0), b)
    ]
    cycle = [("square", a, b, 1) for a in (0, 1) for b in (2, 3)]
    edges_df = spark.createDataFrame(
        chain + cycle, "name string, src int, dst int, weight long"
    )
    labels = {
        row[:2]: row.label for row in propagate_labels(edges_df, ["name"]).collect()
    }
    assert len({labels["slope", node] for node in range(5, 30)}) == 1
    for (name, node), node_label in labels.items():
        neighbors = {
            a + b - node: w
            for n, a, b, w in chain + cycle
            if n == name and node in (a, b)
        }
        votes = Counter({node_label: max(neighbors.values())})
        for neighbor, weight in neighbors.items():
            votes[labels[name, neighbor]] += weight
        assert max(votes, key=lambda label: (votes[label], label)) == node_label


def test_author_circles_classifies_transitions(forum):
    comments = [
        *conversations("x", 2019, "abcdefgh", "ijkl", "mnop", "qrs", "tuv", "12", "ai"),
        *conversations(
            "x", 2021, "abcd", "efgh", "ijklmnop", "qrs", "wxy", ["[deleted]", *"12"]
        ),
        *conversations("untracked", 2021, "abcd"),
    ]
    tables = forum(forum_comments=2 * comments, releases=[("x", 2020, 1, 1)])
    transitions_df = author_circles(tables.comments, tables.releases)
    assert_rows_equal(
        transitions_df.select("circle_before", "circle_after", "n_shared", "change"),
        [
            ("a", "a", 4, "split"),
            ("a", "e", 4, "split"),
            ("i", "i", 4, "merged"),
            ("m", "i", 4, "merged"),
            ("q", "q", 3, "continued"),
            ("t", None, 0, "dissolved"),
            (None, "w", 0, "formed"),
        ],
    )


def test_circles_meet_size_and_cohesion_thresholds(sample, as_at_scale):
    members = circle_members(sample.comments, sample.releases).collect()
    circle_by_author = {
        (row.subreddit, row.period, row.author): row.circle for row in members
    }
    internal_weight = Counter()
    total_weight = Counter()
    for subreddit, period, *endpoints, weight in build_reply_edges(
        sample.comments, sample.releases
    ).collect():
        circles = [
            circle_by_author.get((subreddit, period, author)) for author in endpoints
        ]
        for circle in circles:
            total_weight[subreddit, period, circle] += weight
            internal_weight[subreddit, period, circle] += weight * (
                circles[0] == circles[1]
            )
    sizes = Counter((row.subreddit, row.period, row.circle) for row in members)
    assert len(sizes) > 100
    for row in members:
        circle = row.subreddit, row.period, row.circle
        assert row.n_authors == sizes[circle] >= 3
        assert row.cohesion == internal_weight[circle] / total_weight[circle] > 0.5
