"""Test the graph jobs against pure-Python reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.rows import make_referral, write_tables
from vouchline import jobs
from vouchline.operators.graph import cycles
from vouchline.session import run_concurrently
from vouchline.sources import scratch
from vouchline.sources.scratch import new_folder


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(itertools.pairwise(f"{prefix}{i:04}" for i in range(length + 1)))


def build_adjacency(edges) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(start, adjacency: dict[object, set]) -> dict[object, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def generate_edges() -> set[tuple[str, str]]:
    rng = random.Random(2)
    random_edges = [
        (f"p{rng.randrange(60)}", f"p{rng.randrange(60)}") for _ in range(75)
    ]
    long_chain = [*make_chain_edges("chain", 300), ("shortcut", "chain0200")]
    long_cycle = [
        *make_chain_edges("circle", 100),
        ("circle0100", "circle0000"),
        ("circle0007", "tail"),
    ]
    downstream_cycle = [
        *make_chain_edges("entered", 70),
        ("entered0070", "entered0000"),
        ("tail", "entered0033"),
    ]
    figure_eight = [
        ("a", "b"),
        ("b", "a"),
        ("b", "c"),
        ("c", "b"),
        ("c", "bridge"),
        ("bridge", "d"),
    ]
    tied_roots = [
        ("root2", "mid2"),
        ("root1", "mid3"),
        ("mid2", "met"),
        ("mid3", "met"),
    ]
    star = [("hub", f"spoke{i}") for i in range(200)]
    cycle_edges = [
        *long_cycle,
        *downstream_cycle,
        *figure_eight,
        ("d", "e"),
        ("e", "d"),
    ]
    downstream_chain = [("circle0050", "beneath0000"), *make_chain_edges("beneath", 40)]
    edges = [
        *random_edges,
        *long_chain,
        *cycle_edges,
        *downstream_chain,
        *tied_roots,
        *star,
    ]
    return {(src, dst) for src, dst in edges if src != dst}


EDGES = generate_edges()
NODES = {node for edge in EDGES for node in edge}
REFEREES = build_adjacency(EDGES)
REFERRERS = build_adjacency((dst, src) for src, dst in EDGES)


@pytest.fixture(scope="module")
def links_dir(tmp_path_factory) -> str:
    dirty_edges = [
        ("a", "b"),
        ("alone", "alone"),
        (None, "orphan"),
        ("childless", "null"),
    ]
    rows = [
        make_referral(referrer_id=src, referee_id=dst)
        for src, dst in [*sorted(EDGES), *dirty_edges]
    ]
    null_id_referral = make_referral(None, referrer_id="tail", referee_id="circle0000")
    return write_tables(
        tmp_path_factory.mktemp("links"), user_referrals=[*rows, null_id_referral]
    )


def test_chain_depth(spark, links_dir):
    root_distances = defaultdict(list)
    for root in (node for node in NODES if not REFERRERS[node]):
        for node, depth in shortest_distances(root, REFEREES).items():
            root_distances[node].append((depth, root))
    expected = [
        (node, *reversed(min(root_distances[node], default=(None, None))))
        for node in NODES
    ]
    assert_same_rows(jobs.referral_chain_depth(spark, links_dir), expected)


def test_circular_referrals(spark, links_dir):
    components = {
        node: shortest_distances(node, REFEREES).keys()
        & shortest_distances(node, REFERRERS).keys()
        for node in NODES
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_same_rows(jobs.circular_referrals(spark, links_dir), expected)


def test_label_propagation_handles_label_table_compaction(spark, monkeypatch):
    monkeypatch.setattr(cycles, "_MAX_LABEL_TABLES", 3)
    edges = [
        *make_chain_edges("ring", 20),
        ("ring0020", "ring0000"),
        ("a", "b"),
        ("b", "a"),
    ]
    components_df = cycles._find_components_by_label_propagation(
        spark.createDataFrame(edges, "src string, dst string").coalesce(1)
    )
    members = build_adjacency(
        (component, node) for node, component in components_df.collect()
    )
    assert sorted(map(sorted, members.values())) == [
        ["a", "b"],
        [f"ring{i:04}" for i in range(21)],
    ]


def test_deep_graph_with_two_referrers_per_node_needs_few_iterations(
    spark, tmp_path, monkeypatch
):
    forward_edges = [
        (f"p{i:04}", f"p{i + step:04}") for i in range(1000) for step in (1, 2)
    ]
    edges = [
        *forward_edges,
        ("p0600", "p0100"),
        ("late root", "side door"),
        ("side door", "p0900"),
    ]
    rows = [make_referral(referrer_id=src, referee_id=dst) for src, dst in edges]
    data_dir = write_tables(tmp_path, user_referrals=rows)
    scratch_writes = []
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: scratch_writes.append(args) or new_folder(*args),
    )
    depths, cycle_members = run_concurrently(
        spark,
        lambda job: job(spark, data_dir).collect(),
        [jobs.referral_chain_depth, jobs.circular_referrals],
    )
    root_distances = defaultdict(list)
    for root in ("p0000", "late root"):
        for node, depth in shortest_distances(root, build_adjacency(edges)).items():
            root_distances[node].append((depth, root))
    assert_same_rows(
        depths,
        [
            (node, *reversed(min(candidates)))
            for node, candidates in root_distances.items()
        ],
    )
    assert_same_rows(
        cycle_members, [(f"p{i:04}", "p0100", 501) for i in range(100, 601)]
    )
    assert len(scratch_writes) < 250


def test_referrer_influence(spark, links_dir):
    scores = dict.fromkeys(NODES, 0.0)
    for _ in range(20):
        scores = {
            node: sum(
                (1 + scores[referee] / 2) / len(REFERRERS[referee])
                for referee in REFEREES[node]
            )
            for node in NODES
        }
    rows = jobs.referrer_influence(spark, links_dir).collect()
    referrers = [node for node in NODES if REFEREES[node]]
    assert_same_rows(
        [row[:2] for row in rows],
        [(referrer, len(REFEREES[referrer])) for referrer in referrers],
    )
    assert all(
        row.influence == pytest.approx(scores[row.referrer_id], rel=1e-12)
        for row in rows
    )


def test_linked_referral_clusters(spark, tmp_path):
    rng = random.Random(4)
    # Adjacent referrals in this chain alternately share a phone number and a transaction ID.
    rows = [
        (f"chain{n:03}", "u1", f"phone{n // 2}", f"t{(n + 1) // 2}") for n in range(200)
    ]
    rows += [(f"crowd{n}", f"u{n % 7}", "placeholder", None) for n in range(150)]
    for _ in range(120):
        phone, transaction_id = (f"v{n}" for n in rng.choices(range(200), k=2))
        rows.append(
            (
                f"r{rng.randrange(90)}",
                rng.choice(["u1", "u2", None]),
                phone,
                transaction_id,
            )
        )
    rows += [
        ("twice", None, "own", "own"),
        ("twice", "u1", "own", "own"),
        ("blank", None, None, None),
    ]
    edges = [
        (row[0], (kind, value))
        for row in rows
        for kind, value in enumerate(row[2:])
        if value
    ]
    adjacency = build_adjacency(
        [*edges, *((value, referral_id) for referral_id, value in edges)]
    )
    expected = []
    for referral_id in {row[0] for row in rows}:
        cluster = {
            node
            for node in shortest_distances(referral_id, adjacency)
            if isinstance(node, str)
        }
        referrers = {row[1] for row in rows if row[0] in cluster} - {None}
        if len(cluster) > 1:
            expected.append((referral_id, min(cluster), len(cluster), len(referrers)))
    referrals = [
        make_referral(
            referral_id,
            referrer_id=referrer,
            referee_phone=phone,
            transaction_id=transaction_id,
        )
        for referral_id, referrer, phone, transaction_id in rows
    ]
    data_dir = write_tables(tmp_path, user_referrals=referrals)
    assert_same_rows(jobs.linked_referral_clusters(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["referral_chain_depth", "circular_referrals", "linked_referral_clusters"]
)
def test_graph_without_edges_returns_no_rows(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, user_referrals=[make_referral(referee_id="u1")])
    assert getattr(jobs, name)(spark, data_dir).isEmpty()
