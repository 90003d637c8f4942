"""Check graph operators against brute-force results on synthetic actors and tickers."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from marketwake.operators import cooccurrence
from marketwake.operators.graph import resolve_chains
from tests.builders import make_df, collect_tuples


@pytest.fixture(scope="module")
def casts():
    """Return per-event actor lists forming a long shuffled chain, a hub, two overlapping cliques, a pair and an isolated node."""
    rng = random.Random(3)
    chain = [f"link {n}" for n in rng.sample(range(40), 40)]
    clique_actors = [f"crowd {n}" for n in range(150)]
    hub_groups = [
        ["hub", f"spoke {rng.randrange(20)}", f"spoke {n}"] for n in range(30)
    ]
    return [
        *map(list, zip(chain, chain[1:])),
        *hub_groups,
        *hub_groups[:5],
        clique_actors[:100],
        clique_actors[70:],
        ["x", "y"],
        ["alone"],
    ]


@pytest.fixture(scope="module")
def memberships(spark, casts):
    raw_actor_lists = [
        [f" {name.upper()}" for name in actors] + [actors[0], None, " "]
        for actors in casts
    ] + [None, []]
    return cooccurrence.build_group_memberships(
        make_df(
            spark,
            "event_id bigint, actors array<string>",
            list(enumerate(raw_actor_lists)),
        )
    )


@pytest.fixture(scope="module")
def weights(casts):
    return Counter(pair for actors in casts for pair in permutations(set(actors), 2))


def test_partner_counts_are_exact(memberships, weights):
    expected = Counter(actor for actor, _ in weights)
    assert dict(collect_tuples(cooccurrence.count_partners(memberships))) == {
        **expected,
        "alone": 0,
    }


def test_blocs_match_connected_components(memberships, weights):
    components = {actor: {actor} for actor, _ in weights}
    for a, b in weights:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    assert collect_tuples(cooccurrence.find_blocs(memberships)) == sorted(
        (actor, min(bloc), len(bloc)) for actor, bloc in components.items()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000], ids=["sharded", "broadcast"])
def test_page_rank_matches_exact_linear_solution(
    memberships, weights, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(cooccurrence, "MAX_BROADCAST_RANKS", broadcast_limit)
    monkeypatch.setattr(cooccurrence, "MEMBERSHIPS_PER_SHARD", 8)
    actors, weighted_degrees, ranks = zip(
        *collect_tuples(cooccurrence.page_rank(memberships))
    )
    adjacency = np.array([[weights[a, b] for b in actors] for a in actors])
    expected_ranks = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(actors), 0.15),
    )
    assert set(actors) == {actor for actor, _ in weights}
    assert list(weighted_degrees) == adjacency.sum(axis=0).tolist()
    np.testing.assert_allclose(ranks, expected_ranks, rtol=2e-7)


def test_page_rank_limits_total_broadcast_rows_across_iterations(spark, monkeypatch):
    broadcast_row_counts = {}
    original_broadcast = cooccurrence.F.broadcast

    def spy_broadcast(ranks_df):
        broadcast_row_counts[ranks_df] = ranks_df.count()
        return original_broadcast(ranks_df)

    monkeypatch.setattr(cooccurrence.F, "broadcast", spy_broadcast)
    monkeypatch.setattr(cooccurrence, "MAX_BROADCAST_RANKS", 7)
    events_df = make_df(
        spark, "event_id bigint, actors array<string>", [(1, ["a", "b", "c"])]
    )
    ranks = collect_tuples(
        cooccurrence.page_rank(cooccurrence.build_group_memberships(events_df))
    )
    assert ranks == [(actor, 2, pytest.approx(1)) for actor in "abc"]
    assert sum(broadcast_row_counts.values()) <= 7


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(11)]
    other_edges = [
        ("gone", None),
        ("merged", "gone"),
        ("self", "self"),
        ("a", "b"),
        ("b", "a"),
        ("tail", "a"),
    ]
    actual = collect_tuples(
        resolve_chains(
            make_df(spark, "node string, successor string", chain_edges + other_edges)
        )
    )
    expected = [(f"c{n}", "c11", 11 - n, False) for n in range(11)] + [
        ("gone", "gone", 0, True)
    ]
    expected += [("merged", "gone", 1, True)] + [
        (node, None, None, None) for node in ("self", "a", "b", "tail")
    ]
    assert actual == sorted(expected)
