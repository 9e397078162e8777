"""Test link analysis against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean
from unittest.mock import Mock

import pytest

from cardsieve import schemas
from cardsieve.operators import graph, links
from cardsieve.queries import leads
from tests.helpers import to_multiset, rows, run_sql, settings, task_metrics

PAIR_SCHEMA = schemas.text_schema(*schemas.PAIR)


def read_pairs(table: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(f"SELECT credit_card_number, ipv4 FROM {table}", data_dir))


def build_adjacency(pairs, max_cards=float("inf")) -> tuple[dict, dict]:
    cards_by_address, addresses_by_card = defaultdict(set), defaultdict(set)
    for card, address in filter(all, pairs):
        cards_by_address[address].add(card)
    cards_by_address = {
        address: cards
        for address, cards in cards_by_address.items()
        if len(cards) <= max_cards
    }
    for address, cards in cards_by_address.items():
        for card in cards:
            addresses_by_card[card].add(address)
    return cards_by_address, addresses_by_card


def expected_rings(pairs) -> list[tuple]:
    cards_by_address, addresses_by_card = build_adjacency(pairs)
    result, unvisited = [], set(addresses_by_card)
    while unvisited:
        ring, expanded = set(), {unvisited.pop()}
        while expanded != ring:
            ring = expanded
            addresses = {
                address for card in ring for address in addresses_by_card[card]
            }
            expanded = {
                card for address in addresses for card in cards_by_address[address]
            }
        unvisited -= ring
        result += [(card, min(ring), len(ring), len(addresses)) for card in ring]
    return result


def expected_core(pairs) -> list[tuple]:
    core, previous_core = set(filter(all, pairs)), None
    while core != previous_core:
        previous_core = core
        card_degrees, address_degrees = Counter(edge[0] for edge in core), Counter(
            edge[1] for edge in core
        )
        core = {
            edge
            for edge in core
            if card_degrees[edge[0]] > 1 and address_degrees[edge[1]] > 1
        }
    return [
        (card, address, card_degrees[card], address_degrees[address])
        for card, address in core
    ]


def expected_hops(pairs, listed_pairs) -> list[tuple]:
    cards_by_address, addresses_by_card = build_adjacency(
        pairs, links.GATEWAY_CARD_THRESHOLD
    )
    nearest_by_card = {card: (0, card) for card, _ in listed_pairs if card}
    queue = list(nearest_by_card)
    for card in queue:
        candidate = (nearest_by_card[card][0] + 1, nearest_by_card[card][1])
        for neighbor in {
            neighbor
            for address in addresses_by_card[card]
            for neighbor in cards_by_address[address]
        }:
            if neighbor not in nearest_by_card or candidate < nearest_by_card[neighbor]:
                nearest_by_card[neighbor] = candidate
                queue.append(neighbor)
    return [(card, *nearest) for card, nearest in nearest_by_card.items()]


def generate_random_graph(seed: int, longest_chain: int) -> list[tuple]:
    """Generate card-address edges as random chains that branch, form cycles or end in leaves.

    Card and address IDs are sampled in random order from the same range, so they can overlap.
    """
    rng = random.Random(seed)
    unused_ids = [iter(map(str, rng.sample(range(9999), 9999))) for _ in range(2)]
    nodes = [[next(unused_ids[0])], [next(unused_ids[1])]]
    pairs = []
    for _ in range(40):
        side = rng.randrange(2)
        node = rng.choice(nodes[side]) if rng.random() < 0.8 else next(unused_ids[side])
        length = rng.choice([1, 2, 3, rng.randint(1, longest_chain)])
        for step in range(1, length + 1):
            side = 1 - side
            reuse_node = step == length and rng.random() < 0.2
            next_node = (
                rng.choice(nodes[side]) if reuse_node else next(unused_ids[side])
            )
            nodes[side].append(next_node)
            pairs.append((node, next_node) if side else (next_node, node))
            node = next_node
    return pairs


def test_rings(spark, data_dir):
    expected = expected_rings(read_pairs("watch_list", data_dir))
    assert to_multiset(leads.fraud_rings(spark, data_dir)) == to_multiset(expected)


def test_ring_cores(spark, data_dir):
    expected = expected_core(read_pairs("watch_list", data_dir))
    assert to_multiset(leads.fraud_ring_cores(spark, data_dir)) == to_multiset(expected)


def test_hops(spark, data_dir):
    pairs = read_pairs("card_transactions", data_dir)
    listed_pairs = read_pairs("watch_list", data_dir)
    assert to_multiset(leads.hops_from_watch_list(spark, data_dir)) == to_multiset(
        expected_hops(pairs, listed_pairs)
    )


def test_risk_propagation(spark, data_dir):
    cards_by_address, addresses_by_card = build_adjacency(
        read_pairs("card_transactions", data_dir), 50
    )
    listed_cards = {card for card, _ in read_pairs("watch_list", data_dir)}
    card_risk = {card: float(card in listed_cards) for card in addresses_by_card}
    for _ in range(10):
        address_risk = {
            address: fmean(map(card_risk.get, cards))
            for address, cards in cards_by_address.items()
        }
        card_risk = {
            card: 0.15 * (card in listed_cards)
            + 0.85 * fmean(map(address_risk.get, addresses))
            for card, addresses in addresses_by_card.items()
        }
    result = rows(leads.card_risk_propagation(spark, data_dir))
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(card, card in listed_cards) for card in card_risk]
    )
    assert {card: value for card, _, value in result} == pytest.approx(card_risk)


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_and_cores_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch, seed
):
    spies = {
        name: Mock(wraps=getattr(graph, name)) for name in ("_small_star", "_leap")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(graph, name, spy)
    pairs = generate_random_graph(seed, longest_chain=600)
    watch_list = spark.createDataFrame(pairs, PAIR_SCHEMA)
    assert to_multiset(links.find_rings(watch_list)) == to_multiset(
        expected_rings(pairs)
    )
    assert to_multiset(links.find_ring_cores(watch_list)) == to_multiset(
        expected_core(pairs)
    )
    assert 0 < sum(spy.call_count for spy in spies.values()) < 29


def test_hops_on_random_graph(spark):
    pairs = generate_random_graph(seed=3, longest_chain=16)
    listed_pairs = [*pairs[::40], ("never paid", None)]
    result = links.compute_hops_from_list(
        *(
            spark.createDataFrame(records, PAIR_SCHEMA)
            for records in (pairs, listed_pairs)
        )
    )
    assert to_multiset(result) == to_multiset(expected_hops(pairs, listed_pairs))


def test_hops_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    monkeypatch.setattr(graph, "WorkingTable", Mock(wraps=graph.WorkingTable))
    cards = [str(number) for number in random.Random(4).sample(range(9999), 1201)]
    chain = [
        (cards[hop + side], f"shared {hop}") for hop in range(1200) for side in (0, 1)
    ]
    leaf_edges = [(card, f"home of {card}") for card in cards]
    leaf_edges += [(f"guest {hop}", f"shared {hop}") for hop in range(0, 1200, 7)]
    cycle = [
        (f"ring {(hop + side) % 9}", f"round {hop}")
        for hop in range(9)
        for side in (0, 1)
    ]
    pairs = chain + leaf_edges + cycle
    listed_pairs = [(cards[0], None), (cards[-1], None)]
    result = links.compute_hops_from_list(
        *(
            spark.createDataFrame(records, PAIR_SCHEMA)
            for records in (pairs, listed_pairs)
        )
    )
    assert to_multiset(result) == to_multiset(expected_hops(pairs, listed_pairs))
    assert (cards[600], 600, min(cards[0], cards[-1])) in rows(result)
    assert graph.WorkingTable.call_count <= 20


def test_hops_traverse_chains_after_large_initial_frontier(spark):
    pairs = generate_random_graph(seed=5, longest_chain=40)
    listed_pairs = pairs[::20]
    result = links.compute_hops_from_list(
        *(
            spark.createDataFrame(records, PAIR_SCHEMA)
            for records in (pairs, listed_pairs)
        )
    )
    assert to_multiset(result) == to_multiset(expected_hops(pairs, listed_pairs))


@pytest.mark.parametrize("broadcast_limit", ["1", "10k"])
def test_additional_hops_do_not_reshuffle_entire_graph(
    spark, tmp_path, broadcast_limit
):
    hub_edges = [
        (card, f"shop {n}") for n in range(2000) for card in ("0", f"c{n}", f"c{n + 1}")
    ]
    listed_pairs, shuffle_counts = [("0", None)], []
    for depth in (1, 4):
        sides = [(0, "left"), (1, "left"), (0, "right"), (1, "right")]
        diamond_chain = [
            (str(n + offset), f"{side} {n}")
            for n in range(depth)
            for offset, side in sides
        ]
        chain = [
            (str(-n - offset), f"shared {n}")
            for n in range(2**depth)
            for offset in (0, 1)
        ]
        pairs = hub_edges + diamond_chain + chain
        input_dfs = [
            spark.createDataFrame(records, PAIR_SCHEMA)
            for records in (pairs, listed_pairs)
        ]
        with (
            settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}),
            task_metrics(spark, tmp_path / str(depth)) as tasks,
        ):
            assert to_multiset(links.compute_hops_from_list(*input_dfs)) == to_multiset(
                expected_hops(pairs, listed_pairs)
            )
        write_metrics = [task["Shuffle Write Metrics"] for task in tasks]
        shuffle_counts.append(
            sum(metrics["Shuffle Records Written"] for metrics in write_metrics)
        )
    assert shuffle_counts[1] - shuffle_counts[0] < len(hub_edges) / 2
