"""Link analysis on the bipartite graph of cards and the addresses they appear with.

In transaction data, an address used by more than `max_cards` cards is a shared gateway. It implies
no relationship between its users, so its links are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty
from cardsieve.operators import graph
from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.screening import get_listed_values, mark_listed_groups
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.schemas import ADDRESS, CARD, PAIR
from cardsieve.sizes import materialize_if_large
from cardsieve.sources.scratch import WorkingTable, materialize

GATEWAY_CARD_THRESHOLD = 50


def get_distinct_links(df: DataFrame) -> DataFrame:
    """Return the distinct pairs whose card and address are neither null nor empty."""
    return _filter_complete_pairs(df).select(*PAIR).distinct()


def build_non_gateway_links(
    transactions: DataFrame, max_cards: int = GATEWAY_CARD_THRESHOLD
) -> DataFrame:
    """Materialize the distinct links whose address is not a gateway."""
    links = WorkingTable(get_distinct_links(transactions), "links")
    non_gateway_links = materialize(
        _exclude_gateways(links.rows, max_cards), "private-links"
    )
    links.drop()
    return non_gateway_links


def find_exposed_cards(
    transactions: DataFrame,
    watch_list: DataFrame,
    max_cards: int = GATEWAY_CARD_THRESHOLD,
) -> DataFrame:
    """Return the unlisted cards that were used from a listed, non-gateway address."""
    listed_addresses = get_listed_values(watch_list, [ADDRESS])
    pair_usage = materialize(
        selective_join(
            _filter_complete_pairs(transactions), listed_addresses, [ADDRESS], "semi"
        )
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("rows"),
            F.min("txn_time").alias("first_use"),
            F.max("txn_time").alias("last_use"),
        ),
        "uses",
    )
    return (
        _exclude_gateways(pair_usage, max_cards)
        .groupBy(CARD)
        .agg(
            F.count("*").alias("suspect_addresses"),
            F.sum("rows").alias("txn_count"),
            F.min("first_use").alias("first_use"),
            F.max("last_use").alias("last_use"),
        )
        .join(get_listed_values(watch_list, [CARD]), CARD, "anti")
    )


def find_rings(watch_list: DataFrame) -> DataFrame:
    """Return each linked card's ring (connected component) with its card and address counts.

    The `ring_id` is the smallest card in the ring.
    """
    links = materialize(get_distinct_links(watch_list), "links")
    # Linking each card to the smallest card at its address connects them with one edge per card.
    min_cards = links.groupBy(ADDRESS).agg(F.min(CARD).alias("low"))
    edges = skew_safe_join(links, min_cards, [ADDRESS]).withColumnRenamed(CARD, "high")
    roots = graph.find_connected_components(edges.filter(F.col("high") != F.col("low")))

    address_counts = min_cards.groupBy(F.col("low").alias(CARD)).agg(
        F.count("*").alias("addresses")
    )
    members = materialize(
        links.select(CARD)
        .distinct()
        .join(address_counts, CARD, "left")
        .join(roots.withColumnRenamed("node", CARD), CARD, "left")
        .select(CARD, F.coalesce("root", CARD).alias("ring_id"), "addresses"),
        "members",
    )
    ring_sizes = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_cards"), F.sum("addresses").alias("ring_addresses")
    )
    with_sizes = skew_safe_join(members, ring_sizes, ["ring_id"])
    return with_sizes.select(CARD, "ring_id", "ring_cards", "ring_addresses")


def find_ring_cores(watch_list: DataFrame) -> DataFrame:
    """Return the 2-core: the largest subgraph where every card and address has at least two links.

    Each link includes the degree of its card and of its address within the core.
    """
    core = (
        graph.find_two_core(_as_edges(get_distinct_links(watch_list)))
        .filter(F.startswith("tail", F.lit("c")))
        .select(
            _strip_node_tag("tail").alias(CARD), _strip_node_tag("head").alias(ADDRESS)
        )
    )
    with_degrees = core
    for key, degree_col in ((CARD, "card_links"), (ADDRESS, "address_links")):
        degrees = core.groupBy(key).agg(F.count("*").alias(degree_col))
        with_degrees = skew_safe_join(
            with_degrees, degrees, [key], hot=HotKeys(core, [key])
        )
    return with_degrees.select(*PAIR, "card_links", "address_links")


def compute_hops_from_list(
    transactions: DataFrame,
    watch_list: DataFrame,
    max_cards: int = GATEWAY_CARD_THRESHOLD,
) -> DataFrame:
    """Return each reachable card's nearest listed card and its distance in shared-address hops.

    The search starts from all listed cards at once. It traverses address nodes instead of generating
    card pairs, and crosses a degree-2 chain of any length in one step.
    """
    links = WorkingTable(get_distinct_links(transactions), "links")
    card_counts = links.rows.groupBy(ADDRESS).count()
    shared_addresses = card_counts.filter(F.col("count").between(2, max_cards)).select(
        ADDRESS
    )
    edges = _as_edges(skew_safe_join(links.rows, shared_addresses, [ADDRESS], "semi"))
    listed_cards = get_listed_values(watch_list, [CARD]).filter(is_non_empty(CARD))
    nearest = graph.find_nearest_sources(
        edges, listed_cards.select(_add_node_tag("c", CARD).alias("node"))
    )
    links.drop()
    return nearest.filter(F.startswith("node", F.lit("c"))).select(
        _strip_node_tag("node").alias(CARD),
        (F.col("distance") / 2).cast("int").alias("hops"),
        _strip_node_tag("source").alias("nearest_listed_card"),
    )


def propagate_risk(
    transactions: DataFrame,
    watch_list: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    max_cards: int = GATEWAY_CARD_THRESHOLD,
) -> DataFrame:
    """Propagate a `risk` score between 0 and 1 from listed cards through shared addresses.

    A card's base risk is 1 if it is `on_list`, else 0. In each iteration an address takes the mean
    risk of its cards. A card's risk then becomes `damping` times the mean over its addresses, plus
    `1 - damping` times its base risk.
    """
    links = build_non_gateway_links(transactions, max_cards)
    hot_cards = HotKeys(links, [CARD])
    base_risk = F.col("on_list").cast("double")
    cards = mark_listed_groups(
        links.select(CARD).distinct(), watch_list, [CARD], "on_list"
    )
    risks = WorkingTable(cards.withColumn("risk", base_risk), "risks")
    for _ in range(iterations):
        # Gateways are excluded, so each window partition has at most `max_cards` rows.
        propagated = (
            skew_safe_join(links, risks.rows, [CARD], hot=hot_cards)
            .withColumn("risk", F.avg("risk").over(Window.partitionBy(ADDRESS)))
            .groupBy(CARD, "on_list")
            .agg(((1 - damping) * base_risk + damping * F.avg("risk")).alias("risk"))
        )
        previous = risks
        risks = WorkingTable(propagated, "risks")
        previous.drop()
    return risks.rows


def _as_edges(links: DataFrame) -> DataFrame:
    return links.select(
        _add_node_tag("c", CARD).alias("tail"),
        _add_node_tag("a", ADDRESS).alias("head"),
    )


def _add_node_tag(tag: str, col_name: str) -> Column:
    """Prefix a one-letter type tag so that card and address node IDs cannot collide."""
    return F.concat(F.lit(tag), col_name)


def _strip_node_tag(col_name: str) -> Column:
    return F.substr(col_name, F.lit(2))


def _filter_complete_pairs(df: DataFrame) -> DataFrame:
    return df.filter(is_non_empty(CARD) & is_non_empty(ADDRESS))


def _exclude_gateways(links: DataFrame, max_cards: int) -> DataFrame:
    gateways = (
        links.groupBy(ADDRESS)
        .count()
        .filter(F.col("count") > max_cards)
        .select(ADDRESS)
    )
    return skew_safe_join(
        links, materialize_if_large(gateways, "gateways"), [ADDRESS], "anti"
    )
