"""Cluster near-duplicate documents with a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
of a random tree samples 1/threshold MinHash functions on average and, for each one, assigns
documents to child nodes by hash value. A matching pair therefore shares one child on average, while
dissimilar documents are separated. Small nodes are compared exhaustively, and multiple independent
trees are used to reach the target recall.

Only connected components are needed, so documents already known to share a component are never
compared. The first pass finds a few edges per document, which connects even very large duplicate
clusters in linear time. The second pass compares exhaustively across components to find any edges
that the first pass missed.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import as_bytes, mark_run_starts
from cardsieve.llm.documents import (
    DOC_KEY,
    join_by_key,
    join_sparse,
    select_keyed_texts,
)
from cardsieve.llm.shingle_sets import (
    NUM_MINHASHES,
    SKETCH_FIELDS,
    SimilarityConfig,
    Sketches,
)
from cardsieve.llm.tasks import map_blocks, materialize, align_blocks_to_groups
from cardsieve.operators.graph import find_connected_components
from cardsieve.operators.prefilter import selective_join
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.sources.scratch import WorkingTable

LEVELS_PER_STEP = 4
MAX_DEPTH = 12
# The first branching step is deep enough to separate a set from all others at this similarity.
UNRELATED_SIMILARITY = 0.02
# Stop splitting a node once at most this many members are outside its largest component.
LEAF_SIZE = 256
FIRST_LINKS_PER_SET = 3
MIN_SETS_PER_FILE = 4096

_KEY_TYPE = "struct<place: bigint, variant: bigint>"
# Takes a block's sketches and one leaf's row indices and labels; yields (row, candidate rows).
_Comparison = Callable[
    [Sketches, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]
]


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Every edge is verified against the full shingle sets. `recall` is the probability of finding a
    pair exactly at the threshold when nodes are split to `MAX_DEPTH`; it is much higher for all
    other matching pairs.

    A null or empty text forms its own component. Rows with the same id and text get the same
    result, but sharing an id alone does not make rows duplicates. `component_id` is null if all ids
    in the component are null. `kept` is true where `doc_id` equals `component_id` (null-safe).
    """
    components_df = _find_components(docs, similarity, recall, seed).select(
        *DOC_KEY,
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
    return join_by_key(docs, materialize(components_df, "classes").rows)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per component (see `mark_near_duplicates`)."""
    components_df = _find_components(docs, similarity, recall, seed)
    is_canonical = (F.col("place") == F.col("first.place")) & (
        F.col("variant") == F.col("first.variant")
    )
    duplicates = components_df.filter(~is_canonical | (F.col("count") > 1)).select(
        *DOC_KEY, is_canonical.alias("stays")
    )
    duplicates = materialize(duplicates, "duplicates", counted=F.col("stays"))
    unique_df = join_sparse(docs, duplicates.rows.select(DOC_KEY), "anti")
    if not duplicates.count:
        return unique_df
    repeated_keys_df = duplicates.rows.filter("stays").select(DOC_KEY)
    return unique_df.union(join_sparse(docs, repeated_keys_df, "semi", once=True))


def get_required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach `recall` at `threshold` and depth `MAX_DEPTH`."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    num_hashes, extra_hash_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for _ in range(MAX_DEPTH):
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**num_hashes * (
            1 - extra_hash_prob + extra_hash_prob * child_miss_prob
        )
    return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, recall: float, seed: int
) -> DataFrame:
    """Return each key with its `doc_id`, `size`, row `count` and canonical document (`first`)."""

    def compute_sketches(blocks):
        for block in blocks:
            id_columns = {name: block[name] for name in (*DOC_KEY, "doc_id")}
            yield {**id_columns, **similarity.sketch(block["text"])}

    num_trees = get_required_tree_count(similarity.threshold, recall)
    schema = f"place bigint, variant bigint, doc_id bigint, {SKETCH_FIELDS}"
    sketches = materialize(
        map_blocks(select_keyed_texts(docs, "doc_id"), schema, compute_sketches),
        "sketches",
    )
    doc_ref = F.struct(*DOC_KEY, "doc_id")

    # Deduplicate identical sets into one vertex, and materialize to keep the vertex ids stable.
    sketch_aggs = [
        F.first(name).alias(name) for name in ("size", "signature", "parity")
    ]
    by_digest = sketches.rows.filter("size > 0").groupBy("digest")
    sets = by_digest.agg(F.min(doc_ref).alias("first"), *sketch_aggs)
    sets = sets.coalesce(sketches.count // MIN_SETS_PER_FILE + 1)
    sets = materialize(
        sets.withColumn("vertex", F.monotonically_increasing_id()), "sets"
    )

    labelled_df = _SimilarityJoin(docs, sets, similarity).labelled_sets(num_trees, seed)
    labelled_df = materialize(
        labelled_df.select("digest", "first", "label"), "sets", expected=sets.count
    ).rows
    canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("first"))
    lookup_df = skew_safe_join(
        labelled_df.drop("first"), canonical_df, ["label"]
    ).select("digest", "first")
    doc_digests_df = sketches.rows.select(*DOC_KEY, "doc_id", "size", "digest")
    joined_df = skew_safe_join(doc_digests_df, lookup_df, ["digest"], "left").drop(
        "digest"
    )
    return (
        joined_df.withColumn("first", F.coalesce("first", doc_ref))
        .groupBy(joined_df.columns)
        .count()
    )


class _SimilarityJoin:
    """Similarity self-join of distinct shingle sets. Each `label` is a vertex in the component."""

    def __init__(
        self, docs: DataFrame, sets: WorkingTable, similarity: SimilarityConfig
    ):
        self._docs, self._similarity = docs, similarity
        self._sets, self._count = sets.rows, sets.count
        initial_depth = max(
            math.ceil(-math.log(sets.count + 1, UNRELATED_SIMILARITY)), LEVELS_PER_STEP
        )
        self._depths = [*range(initial_depth, MAX_DEPTH, LEVELS_PER_STEP), MAX_DEPTH]

    def labelled_sets(self, num_trees: int, seed: int) -> DataFrame:
        """Return the sets with their final component `label`."""
        singletons_df = self._sets.withColumn("label", F.col("vertex"))
        roots = F.array(
            *(F.xxhash64(F.lit(seed), F.lit(tree)) for tree in range(num_trees))
        )
        root_members_df = singletons_df.withColumn("node", F.explode(roots))
        members = _filter_shared_nodes(self._branch(root_members_df, self._depths[0]))

        initial_roots_df = find_connected_components(
            self._confirm(self._few_pairs(members)), self._count
        )
        leaves_df = self._small_nodes(_relabel(members, initial_roots_df))
        pairs_df = self._compare(leaves_df, _find_cross_component_pairs).distinct()
        final_roots_df = find_connected_components(self._confirm(pairs_df), self._count)
        return _relabel(_relabel(singletons_df, initial_roots_df), final_roots_df)

    def _branch(self, members: DataFrame, levels: int) -> DataFrame:
        """Assign members to the nodes `levels` deeper in the tree, based on their `signature`."""
        node, branch_id = F.col("node"), F.col("pick")
        random_fraction = F.shiftrightunsigned(node, 11) / 2**53
        branch_ids = F.sequence(
            F.lit(1), F.floor(1 / self._similarity.threshold + random_fraction)
        )
        minhash_index = F.pmod(F.xxhash64(node, branch_id), F.lit(NUM_MINHASHES)).cast(
            "int"
        )
        child = F.xxhash64(
            node, branch_id, F.substring("signature", minhash_index + 1, F.lit(1))
        )
        for _ in range(levels):
            members = members.withColumn("pick", F.explode(branch_ids)).withColumn(
                "node", child
            )
        return members.select("node", "vertex", "label")

    def _few_pairs(self, members: DataFrame) -> DataFrame:
        """Sample a few candidate pairs per set from spanning forests over size-bounded buckets."""
        salt = _salt(F.col("members"))
        edges_df = self._compare(
            members.withColumn("leaf", F.xxhash64("node", salt)), _build_spanning_forest
        )
        hashed_pair = F.struct(
            F.xxhash64("one", "other"), "one", "other", "high", "low"
        )
        sampled_pairs = F.slice(
            F.sort_array(F.collect_set(hashed_pair)), 1, FIRST_LINKS_PER_SET
        )
        sampled_df = edges_df.groupBy("other").agg(sampled_pairs.alias("pairs"))
        return sampled_df.select(F.inline("pairs")).select(edges_df.columns)

    def _small_nodes(self, members: DataFrame) -> DataFrame:
        """Split multi-component nodes until small enough or at `MAX_DEPTH`; return their leaves."""
        leaf_dfs = []
        for depth, next_depth in pairwise([*self._depths, MAX_DEPTH]):
            should_split = (F.col("strays") > LEAF_SIZE) & F.lit(depth < next_depth)
            members = materialize(members.select("node", "vertex", "label"), "members")
            nodes = materialize(
                _find_mixed_nodes(members.rows),
                "nodes",
                should_split,
                expected=members.count,
            )
            mixed_df = skew_safe_join(members.rows, nodes.rows, ["node"])
            leaf_dfs.append(_tiles(mixed_df.filter(~should_split)))
            if not nodes.count:
                break
            signatures_df = self._sets.select("vertex", "signature")
            members = self._branch(
                mixed_df.filter(should_split).join(signatures_df, "vertex"),
                next_depth - depth,
            )
        return reduce(DataFrame.union, leaf_dfs)

    def _compare(self, leaves_df: DataFrame, find_candidates: _Comparison) -> DataFrame:
        """Return pairs that pass the sketch filter: keys `one`, `other`; labels `high` > `low`."""
        similarity = self._similarity

        def compare_sketches(blocks):
            for block in align_blocks_to_groups(blocks, "leaf"):
                sketches = Sketches(block, similarity)
                labels = block["label"].to_numpy()
                leaf_starts = np.flatnonzero(mark_run_starts(block["leaf"].to_numpy()))
                left_rows, right_rows = [], []
                for rows in np.split(np.arange(len(block)), leaf_starts[1:]):
                    for row, candidates in find_candidates(
                        sketches, rows, labels[rows]
                    ):
                        left_rows += [row] * len(candidates)
                        right_rows += candidates.tolist()
                yield {
                    "one": block["key"].take(np.array(left_rows, int)),
                    "other": block["key"].take(np.array(right_rows, int)),
                    "high": np.maximum(labels[left_rows], labels[right_rows]),
                    "low": np.minimum(labels[left_rows], labels[right_rows]),
                }

        key = F.col("first").dropFields("doc_id").alias("key")
        sketches_df = self._sets.select("vertex", key, "size", "signature", "parity")
        members = leaves_df.select("leaf", "vertex", "label").join(
            sketches_df, "vertex"
        )
        sorted_df = members.repartition("leaf").sortWithinPartitions(
            "leaf", "label", "vertex"
        )
        schema = f"one {_KEY_TYPE}, other {_KEY_TYPE}, high bigint, low bigint"
        return map_blocks(sorted_df, schema, compare_sketches)

    def _confirm(self, pairs_df: DataFrame) -> DataFrame:
        """Verify candidate pairs against their full shingle sets and return the matches' labels."""
        similarity = self._similarity

        def verify_pairs(blocks):
            for block in blocks:
                texts = zip(as_bytes(block["text"]), as_bytes(block["other_text"]))
                is_match = [
                    similarity.links(*map(similarity.shingles, pair)) for pair in texts
                ]
                yield {name: block[name].filter(is_match) for name in ("high", "low")}

        # Explode each pair into one row per endpoint, join in the texts, then regroup by pair.
        endpoints = pairs_df.select(
            F.struct("*").alias("pair"), F.inline(F.array("one", "other"))
        )
        endpoints = materialize(endpoints, "pairs", expected=self._count)
        if not endpoints.count:
            return endpoints.rows.select("pair.*")
        keyed_docs_df = select_keyed_texts(self._docs)
        texts_df = selective_join(
            keyed_docs_df, endpoints.rows, DOC_KEY, hot=HotKeys(endpoints.rows, DOC_KEY)
        )
        text_aggs = F.min("text").alias("text"), F.max("text").alias("other_text")
        text_pairs_df = (
            texts_df.groupBy("pair")
            .agg(*text_aggs)
            .select("*", "pair.high", "pair.low")
        )
        return map_blocks(text_pairs_df, "high bigint, low bigint", verify_pairs)


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add each remaining node's size as the `members` column."""
    sizes_df = (
        members.groupBy("node").agg(F.count("*").alias("members")).filter("members > 1")
    )
    shared_df = skew_safe_join(
        members, materialize(sizes_df, "node-sizes").rows, ["node"]
    )
    return materialize(shared_df, "members").rows


def _find_mixed_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that contain more than one component.

    `members` is the node size, `main` is the label of its largest component, and `strays` is the
    number of members outside that component.
    """
    component_size = F.col("count")
    return (
        members.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            F.sum(component_size).alias("members"),
            (F.sum(component_size) - F.max(component_size)).alias("strays"),
            F.max_by("label", component_size).alias("main"),
        )
        .filter("strays > 0")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Split nodes into size-bounded leaves that cover every pair involving a minority member.

    Minority members are those outside the node's largest component. Leaf (i, j) contains salt
    bucket i of the minority members and salt bucket j of all members.
    """
    minority_count = F.col("strays")
    member_count = F.col("members")
    member_leaves = F.transform(
        _all_salts(minority_count), lambda i: F.xxhash64("node", i, _salt(member_count))
    )
    minority_leaves = F.transform(
        _all_salts(member_count), lambda j: F.xxhash64("node", _salt(minority_count), j)
    )
    is_minority = F.col("label") != F.col("main")
    leaves = F.when(
        is_minority, F.array_union(member_leaves, minority_leaves)
    ).otherwise(member_leaves)
    return members.select(F.explode(leaves).alias("leaf"), "vertex", "label")


def _salt(count: Column) -> Column:
    return F.pmod(F.xxhash64("node", "vertex"), F.ceil(count / LEAF_SIZE))


def _all_salts(count: Column) -> Column:
    return F.sequence(F.lit(0), F.ceil(count / LEAF_SIZE) - 1)


def _relabel(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = skew_safe_join(rows, roots_df.toDF("label", "root"), ["label"], "left")
    return joined_df.withColumn("label", F.coalesce("root", "label")).drop("root")


def _build_spanning_forest(sketches: Sketches, rows: np.ndarray, _labels: np.ndarray):
    """Yield the edges of a breadth-first spanning forest over the candidate pairs."""
    queue: deque[int] = deque()
    while len(rows) > (0 if queue else 1):
        if not queue:
            queue.append(rows[0])
            rows = rows[1:]
        row = queue.popleft()
        is_candidate = sketches.may_link(row, rows)
        yield row, rows[is_candidate]
        queue.extend(rows[is_candidate].tolist())
        rows = rows[~is_candidate]


def _find_cross_component_pairs(
    sketches: Sketches, rows: np.ndarray, labels: np.ndarray
):
    """Yield all candidate pairs that span two components. Rows must be sorted by label."""
    for row, component_start in zip(
        rows.tolist(), np.searchsorted(labels, labels).tolist()
    ):
        if component_start:
            yield row, rows[:component_start][
                sketches.may_link(row, rows[:component_start])
            ]
