"""Approximate maximum inner product search, using one small-world graph per shard.

Vectors are hash-partitioned by id into size-bounded shards, so duplicate vectors are spread across
shards. Queries are sent to every shard in blocks, and the per-shard results are merged.

Input tables need an integer `vec_id` and an array `embedding`. A row is skipped if its id or vector
is null, or if the vector is empty, all zeros, or contains a null or non-finite value. Rows are
deduplicated by id, keeping the vector that sorts first. Vectors with different dimensions are never
compared. Other columns are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import expand_ranges, lengths_to_offsets
from cardsieve.llm.small_world import SEARCHES_PER_BATCH, SmallWorld
from cardsieve.llm.tasks import map_blocks, materialize

# Approximate limits on the rows and total vector components in a shard or query block.
MAX_ROWS = 16_384
MAX_COMPONENTS = 1 << 21
MIN_SHARDS = 8
RECALL_PROBES = 64

_INDEX_FIELDS = (
    "dimensions int, shard int, ids array<bigint>, vectors array<double>, copies array<int>,"
    " degree int, links array<int>"
)
_RESULT_FIELDS = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class _Shard:
    """Index shard of distinct `vectors`. Vector i has sorted ids `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vectors: np.ndarray
    graph: SmallWorld

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        vectors = _read_matrix(row, "vectors")
        graph = SmallWorld(vectors, row["degree"].as_py(), _values(row, "links"))
        return cls(
            _values(row, "ids"),
            lengths_to_offsets(_values(row, "copies")),
            vectors,
            graph,
        )

    def exact_nodes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return each query's `count` nearest nodes, unordered, using brute-force search."""
        count = min(count, len(self.vectors))
        return np.argpartition(queries @ self.vectors.T, -count)[:, -count:]

    def best_rows(
        self, ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, count: int
    ):
        """Rerank `nodes` in double precision; return each query's top rows, excluding itself."""
        scores = np.zeros(nodes.shape)
        for query_values, node_values in zip(queries.T, self.vectors.T):
            scores += query_values[:, None] * node_values[nodes]
        id_counts = np.minimum(np.diff(self.bounds)[nodes], count + 1)
        vec_ids = self.ids[expand_ranges(self.bounds[nodes].ravel(), id_counts.ravel())]
        query_ids = np.repeat(ids, id_counts.sum(1))
        scores = np.repeat(scores, id_counts.ravel())
        order = np.lexsort([vec_ids, -scores, query_ids])
        order = order[vec_ids[order] != query_ids[order]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < count
        ]
        return {
            "query_id": query_ids[order],
            "vec_id": vec_ids[order],
            "score": scores[order],
        }


def build_index(
    vectors: DataFrame, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Build a persistable index: one row per shard, with its vectors and graph as flat arrays.

    Each node links to `degree` neighbours, chosen from `beam_width` candidates. Identical vectors
    share a single node, so duplicates cannot displace edges to other vectors.
    """
    if degree < 2 or beam_width < degree:
        raise ValueError("degree must be at least 2, and beam at least the degree")

    def build_graphs(blocks):
        for row in _rows(blocks):
            ids = _values(row, "ids")
            shard_vectors = _read_matrix(row, "vectors")
            nodes, node_indices = np.unique(shard_vectors, axis=0, return_inverse=True)
            permutation = np.random.default_rng(0).permutation(len(nodes))
            nodes = nodes[permutation]
            node_indices = np.argsort(permutation)[node_indices]
            yield {
                "dimensions": [row["dimensions"].as_py()],
                "shard": [row["shard"].as_py()],
                "ids": [ids[np.argsort(node_indices, kind="stable")]],
                "vectors": [nodes.ravel()],
                "copies": [np.bincount(node_indices).astype(np.int32)],
                "degree": [degree],
                "links": [SmallWorld.build(nodes, degree, beam_width).links],
            }

    shards_df = _shard_vectors(vectors, MIN_SHARDS)
    return materialize(map_blocks(shards_df, _INDEX_FIELDS, build_graphs), "index").rows


def search(
    index_df: DataFrame, queries_df: DataFrame, count: int = 20, recall: float = 0.95
) -> DataFrame:
    """Return the `count` approximate nearest neighbours of each query.

    The output has `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product. Ties
    go to the smaller id, and a query's own id is excluded. If there are fewer than `count`
    candidates, all are returned. Each shard first runs a brute-force search on a sample of the
    queries, then increases its beam width until it reaches `recall` on that sample.
    """

    def make_graph_search(
        shard: _Shard, queries: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        probes = queries[:: max(len(queries) // RECALL_PROBES, 1)]
        ground_truth, beam_width = shard.exact_nodes(probes, count + 1), 2 * count + 2
        while beam_width < len(shard.vectors):
            candidates = shard.graph.search(probes, beam_width)
            if (ground_truth[:, :, None] == candidates[:, None, : 2 * count + 2]).any(
                2
            ).mean() >= recall:
                break
            beam_width += beam_width // 2
        return lambda batch: shard.graph.search(batch, beam_width)

    return _search_all_shards(index_df, queries_df, count, make_graph_search)


def search_exact(
    index_df: DataFrame, queries_df: DataFrame, count: int = 20
) -> DataFrame:
    """Run the brute-force equivalent of `search`, as ground truth for measuring recall."""

    def make_exact_search(
        shard: _Shard, _queries: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: shard.exact_nodes(batch, 2 * count + 2)

    return _search_all_shards(index_df, queries_df, count, make_exact_search)


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the recall of `results_df` against `exact_df`, counting tied neighbours as hits."""
    min_scores_df = exact_df.groupBy("query_id").agg(F.min("score").alias("least"))
    hits = (
        results_df.join(min_scores_df, "query_id")
        .filter(F.col("score") >= F.col("least"))
        .count()
    )
    return hits / total if (total := exact_df.count()) else 1.0


def _search_all_shards(
    index_df: DataFrame, queries_df: DataFrame, count: int, make_search
) -> DataFrame:
    def search_shards(blocks):
        for row in _rows(blocks):
            shard = _Shard.of(row)
            ids = _values(row, "query_ids")
            queries = _read_matrix(row, "queries")
            find_nodes = make_search(shard, queries)
            for start in range(0, len(ids), SEARCHES_PER_BATCH):
                batch = slice(start, start + SEARCHES_PER_BATCH)
                yield shard.best_rows(
                    ids[batch], queries[batch], find_nodes(queries[batch]), count
                )

    column_mapping = {"shard": "block", "ids": "query_ids", "vectors": "queries"}
    blocks_df = materialize(
        _shard_vectors(queries_df, 1).withColumnsRenamed(column_mapping), "query-blocks"
    ).rows
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = (blocks_df.agg(F.max("block")).first()[0] or 0) + 1

    def replicate_rows(
        df: DataFrame, replica_column: str, num_replicas: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        keyed_df = replicated_df.withColumn(
            "task", F.col("shard") * num_blocks + F.col("block")
        )
        return keyed_df.drop("shard", "block").repartitionById(
            num_shards * num_blocks, "task"
        )

    search_tasks_df = (
        replicate_rows(index_df, "block", num_blocks)
        .join(
            replicate_rows(blocks_df.drop("dimensions"), "shard", num_shards).hint(
                "merge"
            ),
            "task",
        )
        .filter(F.size("queries") == F.size("query_ids") * F.col("dimensions"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_blocks(search_tasks_df, _RESULT_FIELDS, search_shards)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= count)
    )


def _shard_vectors(vectors: DataFrame, min_shards: int) -> DataFrame:
    """Group valid vectors into rows of `dimensions`, `shard`, sorted `ids` and flat `vectors`."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    ).select(F.col("vec_id").cast("bigint"), "embedding")
    num_rows, num_components = valid_df.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    num_shards = max(
        min_shards,
        -(-num_rows // MAX_ROWS),
        -(-(num_components or 0) // MAX_COMPONENTS),
    )

    members = F.sort_array(F.collect_list(F.struct("vec_id", vector.alias("vector"))))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy(F.size("embedding").alias("dimensions"), "shard")
        .agg(members.alias("members"))
        .withColumns(
            {"ids": F.col("members.vec_id"), "vectors": F.flatten("members.vector")}
        )
        .drop("members")
    )


def _rows(blocks):
    return (row for block in blocks for row in block.to_struct_array())


def _values(row: pa.StructScalar, name: str) -> np.ndarray:
    return row[name].values.to_numpy()


def _read_matrix(row: pa.StructScalar, name: str) -> np.ndarray:
    return _values(row, name).reshape(-1, row["dimensions"].as_py())
