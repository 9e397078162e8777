"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import to_multiset, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Intermediate column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = [
    *(
        "place",
        "Variant",
        "_place",
        "result",
        "findings",
        "start",
        "end",
        "spans",
        "anchor",
    ),
    *(
        "size",
        "digest",
        "label",
        "node",
        "term",
        "length",
        "offset",
        "ids",
        "part",
        "chunked",
    ),
    *("rank", "number", "shard", "a.b"),
]
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\0", "😀 é́ İß", "a b c\x1cd", "?!"]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate random words, with long word sequences unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def with_edge_case_texts(texts: list[str]) -> dict[int, str | None]:
    """Return `texts` plus the edge-case texts, keyed by unordered ids that may be negative."""
    all_texts = [*texts, *EDGE_CASE_TEXTS]
    return dict(
        zip(
            random.Random(0).sample(range(-50, 5 * len(all_texts)), len(all_texts)),
            all_texts,
        )
    )


def make_dataframe(
    spark: SparkSession, data: dict | list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions and an extra column per conflicting name."""
    records = list(data.items()) if isinstance(data, dict) else data
    extra_columns = (F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(records, schema).coalesce(3).select("*", *extra_columns)
    )


def collect_added_columns(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that the input columns are unchanged, then return each row's id and added columns."""
    num_input_columns = len(input_df.columns)
    result_rows = rows(result_df)
    assert result_df.columns[:num_input_columns] == input_df.columns
    assert to_multiset([row[:num_input_columns] for row in result_rows]) == to_multiset(
        input_df
    )
    return [(row[0], *map(_to_builtin, row[num_input_columns:])) for row in result_rows]


def collect_added_by_id(result_df: DataFrame, input_df: DataFrame) -> dict[int, tuple]:
    """Return the output of `collect_added_columns` keyed by document id. Ids must be unique."""
    return {row[0]: row[1:] for row in collect_added_columns(result_df, input_df)}


def _to_builtin(value):
    if isinstance(value, list):
        return [
            tuple(item.values()) if isinstance(item, dict) else item for item in value
        ]
    return value
