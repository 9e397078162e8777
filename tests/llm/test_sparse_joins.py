"""Tests for joining sparse results to documents while avoiding a shuffle of unmatched texts."""

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.documents import DOC_KEY, join_sparse, select_keyed_texts
from cardsieve.llm.tasks import materialize
from tests.helpers import to_multiset, settings

DOCUMENT_COUNT = 5_000
INTERVAL = 10


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with two duplicate rows (one with null ID and text) and colliding column names."""
    doc_index = F.col("id") % DOCUMENT_COUNT
    text = F.concat_ws(
        " ", *(F.sha2(F.concat(doc_index, F.lit(salt)), 512) for salt in "ab")
    )
    doc_columns = {
        "doc_id": F.when(doc_index > 0, doc_index),
        "text": F.when(doc_index > 0, text),
    }
    colliding_columns = dict.fromkeys(
        [*DOC_KEY, "row_no", "words", "_salt", "_document", "a.b"], doc_index
    )
    docs_df = (
        spark.range(DOCUMENT_COUNT + 2)
        .withColumns(doc_columns | colliding_columns)
        .drop("id")
    )
    return materialize(docs_df, "docs").rows


@pytest.fixture(scope="module")
def results(docs):
    subset_df = select_keyed_texts(
        docs.filter(F.col("words") % INTERVAL < 2), "words"
    ).distinct()
    return materialize(
        subset_df.select(*DOC_KEY, F.col("words").alias("found")), "results"
    ).rows


@pytest.fixture(params=["10m", "1k", "-1"], ids=["broadcast", "summarized", "shuffled"])
def any_plan(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_all_join_strategies_return_same_rows(docs, results, any_plan):
    all_rows = docs.collect()
    matched_rows = {row for row in all_rows if row.words % INTERVAL < 2}
    keys_df = results.select(DOC_KEY)
    assert join_sparse(docs, keys_df, "anti").columns == docs.columns
    assert to_multiset(join_sparse(docs, keys_df, "anti")) == to_multiset(
        [r for r in all_rows if r not in matched_rows]
    )
    assert to_multiset(join_sparse(docs, keys_df, "semi", once=True)) == to_multiset(
        list(matched_rows)
    )
    expected = [(*row, row.words if row in matched_rows else None) for row in all_rows]
    assert to_multiset(join_sparse(docs, results)) == to_multiset(expected)


def count_shuffled_documents(plan) -> int:
    children = plan.children()
    child_total = sum(
        count_shuffled_documents(children.apply(i)) for i in range(children.size())
    )
    if plan.nodeName() == "Exchange" and "text:string" in plan.schema().catalogString():
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def test_avoids_shuffling_unmatched_texts(spark, docs, results):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        unmatched_df = join_sparse(docs, results.select(DOC_KEY), "anti")
        n_matched = docs.count() - len(unmatched_df.collect())
        n_shuffled = count_shuffled_documents(
            unmatched_df._jdf.queryExecution().executedPlan()
        )
    assert n_matched <= n_shuffled < n_matched + DOCUMENT_COUNT / 100
