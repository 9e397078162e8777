"""Check that each corpus query with a reference SQL statement matches its output exactly."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import queries, sql
from tests.helpers import to_multiset
from tests.llm.corpora import random_text, with_edge_case_texts

TABLES = {"documents": "doc_id", "benchmark": "item_id"}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    item = random_text(1, 40)
    texts = [
        item,
        item.upper(),
        f"{random_text(2, 5)} {item}",
        "la " * 36,
        "Short, ITEM! x",
        "X",
        None,
    ]
    texts_by_table = {"documents": texts, "benchmark": [item, "short item"]}
    for table, id_column in TABLES.items():
        texts_by_id = with_edge_case_texts(texts_by_table[table])
        columns = {id_column: list(texts_by_id), "text": list(texts_by_id.values())}
        pq.write_table(pa.table(columns), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, request, corpus, name):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.load_statement(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
