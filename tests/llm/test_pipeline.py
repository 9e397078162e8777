"""Tests that each pipeline stage removes exactly the content it targets. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_multiset, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, random_text

QUESTION = random_text(-1000, 20)
TOXIC = [(n, f"quux {random_text(n, 40)} quux") for n in range(100, 120)]
DUPLICATES = [
    (200, random_text(20, 200)),
    (201, f"{random_text(21, 200)} more"),
    (22, random_text(22, 200)),
]
CONTAMINATED = [(300, f"{random_text(300, 50)} {QUESTION}")]
CLEAN = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, random_text(n, 200)) for n in range(20, 80)),
    (90, random_text(90, 100_000)),
    (None, "without an id"),
]


def write_tables(spark, folder, documents: list[tuple]) -> str:
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 115)]
    tables = {
        "documents": make_dataframe(spark, documents).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": make_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_dataframe(
            spark, [(1, QUESTION), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input schema and rows of each stage during a pipeline run."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs, sf_dir):
            captured_inputs[name] = docs.dtypes, rows(
                docs.select("doc_id", "text", "n_chars")
            )
            return stage(spark, docs, sf_dir)

        return name, capture_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return captured_inputs


def test_each_stage_receives_previous_stage_output(spark, tmp_path, stage_inputs):
    pii_docs = [(400, "write to ann@example.org")]
    masked_docs = [(400, "write to [EMAIL]")]
    folder = write_tables(
        spark, tmp_path, CLEAN + pii_docs + CONTAMINATED + DUPLICATES + TOXIC
    )
    packed_df = corpus_pipeline.run(spark, folder)
    expected = {
        "near_dedup": CLEAN + pii_docs + CONTAMINATED + DUPLICATES,
        "decontamination": CLEAN + pii_docs + CONTAMINATED,
        "pii": CLEAN + pii_docs,
        "packing": CLEAN + masked_docs,
    }
    for name, documents in expected.items():
        dtypes, input_rows = stage_inputs[name]
        assert dtypes == stage_inputs["toxicity"][0]
        assert to_multiset([row[:2] for row in input_rows]) == to_multiset(documents)
        assert all(
            n_chars == len(text) for _, text, n_chars in input_rows if text is not None
        )
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == to_multiset(
        [r[:1] for r in CLEAN + masked_docs]
    )


def test_name_associated_with_pii_is_masked_in_text_without_identifiers(spark):
    pii_docs = {n: f"{random_text(n, 9)} Quokka zq@example.org" for n in range(4)}
    docs_df = make_dataframe(
        spark,
        pii_docs | {n: random_text(n, 9) for n in range(10, 200)} | {300: "ask Quokka"},
    )
    masked_df = corpus_pipeline.mask_personal_data(
        spark, docs_df.withColumn("n_chars", F.lit(10)), ""
    )
    assert rows(masked_df.filter("doc_id = 300").select("text", "n_chars")) == [
        ("ask [REMOVED]", 13)
    ]


def test_empty_table(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []
