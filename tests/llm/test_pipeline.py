"""Test the five pipeline stages end to end, with each reading the previous stage's Parquet output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitledger.llm import bpe, queries
from hitledger.sources.scratch import materialize
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import sort_rows, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_dir):
    """Build unrelated single-line texts by reversing the word order of English sample documents."""
    english_by_prefix = {
        doc["text"][:20]: doc["text"]
        for doc in read_rows(sample_dir, "documents")
        if doc["lang"] == "en"
    }
    return [
        " ".join(reversed(text.split()))
        for text in english_by_prefix.values()
        if len(set(text.split())) > 400
    ]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, texts):
    # The footer is synthetic test data.
    footer = "\nThe same footer on every page."
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    text_by_id = {
        1: texts[0] + footer,
        2: texts[1] + footer,
        3: texts[2] + footer,
        4: texts[0].replace(" ", "  "),
    }
    text_by_id |= {
        5: f"{texts[3]} {benchmark_text}",
        6: None,
        7: "",
        8: "404",
        None: texts[4],
    }
    doc_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*text_by_id.items(), (2, text_by_id[2])]
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA))
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, sample_dir))
        ids_per_stage.append([doc_id for (doc_id,) in rows(docs_df.select("doc_id"))])
    assert (
        ids_per_stage
        == [[1, 2, 2, 3, 4, 5, None]] * 2 + [[1, 2, 3, 5, None]] + [[1, 2, 3, None]] * 2
    )

    expected = sort_rows(
        [(1, texts[0]), (2, texts[1]), (3, text_by_id[3]), (None, texts[4])]
    )
    assert rows(previous_df.select("doc_id", "n_chars")) == [
        (doc_id, len(text)) for doc_id, text in expected
    ]
    assert (
        rows(bpe.decode(docs_df.filter("lossless"), queries.load_default_vocabulary()))
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_most_sample_documents_are_retained_and_encoded_losslessly(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    n_rows, n_distinct, all_lossless = result_df.agg(
        F.count("*"), F.count_distinct("doc_id"), F.every("lossless")
    ).first()
    assert (
        0.8 < n_rows / len(read_rows(sample_dir, "documents")) < 0.95
        and n_distinct == n_rows
        and all_lossless
    )


@pytest.fixture
def started(spark, tmp_path, monkeypatch):
    """Run two stub stages, the second failing on its first attempt, and return the live list of started stage names."""
    started_stages = []

    def keep_even_ids(spark, docs_df, sf_dir):
        started_stages.append("halve")
        return docs_df.filter("doc_id % 2 = 0")

    def negate_ids(spark, docs_df, sf_dir):
        started_stages.append("negate")
        return docs_df.selectExpr(
            f"IF({started_stages.count('negate') > 1}, -doc_id, raise_error('out of luck')) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("halve", keep_even_ids), ("negate", negate_ids)]
    )
    for table_name in ("documents", "benchmark"):
        spark.range(5).toDF("doc_id").write.parquet(f"{tmp_path}/{table_name}.parquet")
    with pytest.raises(Exception, match="out of luck"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/progress")
    return started_stages


def test_cli_resumes_failed_run_and_rejects_existing_output(
    spark, tmp_path, started, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    argv = [str(tmp_path), f"{tmp_path}/tokens", "--progress", f"{tmp_path}/progress"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert started == ["halve", "negate", "negate"]
    assert rows(spark.read.parquet(f"{tmp_path}/tokens")) == sort_rows(
        [(-4,), (-2,), (0,)]
    )


def test_changed_input_invalidates_checkpoints(spark, tmp_path, started):
    spark.range(6, 7).toDF("doc_id").write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/progress")
    ) == sort_rows([(-6,), (-4,), (-2,), (0,)])
    assert started == ["halve", "negate"] * 2
