"""Integration tests for the production queries and the corpus pipeline on a data extract."""

import hashlib
import random
import zlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lendmill.llm import queries
from tests.llm.samples import make_corpus, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.samples import create_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    collect_sorted_rows,
)


def table(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_data_dir(scale)}/{name}.parquet")


@pytest.fixture
def run(spark):
    return lambda query, scale: query(spark, get_data_dir(scale)).toArrow().to_pandas()


def test_archived_pages_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries.ARCHIVED_PAGES_SQL
    )


def test_repeated_bytes_match_brute_force(spark):
    docs = table("sf0.001", "documents")
    rows = list(zip(docs.doc_id, docs.text))
    expected = []
    for (doc_id, text), (deduped, span_count) in brute_force_dedup(rows, 100).items():
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduped),
                span_count,
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, get_data_dir("sf0.001")), expected)


def test_duplicates_share_a_group_and_later_copies_have_all_sentences_removed(run):
    docs = table("sf0.01", "documents").merge(run(queries.simhash_groups, "sf0.01"))
    assert docs.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (docs.groupby("text").component_id.nunique() == 1).all()
    docs = docs.merge(run(queries.repeated_sentences, "sf0.01")).sort_values("doc_id")
    duplicates = docs[docs.duplicated("text") & (docs.n_bytes > 300)]
    assert len(duplicates) > 10 and (duplicates.n_removed == duplicates.n_bytes).all()


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_classifier_meets_held_out_recall_and_accuracy_thresholds(
    run, query, label, least_recall
):
    rows = run(query, "sf0.1").merge(table("sf0.1", "labels")).query("held_out")
    assert (rows.predicted == rows[label]).groupby(
        rows[label]
    ).mean().min() >= least_recall
    assert (rows.predicted == rows[label]).mean() >= 0.98


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query, folds, fold):
    labels = table("sf0.001", "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    labels.loc[held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(get_data_dir("sf0.001"), "documents.parquet")
    )
    assert_same_rows(
        query(spark, str(tmp_path)),
        collect_sorted_rows(query(spark, get_data_dir("sf0.001"))),
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(run):
    held_out = run(queries.language_model_scores, "sf0.01").query("held_out")
    assert held_out.score.sum() > 0.85 * held_out.base_score.sum()


def test_flags_exactly_the_documents_containing_benchmark_items(run):
    docs = table("sf0.01", "documents").merge(run(queries.benchmark_leaks, "sf0.01"))
    items = table("sf0.01", "benchmark").text
    expected = docs.text.map(lambda text: sum(item in text for item in items))
    assert expected.sum() > 10 and (docs.n_items == expected).all()


class TestPipeline:
    def test_each_stage_removes_only_its_target_content(self, spark):
        data_dir = get_data_dir("sf0.001")
        rng = random.Random(18)
        item = table("sf0.001", "benchmark").text[0]
        high_quality_docs = (
            table("sf0.001", "documents")
            .merge(table("sf0.001", "labels"))
            .query("quality == 1")
        )
        word_pool = " ".join(high_quality_docs.text).split()
        first, second, third = (
            " ".join(rng.choices(word_pool, k=200)) for _ in range(3)
        )
        low_quality_text = first.replace(" ", "### ")
        texts = [
            first,
            low_quality_text,
            f"{first}\n",
            f"{second} {first}",
            f"{third} {item}",
        ]
        docs = create_dataframe(
            spark, "doc_id long, text string", list(enumerate(texts))
        )
        docs = with_conflicting_columns(
            docs.withColumn("n_chars", length("text").cast("long"))
        )

        lengths_by_stage, input_dtypes = {}, docs.dtypes
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
            assert docs.dtypes == input_dtypes
            lengths_by_stage[name] = {row.doc_id: row.n_chars for row in docs.collect()}

        assert list(map(sorted, lengths_by_stage.values())) == [
            [0, 2, 3, 4],
            [0, 3, 4],
            [0, 3, 4],
            [0, 3],
        ]
        assert lengths_by_stage["repeated_text"][3] == len(second) + 1
        assert_same_rows(
            docs.select("text", "score"), [(first, "extra"), (f"{second} ", "extra")]
        )

    @pytest.mark.parametrize(
        "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
    )
    @pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
    def test_stage_handles_edge_cases_and_empty_input(self, spark, name, rows):
        stage = dict(corpus_pipeline.STAGES)[name]
        result_df = stage(spark, make_corpus(spark, rows), get_data_dir("sf0.001"))
        ids = {row.doc_id for row in result_df.collect()}
        assert ids <= {doc_id for doc_id, _ in rows} and bool(ids) == bool(rows)

    def test_run_packs_filtered_documents(self, run):
        chunks = run(corpus_pipeline.run, "sf0.001")
        low_quality_ids = table("sf0.001", "labels").query("quality == 0").doc_id
        assert (
            120 < chunks.doc_id.nunique() < 180
            and not chunks.doc_id.isin(low_quality_ids).any()
        )
        assert (chunks.groupby("sequence_id").length.sum() != 2048).sum() <= 1
