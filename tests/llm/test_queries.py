"""Tests for the built-in corpus queries on the sample tables."""

import zlib

import pyarrow.parquet as pq
import pytest

from rosterlake.llm import queries
from tests.duck import assert_matches_sql
from tests.helpers import SQL


@pytest.fixture
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_column_by_doc_id(folder, table, column_name):
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def held_out(result_df, fold, of):
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % of == fold) for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    "query", [queries.shingle_clusters, queries.embedding_duplicates]
)
def test_clusters_match_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL[query.__name__], folder)


def test_quality_recall_per_class_on_held_out_documents(spark, folder):
    labels = read_column_by_doc_id(folder, "labels", "quality")
    rows = held_out(queries.document_quality(spark, folder), 1, of=3)
    for label in (0, 1):
        correct = [
            row.predicted == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_language_accuracy_on_held_out_documents(spark, folder):
    languages = read_column_by_doc_id(folder, "documents", "lang")
    rows = held_out(queries.document_languages(spark, folder), 2, of=4)
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    rows = held_out(queries.document_likelihoods(spark, folder), 0, of=10)
    assert sum(row.score > row.base_score for row in rows) >= 0.9 * len(rows) > 0


def test_pseudonymisation_warns_when_secret_is_missing(spark, folder):
    with pytest.warns(UserWarning, match=queries.PII_SECRET_SETTING):
        rows = queries.pseudonymise_documents(spark, folder).collect()
    texts = read_column_by_doc_id(folder, "documents", "text")
    assert len(rows) == len(texts) and any(row.n_entities for row in rows)
    assert all((row.text != texts[row.doc_id]) == bool(row.n_entities) for row in rows)
