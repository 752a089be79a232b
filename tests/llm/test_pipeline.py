"""Tests for the pipeline on a synthetic corpus. The email address is fictitious."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from rosterlake.llm.queries import PII_SECRET_SETTING, resolve_tokenizer_file
from rosterlake.session import materialize
from tests.helpers import make_arrow_table, bag, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

EMAIL_ADDRESS = "jo@mail.example.org"


@pytest.fixture(autouse=True)
def secret(configure):
    configure({PII_SECRET_SETTING: "made up for the tests"})


def document(doc_id, text, language="en", source="a"):
    return doc_id, text, language, source, text and len(text) or None


def make_clean_documents():
    rng = random.Random(1)
    labels = [
        (rng.choice(["en", "de", "fr"]), ("a", "b", None)[doc_id % 3])
        for doc_id in range(90)
    ]
    return [
        document(doc_id, generate_text(rng, 150, label[0]), *label)
        for doc_id, label in enumerate(labels)
    ]


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(2)
    clean_docs = make_clean_documents()
    clean_docs += [
        document(90, generate_text(rng, 5000), None),
        document(None, generate_text(rng, 50)),
    ]
    pii_doc = document(91, f"{generate_text(rng, 50)} {EMAIL_ADDRESS}", source=None)
    non_alpha_docs = [document(100, None), document(101, ""), document(102, "12 34 !!")]
    duplicates = [
        clean_docs[0],
        (110, *clean_docs[1][1:]),
        (111, apply_random_edits(rng, clean_docs[2][1], 1), *clean_docs[2][2:]),
    ]
    df = with_conflicting_columns(
        make_df([*clean_docs, pii_doc, *non_alpha_docs, *duplicates], DOCUMENTS_SCHEMA)
    )

    input_dtypes, stage_outputs = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, ""))
        stage_outputs[name] = [row[:5] for row in df.collect()]

    assert bag(stage_outputs["language_id"]) == bag([*clean_docs, pii_doc, *duplicates])
    assert bag(stage_outputs["near_duplicates"]) == bag([*clean_docs, pii_doc])
    ((doc_id, text, *_),) = bag(stage_outputs["personal_data"]) - bag(clean_docs)
    assert (
        doc_id == 91
        and EMAIL_ADDRESS not in text
        and text.split()[:-1] == pii_doc[1].split()[:-1]
    )
    word_counts = Counter()
    for _, text, _, source, length in stage_outputs["source_mix"]:
        assert length == len(text)
        word_counts[source] += len(tokenize_words(text))
    unit_share = (
        sum(len(tokenize_words(row[1])) for row in stage_outputs["personal_data"]) / 6
    )
    assert dict(word_counts) == pytest.approx(
        {"a": unit_share, "b": 2 * unit_share, None: 3 * unit_share}, rel=0.01
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file("byte_bpe_50k.json"))
    assert bag(
        (row[0], tokenizer.decode(row[4])) for row in stage_outputs["bpe"]
    ) == bag(row[:2] for row in stage_outputs["source_mix"])


def test_pipeline_tolerates_shuffle_output_loss_after_every_write(
    spark, tmp_path, monkeypatch
):
    clean_docs = make_clean_documents()
    duplicates = [(1000 + row[0], *row[1:]) for row in clean_docs]
    pq.write_table(
        make_arrow_table(clean_docs + duplicates, DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    spark_env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def write_and_drop_shuffle_output(writer, path):
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_output)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file("byte_bpe_50k.json"))
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded_rows]
    assert all(text in clean_docs[doc_id][1] for doc_id, text in texts)
    assert sum(len(tokenize_words(text)) for _, text in texts) == pytest.approx(
        90 * 150, rel=0.01
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
