"""Tests for the toxicity classifier on held-out data. The insults in this file are made up."""

from collections import Counter

import pyarrow as pa
import pytest

from aerostrata.llm import arrays, queries, toxicity
from aerostrata.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import sample_data_dir

INSULTS = ["Grobnik", "zwölfnase", "blatherskite"]


def make_text(seed: int) -> str:
    insult = INSULTS[seed % 3] if seed % 5 == 0 else ""
    return f"{make_prose(seed, 30)} {insult} {make_prose(-seed, seed % 70)}"


def labels(spark, rows: list[tuple]):
    values_sql = ", ".join(str(row).replace("None", "NULL") for row in rows)
    return spark.sql(f"VALUES {values_sql}").toDF("doc_id", "toxic")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(i, make_text(i)) for i in range(300)] + make_edge_case_rows()
    )
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)]
    label_rows += [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (9006, 0),
    ]
    return train_toxicity(with_clashing_columns(docs), labels(spark, label_rows))


def test_classifies_unseen_text_regardless_of_insult_position(spark, model):
    rows = [(i, make_text(i)) for i in range(300, 400)]
    rows += [(400, make_prose("tail", 60_000) + " ZWÖLFNASE!"), (405, "you grobniks")]

    scored = score_toxicity(
        documents(spark, rows), ToxicityModel.from_json(model.to_json())
    )

    assert {row.doc_id for row in scored.where("predicted = 1").collect()} == {
        *range(300, 406, 5)
    }


def test_document_frequency_batches_are_bounded_and_match_brute_force(monkeypatch):
    def extract_ngrams(text: str) -> set[str]:
        words = [f" {word} " for word in text.split(" ")]
        word_size_pairs = ((word, n) for word in words for n in range(4, 7))
        return {
            word[i : i + n]
            for word, n in word_size_pairs
            for i in range(len(word) - n + 1)
        }

    monkeypatch.setattr(arrays, "SLICE_BYTES", 500)
    monkeypatch.setattr(toxicity, "_TALLIED_GRAMS", 600)
    texts = [make_prose(i, i % 20).lower().replace(".", "") for i in range(200)]

    actual = Counter()
    for ngrams, counts in toxicity._iter_document_frequencies(pa.array(texts), 4, 6):
        assert len(ngrams) < 1200
        actual.update(dict(zip(ngrams.tolist(), counts.tolist())))

    expected = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    assert sorted(actual.values()) == sorted(expected.values())


def test_scores_edge_case_rows_and_threshold_is_inclusive(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))

    scored = score_toxicity(docs, model).collect()

    assert [row.predicted for row in scored] == [0] * len(make_edge_case_rows())
    (blank_score,) = {row.score for row in scored if row.doc_id in (9001, 9002, 9003)}
    assert (
        score_toxicity(docs.where("doc_id = 9001"), model, threshold=blank_score)
        .first()
        .predicted
    )
    assert_extra_columns_preserved(scored, "score", "predicted")


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_score_is_one_half_when_training_data_lacks_a_class(spark, rows):
    docs = documents(spark, rows)

    scored = score_toxicity(docs, train_toxicity(docs, labels(spark, [(1, 1)])))

    assert [row.score for row in scored.collect()] == [0.5] * len(rows)


def test_accuracy_on_held_out_split(spark):
    data_dir = sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")

    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )

    assert predictions.predicted[predictions.toxic == 1].mean() > 0.8
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.02
