"""Tests for the toxicity model's held-out accuracy and sentence-level predictions."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import toxicity
from riskloom.llm.queries import held_out, read, train_toxicity_model, toxicity_scores
from riskloom.session import create_local_df
from tests.conftest import get_sample_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text
from tests.support import pairwise_auc

# Insults made up for the tests.
INSULTS = "zwartling", "vrusk", "quoxy"


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts = random.Random(1), []
    for n in range(240):
        sentences = [generate_text(rng, 6) for _ in range(8)]
        if n % 4 == 0:
            sentences[rng.randrange(8)] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 0), (4, 1), (999, 1)]
    return documents(spark, texts), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.train(*corpus)


def test_learns_to_locate_toxic_sentences_from_document_labels(spark, model):
    text = "Él está bien 🧿. You are a VRUSK, truly! Fine\nwhat a quoxy"
    scores_df = toxicity.score_toxicity(documents(spark, ["calm words", text]), model)
    benign_row, toxic_row = (index_by_doc_id(scores_df)[n] for n in range(2))
    assert benign_row.score < 0.05 and benign_row.offending == []
    flagged_sentences = [
        text[sentence.start : sentence.end] for sentence in toxic_row.offending
    ]
    assert flagged_sentences == ["You are a VRUSK, truly", "what a quoxy"]
    benign_prob = (1 - model.leak) * np.prod(
        [1 - sentence.score for sentence in toxic_row.offending]
    )
    assert toxic_row.score == pytest.approx(1 - benign_prob)


def test_keeps_edge_case_rows_and_classifies_long_documents_correctly(spark, model):
    long_text = ". ".join(generate_text(random.Random(n), 5) for n in range(30_000))
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} vrusk"],
        [None, *range(8), 7, 20, 21],
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        *range(8),
        7,
        20,
    ]
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = toxicity.ToxicityModel.load(spark, str(tmp_path / "model"))
    before, after = (
        index_by_doc_id(toxicity.score_toxicity(corpus[0], m)) for m in (model, loaded)
    )
    assert before == after


def test_learns_from_small_training_sample(corpus):
    small_sample_model = toxicity.train(*corpus, per_class=50, max_occurrences=90)
    assert toxicity.drop_toxic(corpus[0], small_sample_model).count() == 180


@pytest.mark.parametrize("max_occurrences", [1, 90, 10_000])
def test_weighted_sample_counts_match_class_totals(
    spark, corpus, monkeypatch, max_occurrences
):
    original_fit, weighted_counts = toxicity._fit, []

    def record_counts_and_fit(bags, cues, class_weights):
        weighted_counts.extend(
            np.bincount(bags["toxic"].to_numpy(), minlength=2) * class_weights
        )
        assert (
            len(bags) <= 51 or sum(map(len, bags["bag"].to_pylist())) <= max_occurrences
        )
        return original_fit(bags, cues, class_weights)

    monkeypatch.setattr(toxicity, "_fit", record_counts_and_fit)
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(240)])
    toxicity.train(corpus[0], labels, per_class=50, max_occurrences=max_occurrences)
    assert weighted_counts == pytest.approx([180, 60])


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(0, 1), (4, 1)]])
def test_drops_no_rows_with_empty_or_single_class_labels(spark, corpus, marks):
    degenerate_model = toxicity.train(corpus[0], make_labels_df(spark, marks))
    assert toxicity.drop_toxic(corpus[0], degenerate_model).count() == 240


def test_held_out_auc_and_accuracy_on_sample(spark):
    # Smaller samples have too few held-out toxic documents for reliable metrics.
    sample_dir = get_sample_dir("sf0.1")
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scores = toxicity_scores(spark, sample_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    test_set = scores[scores.held_out].merge(labels)
    assert pairwise_auc(test_set.toxic, test_set.score) > 0.95
    assert (test_set.predicted == test_set.toxic).mean() > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels = read(spark, tiny_dir, "labels")
    docs = read(spark, tiny_dir)
    flipped_labels = labels.withColumn(
        "toxic", (labels.toxic.cast("boolean") != held_out()).cast("int")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    baseline = train_toxicity_model(docs, tiny_dir)
    retrained = train_toxicity_model(docs, str(tmp_path))
    assert np.array_equal(baseline.cues, retrained.cues) and np.array_equal(
        baseline.weights, retrained.weights
    )
