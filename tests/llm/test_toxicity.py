import os
import random

import numpy as np
import pytest

from rainspark.llm.ordinal import fit_ordinal
from rainspark.llm.queries import toxicity_severity
from rainspark.llm.toxicity import score_toxicity, train_toxicity_model
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import records, values

# Synthetic insults keyed by severity grade (0, 1, 2 and 5).
INSULTS = {0: "", 1: "Drizzler,", 2: "puddlehead!", 5: "puddlehead-mudbrain"}


def test_fit_ordinal_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.4)
    weights = np.array([3.0, -2.0, 1.0, 0.0])
    thresholds = np.array([-0.5, 0.7, 2.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    row_indices, col_indices = np.nonzero(features)
    fitted = fit_ordinal(
        row_indices,
        col_indices,
        features[row_indices, col_indices],
        levels,
        4,
        sparsity=1,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.2)
    assert fitted[1] == pytest.approx(thresholds, abs=0.1)


def test_predicts_ordinal_grades_for_unseen_texts(spark):
    grades = random.Random(0).choices(list(INSULTS), k=400)
    docs = documents(
        spark,
        [f"{generate_text(n, 30, 200)} {INSULTS[g]}" for n, g in enumerate(grades)],
    )
    labels = create_local_dataframe(
        spark, enumerate(grades[:300]), "doc_id long, severity int"
    )
    model = train_toxicity_model(docs, labels, grade="severity", max_rows=250)
    assert (
        model.grades.tolist() == list(INSULTS) and (np.diff(model.thresholds) > 0).all()
    )
    predictions = values(score_toxicity(docs, model), "toxicity", "doc_id")[300:]
    assert [row["grade"] for row in predictions] == grades[300:]
    assert [row["severity"] for row in predictions] == pytest.approx(
        grades[300:], abs=0.5
    )
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in predictions)


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.where("doc_id % 4 > 0"))
    rows = records(
        score_toxicity(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    )
    assert np.mean([row["toxicity"]["grade"] == row["toxic"] for row in rows]) >= 0.99
    assert np.mean([row["toxicity"]["grade"] for row in rows if row["toxic"]]) >= 0.95


def test_query_scores_every_document(spark, tiny_fleet):
    predictions = records(toxicity_severity(spark, tiny_fleet))
    assert len(predictions) == load_table(spark, tiny_fleet, "documents").count()
    assert all(row["toxic"] == (row["severity"] > 0.5) for row in predictions)


@pytest.mark.parametrize(
    ("rows", "grades"),
    [
        ([], [0]),
        ([(1, 3), (5, 3), (2, None), (None, 0), (77, 0)], [3]),
        ([(1, 0), (1, 1), (2, 0), (3, 0), (5, 1), (6, 1)], [0, 1]),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, rows, grades):
    labels = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id long, toxic int"), ["text"]
    )
    model = train_toxicity_model(odd_docs, labels)
    assert model.grades.tolist() == grades
    predictions = values(score_toxicity(odd_docs, model), "toxicity", "doc_id")
    assert all(grades[0] <= row["severity"] <= grades[-1] for row in predictions)
    assert predictions[4] == predictions[5] == predictions[6]
    assert score_toxicity(no_docs, model).collect() == []
