import zlib
from itertools import combinations

import numpy as np
import pytest

from specimenflow.llm import queries
from specimenflow.llm.factorization import FactorizationMachine, SparseRows
from specimenflow.llm.quality import QualitySettings, fit_quality_model
from specimenflow.llm.words import RaggedArray
from tests.compare import get_executed_plan, records, read_table_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_and_gradient_match_pairwise_sum():
    parameters = np.random.default_rng(0).normal(0, 0.5, (4, 6))
    features = [0, 2, 3, 5]
    values = [1.0, 0.5, -2.0, 0.25]
    rows = SparseRows(
        RaggedArray.of_sizes(np.array(features), np.array([4])), np.array(values)
    )

    def compute_probability(p):
        entries = list(zip(features, values))
        interactions = sum(
            p[1:, i] @ p[1:, j] * x * y for (i, x), (j, y) in combinations(entries, 2)
        )
        return 1 / (1 + np.exp(-sum(p[0, i] * x for i, x in entries) - interactions))

    model = FactorizationMachine(parameters)
    assert model.probabilities(rows) == pytest.approx([compute_probability(parameters)])
    for (row, position), analytic_gradient in np.ndenumerate(
        model.gradient(rows, np.ones(1))
    ):
        perturbed = parameters.copy()
        perturbed[row, features[position]] += 1e-6
        numeric_gradient = (
            np.log(compute_probability(parameters) / compute_probability(perturbed))
            / 1e-6
        )
        assert analytic_gradient == pytest.approx(numeric_gradient, abs=1e-4)


def test_model_learns_word_metadata_interaction(spark):
    cases = [(word, source) for word in ("left", "rite") for source in "ab"]
    docs = documents(
        spark, [(n, cases[n % 4][0], None, cases[n % 4][1]) for n in range(80)]
    )
    labels = spark.createDataFrame(
        [(n, int(n % 4 in (0, 3))) for n in range(80)], LABEL_SCHEMA
    )
    model = fit_quality_model(docs, labels, QualitySettings(metadata=["source"]))
    assert all(
        (r.score > 0.5) == (r.doc_id % 4 in (0, 3)) for r in records(model.score(docs))
    )


def test_model_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(40, n) if n % 2 else "BUY!! " * (20 + n)) for n in range(40)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, generate_text(40, 99)),
        (53, generate_text(200_000, 1)),
        rows[1],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 1),
        (31, None),
        (None, 0),
        (999, 0),
        (50, 0),
    ]
    model = fit_quality_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert "Exchange" not in get_executed_plan(model.score(docs))
    scored = records(model.score(docs))
    scores = {r.doc_id: r.score for r in scored}
    assert len(scored) == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert (
        all((scores[n] > 0.5) == (n % 2 == 1) for n in range(30, 40))
        and scores[None] > 0.5
    )
    assert scores[50] == scores[51]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"word{n}") for n in range(50)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(50)], LABEL_SCHEMA)
    settings = QualitySettings(metadata=[], max_training_rows=5, steps=50)
    docs = documents(spark, rows, 1)
    model = fit_quality_model(docs, labels, settings)
    repartitioned_model = fit_quality_model(
        documents(spark, rows[::-1], 4), labels, settings
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    # Texts with unseen words differ only by length, which adds at most two distinct scores.
    assert len({r.score for r in records(model.score(docs))}) <= 5 + 2


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    scored = model.score(documents(spark, [(1, None), (2, "a")]))
    assert [row.score for row in records(scored)] == [0.5, 0.5]


def test_document_quality_is_accurate_on_holdout_set(spark, sample_folder):
    true_labels = {
        label.doc_id: label.quality
        for label in read_table_records(sample_folder, "labels")
    }
    actual = records(queries.document_quality(spark, sample_folder))
    assert len(actual) == len(read_table_records(sample_folder, "documents"))
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in actual
    )
    assert all(r.predicted == (r.score >= 0.3) for r in actual)
    for quality in (0, 1):
        predictions = [
            r.predicted
            for r in actual
            if r.held_out and true_labels.get(r.doc_id) == quality
        ]
        assert predictions.count(quality) / len(predictions) > 0.85
