import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm import grading
from panelwright.llm.grading import train_grade_model, grade_documents
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)

RATINGS_SCHEMA = "doc_id long, grade double"
# Synthetic marker words that represent toxic and high-quality content.
GRADE_MARKERS = {0: "zorblat grumpf", 1: "zorblat", 3: "", 4: "splendiferous"}


def make_graded_documents(first_id, count):
    grades = {
        doc_id: list(GRADE_MARKERS)[doc_id % 4]
        for doc_id in range(first_id, first_id + count)
    }
    return [
        document(
            doc_id, f"{generate_text(doc_id, 30 + doc_id % 90)} {GRADE_MARKERS[grade]}"
        )
        for doc_id, grade in grades.items()
    ], grades


@pytest.fixture(scope="module")
def training(spark):
    rows, grades = make_graded_documents(0, 400)
    ratings = [
        *grades.items(),
        (0, 0),
        (None, 1),
        (5, None),
        (77_777, 9),
        (9001, 0),
        (9002, 0),
    ]
    return add_colliding_columns(
        make_dataframe(spark, "documents", rows + make_edge_case_documents()), "grade"
    ), make_dataframe(spark, RATINGS_SCHEMA, ratings)


@pytest.fixture(scope="module")
def model(training):
    return train_grade_model(*training)


def test_predicts_held_out_grades_on_ordinal_scale(spark, model):
    assert list(model.grades) == [0, 1, 3, 4] and all(np.diff(model.thresholds) > 0)
    rows, grades = make_graded_documents(1000, 200)
    result = grade_documents(
        make_dataframe(spark, "documents", rows), model, pass_grade=2
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in result]) < 0.25
    )
    assert all(row.kept == (grades[row.doc_id] >= 2) for row in result)


def test_edge_case_rows_get_grades_in_range(spark, model):
    result = grade_documents(
        add_colliding_columns(
            make_dataframe(spark, "documents", make_edge_case_documents()), "kept"
        ),
        model,
        3,
    ).collect()
    assert count_documents(result) == count_documents(
        make_edge_case_documents()
    ) and colliding_columns_preserved(result)
    assert all(
        0 <= row.expected_grade <= 4 and row.kept == (row.pass_probability >= 0.5)
        for row in result
    )
    assert len({round(row.expected_grade, 9) for row in result if not row.text}) == 1


def test_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 2.0, 0.7])
    thresholds = np.array([-0.5, 0.2, 1.5])
    levels = np.array([0, 1, 3, 2])

    def loss(scores, thresholds):
        return -np.log(
            -np.diff(grading._tail_probabilities(scores, thresholds))[
                np.arange(4), levels
            ]
        ).sum()

    def finite_difference(score_direction=0, threshold_direction=0):
        return (
            loss(
                scores + 1e-7 * score_direction, thresholds + 1e-7 * threshold_direction
            )
            - loss(scores, thresholds)
        ) / 1e-7

    score_gradients, threshold_gradients = grading._compute_gradients(
        scores, thresholds, levels
    )
    assert score_gradients == pytest.approx(
        [finite_difference(score_direction=axis) for axis in np.eye(4)], abs=1e-5
    )
    assert threshold_gradients == pytest.approx(
        [finite_difference(threshold_direction=axis) for axis in np.eye(3)], abs=1e-5
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    monkeypatch.setattr(grading, "_fit", lambda sample, *_: sample)
    docs, ratings = training
    sample = train_grade_model(docs, ratings, max_rows=50)
    capped_sample = train_grade_model(
        docs.repartition(3), ratings.repartition(5), max_rows=50, max_features=1000
    )
    assert (
        len(sample) == 50 and 800 < sum(capped_sample["n_features"].to_pylist()) <= 1000
    )
    assert capped_sample.to_pylist() == sample.to_pylist()[: len(capped_sample)]


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(1, 1.0)], (1.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = make_dataframe(spark, "documents", [document(1, generate_text(1))])
    assert (
        grade_documents(
            docs,
            train_grade_model(docs, make_dataframe(spark, RATINGS_SCHEMA, ratings)),
            2,
        ).first()[5:]
        == expected
    )


def test_grades_match_reference_cumulative_logit_and_ties_are_kept(spark, model):
    rows, _ = make_graded_documents(900, 12)
    for row in grade_documents(
        make_dataframe(spark, "documents", rows), model, 3
    ).collect():
        feature_indices, values = grading._extract_features(pa.array([row.text]), 20)
        score = sum(
            float(model.weights[index]) * float(value)
            for index, value in zip(feature_indices.values, values)
        )
        tail_probabilities = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        expected_grade = sum(
            grade * (upper - lower)
            for grade, (upper, lower) in zip(model.grades, pairwise(tail_probabilities))
        )
        pass_probability = tail_probabilities[list(model.grades).index(3)]
        assert row[-3:] == (
            pytest.approx(expected_grade, abs=1e-5),
            pytest.approx(pass_probability, abs=1e-5),
            pass_probability >= 0.5,
        )

    zero_weight_model = grading.GradeModel(
        np.array([0.0, 1.0]), np.zeros(1), np.zeros(256, np.float32)
    )
    assert grade_documents(
        make_dataframe(spark, "documents", rows[:1]), zero_weight_model, 1
    ).first()[-2:] == (0.5, True)
