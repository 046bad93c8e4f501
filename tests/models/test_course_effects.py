import numpy as np
import pandas as pd
import pytest

from tests.made_up import make_result
from tests.support import create_cleaned_df, get_cleaned_rows_via_sql, drop_null_rows
from yardbook.models.course_effects import (
    fit_course_effects,
    adjusted_course_difficulty,
)


def assert_matches_normal_equations(actual, cleaned_rows):
    pdf = pd.DataFrame(
        drop_null_rows(cleaned_rows, "player_id", "course", "strokes", "hole_par")
    )
    pdf = pdf[(pdf.strokes > 0) & (pdf.hole_par > 0)]
    scores = 72 * pdf.strokes / pdf.hole_par
    course_dummies = pd.get_dummies(pdf.course)
    design = np.hstack([course_dummies, pd.get_dummies(pdf.player_id)]).astype(float)
    penalised_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(penalised_gram, design.T @ (scores - scores.mean()))

    actual = actual.toPandas().set_index("course").to_dict()
    by_course = scores.groupby(pdf.course)
    assert actual["row_count"] == by_course.size().to_dict()
    assert actual["avg_score"] == pytest.approx(by_course.mean().to_dict())
    expected = dict(zip(course_dummies.columns, scores.mean() + effects))
    assert actual["adjusted_score"] == pytest.approx(expected, rel=1e-4)


def test_adjusted_scores_match_closed_form_solution(spark, data_dir):
    result_df = adjusted_course_difficulty(spark, data_dir)
    assert_matches_normal_equations(result_df, get_cleaned_rows_via_sql(data_dir))


def test_fit_converges_for_ill_conditioned_disconnected_clubs(spark):
    rows = [
        make_result(
            event,
            2 * club + member,
            course=f"Club {club}",
            hole_par=72,
            strokes=66 + 6 * club,
        )
        for club in range(3)
        for member in range(2)
        for event in range(500 * (club + 1))
    ]
    assert_matches_normal_equations(
        fit_course_effects(create_cleaned_df(spark, rows)), rows
    )
