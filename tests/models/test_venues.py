"""Tests for fuzzy matching of course names. All names and misspellings are synthetic."""

import random

import pytest

from tests.made_up import make_result
from tests.support import (
    create_cleaned_df,
    get_cleaned_rows_via_sql,
    group_rows,
    drop_null_rows,
    present,
    collect_rows,
)
from yardbook.models.venues import match_course_spellings, match_venues

CANONICAL_COURSE = "Ölvermoor Links - Tarnwick, ZZ"
MISSPELT_COURSES = [
    "ÖLVERMOOR LINKS - TARNWICK, ZZ",
    " Ölvermoor Links  - Tarnwick, ZZ",
    "Olvermor Links - Tarnwick, ZZ",
    "Ölvremoor Links - Tarnwick, ZZ",
]
OLD_NAME = "Brindle Downs - Oxmere, ZZ"
NEW_NAME = "Grand Heron Resort - Oxmere, ZZ"
ALTERNATING_COURSES = ["Alder Pines - Wexby, ZZ", "Thistle Dunes - Wexby, ZZ"]
DISTINCT_COURSES = [
    "Fenwold Park (North) - Corby, ZZ",
    "Fenwold Park (South) - Corby, ZZ",
    "Marram Club No. 2 - Skelby, ZZ",
    "Marram Club No. 3 - Skelby, ZZ",
    "Ölvermoor Links - Tarnwick, ZY",
]


def get_venue_mapping(spark, events):
    rows = [
        make_result(
            tournament_id, 1, 0.5, course=course, tournament_name=name, season=season
        )
        for tournament_id, (course, name, season) in enumerate(events)
    ]
    return dict(
        collect_rows(match_venues(create_cleaned_df(spark, rows)), "course", "venue")
    )


def test_merges_misspelt_and_renamed_courses_but_not_neighbouring_courses(spark):
    events = [
        (course, "Moor Open", 2020)
        for course in [CANONICAL_COURSE, CANONICAL_COURSE, *MISSPELT_COURSES]
    ]
    events += [
        (OLD_NAME, "Ox Cup", 2018),
        (NEW_NAME, "Ox Cup", 2019),
        (NEW_NAME, "Ox Cup", 2020),
    ]
    events += [
        (ALTERNATING_COURSES[year % 2], "Wexby Trophy", year)
        for year in range(2018, 2022)
    ]
    events += [
        (course, "Roving Classic", year)
        for year, course in enumerate(DISTINCT_COURSES, 2017)
    ]
    assert get_venue_mapping(spark, events) == {
        **dict.fromkeys([CANONICAL_COURSE, *MISSPELT_COURSES], CANONICAL_COURSE),
        **dict.fromkeys([OLD_NAME, NEW_NAME], NEW_NAME),
        **{course: course for course in ALTERNATING_COURSES + DISTINCT_COURSES},
    }


def test_single_edit_typos_map_to_canonical_venue(spark):
    rng, expected = random.Random(0), {}
    for _ in range(100):
        word = "".join(rng.choices("abcdefghiklmnoprstuvw", k=9))
        i = rng.randrange(8)
        prefix = word[:i]
        first = word[i]
        second = word[i + 1]
        suffix = word[i + 2 :]
        for variant in (
            first + second,
            second,
            first + first + second,
            "z" + second,
            second + first,
        ):
            expected[f"{prefix}{variant}{suffix} Links - Town, ZZ"] = (
                f"{word} Links - Town, ZZ"
            )
    assert (
        get_venue_mapping(
            spark, [(course, None, 2020) for course in [*expected, *expected.values()]]
        )
        == expected
    )


def test_venue_metrics_and_rank_aggregate_all_spellings(spark, data_dir):
    courses = group_rows(
        drop_null_rows(get_cleaned_rows_via_sql(data_dir), "course"), "course"
    )
    actual = match_course_spellings(spark, data_dir).collect()
    venues = group_rows(actual, "venue")
    means = present((spellings[0] for spellings in venues.values()), "avg_sg_total")
    assert sorted((row.course,) for row in actual) == sorted(courses)
    for spellings in venues.values():
        rows = [row for spelling in spellings for row in courses[spelling.course,]]
        values = present(rows, "sg_total")
        mean = sum(values) / len(values) if values else None
        for row in spellings:
            rank = (
                1 + sum(other < row.avg_sg_total for other in means) if values else None
            )
            assert (row.spellings, row.venue_rows) == (len(spellings), len(rows))
            assert (row.avg_sg_total, row.difficulty_rank) == (
                pytest.approx(mean, abs=1e-9),
                rank,
            )
