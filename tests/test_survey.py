import json
from datetime import date

import pytest

from panelwright.errors import RequestError
from panelwright.operators.survey import Item
from panelwright.plans.survey.pooled import (
    survey_pooled_brand_reach,
    survey_pooled_distribution,
    survey_pooled_usage,
)
from panelwright.plans.survey.profiles import (
    survey_brand_funnel,
    survey_profile_crosstab,
    survey_target_base,
    survey_target_report,
    survey_touchpoint_banner,
)
from panelwright.plans.survey.responses import (
    survey_observed_combinations,
    survey_project_questions,
    survey_response_matrix,
)
from panelwright.plans.survey.trends import (
    compare_with_previous_wave,
    survey_brand_trend,
    survey_trend_significance,
)
from tests.compare import assert_same_rows
from tests.tables import collect_by_key, read_sheet, write_tables

PROFILE = 2**62 + 1
FIRST = 2**62 + 2
SECOND = 2**62 + 3
TEA = 10
ACME = 20
BOLT = 21
OPTIONS = {
    "SEX": ["MALE", "FEMALE"],
    "TV_FREQ": ["OFTEN", "NEVER"],
    "AWARE": ["P", "Q"],
    "RECOMMEND": ["SCORE"],
}
QUESTION_IDS = {question: 100 * (index + 1) for index, question in enumerate(OPTIONS)}
WOMEN = {"SEX": "option_name = 'FEMALE'"}


def make_survey_entry(entry_id, kind, sys_name, **overrides):
    return {
        "entry_id": entry_id,
        "kind": kind,
        "sys_name": sys_name,
        "entry_text": sys_name.title(),
        **overrides,
    }


def answer(project_id, resp_id, question, option, **overrides):
    ids = {
        "property_id": QUESTION_IDS[question],
        "property_option_id": QUESTION_IDS[question]
        + OPTIONS[question].index(option)
        + 1,
    }
    return {
        "project_id": project_id,
        "resp_id": resp_id,
        "is_boost": False,
        **ids,
        **overrides,
    }


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write survey tables for one profile and two waves.

    Respondent 1 is female by profile answer and respondent 3 by boost answer.
    Respondent 2 is male, despite a conflicting boost answer in the profile.
    """
    dictionary = [
        make_survey_entry(PROFILE, "profile", "YEAR"),
        make_survey_entry(
            FIRST,
            "project",
            "W1",
            parent_id=PROFILE,
            category_id=TEA,
            dt_begin=date(2024, 1, 1),
        ),
        make_survey_entry(
            SECOND,
            "project",
            "W2",
            parent_id=PROFILE,
            category_id=TEA,
            dt_begin=date(2024, 2, 1),
        ),
        make_survey_entry(TEA, "category", "TEA"),
        make_survey_entry(ACME, "brand", "ACME"),
        make_survey_entry(BOLT, "brand", "BOLT"),
        *[
            make_survey_entry(
                link_id, "brand_category", "LINK", parent_id=ACME, category_id=TEA
            )
            for link_id in (30, 31)
        ],
    ]
    for question, question_id in QUESTION_IDS.items():
        dictionary.append(make_survey_entry(question_id, "property", question))
        for order, option in enumerate(OPTIONS[question], 1):
            dictionary.append(
                make_survey_entry(
                    question_id + order,
                    "option",
                    option,
                    parent_id=question_id,
                    sort_order=order,
                )
            )
    answers = [
        answer(PROFILE, 1, "SEX", "FEMALE"),
        answer(PROFILE, 1, "TV_FREQ", "NEVER"),
        answer(PROFILE, 2, "SEX", "MALE"),
        answer(PROFILE, 2, "SEX", "FEMALE", is_boost=True),
        answer(PROFILE, 2, "TV_FREQ", "OFTEN"),
        answer(FIRST, 3, "SEX", "FEMALE", is_boost=True),
        *[answer(FIRST, 1, "AWARE", option, brand_id=ACME) for option in "PPQ"],
        answer(FIRST, 2, "AWARE", "Q", brand_id=BOLT),
        answer(FIRST, 9, "AWARE", "Q", brand_id=BOLT),
        answer(SECOND, 1, "AWARE", "P", brand_id=ACME),
        *[
            answer(FIRST, 1, "RECOMMEND", "SCORE", brand_id=ACME, answer=text)
            for text in (" +7 ", "5", "9.5", "8\n")
        ],
        answer(FIRST, 2, "RECOMMEND", "SCORE", brand_id=ACME, answer="6"),
        answer(FIRST, 3, "RECOMMEND", "SCORE", brand_id=ACME, answer="12345678901"),
    ]
    weights = [
        (PROFILE, 1, 30),
        (PROFILE, 2, 10),
        (FIRST, 1, 100),
        (FIRST, 2, 100),
        (FIRST, 3, 300),
        (FIRST, 4, 500),
        (SECOND, 1, 120),
    ]
    return write_tables(
        tmp_path_factory.mktemp("survey"),
        survey_dict=dictionary,
        survey_answer=answers,
        survey_weight=[
            dict(zip(("project_id", "resp_id", "weight"), row)) for row in weights
        ],
    )


def test_target_uses_profile_answers_and_only_same_project_boosts(spark, data):
    targets = {"WOMEN": WOMEN, "NOBODY": {**WOMEN, "UNKNOWN": None}}
    bases = collect_by_key(
        survey_target_base(spark, data, project_ids=[FIRST], targets=targets),
        "audience",
    )
    assert {name: tuple(row)[2:] for name, row in bases.items()} == {
        "ALL": (3, 500.0, 100.0),
        "WOMEN": (2, 400.0, 80.0),
        "NOBODY": (0, 0.0, 0.0),
    }


def test_pooled_brand_reach_averages_waves_and_deduplicates_respondents(spark, data):
    """Women's weights total 400 and 120 in the two waves. Respondent 1 (weights 100, 120) is aware of Acme in both."""
    assert sorted(
        map(tuple, survey_pooled_brand_reach(spark, data, target=WOMEN).collect())
    ) == [("TEA", "AWARE", brand, 2, 110.0, 42.3) for brand in ("ACME", "ANY_BRAND")]


def test_nets_deduplicate_respondents(spark, data):
    nets = {
        "option_name": {"P OR Q": ["P", "Q"], "P": ["P"]},
        "brand": {"BOTH": ["ACME", "BOLT"]},
    }
    item = Item("AWARE", ["brand", "option_name"], nets)
    result = survey_pooled_distribution(spark, data, project_ids=[FIRST], items=[item])
    cells = {
        key: (row.sample_n, row.universe)
        for key, row in collect_by_key(result, "brand", "option_name").items()
    }
    assert cells == {
        ("BOTH", "P OR Q"): (2, 200.0),
        ("BOTH", "P"): (1, 100.0),
        (None, None): (3, 500.0),
    }


@pytest.mark.parametrize(
    "profile_weights, women", [(False, (3, 260.0)), (True, (2, 165.0))]
)
def test_profile_answers_use_wave_or_profile_weights(
    spark, data, profile_weights, women
):
    items = [Item("SEX", ["option_text"])]
    cells = collect_by_key(
        survey_pooled_distribution(
            spark, data, items=items, profile_weights=profile_weights
        ),
        "option_text",
    )
    assert [
        (cells[text].sample_n, cells[text].universe) for text in ("Female", None)
    ] == [women, (4, 310.0)]


def test_pooled_waves_sum_samples_and_average_universes(spark, data, tmp_path):
    result = survey_pooled_usage(
        spark,
        data,
        target=WOMEN,
        questions=["AWARE"],
        min_sample=2,
        output=str(tmp_path),
    )
    assert tuple(collect_by_key(result, "option_name")["P"])[3:] == (
        2,
        110.0,
        42.3,
        False,
    )
    assert [row["universe"] for row in read_sheet(tmp_path, "usage")] == [
        "110.0",
        "~",
        "260.0",
    ]
    assert {
        row["audience"]: row["universe"] for row in read_sheet(tmp_path, "base")
    } == {"ALL": "310.0", "TARGET": "260.0"}


def test_crosstab_sheet_uses_questionnaire_order(spark, data, tmp_path):
    survey_profile_crosstab(spark, data, questions=["SEX"], output=str(tmp_path))
    rows = read_sheet(tmp_path, "crosstab")
    assert [name for name in rows[0] if name.endswith("universe")] == [
        "TOTAL universe",
        "OFTEN universe",
        "NEVER universe",
    ]
    assert [(row["option_name"], row["OFTEN affinity"]) for row in rows] == [
        ("TOTAL", "100.0"),
        ("MALE", "400.0"),
        ("FEMALE", ""),
    ]
    assert read_sheet(tmp_path, "base") == [
        {"project_id": str(PROFILE), "universe": "40.0", "sample_n": "2"}
    ]


def test_target_report_writes_conditions_and_rejects_overwrite(spark, data, tmp_path):
    men = {"SEX": "option_name = 'MALE'"}
    survey_target_report(
        spark, data, target=men, questions=["TV_FREQ"], output=str(tmp_path)
    )
    assert json.loads((tmp_path / "conditions.json").read_text())["target"] == men
    assert {
        row["audience"]: row["target_per"] for row in read_sheet(tmp_path, "base")
    } == {"ALL": "100.0", "TARGET": "25.0"}
    with pytest.raises(RequestError, match="never overwritten"):
        survey_target_report(spark, data, output=str(tmp_path))


def test_banner_sheet_suppresses_small_cells_and_ends_with_total_row(
    spark, data, tmp_path
):
    survey_brand_funnel(
        spark, data, project_ids=[FIRST], targets={"WOMEN": WOMEN}, output=str(tmp_path)
    )
    *detail_rows, total_row = read_sheet(tmp_path, "banner")
    assert {row["ALL universe"] for row in detail_rows} == {"~"}
    assert (
        total_row["question"],
        total_row["WOMEN universe"],
        total_row["WOMEN row_per"],
    ) == ("TOTAL", "400.0", "80.0")


def test_trend_sheet_marks_missing_values(spark, data, tmp_path):
    survey_brand_trend(spark, data, min_sample=1, output=str(tmp_path))
    rows = [
        (row["brand"], row["2024-01-01 col_per"], row["2024-02-01 col_per"])
        for row in read_sheet(tmp_path, "trend")
    ]
    assert rows == [
        ("ACME", "20.0", "100.0"),
        ("ACME", "20.0", "~"),
        ("BOLT", "20.0", "~"),
        ("", "100.0", "100.0"),
    ]


def test_significance_sheet_marks_untestable_cells(spark, data, tmp_path):
    survey_trend_significance(spark, data, min_sample=1, output=str(tmp_path))
    assert [
        row["2024-02-01 significance"] for row in read_sheet(tmp_path, "trend")
    ] == ["N/A", "~", ""]


def test_wave_over_wave_significance(spark):
    previous_wave = {
        "moved": (60, 300.0, 200),
        "small base": (15, 300.0, 49),
        "new": (0, 0.0, 200),
        "rare": (5, 25.0, 200),
    }
    rows = [(item, None, 1, *sizes, 1000.0) for item, sizes in previous_wave.items()]
    rows += [
        (item, date(2024, 2, 1), 0, 80, 400.0, 200, 1000.0) for item in previous_wave
    ]
    schema = "item string, wave_begin date, project_id int, sample_n int, weight double, base_n int, base_weight double"
    result = compare_with_previous_wave(
        spark.createDataFrame(rows, schema), ["item"], 5
    ).dropna(subset="status")
    assert {row.item: (row.status, row.significance) for row in result.collect()} == {
        "moved": ("tested", 96.4),
        "small base": ("not_applicable", None),
        "new": ("new", 0.0),
        "rare": ("not_applicable", None),
    }


@pytest.mark.parametrize("per_brand", [True, False])
def test_response_matrix_uses_only_integer_scores_from_target_respondents(
    spark, data, per_brand
):
    matrix = collect_by_key(
        survey_response_matrix(spark, data, project_ids=[FIRST], per_brand=per_brand),
        "resp_id",
    )
    assert {
        resp_id: (row.in_target, row.response) for resp_id, row in matrix.items()
    } == {
        1: (True, 7),
        2: (False, 0),
        3: (True, 0),
        4: (False, 0),
    }


def test_missing_category_is_filled_only_for_linked_brands_without_duplicates(
    spark, data
):
    assert_same_rows(
        survey_observed_combinations(spark, data).collect(),
        [
            (None, None, 100, False, None, None, "SEX"),
            (None, None, 200, False, None, None, "TV_FREQ"),
            (TEA, ACME, 300, True, "TEA", "ACME", "AWARE"),
            (None, BOLT, 300, False, None, "BOLT", "AWARE"),
            (TEA, ACME, 400, True, "TEA", "ACME", "RECOMMEND"),
        ],
    )


def test_project_questions_flag_main_and_boost_answers(spark, data):
    assert sorted(map(tuple, survey_project_questions(spark, data).collect())) == [
        (PROFILE, 100, "SEX", "Sex", True, True),
        (PROFILE, 200, "TV_FREQ", "Tv_Freq", True, False),
        (FIRST, 100, "SEX", "Sex", False, True),
        (FIRST, 300, "AWARE", "Aware", True, False),
        (FIRST, 400, "RECOMMEND", "Recommend", True, False),
        (SECOND, 300, "AWARE", "Aware", True, False),
    ]


def test_touchpoint_banner_compares_nets_across_sex_and_age(spark, tmp_path):
    """Respondent 1 (female, weight 10) selects two options in the same net.

    Respondent 2 (female, weight 30) listens monthly, and respondent 3 (male, weight 60) never listens.
    """
    options = {
        "SEX": ["MALE", "FEMALE"],
        "AGE": ["A24", "A25"],
        "TOUCH_RADIO": ["DAILY", "WEEKLY", "MONTHLY", "NEVER"],
    }
    selected_options = {
        1: "FEMALE A24 DAILY WEEKLY",
        2: "FEMALE A25 MONTHLY",
        3: "MALE A25 NEVER",
    }
    question_by_option = {
        option: question for question, names in options.items() for option in names
    }
    ids = {name: index for index, name in enumerate([*options, *question_by_option])}
    answers = [
        {
            "resp_id": resp_id,
            "property_id": ids[question_by_option[option]],
            "property_option_id": ids[option],
        }
        for resp_id, names in selected_options.items()
        for option in names.split()
    ]
    weights = {1: 10, 2: 30, 3: 60}
    tables = write_tables(
        tmp_path,
        survey_dict=[
            make_survey_entry(PROFILE, "profile", "YEAR"),
            *[
                make_survey_entry(ids[question], "property", question)
                for question in options
            ],
            *[
                make_survey_entry(ids[name], "option", name, parent_id=ids[question])
                for name, question in question_by_option.items()
            ],
        ],
        survey_answer=[
            {"project_id": PROFILE, "is_boost": False, **row} for row in answers
        ],
        survey_weight=[
            {"project_id": PROFILE, "resp_id": resp_id, "weight": weight}
            for resp_id, weight in weights.items()
        ],
    )
    expected_metrics = [
        ("WEEKLY_PLUS", "ALL", 1, 10.0, 10.0, 100.0, 100.0),
        ("WEEKLY_PLUS", "F12_24", 1, 10.0, 100.0, 100.0, 1000.0),
        ("MONTHLY_PLUS", "ALL", 2, 40.0, 40.0, 100.0, 100.0),
        ("MONTHLY_PLUS", "F12_24", 1, 10.0, 100.0, 25.0, 250.0),
        ("MONTHLY_PLUS", "F25_44", 1, 30.0, 100.0, 75.0, 250.0),
    ]
    expected = [(PROFILE, "TOUCH_RADIO", None, None, *row) for row in expected_metrics]
    assert_same_rows(survey_touchpoint_banner(spark, tables).collect(), expected)
