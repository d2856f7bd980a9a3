from datetime import date

import pytest

from panelwright.errors import DataError, RequestError
from panelwright.operators.search import SearchScope
from panelwright.plans.search.demographics import (
    search_brand_group_profile,
    search_demo_profile,
    search_demo_share,
    search_sample_gate,
)
from panelwright.plans.search.volume import (
    search_brand_report,
    search_brand_share,
    search_category_report,
    search_master_brand_trend,
)
from tests.tables import collect_by_key, read_sheet, write_tables

# Number of panelists searching for each brand in January, February, March and April.
PANELISTS = {"Rising": (10, 20, 30, 5), "Gappy": (20, 20, 0, 20), "Tiny": (0, 0, 10, 0)}
CATEGORY = {"category1_id": 1, "category2_id": 2, "category3_id": 3}
MARCH_SCOPE = SearchScope(months=["2024-03-01"])


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    months = [date(2024, month_number, 1) for month_number in (1, 2, 3, 4)]
    resource_types = (
        "search_engine",
        "marketplace",
        "marketplace",
        "other_ecom",
        "other_ecom",
    )
    return write_tables(
        tmp_path_factory.mktemp("search"),
        search_dict=[
            {"kind": "category", "dashboard_category": "Tea", **CATEGORY},
            *[
                {"kind": "brand", "brand_id": brand_id, "brand": name}
                for brand_id, name in enumerate(PANELISTS)
            ],
        ],
        search_activity=[
            {
                "subject_id": subject_id,
                "search_month": month,
                "brand_id": brand_id,
                "resource_type": resource_types[subject_id % 5],
                "weight": 100,
                **CATEGORY,
            }
            for brand_id, counts in enumerate(PANELISTS.values())
            for month, count in zip(months, counts)
            for subject_id in range(count)
        ],
        search_socdem=[
            {
                "subject_id": subject_id,
                "search_month": month,
                "age_group": "18-24",
                "region": "St. Olaf" if subject_id < 12 else "Юг",
            }
            for month in months
            for subject_id in range(30)
        ],
    )


def test_brand_filter_does_not_change_shares(spark, data):
    shares_df = search_brand_share(
        spark, data, scope=SearchScope(months=["2024-03-01"], brands=["Tiny"])
    )
    assert [(row.brand, row.share_per) for row in shares_df.collect()] == [
        ("Tiny", 25.0)
    ]


def test_sample_size_check_by_observed_and_calendar_months(spark, data):
    passing_rows = search_sample_gate(spark, data).where("passes").collect()
    assert {
        (row.brand, row.search_month.month, row.passes_calendar) for row in passing_rows
    } == {("Rising", 3, True), ("Gappy", 4, False)}


def test_requested_month_uses_two_month_lookback(spark, data):
    (row,) = search_demo_profile(
        spark, data, attribute="region", scope=MARCH_SCOPE
    ).collect()
    assert (row.brand, row["per_St. Olaf"], row["per_Юг"]) == ("Rising", 40.0, 60.0)


def test_demo_share_denominator_includes_suppressed_brands(spark, data, tmp_path):
    search_demo_share(
        spark,
        data,
        attributes=["region", "sex"],
        scope=MARCH_SCOPE,
        output=str(tmp_path),
    )
    assert [
        (row["brand"], row["St. Olaf"], row["Юг"])
        for row in read_sheet(tmp_path, "region")
    ] == [("Rising", "54.55", "100.0")]
    assert read_sheet(tmp_path, "sex") == []


def test_fixed_label_keeps_brand_group_in_one_time_series(spark, data, caplog):
    scope = SearchScope(brands=["Rising", "Tiny"])
    assert search_brand_group_profile(spark, data, scope=scope).isEmpty()
    assert "no brand group has enough sample" in caplog.text
    (row,) = search_brand_group_profile(
        spark, data, scope=scope, label="Ours"
    ).collect()
    assert (row.search_month.month, row.brand_group, row.qcnt_000) == (3, "Ours", 4.0)


def test_ecommerce_resource_types_can_be_reported_separately(spark, data, tmp_path):
    scope = SearchScope(months=["2024-03-01"], categories=["Tea", "Coffee"])
    rows_by_group = collect_by_key(
        search_category_report(
            spark, data, scope=scope, merge_ecommerce=False, output=str(tmp_path)
        ),
        "resource_group",
    )
    assert {name: row.resource_per for name, row in rows_by_group.items()} == {
        "search_engine": 20.0,
        "marketplace": 40.0,
        "other_ecom": 40.0,
    }
    assert [row["category_qcnt_000"] for row in read_sheet(tmp_path, "volume")] == [
        "4.0"
    ]


@pytest.mark.parametrize(
    "job, options, error, message",
    [
        (
            search_brand_report,
            {"scope": SearchScope(brands=["Tiny", "tiny"])},
            DataError,
            "for brand 'tiny'$",
        ),
        (
            search_brand_share,
            {"scope": SearchScope(categories=["Coffee"])},
            DataError,
            "category 'Coffee'",
        ),
        (
            search_category_report,
            {"scope": SearchScope(categories=["Coffee"])},
            DataError,
            "any requested category",
        ),
        (
            search_demo_share,
            {"scope": SearchScope(months=["2024-02-01"])},
            DataError,
            "3 months of searches, found 2",
        ),
        (
            search_demo_profile,
            {"attribute": "height"},
            RequestError,
            "unknown attribute: height",
        ),
    ],
)
def test_invalid_requests_raise_descriptive_errors(
    spark, data, job, options, error, message
):
    with pytest.raises(error, match=message):
        job(spark, data, **options)


def test_master_brand_trend_merges_spellings_and_resets_after_missing_month(
    spark, tmp_path
):
    brands = {1: (7, "acme"), 2: (7, "Acme"), 3: (8, "Acme"), 4: (None, "Stray")}
    searches = [(1, 1), (2, 1), (2, 2), (2, 2), (2, 3), (2, 4), (4, 2)]
    data_dir = write_tables(
        tmp_path,
        search_dict=[
            {"kind": "category", "dashboard_category": "Tea", **CATEGORY},
            *[
                {
                    "kind": "brand",
                    "brand_id": brand_id,
                    "master_brand_id": master_brand_id,
                    "brand": name,
                }
                for brand_id, (master_brand_id, name) in brands.items()
            ],
        ],
        search_activity=[
            {
                "subject_id": 1,
                "search_month": date(2024, month, 1),
                "brand_id": brand_id,
                "weight": 500,
            }
            | {"resource_type": "marketplace", **CATEGORY}
            for month, brand_id in searches
        ],
    )
    assert sorted(map(tuple, search_master_brand_trend(spark, data_dir).collect())) == [
        ("Tea", 7, date(2024, 1, 1), 0.5, None, 1, ["acme"]),
        ("Tea", 7, date(2024, 2, 1), 1.5, 0.5, 2, ["Acme", "acme"]),
        ("Tea", 7, date(2024, 4, 1), 0.5, None, 1, ["Acme"]),
        ("Tea", 8, date(2024, 2, 1), 0.5, None, 1, ["Acme"]),
    ]
