"""A job run with a restricted scope must match the default job run on pre-filtered tables."""

import pytest

from panelwright.definitions import load_sql_definition
from panelwright.functions.dates import DateFilter
from panelwright.operators.online.contacts import WebScope
from panelwright.operators.tv.viewing import TvScope
from panelwright.registry import get_all_jobs
from panelwright.sources.schemas import TABLE_SCHEMAS
from tests.compare import assert_matches_sql, connect_duckdb

DAYS = DateFilter(
    [("2024-03-05", "2024-03-20"), ("2024-04-10", "2024-04-21")],
    [1, 2, 3, 5, 6],
    ["W", "E"],
)
DAYS_PREDICATE = (
    "(research_date BETWEEN '2024-03-05' AND '2024-03-20' OR research_date BETWEEN '2024-04-10' AND '2024-04-21') "
    "AND isodow(research_date) IN (1, 2, 3, 5, 6) "
    "AND research_date IN (SELECT research_date FROM panel_day WHERE day_type IN ('W', 'E'))"
)
SCOPE_PREDICATES = {
    "panel_day": DAYS_PREDICATE,
    "tv_airing": DAYS_PREDICATE,
    "tv_viewing": "location_code IN (1, 4) AND platform IN (1, 3) AND playback IN (0, 1, 2)",
    "web_contact": "usetype IN (1, 3) AND hour(ts) >= 9",
}
TV = TvScope(DAYS, locations=[1, 4], platforms=[1, 3], playbacks=[0, 1, 2])
WEB_SCOPE = WebScope(DAYS, hours=range(9, 24), use_types=[1, 3])
SCOPES = {
    **dict.fromkeys(
        [
            "tv_channel_figures",
            "tv_channel_group_reach",
            "tv_program_ratings",
            "tv_break_totals",
        ],
        TV,
    ),
    **dict.fromkeys(
        ["web_audience", "web_average_audience", "ad_campaign_report"], WEB_SCOPE
    ),
}


@pytest.fixture(scope="module")
def narrowed_dir(rough_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("narrowed")
    with connect_duckdb(rough_dir) as connection:
        for table in TABLE_SCHEMAS:
            filtered_rows = connection.sql(
                f"SELECT * FROM {table} WHERE {SCOPE_PREDICATES.get(table, 'true')}"
            )
            filtered_rows.write_parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("name", SCOPES)
def test_scoped_job_matches_sql_on_prefiltered_tables(
    spark, rough_dir, narrowed_dir, name
):
    job = get_all_jobs()[name]
    assert (
        assert_matches_sql(
            job.plan(spark, rough_dir, scope=SCOPES[name]),
            load_sql_definition(job),
            narrowed_dir,
        )
        > 0
    )
