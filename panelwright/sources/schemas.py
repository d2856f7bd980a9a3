"""Explicit schemas for the input tables. IDs are 64-bit integers and are never cast to double."""

ANSWER_COLUMNS = (
    "project_id bigint, resp_id bigint, property_id bigint, property_option_id bigint, "
    "category_id bigint, brand_id bigint, answer string"
)

TABLE_SCHEMAS = {
    "survey_dict": (
        "entry_id bigint, kind string, sys_name string, entry_text string, entry_text_eng string, "
        "parent_id bigint, category_id bigint, sort_order int, dt_begin date, dt_end date"
    ),
    "survey_answer": f"{ANSWER_COLUMNS}, is_boost boolean",
    "survey_weight": "project_id bigint, resp_id bigint, weight double",
    "search_dict": (
        "kind string, master_brand_id bigint, brand_id bigint, brand string, "
        "category1_id bigint, category2_id bigint, category3_id bigint, "
        "category1 string, category2 string, category3 string, dashboard_category string"
    ),
    "search_activity": (
        "subject_id bigint, search_month date, category1_id bigint, category2_id bigint, "
        "category3_id bigint, brand_id bigint, resource_type string, weight double"
    ),
    "search_socdem": (
        "subject_id bigint, search_month date, sex string, age_group string, income string, region string"
    ),
    "delivery_file": "file_id bigint, file_name string, delivered_at timestamp_ntz, payload binary",
    "media_catalog": (
        "object_id bigint, kind string, object_name string, holding string, themes array<string>, "
        "is_thematic boolean, city string, buying_audience struct<sex: int, age_from: int, age_to: int>, "
        "resource_name string, rules array<struct<host: string, path_pattern: string, app_code: string, "
        "date_from: date, date_to: date, priority: int>>, "
        "agency string, advertiser string, brand string, campaign string, ad_network string"
    ),
    "panel_day": (
        "resp_id bigint, research_date date, day_type string, household_id bigint, weight double, "
        "household_weight double, sex int, age int, education string, income_group string, "
        "region string, city string"
    ),
    "tv_viewing": (
        "resp_id bigint, research_date date, channel_id bigint, start_s int, end_s int, "
        "location_code int, platform int, playback int, received_on date"
    ),
    "tv_airing": (
        "airing_id bigint, kind string, research_date date, channel_id bigint, start_s int, end_s int, "
        "program_airing_id bigint, break_airing_id bigint, program_id bigint, title string, genre string, "
        "break_content string, distribution string, pricing string, issue_status string, "
        "duration_rule string, expected_s int, cost_min_rub decimal(18,2), cost_min_usd decimal(18,2), "
        "cost_grp_rub decimal(18,2), cost_grp_usd decimal(18,2), "
        "products array<struct<advertiser: string, brand: string, model: string, category: string>>"
    ),
    "web_contact": (
        "contact_id bigint, ts timestamp_ntz, received_at timestamp_ntz, side string, resp_id bigint, "
        "object_id bigint, usetype int, duration_s int, url string, app_code string, tag_name string, "
        "partner string, area_type string, country string, province string, city string, device string"
    ),
}
