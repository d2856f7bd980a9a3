import csv

import pytest

from panelwright.functions.dates import DateFilter
from panelwright.operators.lookup import EntrySearch
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.catalog.exports import ad_catalog_export, tv_schedule_export
from panelwright.plans.catalog.search import (
    attribute_value_catalog,
    media_catalog_search,
    media_rule_search,
    survey_metadata_search,
)
from tests.tables import (
    DAY,
    airing,
    collect_by_key,
    make_catalog_entry,
    make_contact,
    person,
    write_tables,
)

# Synthetic names that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_NAMES = [
    'a, "b"',
    " padded ",
    "one\ntwo",
    "one\r\ntwo\r",
    "tab\there",
    "back\\slash\\",
    '"',
    '""',
    "#first",
    "null",
    "Ёлка 😀 ਊ",
    " ",
    "\0zero",
]


@pytest.mark.parametrize("separator, encoding", [(",", "UTF-16"), (";", "UTF-8")])
def test_ad_catalog_export_round_trips(spark, tmp_path, separator, encoding):
    ads = [
        make_catalog_entry(2**62 + i, "ad", name, agency=name, brand="")
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    data_dir = write_tables(
        tmp_path, media_catalog=[*ads, make_catalog_entry(1, "channel", "TV")]
    )
    result_df = ad_catalog_export(
        spark,
        data_dir,
        separator=separator,
        encoding=encoding,
        rows_per_file=5,
        output=str(tmp_path / "out"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (str(ad["object_id"]), ad["agency"], None, None, ad["agency"]) for ad in ads
    ]

    names = []
    for path in sorted((tmp_path / "out" / "ads").glob("*.csv")):
        with path.open(encoding=encoding, newline="") as csv_file:
            rows = list(csv.DictReader(csv_file, delimiter=separator))
        assert len(rows) <= 5
        names += [row["ad_name"] for row in rows]
    assert names == EDGE_CASE_NAMES


def test_schedule_export_round_trips_and_writes_filter_conditions(spark, tmp_path):
    airings = [
        airing(i, "program", 1, "25:30", "29:00", title=title)
        for i, title in enumerate(EDGE_CASE_NAMES)
    ]
    airings.append(airing(99, "spot", 1, "05:00", "05:00:30", program_airing_id=0))
    scope = TvScope(DateFilter([(DAY, DAY)]))
    result = collect_by_key(
        tv_schedule_export(
            spark,
            write_tables(tmp_path, tv_airing=airings),
            scope=scope,
            output=str(tmp_path / "out"),
        ),
        "airing_id",
    )
    assert [row.title for _, row in sorted(result.items())] == [
        *EDGE_CASE_NAMES,
        EDGE_CASE_NAMES[0],
    ]
    assert tuple(map(str, result[0]))[4:] == (
        "04.03.2024",
        "25:30:00",
        "29:00:00",
        "253000",
        "2024-03-05 01:30:00",
        "1",
    )
    (conditions_path,) = (tmp_path / "out" / "conditions").glob("*.csv")
    assert "2024-03-04" in conditions_path.read_text()


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    names = ["b ЁЖ", "a ёж", "C Ёж", "100% off", "1000 off"]
    products = [
        make_catalog_entry(
            i, "product", name, holding="Ёж", rules=[{"host": f"s{i}.example"}]
        )
        for i, name in enumerate(names)
    ]
    questions = [
        {"entry_id": i, "kind": "property", "sys_name": name}
        for i, name in enumerate(["TV_FREQ", "tv_freq"])
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        media_catalog=products,
        survey_dict=questions,
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"texts": ["ёЖ"], "offset": 1, "limit": 1}, [("a ёж", 2)]),
        ({"texts": ["100%"]}, [("100% off", 1)]),
        ({"ids": [4, 0]}, [("1000 off", 1), ("b ЁЖ", 2)]),
    ],
)
def test_catalog_search_on_single_level(spark, catalog, options, expected):
    matches_df = media_catalog_search(spark, catalog, level="object_name", **options)
    assert (
        sorted((row.match_name, row.place) for row in matches_df.collect()) == expected
    )


def test_rule_search_matches_host(spark, catalog):
    assert [
        row.object_name
        for row in media_rule_search(spark, catalog, texts=["S2.EX"]).collect()
    ] == ["C Ёж"]


def test_survey_search_is_case_sensitive_and_context_is_optional(spark, catalog):
    matches_df = survey_metadata_search(
        spark, catalog, searches=[EntrySearch("property", {"sys_name": "^TV"})]
    )
    assert [tuple(row) for row in matches_df.collect()] == [
        (0, None, "property", "TV_FREQ", None)
    ]


def test_attribute_values_are_counted_per_table_and_per_nested_product(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        panel_day=[
            person(1, 1, city="North"),
            person(2, 1, city="North"),
            person(3, 1),
        ],
        tv_airing=[
            airing(
                1,
                "spot",
                1,
                "19:00",
                "19:01",
                products=[{"brand": "Acme"}, {"brand": "Acme"}, None],
            )
        ],
        web_contact=[make_contact(1, 1, 1, "10:00:00", city="North")],
    )
    assert sorted(
        map(
            tuple,
            attribute_value_catalog(
                spark, data_dir, attributes=["city", "brand"]
            ).collect(),
        )
    ) == [
        ("panel_day", "city", "North", 2),
        ("tv_airing", "brand", "Acme", 2),
        ("web_contact", "city", "North", 1),
    ]
    assert [
        row.attribute_value
        for row in attribute_value_catalog(spark, data_dir, texts=["acm"]).collect()
    ] == ["Acme"]
