"""Tests for sparse wide sheets, verified against the dense pivot, Python's CSV reader and a write/read round trip."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelwright.errors import DataError, RequestError
from panelwright.operators.reshape import pivot_report
from panelwright.plans.catalog.exports import tv_placement_sheet, wide_sheet_export
from panelwright.sources import wide_sheet
from panelwright.sources.delimited import TextFormat
from panelwright.sources.storage import StoragePath
from panelwright.sources.wide_sheet import WideSheet
from tests.compare import assert_same_rows
from tests.tables import airing, write_tables

# Synthetic values that exercise quoting, escaping and encoding in delimited text.
EDGE_CASE_STRINGS = [
    "plain",
    " padded ",
    "tab\tbed",
    "com,ma",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#",
    "Ёж 😀",
]


def read_csv_bytes(directory):
    return [path.read_bytes() for path in sorted(directory.glob("*.csv"))]


def parse_csv(content, text_format):
    return list(
        csv.reader(
            io.StringIO(content.decode(text_format.encoding), newline=""),
            delimiter=text_format.separator,
        )
    )


@pytest.mark.parametrize(
    ("measures", "fill", "text"),
    [
        (["share"], None, TextFormat()),
        (["share", "people"], 0.0, TextFormat(";", "UTF-16", rows_per_file=2)),
        (["remark"], "-", TextFormat("\t")),
    ],
)
def test_small_sheet_matches_dense_pivot_byte_for_byte(
    spark, tmp_path, measures, fill, text
):
    rng = random.Random(1)
    cells = [
        (
            row_key,
            date(2024, 3, 1),
            heading,
            rng.choice([None, 1e-9, 2.5]),
            2**62,
            rng.choice(EDGE_CASE_STRINGS),
        )
        for row_key in (None, *EDGE_CASE_STRINGS)
        for heading in rng.sample([None, *EDGE_CASE_STRINGS], 4)
    ]
    schema = (
        "row string, day date, heading string, share double, people long, remark string"
    )
    report_df = spark.createDataFrame(cells, schema)
    row_key_cols = ["day", "row"]
    sort_order = [F.desc("row")]
    text.write(
        pivot_report(
            report_df, row_key_cols, "heading", measures, fill=fill, order=sort_order
        ),
        str(tmp_path / "dense"),
    )
    sheet = WideSheet(
        report_df, row_key_cols, ["heading"], measures, fill=fill, order=sort_order
    )
    sheet.write(StoragePath(spark, str(tmp_path / "sparse")), text)
    assert (
        read_csv_bytes(tmp_path / "sparse") == read_csv_bytes(tmp_path / "dense") != []
    )


def test_25000_headings_round_trip_without_dense_pivot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_sheet, "FIELDS_PER_FILE", 1_000_000)
    cells_df = spark.range(50_000).selectExpr(
        "id % 101 AS line", "id * 7 % 25000 AS slot", "id AS figure"
    )
    cells_df.write.parquet(str(tmp_path / "long"))
    options = {
        "lines": ["line"],
        "headings": ["slot"],
        "values": ["figure"],
        "output": str(tmp_path / "out"),
    }
    round_trip_df = wide_sheet_export(spark, str(tmp_path / "long"), **options)
    expected = {
        (str(i % 101), str(i * 7 % 25000), i * 7 % 25000 + 1, str(i))
        for i in range(50_000)
    }
    assert sorted(map(tuple, round_trip_df.collect())) == sorted(expected)

    parsed_files = [
        parse_csv(content, TextFormat())
        for content in read_csv_bytes(tmp_path / "out" / "sheet")
    ]
    assert len(parsed_files) >= 3 and all(
        rows[0] == ["line", *map(str, range(25_000))] for rows in parsed_files
    )
    assert [(int(row[0]), len(row)) for rows in parsed_files for row in rows[1:]] == [
        (i, 25_001) for i in range(101)
    ]


def test_pages_repeat_row_keys_and_continue_column_numbering(spark, tmp_path):
    report_df = spark.range(7).selectExpr(
        "id % 2 AS line", "id AS slot", "id + 1 AS one", "id * 10 AS other"
    )
    sheet = WideSheet(
        report_df, ["line"], ["slot"], ["one", "other"], fill=0, columns=7
    )
    output_dir = StoragePath(spark, str(tmp_path / "sheet"))
    sheet.write(output_dir, TextFormat())
    assert read_csv_bytes(tmp_path / "sheet.3") == [
        b"line,6 one,6 other\n0,7,60\n1,0,0\n"
    ]
    assert sorted(
        row.place for row in sheet.read(output_dir, TextFormat()).collect()
    ) == [1, *range(3, 15)]


def test_explicit_headings_are_kept_when_empty_and_duplicate_cells_do_not_shift_columns(
    spark, tmp_path
):
    report_df = spark.createDataFrame(
        [("r", "a", 1), ("r", "a", 1), ("s", "x", 2)],
        "row string, key string, value int",
    )
    for name, df in {"some": report_df, "none": report_df.where("false")}.items():
        sheet = WideSheet(df, ["row"], ["key"], ["value"], ["b", "a", "c"])
        sheet.write(StoragePath(spark, str(tmp_path / name)), TextFormat())
    assert read_csv_bytes(tmp_path / "some") == [b"row,b,a,c\nr,,1,\ns,,,\n"]
    assert read_csv_bytes(tmp_path / "none") == [b"row,b,a,c\n"]


def test_export_rejects_ambiguous_cells_and_too_many_headings(
    spark, tmp_path, monkeypatch
):
    spark.range(6).selectExpr("id % 3 AS slot", "id").write.parquet(
        report_path := str(tmp_path / "long")
    )
    with pytest.raises(RequestError, match="several rows for the cell"):
        wide_sheet_export(spark, report_path, headings=["slot"], values=["id"])
    assert (
        wide_sheet_export(spark, report_path, headings=["id"], values=["slot"]).count()
        == 6
    )
    monkeypatch.setattr(wide_sheet, "MAX_HEADINGS", 5)
    with pytest.raises(DataError, match="more than 5 headings"):
        wide_sheet_export(spark, report_path, headings=["id"], values=["slot"])


def test_placement_sheet_deduplicates_spots_per_row_and_sorts_channels_numerically(
    spark, tmp_path
):
    def make_spot(airing_id, channel_id, start, end, *products, status="R"):
        return airing(
            airing_id,
            "spot",
            channel_id,
            start,
            end,
            issue_status=status,
            products=list(products),
        )

    tea_product = {"brand": ' "Чай"\t\n'}
    spots = [
        make_spot(
            1,
            10,
            "05:59:50",
            "06:00:20",
            tea_product,
            tea_product | {"model": ""},
            None,
        ),
        make_spot(2, 10, "05:00:00", "05:00:10", tea_product, {}),
        make_spot(3, 9, "05:00:00", "05:00:05", tea_product),
        make_spot(4, 9, "28:00:00", "28:00:15", {"brand": ""}),
        make_spot(5, 1, "07:00:00", "07:00:10", None),
        make_spot(6, 2, "07:00:00", "07:00:10", tea_product, status="V"),
    ]
    cells_df = tv_placement_sheet(
        spark,
        write_tables(tmp_path / "in", tv_airing=spots),
        output=str(tmp_path / "out"),
    )
    assert_same_rows(
        cells_df.drop("category", "advertiser", "model").collect(),
        [
            (tea_product["brand"], "2024-03-04 05h 9", 1, 5),
            (tea_product["brand"], "2024-03-04 05h 10", 2, 40),
            (None, "2024-03-04 05h 10", 2, 10),
            (None, "2024-03-04 28h 9", 3, 15),
        ],
    )
    assert read_csv_bytes(tmp_path / "out" / "conditions")
    assert tv_placement_sheet(spark, write_tables(tmp_path / "empty")).collect() == []
