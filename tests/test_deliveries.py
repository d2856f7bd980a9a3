import csv
import io
import re
import shutil
from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.errors import DataError
from panelwright.plans.deliveries.search import (
    search_archive_brand_share,
    search_archive_load,
)
from panelwright.plans.inputs import open_deliveries
from panelwright.sources import unpack
from panelwright.sources.storage import StoragePath
from panelwright.sources.survey_store import SurveyStore
from tests.archives import answers, make_delivery, tarball, unpack_deliveries, zipped
from tests.compare import assert_same_rows
from tests.tables import write_tables

ACTIVITY_HEADER = "Category1ID,Category2ID,Category3ID,SubjectID,BrandID,ResourceType,Weight,Month\r\n"


def activity(month, *subject_ids):
    return {
        f"activity_{month}_1.csv": ACTIVITY_HEADER
        + "".join(
            f"1,2,3,{subject_id},7,marketplace,500,{month}\r\n"
            for subject_id in subject_ids
        )
    }


def get_latest_extracts(data_dir):
    return {
        name.rpartition("/")[2].lower(): records
        for file in unpack_deliveries(data_dir)
        if file["file_name"].endswith(".zip")
        for name, records in (file["members"] or {}).items()
    }


def test_search_load_keeps_latest_version_of_each_extract(spark, rough_dir):
    rows_by_kind_month = defaultdict(list)
    for extract, records in get_latest_extracts(rough_dir).items():
        for row in records if extract.startswith(("activity", "socdem")) else []:
            rows_by_kind_month[
                extract.partition("_")[0], date.fromisoformat(row["month"])
            ].append(row | {"extract": extract})
    expected = [
        (
            *key,
            len({row["extract"] for row in rows}),
            len(rows),
            len({row["subjectid"] for row in rows}),
            (
                sum(float(row["weight"] or 0) for row in rows)
                if key[0] == "activity"
                else None
            ),
        )
        for key, rows in rows_by_kind_month.items()
    ]
    assert_same_rows(search_archive_load(spark, rough_dir).collect(), expected)


def test_brand_shares_from_archives(spark, rough_dir):
    def load_latest_lookup(kind):
        readable_files = [
            file
            for file in unpack_deliveries(rough_dir)
            if file["file_name"].startswith(kind) and file["members"]
        ]
        return max(
            readable_files, key=lambda file: (file["file_name"], file["file_id"])
        )["members"][f"{kind}.csv"]

    def get_category_key(row):
        return row["category1id"], row["category2id"], row["category3id"]

    brands = {row["brandid"]: row["brand"] for row in load_latest_lookup("brand_dict")}
    categories = {
        get_category_key(row): row["dashboardcategory"]
        for row in load_latest_lookup("cat_dict")
    }
    volumes = defaultdict(Counter)
    for extract, records in get_latest_extracts(rough_dir).items():
        for row in records if extract.startswith("activity") else []:
            if (brand := brands.get(row["brandid"])) and (
                category := categories.get(get_category_key(row))
            ):
                volumes[date.fromisoformat(row["month"]), category][brand] += float(
                    row["weight"] or 0
                )
    expected = [
        (
            *key,
            brand,
            volume / 1000,
            int(1000 * volume / brand_volumes.total() + 0.5) / 10,
        )
        for key, brand_volumes in volumes.items()
        for brand, volume in brand_volumes.items()
    ]
    assert_same_rows(search_archive_brand_share(spark, rough_dir).collect(), expected)


def test_malformed_csv_member_raises_instead_of_reading_as_empty():
    payload = tarball({"table.csv.gz": "first,second\n1,2\n3\n"})
    with pytest.raises(ValueError, match="table.csv.gz is not well-formed CSV"):
        unpack.describe(payload, re.compile("table"))


@given(st.data(), st.sampled_from([tarball, zipped]))
@settings(deadline=None, database=None, max_examples=500)
def test_corrupt_archive_is_skipped_or_read_in_full(data, build_archive):
    name = "table.csv.gz" if build_archive is tarball else "table.csv"
    payload = build_archive(
        {name: "first,second\n" + "".join(f"{i},{i * i}\n" for i in range(30))}
    )
    offset = data.draw(st.integers(0, len(payload)))
    corrupted = (
        payload[:offset]
        + data.draw(st.binary(max_size=2))
        + payload[offset + data.draw(st.integers(0, 3)) :]
    )
    assert all(
        member["records"] in (0, 30)
        for member in unpack.describe(corrupted, re.compile(f"^{name}$"))["members"]
    )


def test_purge_deletes_files_without_rewriting_other_partitions(spark, tmp_path):
    members = (
        answers(1, "a") | answers(2, "b") | answers(3, "c", "d") | answers(4, "e", "f")
    )
    data_dir = write_tables(
        tmp_path, delivery_file=[make_delivery(1, "project-1.tar.gz", tarball(members))]
    )
    store = SurveyStore(StoragePath(spark, str(tmp_path / "store")))
    store.load(open_deliveries(spark, data_dir))
    retained_files = set(
        (tmp_path / "store").glob("answer/rows/*/project_id=[24]/*.parquet")
    )
    for _ in range(2):
        store.purge(spark.createDataFrame([(1,), (3,), (99,)], "project_id long"))
        assert set((tmp_path / "store").glob("*/rows/**/*.parquet")) == retained_files
    assert sorted(
        row.answer for row in store.survey(None).answers.where("NOT is_boost").collect()
    ) == ["b", "e", "f"]


def test_search_load_applies_lookback_and_overwrites_extract_with_empty_version(
    spark, tmp_path
):
    def load_and_count_by_month(name, files, **options):
        result_df = search_archive_load(
            spark,
            write_tables(tmp_path / name, delivery_file=files),
            target=str(tmp_path / "store"),
            **options,
        )
        return {row.search_month.month: row.row_count for row in result_df.collect()}

    files = [
        make_delivery(
            month, "activity.zip", zipped(activity(f"2025-0{month}-01", 1, 1))
        )
        for month in (1, 2, 3, 4)
    ]
    assert load_and_count_by_month("first", files, months=["2025-04-01"]) == {
        2: 2,
        3: 2,
        4: 2,
    }
    files.append(
        make_delivery(
            9,
            "ACTIVITY.ZIP",
            zipped({"again/ACTIVITY_2025-03-01_1.CSV": ACTIVITY_HEADER}),
            day=2,
        )
    )
    assert load_and_count_by_month("later", files) == {1: 2, 2: 2, 4: 2}


@given(st.lists(st.tuples(st.text(), st.text()), max_size=5))
@settings(deadline=None, database=None)
def test_arbitrary_text_round_trips_through_archive(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("First", "second"), *rows])
    payload = tarball({"table.csv.gz": buffer.getvalue()})
    member_infos = unpack.describe(payload, re.compile("table"))["members"]
    assert member_infos[0]["records"] == len(rows)
    members = unpack.fetch_members(payload, 0, member_infos)
    actual = [
        row
        for batch in unpack.records(next(members), ["second", "first"])
        for row in batch.to_pylist()
    ]
    assert actual == [
        {"first": first or None, "second": second or None} for first, second in rows
    ]


def test_error_lists_missing_archive_types(spark, tmp_path):
    # The second archive has a synthetic, deliberately corrupt payload.
    files = [
        make_delivery(1, "activity.zip", zipped(activity("2025-01-01", 1))),
        make_delivery(2, "cat_dict-1.zip", b"PK broken"),
    ]
    with pytest.raises(DataError, match="delivered: brand_dict, cat_dict$"):
        search_archive_brand_share(spark, write_tables(tmp_path, delivery_file=files))
