"""Streaming tests: restarts after every file, crashes between batch write and commit, and out-of-order rows."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelwright.sources.part_table import PartTable
from panelwright.streaming import folding
from panelwright.streaming.contacts import (
    counter_hits_stream,
    web_daily_reach_stream,
    web_sessions_stream,
)
from panelwright.streaming.deliveries import survey_delivery_stream
from panelwright.streaming.ratings import tv_consolidated_ratings_upsert
from tests.archives import answers, make_delivery, read_project_files, tarball
from tests.compare import assert_same_rows
from tests.tables import (
    DAY,
    make_catalog_entry,
    make_contact,
    person,
    session,
    write_rows,
    write_tables,
)

OLD_DATE = DAY - timedelta(days=400)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that adds a source file, runs the job until it has caught up, and returns its output rows."""
    monkeypatch.setattr(folding, "BATCHES_PER_VACUUM", 2)
    data_dir = write_tables(
        tmp_path / "tables",
        panel_day=[person(1, 864_000), person(2, 136_000), person(3, 5, age=11)],
        media_catalog=[make_catalog_entry(1, "product", "Site", resource_name="News")],
    )

    def run_job(job, table, rows, crash=False, **options):
        if rows:
            write_rows(
                tmp_path / "source" / f"{len(list(tmp_path.glob('source/*')))}.parquet",
                table,
                rows,
            )
        with monkeypatch.context() as patch:
            if crash:
                original_commit = PartTable.commit_load
                patch.setattr(
                    PartTable,
                    "commit_load",
                    lambda *args, **kwargs: original_commit(*args, **kwargs).crash,
                )
            result_df = job(
                spark,
                data_dir,
                source=str(tmp_path / "source"),
                target=str(tmp_path / "target"),
                **options,
            )
        return sorted(map(tuple, result_df.collect()))

    def run_with_optional_crash(job, table, rows, crash=False, **options):
        if crash:
            with pytest.raises(StreamingQueryException):
                run_job(job, table, rows, crash=True, **options)
        return run_job(job, table, [] if crash else rows, **options)

    return run_with_optional_crash


def make_ad_contact(contact_id, day=DAY):
    return make_contact(contact_id, None, None, "10:00:00", day, side="ad")


def test_late_hits_are_deduplicated_without_state_store(feed, tmp_path):
    def ingest_and_count(rows, crash=False):
        return [
            (row[0], row[-1])
            for row in feed(counter_hits_stream, "web_contact", rows, crash)
        ]

    assert ingest_and_count([make_ad_contact(1), make_ad_contact(1)]) == [(DAY, 1)]
    assert ingest_and_count(
        [make_ad_contact(1), make_ad_contact(2), make_ad_contact(3, OLD_DATE)],
        crash=True,
    ) == [(OLD_DATE, 1), (DAY, 2)]
    assert ingest_and_count([make_ad_contact(2), make_ad_contact(3, OLD_DATE)]) == [
        (OLD_DATE, 1),
        (DAY, 2),
    ]
    assert not (tmp_path / "target" / "checkpoint" / "state").exists()


def test_crash_between_recording_ids_and_updating_counts_loses_no_hits(
    feed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartTable, "replace", lambda *_, **__: 1 / 0)
        feed(
            counter_hits_stream, "web_contact", [make_ad_contact(1), make_ad_contact(2)]
        )
    assert (
        feed(
            counter_hits_stream, "web_contact", [make_ad_contact(2), make_ad_contact(3)]
        )[0][-1]
        == 3
    )


def test_batch_reads_only_affected_date_partitions(feed, tmp_path):
    feed(
        counter_hits_stream,
        "web_contact",
        [make_ad_contact(1), make_ad_contact(2, OLD_DATE)],
    )
    (old_partition,) = (tmp_path / "target" / "seen").glob(f"research_date={OLD_DATE}")
    # Add a deliberately corrupt file so that any read of this partition fails.
    (old_partition / "broken.parquet").write_bytes(b"not Parquet")
    assert [
        row[-1]
        for row in feed(
            counter_hits_stream, "web_contact", [make_ad_contact(1), make_ad_contact(3)]
        )
    ] == [1, 2]


def test_backlog_is_processed_in_bounded_batches(feed, tmp_path, monkeypatch):
    monkeypatch.setattr("panelwright.streaming.feed.BATCH_BYTES", 1)
    write_rows(
        tmp_path / "source" / "first.parquet", "web_contact", [make_ad_contact(1)]
    )
    assert (
        feed(
            counter_hits_stream, "web_contact", [make_ad_contact(1), make_ad_contact(2)]
        )[0][-1]
        == 2
    )
    assert (
        len(list((tmp_path / "target" / "checkpoint" / "commits").glob("[0-9]*"))) == 2
    )


def test_late_view_rewrites_only_its_respondent_bucket(feed, tmp_path):
    feed(
        web_sessions_stream,
        "web_contact",
        [make_contact(resp_id, resp_id, 1, "10:00:00") for resp_id in range(100)],
    )
    existing_files = set(
        (tmp_path / "target" / "sessions" / "rows").glob("*/*/*.parquet")
    )
    assert (
        len(
            feed(
                web_sessions_stream,
                "web_contact",
                [make_contact(100, 7, 1, "10:10:00")],
            )
        )
        == 100
    )
    new_files = (
        set((tmp_path / "target" / "sessions" / "rows").glob("*/*/*.parquet"))
        - existing_files
    )
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3


def test_visitors_are_deduplicated_across_batches(feed):
    first_batch = [make_contact(1, 1, 1, "10:00:00"), make_contact(2, 3, 1, "10:00:00")]
    assert_same_rows(
        feed(web_daily_reach_stream, "web_contact", first_batch),
        [(DAY, "News", 1, 864.0, 86.4)],
    )
    second_batch = [
        make_contact(3, 1, 1, "09:00:00"),
        make_contact(4, 2, 1, "09:00:00"),
        make_contact(5, 2, 1, "09:00:00", OLD_DATE),
    ]
    assert_same_rows(
        feed(web_daily_reach_stream, "web_contact", second_batch, crash=True),
        [(DAY, "News", 2, 1000.0, 100.0)],
    )


def test_late_view_merges_two_sessions(feed):
    views = [
        make_contact(1, 1, 1, "10:00:00", duration_s=5),
        make_contact(2, 1, 1, "11:00:00", duration_s=-1),
    ]
    assert len(feed(web_sessions_stream, "web_contact", views)) == 2
    late_view = make_contact(
        3, 1, 1, "10:30:00", duration_s=7, received_at=datetime(2024, 3, 14, 10, 30)
    )
    too_late_view = make_contact(
        4, 1, 1, "11:10:00", received_at=datetime(2024, 3, 14, 11, 11)
    )
    assert feed(
        web_sessions_stream,
        "web_contact",
        [views[0], late_view, too_late_view],
        crash=True,
    ) == [(1, "News", datetime(2024, 3, 4, 10), datetime(2024, 3, 4, 11), 3, 12)]


def test_late_session_adds_only_non_overlapping_seconds(feed):
    first_batch = [
        session(1, 7, "19:00:00", "19:00:50"),
        session(1, 8, "20:00:00", "20:01:40"),
    ]
    unchanged_row = (DAY, 8, 1.0, 1.0, 864.0)
    assert_same_rows(
        feed(tv_consolidated_ratings_upsert, "tv_viewing", first_batch),
        [(DAY, 7, 0.5, 0.5, 0.0), unchanged_row],
    )
    late_batch = [
        session(1, 7, "19:00:40", "19:01:40", received_on=DAY + timedelta(days=20))
    ]
    assert_same_rows(
        feed(tv_consolidated_ratings_upsert, "tv_viewing", late_batch, crash=True),
        [(DAY, 7, 1.0, 0.5, 864.0), unchanged_row],
    )


def test_out_of_order_delivery_does_not_overwrite_newer_data(feed):
    newer_delivery = make_delivery(
        2, "project-1.tar.gz", tarball(answers(1, "a")), day=2
    )
    older_delivery = make_delivery(
        3,
        "project-1.tar.gz",
        tarball(answers(1, "b", "c") | answers(2, "d", "e")),
        day=1,
    )
    assert feed(survey_delivery_stream, "delivery_file", [newer_delivery]) == [
        ("answer", 1, 2, 1)
    ]
    assert feed(
        survey_delivery_stream, "delivery_file", [older_delivery], crash=True
    ) == [("answer", 1, 2, 1), ("answer", 2, 3, 2)]


def test_delivery_replay_keeps_latest_and_is_idempotent(spark, rough_dir, tmp_path):
    latest_deliveries = {
        (table, project): (file_id, len(rows))
        for file_id, table, project, rows in read_project_files(rough_dir)
        if rows
    }
    for _ in range(2):
        result_df = survey_delivery_stream(
            spark, rough_dir, target=str(tmp_path), batches=3
        )
        assert_same_rows(
            result_df.collect(),
            [(*key, *value) for key, value in latest_deliveries.items()],
        )
        assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3
