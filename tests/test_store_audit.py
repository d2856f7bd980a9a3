"""Tests for the load log and for auditing stores with deliberately corrupted files."""

import shutil

import pyarrow.parquet as pq
import pytest
from panelwright.plans.inputs import open_deliveries
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import StoragePath
from panelwright.sources.survey_store import SurveyStore
from tests.archives import answers, make_delivery, tarball
from tests.tables import collect_by_key, write_tables


def test_load_log_records_committed_loads_without_rereading_output(
    spark, tmp_path, monkeypatch
):
    store = SurveyStore(StoragePath(spark, str(tmp_path / "store")))

    def load_delivery(file_id, members):
        files = [
            make_delivery(file_id, "project-1.tar.gz", tarball(members), day=file_id)
        ]
        store.load(
            open_deliveries(
                spark, write_tables(tmp_path / str(file_id), delivery_file=files)
            )
        )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    assert store.load_log().collect() == []
    monkeypatch.setattr(PartTable, "rows_in", raise_interrupted)
    load_delivery(1, answers(1, "a", "b", "c"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartTable, "commit_load", raise_interrupted)
        load_delivery(2, answers(1, "never", "seen"))
    load_delivery(3, answers(1, "d") | answers(2, "e"))
    log_entries = collect_by_key(
        store.load_log().drop("table_name", "delivered_at"), "project_id", "load_no"
    )
    assert {key: row[2:] for key, row in log_entries.items()} == {
        (1, 1): (1, 3, 0, 3, 3, False),
        (1, 2): (3, 1, 3, 1, -2, False),
        (2, 2): (3, 1, 0, 1, 1, False),
    }
