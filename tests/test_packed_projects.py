"""Test survey stores in which many small projects share data files."""

import pyarrow.parquet as pq
import pytest
from panelwright.operators import survey
from panelwright.plans.inputs import open_deliveries
from panelwright.sources.storage import StoragePath
from panelwright.sources.survey_store import SurveyStore
from panelwright.streaming import folding
from panelwright.streaming.deliveries import survey_delivery_stream
from tests.archives import answers, make_delivery, tarball
from tests.compare import assert_same_rows
from tests.tables import write_tables

PROJECT_IDS = range(1, 301)


def archive(file_id, project_ids, *answer_texts):
    members = {
        name: text
        for project_id in project_ids
        for name, text in answers(project_id, *answer_texts).items()
    }
    return make_delivery(file_id, "projects.tar.gz", tarball(members), day=file_id)


def load_store(spark, tmp_path, *files):
    store = SurveyStore(StoragePath(spark, str(tmp_path / "store")))
    for file in files:
        store.load(
            open_deliveries(
                spark,
                write_tables(tmp_path / str(file["file_id"]), delivery_file=[file]),
            )
        )
    return store


def list_data_files(tmp_path):
    return [
        file
        for file in (tmp_path / "store").glob("*/rows/**/*.parquet")
        if pq.read_metadata(file).num_rows
    ]


def collect_stored_answers(store):
    return sorted(map(tuple, store.rows().select("project_id", "answer").collect()))


def test_purge_deletes_current_and_superseded_rows_from_shared_files(spark, tmp_path):
    store = load_store(
        spark, tmp_path, archive(1, PROJECT_IDS, "old"), archive(2, [1, 3], "new")
    )
    assert collect_stored_answers(store) == [
        (project_id, "new" if project_id in (1, 3) else "old")
        for project_id in PROJECT_IDS
    ]
    for project_id in (1, 2, 2):
        store.purge(spark.createDataFrame([(project_id,)], "project_id long"))
        (shared_file,) = (
            file
            for file in list_data_files(tmp_path)
            if file.parent.name != "project_id=3"
        )
        assert (
            project_id
            not in pq.ParquetFile(shared_file).read()["project_id"].to_pylist()
        )
    assert collect_stored_answers(store) == [
        (3, "new"),
        *((project_id, "old") for project_id in PROJECT_IDS[3:]),
    ]
    assert (
        store.deliveries().where("file_id = 1 AND written_rows = 1").count()
        == len(PROJECT_IDS) - 3
    )


def test_stream_writes_few_files_and_compacts_mostly_superseded_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folding, "BATCHES_PER_VACUUM", 2)
    data = write_tables(
        tmp_path,
        delivery_file=[
            archive(1, PROJECT_IDS, "a"),
            archive(2, PROJECT_IDS[:200], "b", "c"),
        ],
    )
    expected = [
        ("answer", project_id, *((2, 2) if project_id <= 200 else (1, 1)))
        for project_id in PROJECT_IDS
    ]
    assert_same_rows(
        survey_delivery_stream(spark, data, target=str(tmp_path / "store")).collect(),
        expected,
    )
    assert sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)
    ) == [100, 400]
