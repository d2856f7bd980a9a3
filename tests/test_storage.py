from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from panelwright.errors import RequestError
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import OwnFolder, StoragePath, get_shared_folder


@pytest.fixture
def root(spark, tmp_path):
    return StoragePath(spark, str(tmp_path / "a folder"))


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "part int, value string")


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_failed_or_uncommitted_load_leaves_table_unchanged(spark, root, monkeypatch):
    table = PartTable(root, "part int, value string", ["part"])
    table.replace(rows(spark, (1, "a"), (2, "b")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "1 AS part", "if(id < 7, 'c', raise_error('lost')) AS value"
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "write_text", lambda *_: 1 / 0)
        table.replace(rows(spark, (1, "d")))
    assert collect_sorted_rows(PartTable.open(root)) == [(1, "a"), (2, "b")]

    table.replace(rows(spark, (1, "e"), (1, "e")))
    assert table.vacuum() == []
    assert collect_sorted_rows(table) == [(1, "e"), (1, "e"), (2, "b")]
    assert (len((root / "rows").names()), len((root / "index").names())) == (2, 1)


def test_superseded_loads_are_not_read(spark, root):
    table = PartTable(root, "part int, value string", ["part"], partition="part")
    table.replace(rows(spark, (1, "a"), (2, "b")))
    for value in "cdef":
        table.replace(rows(spark, (2, value)))
    assert collect_sorted_rows(table) == [(1, "a"), (2, "f")]
    assert (
        len(
            {
                file.split("load=")[1][:32]
                for file in table.read().inputFiles()
                if "load=" in file
            }
        )
        == 2
    )
    assert (
        len(
            {
                file.split("load=")[1][:32]
                for file in table.read("part = 2").inputFiles()
                if "load=" in file
            }
        )
        == 1
    )


def test_vacuum_keeps_files_written_by_other_runs(spark, root):
    PartTable(root, "part int, value string", ["part"]).replace(rows(spark, (1, "a")))
    table = PartTable.open(root)
    table.delete(rows(spark, (1, "a")).select("part"))
    skipped_dirs = table.vacuum()
    assert collect_sorted_rows(table) == []
    assert len(skipped_dirs) == 2 and all(
        StoragePath(spark, path).exists() for path in skipped_dirs
    )


def test_own_folder_refuses_to_remove_outside_paths(root):
    scratch_dir = OwnFolder.inside(root, "scratch-")
    for outside_path in (
        root,
        scratch_dir / "..",
        StoragePath(root.spark, f"{scratch_dir}-other"),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            scratch_dir.remove(outside_path)


def test_write_text_does_not_overwrite_existing_file(root):
    (root / "note").write_text("первый")
    with pytest.raises(FileExistsError):
        (root / "note").write_text("second")
    assert ((root / "note").read_text(), root.names()) == ("первый", ["note"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RequestError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
