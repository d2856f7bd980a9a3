"""Open the input tables for each type of study."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators.online.contacts import WebDataset, WebScope
from panelwright.operators.search import SearchLog
from panelwright.operators.survey import Survey
from panelwright.operators.tv.airing_log import AiringLog
from panelwright.operators.tv.viewing import Television, TvScope
from panelwright.sources.archives import read_delivery_folder
from panelwright.sources.panel_store import PANEL_TABLES, PanelStore
from panelwright.sources.part_table import PartTable
from panelwright.sources.search_store import SearchStore
from panelwright.sources.storage import StoragePath
from panelwright.sources.survey_dictionaries import DictionaryStore
from panelwright.sources.survey_store import SurveyStore
from panelwright.sources.tables import LazyDataFrame, compute_files_version, read_table

TV_TABLES = ("tv_viewing", "panel_day", "media_catalog", "tv_airing")
WEB_TABLES = ("web_contact", "panel_day", "media_catalog")


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder or panel store. Tables not in the store are read from its source folder."""
    folder = StoragePath(spark, str(data_dir))
    if not PanelStore.exists_in(folder):
        return read_table(spark, data_dir, name)
    store = PanelStore(folder)
    return (
        store.table(name)
        if name in PANEL_TABLES
        else read_table(spark, store.home_of(name), name)
    )


def compute_input_version(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> int | None:
    """Return a fingerprint that changes whenever a data file of any of the given tables changes."""
    folder = StoragePath(spark, str(data_dir))
    get_table_dir = (
        PanelStore(folder).home_of
        if PanelStore.exists_in(folder)
        else lambda name: data_dir
    )
    return compute_files_version(
        spark, [f"{get_table_dir(name)}/{name}.parquet" for name in table_names]
    )


def open_survey(spark: SparkSession, data_dir: str) -> Survey:
    """Open the survey tables, falling back to the survey store in the same folder if they are absent.

    A ``survey_dict`` table takes precedence over the store's dictionaries because only it has wave metadata.
    """
    folder = StoragePath(spark, str(data_dir))
    if (
        not PartTable.exists_in(folder / "answer")
        or (folder / "survey_answer.parquet").exists()
    ):
        return Survey(
            *_read(spark, data_dir, "survey_answer", "survey_weight", "survey_dict")
        )
    if (
        PartTable.exists_in(folder / "property")
        and not (folder / "survey_dict.parquet").exists()
    ):
        return open_stored_survey(folder)
    return SurveyStore(folder).survey(*_read(spark, data_dir, "survey_dict"))


def open_stored_survey(folder: StoragePath) -> Survey:
    """Open a survey using only the answers, weights and dictionaries loaded into ``folder``."""
    store = SurveyStore(folder)
    return store.survey(
        DictionaryStore(folder).entries(
            store.deliveries().select("project_id").distinct()
        )
    )


def open_search(spark: SparkSession, data_dir: str) -> SearchLog:
    """Open the search tables, falling back to the search store in the same folder if they are absent."""
    folder = StoragePath(spark, str(data_dir))
    if (
        PartTable.exists_in(folder / "activity")
        and not (folder / "search_activity.parquet").exists()
    ):
        return SearchStore(folder).search_log()
    return SearchLog(
        *_read(spark, data_dir, "search_activity", "search_dict", "search_socdem")
    )


def open_television(spark: SparkSession, data_dir: str, scope: TvScope) -> Television:
    tables = _read(spark, data_dir, "tv_viewing", "panel_day", "media_catalog")
    return Television(*tables, scope, _is_bucketed(spark, data_dir, "tv_viewing"))


def open_airings(spark: SparkSession, data_dir: str, scope: TvScope) -> AiringLog:
    return AiringLog(
        open_table(spark, data_dir, "tv_airing"),
        open_television(spark, data_dir, scope),
    )


def open_web(spark: SparkSession, data_dir: str, scope: WebScope) -> WebDataset:
    return WebDataset(
        *_read(spark, data_dir, *WEB_TABLES),
        scope,
        _is_bucketed(spark, data_dir, "web_contact"),
    )


def open_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the delivered archives from ``folder`` if given, otherwise from the ``delivery_file`` table."""
    return (
        read_delivery_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "delivery_file")
    )


def _is_bucketed(spark: SparkSession, data_dir: str, name: str) -> bool:
    folder = StoragePath(spark, str(data_dir))
    return PanelStore.exists_in(folder) and PanelStore(folder).is_all_by_person(name)


def _read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [
        LazyDataFrame(partial(open_table, spark, data_dir, name))
        for name in table_names
    ]
