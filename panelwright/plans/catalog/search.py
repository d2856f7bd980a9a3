"""Catalog searches for the names and codes used in report filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.predicates import all_of, among
from panelwright.operators.lookup import (
    EntrySearch,
    contains_any,
    find_entries,
    find_names,
    paginate,
)
from panelwright.operators.panel import PERSON_ATTRIBUTES
from panelwright.operators.reshape import union_with_labels
from panelwright.operators.tv.airing_log import ATTRIBUTES_BY_KIND, PRODUCT_ATTRIBUTES
from panelwright.operators.tv.viewing import CONTEXT_ATTRIBUTES
from panelwright.registry import job
from panelwright.sources.part_table import PartTable
from panelwright.sources.reports import publishable
from panelwright.sources.storage import StoragePath
from panelwright.sources.tables import read_table

TREE_LEVELS = ("holding", "resource_name", "agency", "brand", "campaign", "object_name")
OTHER_LEVELS = ("advertiser", "ad_network", "city")
FILTER_ATTRIBUTES = {
    "panel_day": ("day_type", *PERSON_ATTRIBUTES),
    "tv_viewing": CONTEXT_ATTRIBUTES,
    "tv_airing": (
        *(name for names in ATTRIBUTES_BY_KIND.values() for name in names),
        *PRODUCT_ATTRIBUTES,
    ),
    "web_contact": (
        "usetype",
        "tag_name",
        "partner",
        "area_type",
        "country",
        "province",
        "city",
        "device",
    ),
}
SAMPLE_SEARCHES = (
    EntrySearch("option", {"sys_name": "DAILY|WEEKLY"}, {"sys_name": "^TOUCH_"}),
    EntrySearch(
        "project",
        context_patterns={"sys_name": "SNACK|FOOD"},
        dates={"dt_begin": "2025-03-01"},
    ),
    EntrySearch("brand", {"entry_text_eng": "^[A-M]"}, {"sys_name": "SNACK|TELE"}),
)


@publishable
def media_catalog_search(
    spark: SparkSession,
    data_dir: str,
    *,
    texts: Sequence[str] = ("VREL", "ВРЕЛ", "100%"),
    ids: Sequence[int] = (),
    level: str | None = None,
    offset: int = 0,
    limit: int | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Search channel, site and ad names case-insensitively at one or all hierarchy levels.

    Results are sorted and paginated. If ``ids`` is given, ignore ``texts`` and list the names of those objects.
    """
    levels = [level] if level else TREE_LEVELS
    require_known("level", levels, (*TREE_LEVELS, *OTHER_LEVELS))
    catalog_df = read_table(spark, data_dir, "media_catalog").where(
        all_of(among("object_id", ids))
    )
    matches_df = paginate(
        find_names(catalog_df, levels, () if ids else texts, per=["kind"]),
        offset,
        limit,
    )
    return matches_df.withColumn(
        "page_no", F.ceil(F.col("place") / page_size).cast("int")
    )


@publishable
def survey_metadata_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[EntrySearch] = SAMPLE_SEARCHES,
) -> DataFrame:
    """Search the survey dictionaries for questions, options, projects or brands by patterns and dates."""
    return find_entries(read_table(spark, data_dir, "survey_dict"), searches)


@publishable
def attribute_value_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """List the distinct values of each filter attribute in the fact tables, such as age, genre, advertiser or tag.

    ``row_count`` is the number of stored rows with that value. For product attributes, it counts listed products.
    """
    require_known(
        "attribute", attributes, sorted(set().union(*FILTER_ATTRIBUTES.values()))
    )
    values_by_table = {}
    for table, table_attributes in FILTER_ATTRIBUTES.items():
        array_cols = {
            name: (
                F.col(f"products.{name}")
                if name in PRODUCT_ATTRIBUTES
                else F.array(F.col(name).cast("string"))
            )
            for name in table_attributes
            if name in attributes or not attributes
        }
        if array_cols:
            table_df = read_table(spark, data_dir, table).withColumns(array_cols)
            values_by_table[table] = table_df.unpivot(
                [], list(array_cols), "attribute", "values"
            )
    return (
        union_with_labels("dataset", values_by_table)
        .withColumn("attribute_value", F.explode("values"))
        .where(contains_any(F.col("attribute_value"), texts))
        .groupBy("dataset", "attribute", "attribute_value")
        .agg(F.count("*").alias("row_count"))
    )


@publishable
def media_rule_search(
    spark: SparkSession, data_dir: str, *, texts: Sequence[str] = ()
) -> DataFrame:
    """List the collection rules of products whose names, themes, host or app code contain any of ``texts``."""
    hierarchy_cols = ["holding", "resource_name", "object_id", "object_name"]
    rules_df = read_table(spark, data_dir, "media_catalog").select(
        *hierarchy_cols, "themes", F.inline("rules")
    )
    return rules_df.where(
        contains_any(
            F.concat_ws("\n", *hierarchy_cols, "themes", "host", "app_code"), texts
        )
    )


@job
def stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a table that a batch load or streaming job maintains in ``folder``."""
    return PartTable.open(StoragePath(spark, folder)).read()
