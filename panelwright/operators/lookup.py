"""Catalog and dictionary search, used to look up codes for report filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.dates import Day, as_date
from panelwright.functions.predicates import all_of, any_of
from panelwright.operators.ordering import with_running_totals

SURVEY_KINDS = ("profile", "project", "property", "option", "brand", "category")
SURVEY_TEXT_COLUMNS = ("sys_name", "entry_text", "entry_text_eng")
SURVEY_DATE_COLUMNS = ("dt_begin", "dt_end")


def contains_any(value: Column, terms: Sequence[str]) -> Column:
    """Check for any term as a literal, case-insensitive substring. With no terms, every non-null value matches."""
    if not terms:
        return value.isNotNull()
    return any_of(*[F.lower(value).contains(F.lower(F.lit(term))) for term in terms])


def find_names(
    catalog: DataFrame,
    levels: Sequence[str],
    terms: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each level's distinct matching values, with their row count and rank (``place``) in code point order."""
    levels_df = catalog.select(*per, *[F.col(level).cast("string") for level in levels])
    matches = (
        levels_df.unpivot(list(per), list(levels), "tree_level", "match_name")
        .where(contains_any(F.col("match_name"), terms))
        .groupBy(*per, "tree_level", "match_name")
        .agg(F.count("*").alias("objects"))
    )
    ranked = with_running_totals(
        matches, ["match_name"], {"place": 1}, per=[*per, "tree_level"]
    )
    return ranked.select(*matches.columns, F.col("place").cast("int"))


def paginate(matches: DataFrame, offset: int, limit: int | None) -> DataFrame:
    """Apply ``offset`` and ``limit`` by ``place`` within each level. A limit of None keeps all remaining rows."""
    return matches.where(
        all_of(
            F.col("place") > offset,
            None if limit is None else F.col("place") <= offset + limit,
        )
    )


@dataclass(frozen=True)
class EntrySearch:
    """Search criteria for the survey dictionary. An entry must match all of them.

    ``patterns`` maps the entry's text columns to case-sensitive regular expressions. ``context_patterns``
    does the same for the entry's context: an option's question, or a project's or brand's category.
    """

    kind: str
    patterns: Mapping[str, str] = field(default_factory=dict)
    context_patterns: Mapping[str, str] = field(default_factory=dict)
    dates: Mapping[str, Day] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_known("kind", [self.kind], SURVEY_KINDS)
        require_known(
            "text column", [*self.patterns, *self.context_patterns], SURVEY_TEXT_COLUMNS
        )
        require_known("date column", self.dates, SURVEY_DATE_COLUMNS)

    def matches(self) -> Column:
        return all_of(
            F.col("kind") == self.kind,
            *[
                F.col(column).rlike(pattern)
                for column, pattern in self.patterns.items()
            ],
            *[
                F.col("context")[column].rlike(pattern)
                for column, pattern in self.context_patterns.items()
            ],
            *[F.col(column) == as_date(day) for column, day in self.dates.items()],
        )


def find_entries(dictionary: DataFrame, searches: Sequence[EntrySearch]) -> DataFrame:
    """Return the entries that match any search, with one row per entry and matching context."""
    links = dictionary.where("kind = 'brand_category'").selectExpr(
        "parent_id AS entry_id", "category_id AS linked_id"
    )
    context_id = F.expr(
        "CASE kind WHEN 'option' THEN parent_id WHEN 'brand' THEN linked_id ELSE category_id END"
    )
    contexts = dictionary.select(
        F.col("entry_id").alias("context_id"),
        F.struct(*SURVEY_TEXT_COLUMNS).alias("context"),
    )
    return (
        dictionary.join(links, "entry_id", "left")
        .withColumn("context_id", context_id)
        .join(contexts, "context_id", "left")
        .where(any_of(*[search.matches() for search in searches]))
        .select(
            "entry_id",
            "context_id",
            "kind",
            "sys_name",
            F.col("context.sys_name").alias("context_name"),
        )
        .distinct()
    )
