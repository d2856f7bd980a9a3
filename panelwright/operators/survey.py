"""Weighted survey analysis: target audience membership and respondent counts per answer.

Answers are stored as one row per selected option. A project is one wave of one category. Respondents'
background data comes from the project's yearly profile or, for respondents missing from the profile,
from boost answers given in the project itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.numbers import (
    affinity_index,
    zero_if_null,
    percent,
    round_half_up,
    reference_cell_value,
)
from panelwright.functions.predicates import Predicate, all_of, among, is_in_ids
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import validate_predicate, explode_group_labels
from panelwright.operators.reshape import union_by_name

# A target maps each question to a predicate on ``option_name``. A respondent must match on every question.
Target = Mapping[str, Predicate]
Nets = Mapping[str, Sequence[str]]

TOTAL_AUDIENCE = "ALL"
TARGET = "TARGET"
TOTAL = "TOTAL"
COLUMN_MEASURES = ("sample_n", "universe", "col_per")
RESPONDENT_KEYS = ["project_id", "resp_id"]
MAX_LISTED_IDS = 10_000

# Columns that answers can be grouped by: option, brand and category codes, or their display text.
ITEM_LEVELS = (
    "category",
    "brand",
    "option_name",
    "question_text",
    "category_text",
    "brand_text",
    "option_text",
)


def build_sex_age_target(sex: str, min_age: int, max_age: int) -> Target:
    return {
        "SEX": f"option_name = '{sex}'",
        "AGE": f"option_name BETWEEN 'A{min_age:02}' AND 'A{max_age:02}'",
    }


@dataclass(frozen=True)
class Item:
    """A question and its ``split_by`` levels. If it is not split by option, respondents with any answer are counted.

    ``nets`` filters a level to the listed codes and groups them, as in ``{"brand": {"OURS": ["A", "B"]}}``.
    """

    question: str
    split_by: Sequence[str] = ("option_name",)
    nets: Mapping[str, Nets] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_known("level", [*self.split_by, *self.nets], ITEM_LEVELS)

    def labels(self, level: str) -> Column:
        """Return an array of an answer's labels at ``level``, empty if the level has nets and none match."""
        values = F.array(level)
        if level in self.nets:
            net_labels = [
                F.when(F.col(level).isin(list(codes)), name)
                for name, codes in self.nets[level].items()
            ]
            values = F.array_compact(F.array(*net_labels))
        return (
            values
            if level in self.split_by
            else F.array_repeat(F.lit(None).cast("string"), F.size(values))
        )


@dataclass(frozen=True)
class Survey:
    answers: DataFrame
    weights: DataFrame
    dictionary: DataFrame

    def entries(self, kind: str, **columns: str) -> DataFrame:
        """Return a lookup table of one kind of dictionary entry, with columns given as ``new_name="expression"``."""
        return broadcast_if_small(self._entries([kind], columns))

    def names(self, kind: str) -> DataFrame:
        """Return the codes and display text of questions, brands or categories, keyed by the id column in answers."""
        name = "question" if kind == "property" else kind
        return self.entries(
            kind,
            **{
                f"{kind}_id": "entry_id",
                name: "sys_name",
                f"{name}_text": "entry_text",
            },
        )

    def projects(
        self, kinds: Sequence[str] = ("project",), ids: Sequence[int] = ()
    ) -> DataFrame:
        """Return projects or profiles with their parent profile, category and start date."""
        columns = {
            "project_id": "entry_id",
            "profile_id": "if(kind = 'project', parent_id, NULL)",
            "category_id": "category_id",
            "wave_begin": "dt_begin",
        }
        return self._entries(kinds, columns).where(all_of(among("project_id", ids)))

    def waves(self, ids: Sequence[int] = ()) -> DataFrame:
        """Return the projects that belong to a category and can therefore be pooled or compared."""
        categories = self.names("category").withColumnRenamed(
            "category", "project_category"
        )
        return self.projects(ids=ids).join(categories, "category_id")

    def brand_categories(self) -> DataFrame:
        mapping_df = self._entries(
            ["brand_category"], {"brand_id": "parent_id", "category_id": "category_id"}
        )
        return broadcast_if_small(mapping_df.dropna().distinct())

    def answers_to(
        self, questions: Sequence[str] | Column, projects: DataFrame
    ) -> DataFrame:
        """Return the projects' answers with ids resolved to names. ``questions`` may be a predicate on ``question``.

        Rows with an unknown question or option are dropped; an unknown brand or category is null.
        """
        question_filter = (
            questions
            if isinstance(questions, Column)
            else F.col("question").isin(list(questions))
        )
        return (
            self._answers_in(projects, question_filter)
            .join(self.names("property"), "property_id")
            .join(self._options(), "property_option_id")
            .join(self.names("brand"), "brand_id", "left")
            .join(self.names("category"), "category_id", "left")
        )

    def answers_with_background(
        self, questions: Sequence[str] | Column, projects: DataFrame
    ) -> DataFrame:
        """Like :meth:`answers_to`, but also attribute each weighted respondent's profile answers to the project.

        ``source_id`` identifies the project or profile that an answer came from.
        """
        sources = self._sources(projects, "project_id")
        answers = self.answers_to(
            questions, sources.select(F.col("source_id").alias("project_id"))
        )
        return self._visible(
            self.weights.select(*RESPONDENT_KEYS), sources, "project_id", answers
        )

    def with_profile_members(self, members: DataFrame, waves: DataFrame) -> DataFrame:
        """Append a row per member and wave profile, using the profile's weight and ``in_base`` set to false."""
        profiles = broadcast_if_small(waves.select("project_id", "profile_id"))
        profile_members = (
            members.join(profiles, "project_id").drop("project_id", "weight").distinct()
        )
        weighted_df = profile_members.withColumnRenamed(
            "profile_id", "project_id"
        ).join(self.weights, RESPONDENT_KEYS)
        return members.unionByName(weighted_df.withColumn("in_base", F.lit(False)))

    def members(self, projects: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
        """Return one row per project, weighted respondent and ``audience``, evaluating targets per project."""
        return self._qualify(self.weights, projects, "project_id", targets)

    def pooled_members(
        self, waves: DataFrame, targets: Mapping[str, Target]
    ) -> DataFrame:
        """Like :meth:`members`, but an answer in any wave of a category qualifies the respondent in all of them."""
        pools = waves.select(
            "project_id",
            "project_category",
            F.count("*").over(Window.partitionBy("project_category")).alias("waves"),
        )
        respondents = (
            self.weights.join(broadcast_if_small(pools), "project_id")
            .groupBy("project_category", "waves", "resp_id")
            .agg(F.collect_list(F.struct("project_id", "weight")).alias("wave_weights"))
        )
        qualified_df = self._qualify(respondents, waves, "project_category", targets)
        return qualified_df.select("*", F.inline("wave_weights")).drop("wave_weights")

    def members_anywhere(
        self, projects: DataFrame, targets: Mapping[str, Target]
    ) -> DataFrame:
        """Like :meth:`members`, but evaluate targets against answers from all projects in the survey."""
        respondents = self.weights.join(
            broadcast_if_small(projects.select("project_id")), "project_id", "left_semi"
        )
        flags_df, audiences = self._traits(self.projects(), targets, ["resp_id"])
        return _explode_audience_members(
            respondents.join(flags_df, "resp_id"), audiences, respondents.columns
        )

    def _entries(self, kinds: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        entries_df = self.dictionary.where(F.col("kind").isin(list(kinds)))
        return entries_df.selectExpr(
            *[f"{expr} AS {name}" for name, expr in columns.items()]
        )

    def _options(self) -> DataFrame:
        return self.entries(
            "option",
            property_option_id="entry_id",
            option_name="sys_name",
            option_text="entry_text",
        )

    def _answers_in(
        self, projects: DataFrame, question_filter: Column | None
    ) -> DataFrame:
        """Filter answers by project and question, collecting the ids to enable partition pruning and row group skipping.

        Above ``MAX_LISTED_IDS``, the literals would bloat the query plan and every task, so semi joins are used instead.
        """
        id_dfs = [projects.select("project_id")]
        if question_filter is not None:
            questions_df = self._entries(
                ["property"], {"property_id": "entry_id", "question": "sys_name"}
            )
            id_dfs.append(questions_df.where(question_filter).select("property_id"))
        ids = union_by_name(id_dfs)
        rows = ids.take(MAX_LISTED_IDS + 1)
        if len(rows) > MAX_LISTED_IDS:
            answers = self.answers
            for id_df in id_dfs:
                answers = answers.join(
                    broadcast_if_small(id_df), id_df.columns, "left_semi"
                )
            return answers.select(*self.answers.columns)
        id_filters = [
            is_in_ids(name, {row[name] for row in rows} - {None})
            for name in ids.columns
        ]
        return self.answers.where(all_of(*id_filters))

    @staticmethod
    def _sources(projects: DataFrame, pool_key: str) -> DataFrame:
        """Map each pool to its answer sources: its projects (``is_own``) and their profiles."""
        sources = projects.selectExpr(
            pool_key,
            "stack(2, project_id, true, profile_id, false) AS (source_id, is_own)",
        )
        return sources if pool_key == "project_id" else sources.distinct()

    @staticmethod
    def _visible(
        respondents: DataFrame, sources: DataFrame, pool_key: str, answers: DataFrame
    ) -> DataFrame:
        """Join each respondent to the ``answers`` that apply to their pool.

        Joining respondents to their sources first avoids duplicating a profile for each of its projects.
        """
        return (
            respondents.join(broadcast_if_small(sources), pool_key)
            .join(
                answers.withColumnRenamed("project_id", "source_id"),
                ["source_id", "resp_id"],
            )
            .where(F.col("is_own") | ~F.col("is_boost"))
        )

    def _qualify(
        self,
        respondents: DataFrame,
        projects: DataFrame,
        pool_key: str,
        targets: Mapping[str, Target],
    ) -> DataFrame:
        sources = self._sources(projects, pool_key)
        keys = [*RESPONDENT_KEYS, "is_boost"]
        flags_df, audiences = self._traits(
            sources.select(F.col("source_id").alias("project_id")), targets, keys
        )
        flagged_df = (
            self._visible(respondents, sources, pool_key, flags_df)
            .groupBy(*respondents.columns)
            .agg(
                *[F.bool_or(flag).alias(flag) for flag in flags_df.columns[len(keys) :]]
            )
        )
        return _explode_audience_members(flagged_df, audiences, respondents.columns)

    def _traits(
        self, projects: DataFrame, targets: Mapping[str, Target], keys: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Aggregate answers to one flag per clause and build a predicate on the flags per audience (relational division)."""
        clauses = {
            (question, str(option_filter)): all_of(
                F.col("question") == question, "option_name IS NOT NULL", option_filter
            )
            for target in targets.values()
            for question, option_filter in target.items()
        }
        flag_cols = {clause: f"clause_{index}" for index, clause in enumerate(clauses)}
        conditions = {"answered": F.lit(True)} | {
            flag_cols[clause]: condition for clause, condition in clauses.items()
        }
        audiences = {
            audience: all_of(
                *[
                    flag_cols[question, str(option_filter)]
                    for question, option_filter in target.items()
                ]
            )
            for audience, target in targets.items()
        }

        # A target without clauses matches everyone who answered any question, so all questions must be read.
        question_filter = (
            F.col("question").isin([question for question, _ in clauses])
            if all(targets.values())
            else None
        )
        answers = (
            self._answers_in(projects, question_filter)
            .join(self.names("property"), "property_id", "left")
            .join(self._options(), "property_option_id", "left")
        )
        validate_predicate(answers, all_of(*conditions.values()))
        return (
            answers.groupBy(*keys).agg(
                *[
                    F.bool_or(condition).alias(flag)
                    for flag, condition in conditions.items()
                ]
            ),
            audiences,
        )


def _explode_audience_members(
    flagged_df: DataFrame, audiences: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    return explode_group_labels(flagged_df, "audience", audiences).select(
        *columns, "audience", F.lit(True).alias("in_base")
    )


def explode_items(answers: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Explode each answer into one row per matching item and net, writing their labels to the level columns."""
    exploded_df = explode_group_labels(
        answers,
        "item",
        {index: F.col("question") == item.question for index, item in enumerate(items)},
    )
    for level in {
        level: None for item in items for level in (*item.split_by, *item.nets)
    }:
        labels = [
            F.when(F.col("item") == index, item.labels(level))
            for index, item in enumerate(items)
        ]
        exploded_df = exploded_df.withColumn(level, F.explode(F.coalesce(*labels)))
    return exploded_df


def with_option_nets(answers: DataFrame, nets: Nets) -> DataFrame:
    """Explode each answer into one row per ``net`` that includes its option, regardless of the question."""
    return explode_group_labels(
        answers,
        "net",
        {name: F.col("option_name").isin(list(codes)) for name, codes in nets.items()},
    )


def tally(
    answers: DataFrame,
    members: DataFrame,
    item_cols: Sequence[str],
    per: Sequence[str] = ("project_id",),
) -> DataFrame:
    """Count distinct respondents (``sample_n``) and sum their ``weight`` by audience and item.

    Each audience's base is returned as an extra item, the question ``TOTAL`` with ``is_total`` set, and its
    size is added to every row as ``base_n`` and ``base_weight``. Each respondent is shuffled as a single row
    containing their set of items, which is bounded by the size of the questionnaire.
    """
    respondent_items = answers.groupBy(*RESPONDENT_KEYS).agg(
        F.collect_set(F.struct(*item_cols)).alias("given")
    )
    cells = (
        members.join(respondent_items, RESPONDENT_KEYS, "left")
        .selectExpr(
            *per,
            "audience",
            "weight",
            "in_base",
            "inline(concat(coalesce(given, array()), array(NULL)))",
        )
        .where("in_base OR question IS NOT NULL")
        .groupBy(*per, "audience", *item_cols)
        .agg(F.count("*").alias("sample_n"), F.sum("weight").alias("weight"))
        .withColumn("is_total", F.col("question").isNull())
        .fillna(TOTAL, ["question"])
    )
    base_cols = {"base_n": "sample_n", "base_weight": "weight"}
    return cells.withColumns(
        {
            name: reference_cell_value(F.col("is_total"), source_col, *per, "audience")
            for name, source_col in base_cols.items()
        }
    )


def with_column_metrics(cells: DataFrame, wave_count: Column | int = 1) -> DataFrame:
    """Add the published ``universe`` and ``col_per`` to the output of :func:`tally`. Pooled waves are averaged."""
    return cells.withColumns(
        {
            "universe": round_half_up(F.col("weight") / wave_count, 1),
            "col_per": round_half_up(percent("weight", "base_weight"), 1),
        }
    )


def with_banner_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the column metrics, plus ``row_per`` and ``affinity`` relative to the same item in the total audience."""
    total_weight, total_base_weight = (
        reference_cell_value(F.col("audience") == TOTAL_AUDIENCE, name, *keys)
        for name in ("weight", "base_weight")
    )
    return with_column_metrics(cells).withColumns(
        {
            "row_per": round_half_up(percent("weight", total_weight), 1),
            "affinity": round_half_up(
                affinity_index("weight", "base_weight", total_weight, total_base_weight)
            ),
        }
    )


def summarize_bases(
    totals: DataFrame, per: str = "project_id", wave_count: Column | int = 1
) -> DataFrame:
    """Return each audience's published sample size, universe and percentage of the total audience."""
    weight = zero_if_null("weight")
    return totals.select(
        per,
        "audience",
        zero_if_null("sample_n").alias("sample_n"),
        round_half_up(weight / wave_count, 1).alias("universe"),
        round_half_up(
            percent(
                weight,
                reference_cell_value(F.col("audience") == TOTAL_AUDIENCE, weight, per),
            ),
            1,
        ).alias("target_per"),
    )
