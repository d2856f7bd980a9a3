"""Named sets of panelists, persisted so that they can be combined and reported on in later periods.

Panel IDs are too sparse for bitmaps, so a roster table maps every saved respondent to a permanent dense ID.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.labels import join_label_parts, to_map_column
from panelwright.functions.numbers import zero_if_null
from panelwright.operators.bitmaps import (
    WORDS_PER_BUCKET,
    SetExpression,
    cardinality,
    evaluate_set_expression,
    explode_members,
    iter_set_names,
    to_bitmaps,
)
from panelwright.operators.filters import repeat_per_label
from panelwright.operators.ordering import with_running_totals
from panelwright.operators.reshape import union_by_name
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import StoragePath, checkpoint


class SavedAudiences:
    """Store of audiences, each either materialized as bitmaps or defined as ``within`` minus ``without``."""

    def __init__(self, folder: StoragePath) -> None:
        metadata_schema = "family string, members bigint, within string, without string"
        schema = "audience string, bucket bigint, words array<bigint>"
        self._table = PartTable(folder, schema, ["audience"], notes=metadata_schema)
        self._roster = PartTable(
            folder / "roster",
            "intake bigint, resp_id bigint, member_no bigint",
            ["intake"],
        )
        if (
            PartTable.exists_in(folder)
            and PartTable.open(folder).schema != self._table.schema
        ):
            raise RequestError(
                f"{folder} does not hold audiences as bitmaps; save them again into a new folder"
            )

    @property
    def version(self) -> str | None:
        """Version identifier that changes whenever an audience is saved or deleted."""
        return self._table.facts.get("index")

    def save(
        self, family: str, members: DataFrame, complements: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite a family with (``audience``, ``resp_id``) rows, naming each audience ``<family>/<audience>``.

        ``complements`` adds metadata-only audiences: each row defines an ``audience`` as the set difference of
        ``within`` and its subset ``without``. Returns the saved members, without the family prefix on audience names.
        """
        member_rows = checkpoint(members.selectExpr("string(audience)", "resp_id"))
        self._enrol(member_rows.select("resp_id"))
        self._replace(
            family, to_bitmaps(self.numbered(member_rows), ["audience"]), complements
        )
        return member_rows

    def save_combinations(
        self, family: str, combinations: Mapping[str, SetExpression]
    ) -> None:
        """Overwrite a family with a snapshot of these combinations, unaffected by later changes to their operands."""
        # Add an empty placeholder bitmap so that combinations with no members are saved too.
        placeholder = self._table.root.spark.range(1).selectExpr(
            "-1L AS bucket", "array_repeat(0L, 0) AS words"
        )
        self._replace(
            family,
            self.combine(combinations).unionByName(
                repeat_per_label(placeholder, "audience", combinations)
            ),
        )

    def combine(self, combinations: Mapping[str, SetExpression]) -> DataFrame:
        """Evaluate nested unions, intersections and differences into bitmaps, using each key as the ``audience``.

        Only the referenced audiences' bitmaps are read, in a single scan shared by all combinations.
        """
        if not combinations:
            raise RequestError("name at least one combination")
        definitions = self._definitions(
            {name for expr in combinations.values() for name in iter_set_names(expr)}
        )
        stored_names = sorted(
            {
                name
                for definition in definitions.values()
                for name in iter_set_names(definition)
            }
        )
        aliases = {name: f"set{i}" for i, name in enumerate(stored_names)}
        pivot_columns = {
            alias: F.when(F.col("audience") == name, F.col("words"))
            for name, alias in aliases.items()
        }
        bitmaps = self._table.read(F.col("audience").isin(stored_names))
        buckets = bitmaps.groupBy("bucket").agg(
            *[
                F.first(words, True).alias(alias)
                for alias, words in pivot_columns.items()
            ]
        )

        def evaluate_bitmap(combination: SetExpression) -> Column:
            def evaluate_word(word_index: Column) -> Column:
                def get_stored_word(name: str) -> Column:
                    return F.get(aliases[name], word_index)

                return evaluate_set_expression(
                    combination,
                    lambda name: evaluate_set_expression(
                        definitions[name], get_stored_word
                    ),
                )

            return F.transform(
                F.sequence(F.lit(0), F.lit(WORDS_PER_BUCKET - 1)), evaluate_word
            )

        results = to_map_column(
            {
                name: evaluate_bitmap(combination)
                for name, combination in combinations.items()
            }
        )
        return buckets.where("bucket >= 0").select(
            "bucket", F.explode(results).alias("audience", "words")
        )

    def family(self, family: str) -> DataFrame:
        """Return a family's stored bitmaps, with the family prefix stripped from audience names."""
        family_parts = self._table.parts().where(F.col("family") == family)
        bitmaps = self._table.read(F.col("audience").startswith(family)).join(
            family_parts, "audience", "left_semi"
        )
        return bitmaps.withColumn(
            "audience", F.substr("audience", F.lit(len(family) + 2))
        )

    def members(self, audience: SetExpression) -> DataFrame:
        """Return the ``resp_id`` of every member of a saved audience or a combination of saved audiences."""
        member_numbers = explode_members(self.combine({"": audience}))
        return (
            self._roster.read()
            .join(member_numbers, "member_no", "left_semi")
            .select("resp_id")
        )

    def numbered(self, respondents: DataFrame) -> DataFrame:
        """Add ``member_no`` by joining on ``resp_id``, dropping respondents who were never in a saved audience."""
        return respondents.join(self._roster.read().drop("intake"), "resp_id")

    def listing(self) -> DataFrame:
        return self._table.parts().select("audience", "members")

    def delete(self, names: Sequence[str] = (), families: Sequence[str] = ()) -> None:
        """Delete audiences by name or family. An audience can only be deleted together with its dependents."""
        if names or families:
            self._delete(
                F.col("audience").isin(list(names))
                | F.col("family").isin(list(families))
            )

    def _enrol(self, respondents: DataFrame) -> None:
        new_respondents = checkpoint(
            respondents.distinct().join(self._roster.read(), "resp_id", "left_anti")
        )
        if new_count := new_respondents.count():
            roster_size = self._roster.facts.get("enrolled", 0)
            ranked = with_running_totals(
                new_respondents, ["resp_id"], {"rank": 1}
            ).withColumn("intake", F.lit(roster_size))
            self._roster.replace(
                ranked.selectExpr("*", "intake + rank - 1 AS member_no"),
                enrolled=roster_size + new_count,
            )

    def _replace(
        self, family: str, bitmaps: DataFrame, complements: DataFrame | None = None
    ) -> None:
        def add_family_prefix(df: DataFrame, *columns: str) -> DataFrame:
            return df.withColumns(
                {name: join_label_parts(F.lit(family), name) for name in columns}
            )

        rows = checkpoint(add_family_prefix(bitmaps, "audience"))
        parts = rows.groupBy("audience").agg(cardinality().alias("members"))
        if complements is not None:
            prefixed = add_family_prefix(complements, "audience", "within", "without")
            with_counts = prefixed.join(parts.toDF("within", "whole"), "within")
            with_counts = with_counts.join(
                parts.toDF("without", "part"), "without", "left"
            )
            parts = union_by_name(
                [
                    parts,
                    with_counts.withColumn(
                        "members", F.col("whole") - zero_if_null("part")
                    ),
                ]
            )
        self._table.replace(
            rows,
            parts.withColumn("family", F.lit(family)),
            dropping=F.col("family") == family,
        )

    def _definitions(self, names: set[str]) -> dict[str, SetExpression]:
        entries = self._table.parts().where(F.col("audience").isin(names)).collect()
        if unknown_names := names - {entry.audience for entry in entries}:
            raise RequestError(
                f"there is no saved audience {min(unknown_names)!r} in {self._table.root}"
            )
        return {
            entry.audience: (
                entry.audience
                if entry.within is None
                else {"difference": [entry.within, entry.without]}
            )
            for entry in entries
        }

    def _delete(self, predicate: Column) -> None:
        parts = self._table.parts()
        dependencies = parts.where(~predicate).selectExpr(
            "audience AS user", "explode(array(within, without)) AS audience"
        )
        if conflict := dependencies.join(
            parts.where(predicate), "audience", "left_semi"
        ).first():
            raise RequestError(
                f"the audience {conflict.user} is defined by {conflict.audience}; delete both or neither"
            )
        self._table.delete(parts.where(predicate))
        self._table.vacuum()
