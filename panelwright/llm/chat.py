"""Convert logged conversations into training text using only built-in DataFrame functions.

A chat service logs the full history with every request, so one conversation appears as many
growing snapshots. A rolling hash identifies every prefix of every conversation; an anti-join drops
the conversations that are a proper prefix of another, and only the rest are rendered. Hashing uses
per-turn digests, so the text is shuffled only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.llm.frames import stored, workspace
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.joins import null_safe_join
from panelwright.operators.ordering import with_running_totals

TURNS_PER_PART = 1024

_PREFIX_KEYS = ["position", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, the role, ``separator``, the text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def heading(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._defused(turn.role), F.lit(self.separator)
        )

    def body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn.text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape the template's delimiters by inserting a space, so that message text cannot inject a turn."""
        for delimiter in (self.opening.strip(), self.closing.strip()):
            if len(delimiter) > 1:
                text = F.replace(
                    text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
                )
        return text


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations
    are compared by their sequence of roles and texts, regardless of turn numbering. Identical conversations
    are deduplicated to the one with the smallest ID and counted in ``n_copies``.

    Rows with a null ``conv_id`` are dropped. A null role becomes ``unknown`` and a null text becomes
    empty. Null turn numbers sort first. Duplicate rows count once, and distinct turns with the same
    number are all kept, ordered by digest.
    """
    return _drop_prefix_conversations(
        _add_turn_positions(turns_df, ChatTemplate(), TURNS_PER_PART)
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations selected by :func:`find_maximal_conversations` as training text.

    Adds ``part``, ``text``, ``trained_spans``, ``offset`` and ``n_parts``. ``trained_spans`` are the half-open
    character ranges to compute the loss on: the trained roles' texts with their closing delimiters. They are
    relative to the start of the full transcript, which is the training example.

    Parts are only a storage detail, so that a very long conversation need not fit in one task: a row holds up to
    ``turns_per_part`` turns, and its ``text`` is the slice of the transcript starting at ``offset``. Neither the
    transcript nor any span depends on ``turns_per_part``. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise RequestError("turns_per_part must be positive")
    numbered_df = _add_turn_positions(turns_df, template, turns_per_part)
    overflow_df = numbered_df.where("part > 0").select(
        "conv_id", "turn", "digest", "part"
    )
    part_offsets_df = numbered_df.where(
        (F.col("position") - 1) % turns_per_part == 0
    ).select("conv_id", "part", "offset")
    parts_df = (
        null_safe_join(
            _normalise_turns(turns_df),
            broadcast_if_small(overflow_df, overflow_df.count()),
            ["conv_id", "turn", "digest"],
        )
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", "role", "text"))
            ).alias("turns")
        )
        .join(
            part_offsets_df.join(_drop_prefix_conversations(numbered_df), "conv_id"),
            ["conv_id", "part"],
        )
    )

    def render_turn(turn: Column) -> Column:
        is_trained = turn.role.isin(list(template.trained_roles)).alias("is_trained")
        return F.struct(
            template.heading(turn).alias("heading"),
            template.body(turn).alias("body"),
            is_trained,
        )

    return parts_df.withColumn("pieces", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.array_join(
            F.transform("pieces", lambda turn: F.concat(turn.heading, turn.body)), ""
        ).alias("text"),
        _trained_spans(F.col("pieces"), F.col("offset")).alias("trained_spans"),
        "offset",
        F.ceil(F.col("n_turns") / turns_per_part).alias("n_parts"),
    )


def _normalise_turns(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    return turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
        .substr(1, 32)
        .alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _add_turn_positions(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Return the digest of each distinct turn with its ``position``, ``part`` and ``offset`` in the transcript."""
    turn = F.struct("role", "text")
    n_chars = (F.length(template.heading(turn)) + F.length(template.body(turn))).alias(
        "chars"
    )
    digests_df = (
        _normalise_turns(turns_df)
        .select("conv_id", "turn", "digest", n_chars)
        .distinct()
    )
    numbered_df = with_running_totals(
        digests_df, ["turn", "digest"], {"position": 1, "end": "chars"}, per=["conv_id"]
    )
    location_cols = {
        "part": F.floor((F.col("position") - 1) / turns_per_part),
        "offset": F.col("end") - F.col("chars"),
    }
    return stored(
        numbered_df.withColumns(location_cols).drop("chars", "end", "end_total")
    )


def _drop_prefix_conversations(numbered_df: DataFrame) -> DataFrame:
    # A running sum of position-dependent hashes acts like a polynomial rolling hash, and can be computed per part.
    hash_terms = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(28)")
        for name in _PREFIX_KEYS[1:]
    }
    hashed_df = with_running_totals(
        numbered_df, ["part", "position"], hash_terms, per=["conv_id"], block="part"
    )
    with workspace(numbered_df.sparkSession) as materialize:
        prefixes_df = materialize(
            hashed_df.select(
                "conv_id",
                *_PREFIX_KEYS,
                F.expr("position = position_total AS is_whole"),
            )
        )
        return stored(
            prefixes_df.where("is_whole")
            .groupBy(*_PREFIX_KEYS)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
            .join(
                prefixes_df.where("NOT is_whole").select(*_PREFIX_KEYS).distinct(),
                _PREFIX_KEYS,
                "left_anti",
            )
            .select("conv_id", F.col("position").alias("n_turns"), "n_copies")
        )


def _trained_spans(rendered_turns: Column, offset: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(turn.heading)
        end = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("offset"),
            F.when(turn.is_trained, extended_spans).otherwise(acc.spans).alias("spans"),
        )

    initial = F.struct(
        offset.alias("offset"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return F.aggregate(rendered_turns, initial, accumulate_spans, lambda acc: acc.spans)
