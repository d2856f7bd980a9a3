"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as
its target allows, and the remainder is filled with the documents whose hash is below a threshold. The
threshold comes from a histogram of tokens by hash in which only the boundary bucket is refined, so
documents are never sorted. All budgets use the same hashes, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.llm.frames import (
    Materializer,
    unique_column_name,
    stored,
    with_struct_fields,
    join_lookup,
    workspace,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.joins import null_safe_join
from panelwright.operators.ordering import with_running_totals

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, defaulting to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(others)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            {"rank": 1},
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    **options,
) -> DataFrame:
    """Compute how many copies of each document go into each mix.

    ``budgets`` are the mix sizes as fractions of the corpus. ``weight_fn`` adds a ``weight`` column to a DataFrame
    of ``source`` and ``source_size``. The ``size`` option is a document's token count, by default its word count.
    Each source's target is capped at ``max_epochs`` (default 3) times its size; the excess is redistributed by weight.

    Adds ``source_size`` and two arrays with one entry per budget: the source's ``targets`` and the document's
    ``copies``. A source deviates from its target by at most half the total size of the rows at its threshold.

    A null source is treated like any other. Null and negative sizes count as 0. A source with no tokens or no
    positive weight gets no copies. A row's sampling hash depends only on ``seed`` and its ``identity`` columns
    (default ``doc_id`` and ``text``), so reruns are deterministic and duplicate rows are sampled together.
    Empty input produces empty output.
    """
    planned_df, decision_col = _add_sampling_decisions(
        docs, weight_fn, budgets, **options
    )
    return with_struct_fields(planned_df, F.col(decision_col)).drop(decision_col)


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, budget: float = 1.0, **options
) -> DataFrame:
    """Return the mix, with each row unchanged and repeated as many times as :func:`plan_mix` specifies."""
    planned_df, decision_col = _add_sampling_decisions(
        docs, weight_fn, [budget], **options
    )
    copies = F.array_repeat(F.lit(0), F.col(decision_col).copies[0])
    return planned_df.withColumn(decision_col, F.explode(copies)).drop(decision_col)


def _add_sampling_decisions(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    *,
    max_epochs: int = 3,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> tuple[DataFrame, str]:
    """Add a struct column of sampling decisions and return the DataFrame with that column's name."""
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise RequestError("a mix needs budgets of 0 or more and at least one epoch")
    size = F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("long"), F.lit(0)
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *identity), 64 - SAMPLING_HASH_BITS
    )

    with workspace(docs.sparkSession) as materialize:
        hashed_df = materialize(
            docs.select("source", sampling_hash.alias("draw"), size.alias("size"))
        )
        sources = materialize(
            hashed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = materialize(
            _compute_source_targets(
                materialize(weight_fn(sources)), budgets, max_epochs, materialize
            )
        )
        quotas = null_safe_join(
            targets,
            _compute_sampling_thresholds(hashed_df, targets, materialize),
            ["source", "budget"],
        ).fillna(0, "threshold")
        quota = F.struct("budget", "target", "epochs", "threshold")
        plan = stored(
            quotas.groupBy("source", "source_size").agg(
                F.sort_array(F.collect_list(quota)).alias("quotas")
            )
        )

    decision_col = unique_column_name(docs)

    def build_decision_columns(source_plan: Column) -> dict[str, Column]:
        copies = F.transform(
            source_plan.quotas,
            lambda quota: quota.epochs
            + (F.col(decision_col) < quota.threshold).cast("int"),
        )
        fields = {
            "source_size": source_plan.source_size,
            "targets": source_plan.quotas.target,
            "copies": copies,
        }
        return {
            decision_col: F.struct(
                *[value.alias(field) for field, value in fields.items()]
            )
        }

    lookup = broadcast_if_small(plan, plan.count() * len(budgets))
    return (
        join_lookup(
            docs.withColumn(decision_col, sampling_hash),
            lookup,
            {"source": F.col("source")},
            build_decision_columns,
        ),
        decision_col,
    )


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int, keep: Materializer
) -> DataFrame:
    """Compute targets by closed-form water-filling: ``min(cap, weight * level)``, with one level per budget.

    Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that exactly the
    preceding sources are saturated. No candidate is too high and one is exact, so the level is their maximum.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    capped = sources.withColumns({"weight": weight, "cap": cap})
    sum_columns = {"caps": "cap", "weights": "weight", "sizes": "source_size"}
    cumulative_df = with_running_totals(
        capped.withColumn("room", F.try_divide("cap", "weight")),
        ["room", "source"],
        sum_columns,
    )
    budget_fractions = F.lit([float(fraction) for fraction in budgets])
    source_budgets = keep(
        cumulative_df.select(
            "*", F.posexplode(budget_fractions).alias("budget", "share")
        )
    )

    remaining_budget = (
        F.col("share") * F.col("sizes_total") - F.col("caps") + F.col("cap")
    )
    level = F.try_divide(
        remaining_budget, F.col("weights_total") - F.col("weights") + F.col("weight")
    )
    levels = (
        source_budgets.where("weight > 0")
        .groupBy("budget")
        .agg(F.max(level).alias("level"))
    )
    target = F.least(
        F.col("cap").cast("double"), F.zeroifnull(F.col("level") * F.col("weight"))
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size"))).cast("int")
    return source_budgets.join(
        broadcast_if_small(levels, len(budgets)), "budget", "left"
    ).select(
        "source",
        "source_size",
        "budget",
        target.alias("target"),
        epochs.alias("epochs"),
    )


def _compute_sampling_thresholds(
    hashed_df: DataFrame, targets: DataFrame, keep: Materializer
) -> DataFrame:
    """Find, per source and budget, the hash threshold whose sample size is closest to the target left after full epochs."""
    remainder = F.least(
        F.col("target") - F.col("epochs") * F.col("source_size"),
        F.col("source_size") - 0.25,
    )
    pending = targets.select(
        "source", "budget", F.lit(0).alias("parent"), remainder.alias("need")
    ).where("need > 0")
    preceding_window = (
        Window.partitionBy("source", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    threshold = F.col("lowest") + (2 * F.col("need") > F.col("tokens")).cast("long")
    thresholds = None
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = (
            hashed_df.where("size > 0")
            .groupBy("source", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
        )
        boundary_buckets = keep(
            null_safe_join(
                histogram, broadcast_if_small(pending), ["source", "parent"], "inner"
            )
            .withColumn(
                "need",
                F.col("need") - F.zeroifnull(F.sum("tokens").over(preceding_window)),
            )
            .where("need >= 0 AND need < tokens")
        )
        resolved = boundary_buckets.where("lowest = highest").select(
            "source", "budget", threshold.alias("threshold")
        )
        thresholds = resolved if thresholds is None else thresholds.union(resolved)
        pending = boundary_buckets.where("lowest < highest").selectExpr(
            "source", "budget", "bucket AS parent", "need"
        )
        if not (n_pending := pending.count()):
            break
        pending_buckets = broadcast_if_small(
            pending.select("source", "parent"), n_pending
        )
        hashed_df = keep(
            null_safe_join(
                hashed_df.withColumn("parent", bucket),
                pending_buckets,
                ["source", "parent"],
                "left_semi",
            )
        )
    return thresholds
