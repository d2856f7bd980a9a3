import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelwright.llm import mixing
from panelwright.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    add_colliding_columns,
)

BUDGETS = (0.0, 0.2, 1.0, 2.5, 4.0)
SOURCE_ROW_COUNTS = {"B": 3000, "a": 40, "b10": 300, "b2": 5, "é": 200, None: 100}
ROWS = [
    *(
        document(10_000 * source_index + i, "w " * (i % 37), source=source)
        for source_index, (source, n_rows) in enumerate(
            SOURCE_ROW_COUNTS.items(), start=1
        )
        for i in range(n_rows)
    ),
    document(1, None, source="silent"),
    *make_edge_case_documents(),
]


def count_words(text):
    return len(re.findall("[^\x20\x09-\x0d]+", text or ""))


def redistribute_budget(sizes, weights, budget):
    """Cap each source at three times its size and redistribute the remaining budget until no target exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def planned(spark):
    docs = add_colliding_columns(make_dataframe(spark, "documents", ROWS), "copies")
    return plan_mix(docs, round_robin_weights([1, 2, 3]), BUDGETS).collect()


@pytest.fixture(scope="module")
def by_source(planned):
    rows_by_source = defaultdict(list)
    for row in planned:
        rows_by_source[row.source].append(row)
    return dict(
        sorted(rows_by_source.items(), key=lambda item: (item[0] is None, item[0]))
    )


def test_plan_preserves_input_rows_and_columns(planned):
    assert count_documents(planned) == count_documents(
        ROWS
    ) and colliding_columns_preserved(planned)


@pytest.mark.parametrize("budget", range(len(BUDGETS)))
def test_sampled_sizes_are_within_half_a_document_of_redistributed_targets(
    by_source, budget
):
    sizes = {
        source: sum(count_words(row.text) for row in rows)
        for source, rows in by_source.items()
    }
    weights = {source: rank % 3 + 1 for rank, source in enumerate(by_source)}
    targets = redistribute_budget(sizes, weights, BUDGETS[budget] * sum(sizes.values()))
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].targets[budget] == pytest.approx(targets[source])
        sampled_size = sum(count_words(row.text) * row.copies[budget] for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(count_words(row.text) for row in rows) / 2
        )
        assert (
            max(row.copies[budget] for row in rows)
            - min(row.copies[budget] for row in rows)
            <= 1
        )


def test_smaller_mix_is_subset_of_larger_mixes(planned):
    assert all(
        row.copies == sorted(row.copies) and row.copies[0] == 0 and row.copies[-1] <= 3
        for row in planned
    )


def test_mix_is_independent_of_partitioning_and_bucket_width(
    spark, planned, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    replanned_df = plan_mix(
        make_dataframe(spark, "documents", ROWS[::-1]).repartition(5),
        round_robin_weights([1, 2, 3]),
        BUDGETS,
    )
    expected_copies = {(row.doc_id, row.text): row.copies for row in planned}
    assert {
        (row.doc_id, row.text): row.copies for row in replanned_df.collect()
    } == expected_copies


def test_mix_upsamples_and_downsamples_without_python_udfs_or_sorts(spark, capsys):
    rows = [
        document(i, "w", source=source)
        for i, source in enumerate(["big"] * 8 + [None, "unwanted"])
    ]
    docs = add_colliding_columns(make_dataframe(spark, "documents", rows), "copies")
    mixed_df = mix_sources(
        docs, weights_by_name({"big": 1, None: 9}), 0.7, size=F.lit(10)
    )
    assert mixed_df.columns == docs.columns and colliding_columns_preserved(
        mixed_df.collect(), "copies"
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {"big": 4, None: 3}
    mixed_df.explain()
    assert not re.search("Python|Sort ", capsys.readouterr().out)
