"""Test the handling of skewed keys. All texts and pages are synthetic."""

from collections import Counter

import pytest

from panelwright.llm.archive import archive_pages
from panelwright.llm.kneser_ney import train_kneser_ney
from panelwright.llm.near_duplicates import mark_near_duplicates
from panelwright.llm.sharding import assign_shards
from panelwright.operators import skew
from tests.llm.corpus import make_dataframe


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    """Force salting for keys with four or more rows and disable the small-lookup optimization."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "is_small", lambda lookup, rows: False)


def test_skewed_exact_and_near_duplicates_get_correct_components(spark):
    text_a, text_b = (" ".join(f"{prefix}{i}" for i in range(100)) for prefix in "ab")
    texts = (
        [text_a] * 40
        + [f"{text_a} end{i}" for i in range(40)]
        + [text_b] * 10
        + ["alone"]
    )
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked_df = mark_near_duplicates(docs, cell_nodes=8)
    assert [row.component_id for row in marked_df.orderBy("doc_id").collect()] == [
        0
    ] * 80 + [80] * 10 + [90]


def test_skewed_payload_is_restored_for_every_duplicate(spark):
    htmls = ["x" * 100] * 40 + [None] * 20 + ["y" * 100]
    records = archive_pages(
        make_dataframe(
            spark, "pages", [(i, None, html) for i, html in enumerate(htmls)]
        )
    ).records()
    record_counts = Counter(
        (bytes(row.payload[:1]), b"revisit" in row.header) for row in records.collect()
    )
    assert record_counts == {
        (b"x", False): 1,
        (b"x", True): 39,
        (b"", False): 20,
        (b"y", False): 1,
    }


def test_skewed_sources_are_assigned_to_separate_shards(spark):
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "'text' AS text", "if(id < 30, NULL, 'web') AS source"
    )
    sharded_df = assign_shards(docs, ["source"], shards=2)
    assert Counter((row.source, row.shard) for row in sharded_df.collect()) == {
        (None, 0): 30,
        ("web", 1): 30,
    }


def test_salting_high_frequency_word_does_not_change_model(spark, monkeypatch):
    docs = spark.range(40).selectExpr(
        "'en' AS lang", "concat('the word', id, ' the word', id % 7) AS text"
    )
    salted = train_kneser_ney(docs, order=2, unit="words").entries.collect()
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10_000)
    unsalted = train_kneser_ney(docs, order=2, unit="words").entries.collect()
    assert len(salted) > 120 and sorted(salted) == sorted(unsalted)
