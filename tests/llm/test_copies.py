"""Tests for exact and near-duplicate removal and training text selection."""

from collections import Counter

import pyarrow as pa

from panelwright.llm.copies import copy_keys, drop_copies
from panelwright.llm.frames import stored
from panelwright.llm.typical_text import select_training_text
from panelwright.operators import bounds
from tests.llm.corpus import (
    document,
    replace_random_words,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)


def test_copy_keys_are_independent_of_batching():
    texts = [
        None,
        "",
        "short",
        generate_text(1, 5),
        generate_text(2, 30_000),
        generate_text(3),
    ]
    unbatched_keys = [
        copy_keys(pa.array([text], "string"))[0].as_py() for text in texts
    ]
    assert copy_keys(pa.array(texts)).to_pylist() == unbatched_keys


def test_keeps_one_row_per_duplicate_group_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(bounds, "BROADCAST_ROWS", 0)
    unique_rows = [
        document(i, f"{generate_text(i, 200)} {generate_text(999, 10)}")
        for i in range(100)
    ]
    near_duplicates = [
        document(1000 + i, replace_random_words(generate_text(500, 200), i, 2), "bb")
        for i in range(300)
    ]
    exact_duplicates = [
        *(document(2000 + i, "ва", "cc") for i in range(50)),
        *[document(None, "ва", None)] * 50,
    ]
    deduplicated_rows = drop_copies(
        add_colliding_columns(
            make_dataframe(
                spark, "documents", unique_rows + near_duplicates + exact_duplicates
            ),
            "row_key",
        ),
        stored,
    ).collect()
    assert Counter(row.lang for row in deduplicated_rows) == {
        "aa": 100,
        "bb": 1,
        "cc": 1,
        None: 1,
    }


def test_training_text_excludes_noisy_and_repetitive_documents(spark):
    clean_rows = [document(i, generate_text(i, 300)) for i in range(100)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_rows = [
        document(200 + i, generate_text(200 + i, 300).replace(" ", " ~ "))
        for i in range(10)
    ]
    corrupted_rows.append(document(1, "ka " * 99))
    selection = select_training_text(
        make_dataframe(
            spark, "documents", clean_rows + corrupted_rows + make_edge_case_documents()
        )
    )
    texts = {row.text for row in selection.texts.collect()}
    assert (
        not texts & {row[1] for row in corrupted_rows}
        and len(texts & {row[1] for row in clean_rows}) >= 95
    )
