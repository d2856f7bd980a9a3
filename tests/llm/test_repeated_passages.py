"""Test repeated passage removal against a brute-force comparison of unhashed word windows."""

import random

import numpy as np
import pytest

from panelwright.llm.repeated_passages import remove_repeated_passages, rolling_hashes
from panelwright.llm.tokens import Tokens
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)


def get_word_windows(text, width):
    words = text.split()
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    rng, base = random.Random(0), 0xD1342543DE82EF95
    sequences = [
        [rng.getrandbits(64) for _ in range(length)] for length in (9, 0, 3, 4, 20)
    ]
    tokens = Tokens(
        np.array([token for sequence in sequences for token in sequence], np.uint64),
        np.array(list(map(len, sequences))),
    )
    expected = [
        [
            sum(token * base**power for power, token in enumerate(sequence[i : i + 4]))
            % 2**64
            for i in range(len(sequence) - 3)
        ]
        for sequence in sequences
    ]
    assert rolling_hashes(tokens, 4, base).to_lists().to_pylist() == expected


@pytest.mark.parametrize(("width", "passes"), [(1, 1), (7, 1), (7, 4)])
def test_removed_spans_match_brute_force(spark, width, passes):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(300)]
    rows = [document(rng.randint(-100, 150), text) for text in texts]
    min_id_by_window = {
        window: doc_id
        for doc_id, text, *_ in sorted(rows, reverse=True)
        for window in get_word_windows(text, width)
    }
    docs = make_dataframe(spark, "documents", rows).repartition(5)
    result = remove_repeated_passages(docs, window=width, passes=passes).collect()
    for row in result:
        duplicate_starts = [
            i
            for i, window in enumerate(get_word_windows(row.text, width))
            if min_id_by_window[window] < row.doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        boundaries = [
            i
            for i in range(row.n_words + 1)
            if (i in removed_positions) != (i - 1 in removed_positions)
        ]
        assert [
            boundary for span in row.removed_spans for boundary in span
        ] == boundaries and row.n_removed == len(removed_positions)
        assert row.kept_text.split() == [
            word
            for i, word in enumerate(row.text.split())
            if i not in removed_positions
        ]
    assert count_documents(result) == count_documents(rows)


def test_keeps_common_passage_only_in_lowest_id_document(spark):
    passage = generate_text(0, 60)
    rows = [
        document(doc_id, f"Own{doc_id}\n\n{passage}\nend{doc_id}\t.")
        for doc_id in range(3000, 0, -1)
    ]
    result = remove_repeated_passages(
        make_dataframe(spark, "documents", rows).repartition(7)
    ).collect()
    assert [row.doc_id for row in result if row.n_removed != 60] == [1]
    assert all(
        row.kept_text == f"Own{row.doc_id}\n\nend{row.doc_id}\t."
        for row in result
        if row.doc_id > 1
    )


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        document(9100, generate_text(9005, 200_000)),
        document(9101, generate_text(9007)),
        document(None, generate_text(9008)),
    ]
    rows = [*make_edge_case_documents(), *duplicate_rows]
    result = remove_repeated_passages(
        add_colliding_columns(
            make_dataframe(spark, "documents", rows), "hashes", "n_removed"
        )
    ).collect()
    assert count_documents(result) == count_documents(
        rows
    ) and colliding_columns_preserved(result, "hashes")
    assert [
        (row.doc_id, row.n_removed, row.kept_text)
        for row in result
        if row.kept_text != row.text
    ] == [(9100, 200_000, "")]
    assert remove_repeated_passages(make_dataframe(spark, "documents")).collect() == []
