"""Test periodic run detection against a brute-force search over all periods."""

import hashlib
import random
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm.periodic_runs import find_periodic_runs, find_maximal_repetitions
from panelwright.llm.queries import describe_periodic_runs
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)


def brute_force_runs(words, min_length=2):
    min_period_by_span = {}
    for period in range(len(words) // 2, 0, -1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            positions = list(positions)
            if is_match and len(positions) + period >= max(min_length, 2 * period):
                min_period_by_span[positions[0], len(positions) + period] = period
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def generate_periodic_words(rng):
    """Generate a synthetic word sequence of nested repetitions with a few random words mixed in."""
    words = []
    for _ in range(rng.randint(0, 6)):
        pattern = words[-rng.randint(1, 25) :] + rng.choices(
            "abcdefgh", k=rng.randint(0, 4)
        )
        words += (pattern * 5)[: rng.randint(0, 60)] + rng.choices(
            "abcxyz", k=rng.randint(0, 8)
        )
    return words


def test_matches_brute_force_on_all_short_binary_sequences():
    for words in (
        words for length in range(13) for words in product((0, 1), repeat=length)
    ):
        assert find_maximal_repetitions(words) == brute_force_runs(words)


@given(st.lists(st.integers(0, 3), max_size=120))
@settings(deadline=None, database=None)
def test_matches_brute_force_on_arbitrary_sequences(words):
    assert find_maximal_repetitions(words) == brute_force_runs(words)


def test_matches_brute_force_on_fibonacci_word_with_many_runs():
    previous, words = [0], [0, 1]
    while len(words) < 900:
        previous, words = words, words + previous
    assert (
        find_maximal_repetitions(words) == brute_force_runs(words)
        and len(find_maximal_repetitions(words)) > 700
    )


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_runs_and_collapsed_text_match_brute_force(spark, min_length):
    rng = random.Random(min_length)
    docs = make_dataframe(
        spark,
        "documents",
        [document(i, " ".join(generate_periodic_words(rng))) for i in range(400)],
    )
    for row in find_periodic_runs(docs, min_length=min_length).collect():
        words = row.text.split()
        expected_runs = brute_force_runs(words, min_length)
        removed_positions = {
            i
            for start, length, period in expected_runs
            for i in range(start + period, start + length)
        }
        assert list(map(tuple, row.runs)) == expected_runs and row.n_words == len(words)
        assert row.collapsed_text.split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_collapsing_preserves_whitespace_in_remaining_text(spark):
    docs = make_dataframe(
        spark, "documents", [document(1, " Title\n\n" + "go\ton " * 7 + "\nThe  end\n")]
    )
    assert (
        find_periodic_runs(docs).first().collapsed_text == " Title\n\ngo\ton The  end\n"
    )


def test_preserves_edge_case_rows_and_detects_very_long_run(spark):
    periodic_row = document(1, " ".join([generate_text(1, 1000)] * 200))
    rows = find_periodic_runs(
        add_colliding_columns(
            make_dataframe(
                spark, "documents", [periodic_row, *make_edge_case_documents()]
            ),
            "runs",
        )
    ).collect()
    assert count_documents(rows) == count_documents(
        [periodic_row, *make_edge_case_documents()]
    ) and colliding_columns_preserved(rows)
    (periodic_result,) = [row for row in rows if row.doc_id == 1]
    assert (
        periodic_result.runs == [(0, 200_000, 1000)]
        and periodic_result.collapsed_text == generate_text(1, 1000) + " "
    )
    assert all(
        row.runs == [] and row.collapsed_text == row.text
        for row in rows
        if row.doc_id != 1
    )
    assert find_periodic_runs(make_dataframe(spark, "documents")).collect() == []


def test_describe_reports_first_run_when_lengths_tie(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = make_dataframe(
        spark,
        "documents",
        [
            document(1, "x " + "a b c d e " * 2 + "a b c\n" + "z " * 13),
            document(2, None),
        ],
    )
    assert sorted(map(tuple, describe_periodic_runs(docs).collect())) == [
        (
            1,
            2,
            1,
            13,
            5,
            2600,
            sha256_hex("1,13,5\n14,13,1\n"),
            sha256_hex("x a b c d e z"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
