import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.errors import DataError
from panelwright.llm.automaton import NO_WORD, Automaton
from panelwright.llm.decontamination import drop_contaminated, find_benchmark_passages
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


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute_force_overlap(text, items, window):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(3)

    def make_random_text(n_words):
        words = rng.choices(["a", "A", "é", "É", "b7", "ab"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(i, make_random_text(rng.randint(3, 9))) for i in range(14)]
    items += [
        (2, make_random_text(5)),
        items[0],
        (None, "nobody's item"),
        (20, None),
        (21, "?!"),
        (22, "needle"),
    ]
    rows = [document(i, make_random_text(i % 40)) for i in range(150)] + [
        document(1, "Nobody's item")
    ]
    rows += [row for row in make_edge_case_documents() if row[0] != 9005] + [
        document(2, "needles " * 20_000 + "needle")
    ]
    docs_df = add_colliding_columns(make_dataframe(spark, "documents", rows), "n_hit")
    benchmark_df = make_dataframe(spark, "benchmark", items)
    actual = find_benchmark_passages(docs_df, benchmark_df, window=4).collect()
    assert count_documents(actual) == count_documents(
        rows
    ) and colliding_columns_preserved(actual)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == [
        brute_force_overlap(row.text, items, 4) for row in actual
    ]
    assert 20 < sum(row.n_hit > 0 for row in actual) < 140


def test_hit_spans_are_offsets_into_original_text(spark):
    item = ("q1", "What is two plus two?", "It is four")
    benchmark_df = make_dataframe(
        spark, "item_id string, question string, answer string", [item]
    )
    text = f"{generate_text(1, 200_000)} 😀 Quiz: WHAT is two-plus-two?! Well... it\nis (four)."
    docs_df = make_dataframe(spark, "documents", [document(1, text)])
    result_df = find_benchmark_passages(
        docs_df, benchmark_df, fields=["question", "answer"]
    )
    assert [text[span.start : span.end] for span in result_df.first().hit_spans] == [
        "WHAT is two-plus-two",
        "it\nis (four",
    ]


def test_drops_only_contaminated_rows(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        document(1, " ".join(item_words[5:15])),
        document(2, " ".join(item_words[5:14])),
        document(3, None),
    ]
    docs_df = add_colliding_columns(make_dataframe(spark, "documents", rows), "n_hit")
    clean_rows = drop_contaminated(
        docs_df, make_dataframe(spark, "benchmark", [(1, " ".join(item_words))])
    ).collect()
    assert count_documents(clean_rows) == count_documents(
        rows[1:]
    ) and colliding_columns_preserved(clean_rows, "n_hit")
    assert drop_contaminated(docs_df, make_dataframe(spark, "benchmark")).count() == 3


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.integers(1, 6),
    st.randoms(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_finds_all_matches_and_their_items(items, window, rng):
    word_ids = [word for item in items for word in item]
    text = rng.choices([*word_ids, NO_WORD], k=rng.randint(0, 150))
    automaton = Automaton(
        Tokens(np.array(word_ids, np.int32), np.array(list(map(len, items)), np.int64)),
        window,
    )
    matches = {
        (start, width, item)
        for width, starts, patterns in automaton.scan(np.array(text, np.int64))
        for start, pattern in zip(starts, patterns)
        for item in automaton.items_with(width, np.array([pattern]))
    }
    assert matches == {
        (start, width, item_index)
        for item_index, item in enumerate(items)
        if (width := min(window, len(item)))
        for offset in range(len(item) - width + 1)
        for start in range(len(text))
        if text[start : start + width] == item[offset : offset + width]
    }


def test_automaton_uses_under_30_bytes_per_word():
    words = np.random.default_rng(0).zipf(1.3, 600_000) % 50_000
    assert Automaton(Tokens(words, np.full(10_000, 60)), 10).nbytes < 30 * len(words)


def test_large_benchmark_needs_one_scan_and_no_shuffle(spark, tmp_path, capsys):
    benchmark_df = make_dataframe(
        spark, "benchmark", [(i, generate_text(i, 60)) for i in range(10_000)]
    )
    rows = [
        document(i, f"{generate_text(i, 9, 'bb')} {generate_text(i, 12)}")
        for i in range(9995, 10_005)
    ]
    make_dataframe(spark, "documents", rows).write.parquet(str(tmp_path / "documents"))
    clean_df = drop_contaminated(
        spark.read.parquet(str(tmp_path / "documents")), benchmark_df
    )
    clean_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert count_documents(clean_df.collect()) == count_documents(rows[5:])
    with pytest.raises(DataError, match="max_benchmark_bytes"):
        drop_contaminated(clean_df, benchmark_df, max_benchmark_bytes=1 << 20)
