"""Test token alignment against a reference that tokenizes whole texts and compares them byte by byte."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelwright.errors import RequestError
from panelwright.llm import queries
from panelwright.llm.alignment import (
    align_tokens,
    count_id_pairs,
    merge_token_offsets,
    score_alignment_links,
)
from panelwright.llm.tokenizer_files import TokenizerFile
from panelwright.llm.tokens import Tokens
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Synthetic fragments that, when combined, put each kind of whitespace, special token and script next to a space.
TEXT_FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0\u2003\u3000",
    *"a word 's 12 !? é слово 語 😀 — <s> <|endoftext|>".split(),
]


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(tokenizer_dir / TOKENIZER_FILES[1])
    )


def piece_to_bytes(piece):
    return (
        bytes([int(piece[1:-1], 16)])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


@cache
def brute_force(text):
    """Return the token IDs from both tokenizers, the alignment links and the aligned token groups."""
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    b_token_bytes = [
        piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
    ]
    if not text or b"".join(b_token_bytes) != f" {text}".encode():
        return [], [], [], []
    a_ids = encoding.ids
    token_index_by_byte = [
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (encoding.tokens, b_token_bytes)
    ]
    links = sorted(set(zip(*token_index_by_byte, strict=True)))
    groups = []
    for prev_link, link in zip([(-1, -1), *links], links):
        if link[0] > prev_link[0] and link[1] > prev_link[1]:
            groups.append(([], []))
        for side, ids in enumerate((a_ids, b_ids)):
            if link[side] > prev_link[side]:
                groups[-1][side].append(ids[link[side]])
    return a_ids, b_ids, links, groups


def get_aligned_token_ids(text):
    a_ids, b_ids, links, _ = brute_force(text)
    return [(a_ids[a_index], b_ids[b_index]) for a_index, b_index in links]


def count_token_pairs(texts):
    counts = Counter(
        pair for text in texts for pair in set(get_aligned_token_ids(text))
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def expected_rows(documents):
    pair_stats = count_token_pairs([text for _, text, *_ in documents])
    for doc_id, text, *_ in documents:
        a_ids, b_ids, links, groups = brute_force(text)
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sums = [
            sum(pair_stats[pair][stat_index] for pair in get_aligned_token_ids(text))
            for stat_index in (1, 0)
        ]
        digest = (
            hashlib.sha256(serialized_groups.encode()).hexdigest() if groups else ""
        )
        yield doc_id, len(a_ids), len(b_ids), len(groups), len(links), *sums, digest


@pytest.fixture(scope="module")
def files():
    return [TokenizerFile.read(name) for name in TOKENIZER_FILES]


@given(
    st.lists(
        st.lists(st.tuples(st.booleans(), st.booleans()), max_size=30), max_size=6
    ),
    st.integers(1, 40),
)
@settings(deadline=None, database=None)
def test_merge_token_offsets_links_exactly_the_overlapping_tokens(texts, repeats):
    end_flags = [[*text * repeats, (True, True)] if text else [] for text in texts]
    flat_flags = np.array(
        [byte_flags for text in end_flags for byte_flags in text], bool
    ).reshape(-1, 2)
    a_ends, b_ends = (np.flatnonzero(side) + 1 for side in flat_flags.T)
    counts = np.array(
        [sum(is_a_end for is_a_end, _ in text) for text in end_flags], np.int64
    )
    a_indices, b_indices, is_shared_boundary = merge_token_offsets(
        Tokens(a_ends, counts), b_ends
    )
    assert list(zip(a_indices, b_indices)) == sorted(
        set(map(tuple, flat_flags.cumsum(axis=0) - flat_flags))
    )
    assert (
        is_shared_boundary.tolist() == (a_ends[a_indices] == b_ends[b_indices]).tolist()
    )


def test_groups_and_links_match_whole_text_tokenization(spark, files):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    rows = [
        document(i, text)
        for i, text in enumerate([*texts, "a ▁ b", "x" * 50_000, None, ""])
    ]
    aligned_rows = align_tokens(
        add_colliding_columns(
            make_dataframe(spark, "documents", rows), "column0", "n_a"
        ),
        *files,
    ).collect()
    for row in aligned_rows:
        a_ids, b_ids, links, groups = brute_force(row.text)
        assert (row.n_a, row.n_b) == (len(a_ids), len(b_ids)), repr(row.text)
        assert (
            list(zip(row.link_a, row.link_b)) == links
            and list(zip(row.a_groups, row.b_groups)) == groups
        )
    assert len(aligned_rows) == len(rows) and colliding_columns_preserved(
        aligned_rows, "column0"
    )
    assert {row.text for row in aligned_rows if not row.n_a} == {"a ▁ b", None, ""}


@pytest.mark.parametrize("broadcast_pairs", [0, 60, 10_000])
def test_link_scores_are_independent_of_broadcast_limit(spark, files, broadcast_pairs):
    rows = [
        document(i % 25, generate_text(i % 20, 30, "aa" if i % 2 else "cc"))
        for i in range(30)
    ]
    rows.append(document(None, None))
    aligned_df = align_tokens(
        add_colliding_columns(
            make_dataframe(spark, "documents", rows), "pair", "links"
        ),
        *files,
    )
    scored_rows = score_alignment_links(
        aligned_df, broadcast_pairs=broadcast_pairs
    ).collect()
    expected = Counter((row[0], *row[5:7]) for row in expected_rows(rows))
    assert (
        Counter((row.doc_id, row.n_best, row.count_sum) for row in scored_rows)
        == expected
    )
    assert colliding_columns_preserved(scored_rows, "pair", "links")


def test_count_id_pairs_counts_documents_and_keeps_ties(spark, files):
    texts = ["1234 1234", "1234", "привет"]
    pair_counts = count_id_pairs(
        align_tokens(
            make_dataframe(spark, "documents", map(document, range(3), texts)), *files
        )
    ).collect()
    assert {
        (row.a_id, row.b_id): (row.n_docs, row.is_best) for row in pair_counts
    } == count_token_pairs(texts)
    assert max(Counter(row.a_id for row in pair_counts if row.is_best).values()) > 1


def test_token_alignments_query_matches_brute_force(spark, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()[:300]
    rows = [
        *(document(row["doc_id"], row["text"]) for row in sample),
        *make_edge_case_documents(),
    ]
    result = queries.token_alignments(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert Counter(map(tuple, result)) == Counter(expected_rows(rows))


def test_handles_batch_without_tokens(spark, files):
    rows = score_alignment_links(
        align_tokens(make_dataframe(spark, "documents", [document(1, None)]), *files)
    ).collect()
    assert [
        (row.n_a, row.a_groups, row.link_b, row.n_best, row.count_sum) for row in rows
    ] == [(0, [], [], 0, 0)]


def test_rejects_unsupported_or_missing_tokenizer_files(tmp_path):
    with pytest.raises(RequestError, match="kind of tokenizer"):
        TokenizerFile.read("byte_bpe_50k.tiktoken")
    with pytest.raises(RequestError, match="no tokenizer file"):
        TokenizerFile.read(TOKENIZER_FILES[0], str(tmp_path))
