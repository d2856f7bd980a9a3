"""Detect and collapse consecutive verbatim repetitions, such as the loops found in generated text.

A suffix automaton groups a text's substrings by their end positions, and its suffix links form a tree. Each word
updates the last occurrence of every state on one path to the root, which is the access operation of a link-cut tree.
The path consists of a few segments, each with one previous occurrence. If the distance to that occurrence is at most
the length of the segment's longest string, the text ends in a square (tandem repeat) that later words extend to a run.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.errors import RequestError
from panelwright.llm.frames import batched_text_udf, with_struct_fields
from panelwright.llm.tokens import Tokens, mix_hash64, split_words, without_words

_NONE = -1
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def find_periodic_runs(docs: DataFrame, *, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, the ``runs`` found in the full ``text``, and ``collapsed_text`` with the repeats removed.

    A run is a span of words with a smallest ``period`` that cannot be extended in either direction. It covers at least
    two periods and ``min_length`` words. Runs may overlap and are sorted by ``start`` (zero-based), then by period.
    Collapsing removes every word after the first period of a run, along with its trailing whitespace.

    Null and empty texts have no words or runs and are left unchanged. Rows are processed independently, so duplicate
    rows get the same result, and empty input produces empty output. A text of n words takes O(n log n) time.
    """
    if min_length < 2:
        raise RequestError("a run has two words at least")

    def find_runs_in_batch(texts: pa.Array) -> dict:
        words, _ = split_words(texts)
        runs = [[] for _ in texts]
        text_offsets = words.starts
        for text_index, start, end in _find_candidate_spans(words, min_length):
            span = words.values[
                text_offsets[text_index] + start : text_offsets[text_index] + end
            ].tolist()
            runs[text_index] += [
                (start + offset, length, period)
                for offset, length, period in find_maximal_repetitions(span)
                if length >= min_length
            ]
        repeat_spans = [
            sorted(
                (start + period, start + length) for start, length, period in text_runs
            )
            for text_runs in runs
        ]
        collapsed = list(map(without_words, texts.to_pylist(), repeat_spans))
        return {"n_words": words.counts, "runs": runs, "collapsed_text": collapsed}

    return with_struct_fields(
        docs, batched_text_udf(find_runs_in_batch, _RESULT_SCHEMA)("text")
    )


def find_maximal_repetitions(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every maximal repetition, sorted by start, then period.

    The first half of a primitive square is the most recent occurrence of its second half, so each run is
    detected from its first square through to its end, and never with a multiple of its period.
    """
    links, lengths = _build_suffix_links(words)
    tree, run_ends = _LastOccurrenceTree(links), {}
    for end in range(1, len(words) + 1):
        for state, previous_end in tree.access(end):
            period = end - previous_end
            if previous_end and period <= lengths[state]:
                run_ends[previous_end - lengths[state], period] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


def _find_candidate_spans(
    words: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return the spans that may contain a run: those covered by n-grams that repeat within their text.

    A run without its last period equals the run without its first period. These two parts cover the run and are
    each at least half its length, so no run is missed or truncated. A hash collision only causes extra work.
    """
    width = (min_length + 1) // 2
    ngrams = Tokens(mix_hash64(words.values), words.counts).ngrams(width)
    keys = ngrams.values + mix_hash64(ngrams.owners)
    sort_indices = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[sort_indices]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[sort_indices[duplicate_positions]] = is_repeated[
        sort_indices[duplicate_positions + 1]
    ] = True
    spans = words.stretches(
        np.flatnonzero(words.window_starts(width))[is_repeated], width
    )
    return (
        (text_index, start, end)
        for text_index, start, end in spans
        if end - start >= min_length
    )


def _build_suffix_links(words: Sequence[int]) -> tuple[list[int], list[int]]:
    """Build the suffix automaton (Blumer et al., 1985) and return each state's suffix link and maximum length.

    State i is the prefix of i words, and clones are numbered after the prefixes. Transitions between consecutive
    prefixes are read from the text instead of stored, so most states of a periodic text need no transition table.
    """
    n_words = len(words)
    links = [_NONE] + [0] * n_words
    lengths = list(range(n_words + 1))
    transitions: dict[int, dict[int, int]] = {}
    for new_state, word in enumerate(words, 1):
        state, target = links[new_state - 1], new_state
        while state != _NONE:
            continues_prefix = state < n_words and words[state] == word
            target = (
                state + 1
                if continues_prefix
                else transitions.setdefault(state, {}).setdefault(word, new_state)
            )
            if target != new_state:
                break
            state = links[state]
        if target == new_state:
            continue
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            continue
        clone = len(links)
        transitions[clone] = transitions.get(target, {}) | (
            {words[target]: target + 1} if target < n_words else {}
        )
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[new_state] = clone
        while state in transitions and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
    return links, lengths


class _LastOccurrenceTree:
    """A link-cut tree (Sleator and Tarjan, 1983) whose preferred paths group states by their last end position.

    Each path is a splay tree, and only its root stores that position; 0 means the states have not occurred yet.
    """

    def __init__(self, parents: Sequence[int]) -> None:
        self.up = list(parents)
        self.higher = [_NONE] * len(parents)
        self.deeper = [_NONE] * len(parents)
        self.last_end = [0] * len(parents)

    def access(self, prefix_state: int) -> list[tuple[int, int]]:
        """Make the path from ``prefix_state`` to the root preferred; return each old segment's deepest state and end."""
        segments, state, child = [], prefix_state, _NONE
        while state != _NONE:
            previous_end = self.last_end[self._splay(state)]
            segments.append((state, previous_end))
            if self.deeper[state] != _NONE:
                self.last_end[self.deeper[state]] = previous_end
            self.deeper[state] = child
            state, child = self.up[state], state
        self.last_end[child] = prefix_state
        return segments

    def _splay(self, state: int) -> int:
        """Move ``state`` to the root of its splay tree and return the previous root."""
        root = state
        while (parent := self._splay_parent(state)) != _NONE:
            root = self._splay_parent(parent)
            if root == _NONE:
                root = parent
            else:
                is_zig_zig = (self.higher[root] == parent) == (
                    self.higher[parent] == state
                )
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)
        return root

    def _splay_parent(self, state: int) -> int:
        parent = self.up[state]
        return (
            parent
            if parent != _NONE and state in (self.higher[parent], self.deeper[parent])
            else _NONE
        )

    def _rotate(self, state: int) -> None:
        parents, parent = self.up, self.up[state]
        if (grandparent := self._splay_parent(parent)) != _NONE:
            (self.higher if self.higher[grandparent] == parent else self.deeper)[
                grandparent
            ] = state
        same_side, opposite_side = (
            (self.higher, self.deeper)
            if self.higher[parent] == state
            else (self.deeper, self.higher)
        )
        same_side[parent] = inner_child = opposite_side[state]
        if inner_child != _NONE:
            parents[inner_child] = parent
        opposite_side[state], parents[state], parents[parent] = (
            parent,
            parents[parent],
            state,
        )
