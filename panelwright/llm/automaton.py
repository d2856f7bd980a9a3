"""An Aho-Corasick automaton over all n-grams of a set of word ID sequences, using about 30 bytes per word.

An explicit trie would need a node for each word of each n-gram. But n-grams overlap, and every node represents a
substring of the input. A state is therefore just a ``depth`` and the ``position`` of that substring's first occurrence:

- Its default transition is on the next word at that occurrence. Only the others are stored, at most one per position.
- Its failure link drops the first word, which increments the position and decrements the depth.

Scanning is vectorised: the text is split into lanes that advance through the automaton in parallel.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from panelwright.llm.tokens import Tokens

NO_WORD = -1
WORDS_PER_LANE = 48


class Automaton:
    """Multi-pattern matcher for each item's n-grams of ``window`` words, or the whole item if it is shorter.

    ``_words`` concatenates all items, with ``NO_WORD`` before and after each. The root is position 0 at depth 0.
    A substring at a given position is a first occurrence if it has at least ``_own_depth`` words; shorter
    substrings also occur at ``_earlier``.
    """

    def __init__(self, items: Tokens, window: int) -> None:
        self._window = window
        self._words = np.append(NO_WORD, items.padded([], [NO_WORD]).values).astype(
            np.int32
        )
        self._n_numbers = int(self._words.max()) + 1
        self._add_moves()
        self._add_outputs(items)

    @classmethod
    def from_parts(cls, attributes: dict) -> "Automaton":
        """Rebuild an automaton from its ``vars``. Plain arrays can be broadcast to tasks without this package."""
        automaton = cls.__new__(cls)
        vars(automaton).update(attributes)
        return automaton

    @property
    def nbytes(self) -> int:
        values = [*vars(self).values(), *chain.from_iterable(self._outputs.values())]
        return sum(value.nbytes for value in values if isinstance(value, np.ndarray))

    def scan(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, match start positions, matched pattern IDs)`` for each pattern length."""
        # A state depends only on the last `window` words, so lanes only need to overlap by `window - 1`.
        overlap = self._window - 1
        padded = np.pad(word_ids, (overlap, WORDS_PER_LANE), constant_values=NO_WORD)
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + WORDS_PER_LANE
        )[::WORDS_PER_LANE]
        states = [np.zeros((2, len(lanes)), np.int64)]
        for words in lanes.T:
            states.append(self._step(*states[-1], words))
        positions, depths = np.stack(states[overlap + 1 :], axis=2).reshape(2, -1)

        for length, (pattern_ids, _) in self._outputs.items():
            end_indices = np.flatnonzero(depths >= length)
            suffixes = self._first_place(
                positions[end_indices] + depths[end_indices] - length, length
            ).astype(np.int32)
            is_match = (
                pattern_ids.take(np.searchsorted(pattern_ids, suffixes), mode="clip")
                == suffixes
            )
            yield length, end_indices[is_match] + 1 - length, suffixes[is_match]

    def items_with(self, length: int, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of the given patterns of ``length`` words."""
        known_ids, item_indices = self._outputs[length]
        starts, ends = (
            np.searchsorted(known_ids, np.unique(pattern_ids), side)
            for side in ("left", "right")
        )
        entries = Tokens(starts, ends - starts)
        return np.unique(
            item_indices[
                np.arange(entries.counts.sum())
                + np.repeat(starts - entries.starts, entries.counts)
            ]
        )

    def _step(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each lane's next state, following failure links until a transition exists (the root always has one)."""
        states = np.zeros((2, len(words)), np.int64)
        pending = np.array([np.arange(len(words)), positions, depths, words]).compress(
            words != NO_WORD, axis=1
        )
        while pending.size:
            lanes, positions, depths, words = pending
            keys = self._move_keys(depths, positions, words)
            branch_idx = np.searchsorted(self._branch_keys, keys).clip(
                max=len(self._branch_keys) - 1
            )
            has_branch = self._branch_keys[branch_idx] == keys
            has_transition = has_branch | (
                (self._words[positions + depths] == words) & (depths < self._window)
            )
            states[:, lanes] = (
                np.where(has_branch, self._branch_places[branch_idx], positions),
                depths + 1,
            )
            pending = pending.compress(~has_transition, axis=1)
            pending[2] -= 1
            pending[1] = self._first_place(pending[1] + 1, pending[2])
        return states

    def _first_place(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        while (is_repeat := self._own_depth[positions] > depths).any():
            positions = np.where(is_repeat, self._earlier[positions], positions)
        return positions

    def _move_keys(
        self, depths: np.ndarray | int, positions: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        return (
            depths * len(self._words) + positions.astype(np.int64)
        ) * self._n_numbers + words

    def _add_moves(self) -> None:
        """Build the transitions by depth. A position shares an earlier one's state until it starts a new branch."""
        words, keys, targets = self._words, [], []
        unique_depth = self._own_depth = np.ones(
            len(words), np.min_scalar_type(self._window + 1)
        )
        earlier = self._earlier = np.zeros(len(words), np.int32)
        unique_depth[0], active = 0, np.flatnonzero(words != NO_WORD).astype(np.int32)
        for depth in range(self._window):
            active = active[words[active + depth] != NO_WORD]
            diverging = active[words[active + depth] != words[earlier[active] + depth]]
            transition_keys = self._move_keys(
                depth, earlier[diverging], words[diverging + depth]
            )
            unique_keys, first_idx, branch_idx = np.unique(
                transition_keys, return_index=True, return_inverse=True
            )
            keys.append(unique_keys)
            targets.append(diverging[first_idx])
            first_positions = targets[-1][branch_idx]
            earlier[diverging[diverging != first_positions]] = first_positions[
                diverging != first_positions
            ]
            active = np.delete(
                active, np.searchsorted(active, diverging[diverging == first_positions])
            )
            unique_depth[active] += 1
        self._branch_keys, self._branch_places = np.concatenate(keys), np.concatenate(
            targets
        )

    def _add_outputs(self, items: Tokens) -> None:
        """Build the output table: per length, the sorted pattern IDs (first positions) and their source items."""
        positions = np.flatnonzero(self._words != NO_WORD).astype(np.int32)
        item_indices = items.owners.astype(np.int32)
        lengths = np.minimum(items.counts, self._window)
        self._outputs = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            is_start = items.window_starts(length) & np.repeat(
                lengths == length, items.counts
            )
            pattern_ids = self._first_place(positions[is_start], length)
            order = np.argsort(pattern_ids, kind="stable")
            self._outputs[length] = pattern_ids[order], item_indices[is_start][order]
