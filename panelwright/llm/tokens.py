"""A batch of texts as flat arrays of characters, words and n-gram hashes, for use inside tasks."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Tokens(NamedTuple):
    """The tokens of several texts end to end, and how many of them each text has."""

    values: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        """For each token, the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, amounts: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Add up one amount per token for each text."""
        totals = np.zeros(len(self.counts), dtype)
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(amounts, self.starts[filled], dtype=dtype)
        return totals

    def where(self, keep: np.ndarray) -> "Tokens":
        return Tokens(self.values[keep], self.sums(keep))

    def padded(self, before: list[int], after: list[int]) -> "Tokens":
        """Put marks around every text that has a token."""
        filled = self.counts > 0
        edges = [self.starts[filled]] * len(before) + [
            (self.starts + self.counts)[filled]
        ] * len(after)
        marks = np.tile(np.array([*before, *after], self.values.dtype), filled.sum())
        return Tokens(
            np.insert(self.values, np.column_stack(edges).ravel(), marks),
            self.counts + filled * len(edges),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Which tokens begin a run of ``width`` tokens that stays inside their text."""
        inside = np.ones(len(self.values), bool)
        ends = np.cumsum(self.counts)
        for back in range(1, width):
            inside[ends[self.counts >= back] - back] = False
        return inside

    def ngrams(self, width: int) -> "Tokens":
        """A 64-bit hash of every run of ``width`` tokens."""
        hashes = self.values * GOLDEN
        for shift in range(1, width):
            hashes ^= hashes >> np.uint64(29)
            hashes[:-shift] += self.values[shift:]
            hashes *= _MIX_1
        return Tokens(
            hashes[self.window_starts(width)], np.maximum(self.counts - width + 1, 0)
        )

    def stretches(
        self, windows: np.ndarray, width: int
    ) -> Iterator[tuple[int, int, int]]:
        """Merge the windows that begin at these ascending places of ``values``, where they overlap or touch.

        Gives the position of each stretch's text, and its half-open range of that text's tokens.
        """
        owners = np.searchsorted(np.cumsum(self.counts), windows, side="right")
        opens = (np.diff(owners, prepend=-1) > 0) | (
            np.diff(windows, prepend=0) > width
        )
        inside = windows - self.starts[owners]
        return zip(
            owners[opens].tolist(),
            inside[opens].tolist(),
            (inside[np.roll(opens, -1)] + width).tolist(),
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(self.counts)).astype(np.int32), self.values
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values under which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_1
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_2
    return mixed ^ (mixed >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about ``size`` bytes, so that working arrays stay small. No text is cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = [
        0,
        *(np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, cuts, cuts[1:])


def characters(texts: pa.Array) -> Tokens:
    """The code points of each text. A null text has none."""
    strings = texts.fill_null("").to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Tokens(points, np.fromiter(map(len, strings), np.int64, len(strings)))


def split_words(texts: pa.Array) -> tuple[Tokens, pa.Array]:
    """The runs between ASCII white space, as positions in a vocabulary, and that vocabulary."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    encoded = flat.dictionary_encode()
    positions = Tokens(
        encoded.indices.to_numpy(), pieces.value_lengths().to_numpy().astype(np.int64)
    )
    return positions.where(pc.binary_length(flat).to_numpy() > 0), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def words(texts: pa.Array) -> Tokens:
    """A 64-bit hash of each word of each text. A null text has none."""
    positions, vocabulary = split_words(texts)
    return Tokens(hash_strings(vocabulary)[positions.values], positions.counts)


def without_words(text: str | None, spans: Sequence[Sequence[int]]) -> str | None:
    """Cut half-open ranges of words, in order of their starts, out of a text, each with the white space after it."""
    if not spans:
        return text
    places = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
    kept, resume = [], 0
    for start, end in spans:
        kept.append(text[resume : places[start]])
        resume = max(resume, places[end])
    return "".join(kept) + text[resume:]
