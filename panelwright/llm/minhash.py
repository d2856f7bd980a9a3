"""Shingling, MinHash signatures, and the per-task comparison of a tile of signatures."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelwright.errors import RequestError
from panelwright.llm.tokens import Tokens, mix_hash64, words


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts are near-duplicates if their shingle sets' Jaccard similarity is at least ``percent``.

    Signatures have ``coordinates`` values. ``miss_rate`` bounds the probability that a pair exactly at the
    threshold has too few collisions to be detected. False negatives are far rarer for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 1000
        ):
            raise RequestError(
                "shingles need a word, percent is 1 to 100 and coordinates 1 to 1000"
            )
        if not 0 < self.min_collisions <= self.coordinates:
            raise RequestError(
                "so few coordinates cannot reach this miss rate at this similarity"
            )

    @property
    def min_collisions(self) -> int:
        """The number of equal coordinates required for a match: a lower quantile of their binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """The prefix filter length: matching signatures collide within this many postings under any global order."""
        return self.coordinates - self.min_collisions + 1


def shingle_sets(texts: pa.Array, width: int) -> Tokens:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts under ``width`` words form one shingle."""
    word_hashes = words(pc.ascii_lower(texts))
    pad_counts = np.where(
        word_hashes.counts > 0, np.maximum(width - word_hashes.counts, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(np.cumsum(word_hashes.counts), pad_counts), 0
    )
    shingles = Tokens(padded, word_hashes.counts + pad_counts).ngrams(width)
    hashes = mix_hash64(shingles.values)
    for text_hashes in np.split(hashes, shingles.starts[1:]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[shingles.starts[shingles.counts > 0]] = True
    return Tokens(hashes, shingles.counts).where(is_first)


def sign(texts: pa.Array, similarity: MinHashConfig) -> dict:
    """Compute each text's shingle count, 128-bit shingle set digest and MinHash signature.

    Each value in ``postings`` hashes a (coordinate, minimum) pair. ``sketch`` holds one byte per posting, which
    is enough to count collisions because it can only overcount. The signature of an empty set is meaningless.
    """
    sets = shingle_sets(texts, similarity.shingle_words)
    is_nonempty = sets.counts > 0
    starts = sets.starts[sets.counts > 0]
    multipliers = mix_hash64(np.arange(similarity.coordinates)) | np.uint64(1)
    min_hashes = np.zeros((len(texts), similarity.coordinates), np.uint64)
    min_hashes[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(sets.values * factor, starts) for factor in multipliers]
    )
    postings = mix_hash64(min_hashes ^ multipliers).view(np.int64)
    return {
        "n_shingles": sets.counts,
        "set_digest": [
            xxhash.xxh3_128_digest(hashes.tobytes())
            for hashes in np.split(sets.values, sets.starts)[1:]
        ],
        "postings": Tokens(
            postings.ravel(), np.full(len(texts), similarity.coordinates)
        ).to_lists(),
        "sketch": [row.tobytes() for row in postings.astype(np.uint8)],
    }


def merge_lists(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Count collisions within posting list tiles and yield the matching nodes for each pair of cells.

    Each row is a tile whose ``members`` are sorted by cell. All tiles in a batch are processed together,
    comparing each member with the one ``offset`` positions later, so all pairs are never in memory at once.
    """
    min_collisions = similarity.min_collisions
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        field_names = ("node", "cell", "first_cell", "component", "block", "n_shingles")
        node, cell, first_cell, component, block, set_sizes = (
            members[name].to_numpy() for name in field_names
        )
        sketches = _decode_sketches(members["sketch"].to_pylist(), similarity)
        tile_sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        is_single_block = np.repeat(
            batch["is_one_block"].to_numpy(zero_copy_only=False), tile_sizes
        )
        last_right_cell, last_left_cell = np.full((2, len(node)), -1)
        a = np.arange(len(node))
        src_chunks = [np.empty(0, np.int64)]
        dst_chunks = [np.empty(0, np.int64)]
        for offset in range(1, tile_sizes.max(initial=0)):
            a = a[a + offset < tile_ends[a]]
            b = a + offset
            should_compare = (
                is_single_block[a] | (block[a] != block[b])
            ) & _passes_size_filter(set_sizes[a], set_sizes[b], similarity)
            should_compare &= (component[a] != component[b]) & (
                first_cell[a] != first_cell[b]
            )
            should_compare &= (last_right_cell[a] != cell[b]) | (
                last_left_cell[b] != cell[a]
            )
            left = a[should_compare]
            left = left[
                (sketches[left] == sketches[left + offset]).sum(axis=1)
                >= min_collisions
            ]
            right = left + offset
            last_right_cell[left], last_left_cell[right] = cell[right], cell[left]
            src_chunks += [left, right]
            dst_chunks += [right, left]
        src = np.concatenate(src_chunks)
        dst = np.concatenate(dst_chunks)
        low = np.minimum(cell[src], cell[dst])
        high = np.maximum(cell[src], cell[dst])
        by_cell_pair = pa.table({"low": low, "high": high, "node": node[src]}).group_by(
            ["low", "high"], use_threads=False
        )
        yield from by_cell_pair.aggregate([("node", "distinct")]).rename_columns(
            ["low", "high", "nodes"]
        ).to_batches()


def confirm_tiles(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each row's ``members`` by exact Jaccard similarity and yield the edges that connect their components."""
    min_collisions = similarity.min_collisions
    for batch in batches:
        edges = [
            edge
            for tile in batch["members"]
            for edge in _find_similar_pairs(tile.values, similarity, min_collisions)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_similar_pairs(
    members: pa.StructArray, similarity: MinHashConfig, min_collisions: int
) -> Iterator[tuple[int, int]]:
    """Yield similar node pairs, checking only those whose sketches match and that are not already connected."""
    nodes = members.field("node").to_numpy()
    labels = members.field("component").to_numpy().copy()
    sketches = _decode_sketches(
        map(bytes.fromhex, members.field("sketch").to_pylist()), similarity
    )
    sets = None
    for a in range(len(nodes) - 1):
        candidates = a + 1 + np.flatnonzero(labels[a + 1 :] != labels[a])
        candidates = candidates[
            (sketches[candidates] == sketches[a]).sum(axis=1) >= min_collisions
        ]
        if not len(candidates):
            continue
        if sets is None:
            hashes, set_sizes = shingle_sets(
                members.field("text"), similarity.shingle_words
            )
            sets = Tokens(
                pa.array(hashes).dictionary_encode().indices.to_numpy(), set_sizes
            )
        in_a = np.zeros(len(sets.values), bool)
        in_a[sets.values[sets.starts[a] :][: sets.counts[a]]] = True
        overlap = sets.sums(in_a.take(sets.values))[candidates]
        for b in candidates[
            100 * overlap
            >= similarity.percent * (sets.counts[a] + sets.counts[candidates] - overlap)
        ]:
            if labels[b] != labels[a]:
                labels[labels == labels[b]] = labels[a]
                yield nodes[a], nodes[b]


def _decode_sketches(
    sketches: Iterable[bytes], similarity: MinHashConfig
) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(
        -1, similarity.coordinates
    )


def _passes_size_filter(
    left_sizes: np.ndarray, right_sizes: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    return 100 * np.minimum(left_sizes, right_sizes) >= similarity.percent * np.maximum(
        left_sizes, right_sizes
    )
