"""Token alignment between two tokenizers on the same text, for distillation and vocabulary transfer.

Both token sequences cover the same bytes, so alignment is a two-pointer merge of their sorted end offsets.
The merge is vectorized across each batch: a state array holds both pointers for every text, each iteration
advances them all, and finished texts are dropped. Spark then counts the linked id pairs across the corpus.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.errors import RequestError, require_known
from panelwright.llm.frames import unique_column_name, stored, join_lookup, workspace
from panelwright.llm.tokenizer_files import Encoder, TokenizerFile, pretokenize
from panelwright.llm.tokens import Tokens, slices
from panelwright.operators.bounds import BROADCAST_ROWS, prevent_broadcast

ID_BITS = 21
TOKENS_PER_LANE = 256
ALIGNMENT_COLUMNS = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long"),
    **dict.fromkeys(["a_groups", "b_groups"], "array<array<int>>"),
    "groups_text": "string",
    **dict.fromkeys(["link_a", "link_b"], "array<int>"),
    "id_pairs": "array<long>",
    "id_pair_links": "array<int>",
}

_SLICE_BYTES = 1 << 19


def align_tokens(
    docs: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and add the alignment columns.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.
    - ``a_groups``, ``b_groups``: token ids, split into groups at the byte boundaries shared by both tokenizers.
    - ``groups_text``: the groups formatted as a string, e.g. ``a1,a2|b1;a3|b2,b3``.
    - ``link_a``, ``link_b``: zero-based positions, in order, of each link (a pair of tokens whose bytes overlap).
    - ``id_pairs``, ``id_pair_links``: distinct linked id pairs packed as ``a << ID_BITS | b``, and their link counts.

    These columns are much larger than the text and Spark cannot prune them, so request only the ``columns`` you need.
    A text yields zero counts and empty values if it is null or empty, or if either tokenizer fails to
    round-trip its bytes. Duplicate rows get identical results, and empty input gives empty output.
    """
    require_known("alignment column", columns, ALIGNMENT_COLUMNS)
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns)
    )
    docs = docs.drop(*added_schema.names)
    renamed_df = docs.toDF(*[f"column{i}" for i in range(len(docs.columns))])
    text_index = [name.lower() for name in docs.columns].index("text")
    output_names = [*renamed_df.columns, *added_schema.names]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for batch in batches:
            encoders = encoders or (tokenizer_a.encoder(), tokenizer_b.encoder())
            for row_slice, builders in _iter_alignments(batch[text_index], *encoders):
                yield pa.record_batch(
                    [
                        *batch[row_slice].columns,
                        *(builders[name]() for name in columns),
                    ],
                    output_names,
                )

    return renamed_df.mapInArrow(
        align_batches, StructType([*renamed_df.schema, *added_schema])
    ).toDF(*docs.columns, *added_schema.names)


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the token translation table: ``a_id``, ``b_id``, ``n_docs`` (rows linking the pair) and ``is_best``.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Duplicate rows are each counted.
    """
    counts_df = (
        aligned_df.select(F.explode("id_pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("n_docs"))
    )
    pairs_df = counts_df.select(
        F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b_id"),
        "n_docs",
    )
    return pairs_df.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_alignment_links(
    aligned_df: DataFrame, *, broadcast_pairs: int = BROADCAST_ROWS
) -> DataFrame:
    """Replace ``id_pairs`` and ``id_pair_links`` with scores for the corpus-wide frequency of each row's links.

    ``n_best`` counts the links flagged ``is_best`` by :func:`count_id_pairs`, and ``count_sum`` sums ``n_docs`` over
    all links. Both are 0 for rows without links. The input is materialized once, so select only the columns needed.

    Up to ``broadcast_pairs`` of the most frequent pairs use a broadcast join. The rest use a shuffle join,
    which has no skewed keys because those pairs are all rare. The setting does not affect the result.
    """
    row_id_col = unique_column_name(aligned_df)
    with workspace(aligned_df.sparkSession) as materialize:
        indexed_df = materialize(
            aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        pair_key = (
            F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
        ).alias("pair")
        pair_counts_df = materialize(
            count_id_pairs(indexed_df).select(pair_key, "n_docs", "is_best")
        )
        n_pairs, n_occurrences = pair_counts_df.agg(
            F.count("*"), F.sum("n_docs")
        ).first()
        is_frequent = (
            F.lit(True)
            if n_pairs <= broadcast_pairs
            else F.col("n_docs") > n_occurrences / max(broadcast_pairs, 1)
        )

        exploded_df = indexed_df.select(
            row_id_col, F.inline(F.arrays_zip("id_pairs", "id_pair_links"))
        ).toDF("row", "pair", "links")
        frequent_df = F.broadcast(pair_counts_df.where(is_frequent))
        rare_matches_df = exploded_df.join(frequent_df, "pair", "left_anti").join(
            prevent_broadcast(pair_counts_df.where(~is_frequent)), "pair"
        )
        scores_df = (
            exploded_df.join(frequent_df, "pair")
            .unionByName(rare_matches_df)
            .groupBy("row")
            .agg(
                F.expr("sum(if(is_best, links, 0)) AS n_best"),
                F.expr("sum(links * n_docs) AS count_sum"),
            )
        )

        def build_score_columns(match: Column) -> dict[str, Column]:
            return {name: F.zeroifnull(match[name]) for name in ("n_best", "count_sum")}

        return stored(
            join_lookup(
                indexed_df.drop("id_pairs", "id_pair_links"),
                scores_df,
                {"row": F.col(row_id_col)},
                build_score_columns,
            ).drop(row_id_col)
        )


def merge_token_offsets(
    a_ends: Tokens, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each link's A and B token indices, in order, and whether both tokens end at the same byte.

    Offsets are cumulative across texts. Each text is one lane of the vectorized merge. Long texts are split into
    lanes of ``TOKENS_PER_LANE`` tokens so that a single straggler does not hold up the batch.
    """
    a_offsets = a_ends.values
    position_in_text = np.arange(len(a_offsets)) - np.repeat(
        a_ends.starts, a_ends.counts
    )
    a_lane_starts = np.flatnonzero(position_in_text % TOKENS_PER_LANE == 0)
    b_lane_starts = np.searchsorted(
        b_ends, np.append(0, a_offsets)[a_lane_starts], side="right"
    )
    state = np.array(
        [a_lane_starts, b_lane_starts, np.append(a_lane_starts, len(a_offsets))[1:]]
    )

    # a_idx + b_idx is strictly increasing, so using it as the output slot orders the links without a sort.
    a_idx_by_slot = np.full(len(a_offsets) + len(b_ends), -1)
    is_boundary = np.zeros(len(a_idx_by_slot), bool)
    while state.size:
        a_idx, b_idx, lane_end = state
        offset_diff = a_offsets[a_idx] - b_ends[b_idx]
        slot = a_idx + b_idx
        a_idx_by_slot[slot], is_boundary[slot] = a_idx, offset_diff == 0
        a_idx += offset_diff <= 0
        b_idx += offset_diff >= 0
        if not (is_active := a_idx < lane_end).all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_idx_by_slot >= 0)
    return a_idx_by_slot[slots], slots - a_idx_by_slot[slots], is_boundary[slots]


def _iter_alignments(
    texts: pa.Array, *encoders: Encoder
) -> Iterator[tuple[slice, dict[str, Callable]]]:
    """Yield each row slice with its lazy column builders. Each distinct word is encoded once per batch."""
    if max(len(encoder.token_bytes) for encoder in encoders) > 1 << ID_BITS:
        raise RequestError(f"a vocabulary may have {1 << ID_BITS} ids at most")
    pieces, distinct_pieces = pretokenize(
        texts, all(encoder.splits_at_words for encoder in encoders)
    )
    token_ids = [encoder.lossless_ids(distinct_pieces) for encoder in encoders]
    token_lengths = [
        pc.binary_length(encoder.token_bytes).to_numpy() for encoder in encoders
    ]
    id_strings = _build_id_strings(max(map(len, token_lengths)))
    is_lossy = pc.or_(*[ids.is_null() for ids in token_ids]).to_numpy(
        zero_copy_only=False
    )
    pieces_by_text = pieces.where(
        np.repeat(pieces.sums(is_lossy[pieces.values]) == 0, pieces.counts)
    ).to_lists()
    for row_slice in slices(texts, _SLICE_BYTES):
        slice_pieces = Tokens(
            pieces_by_text[row_slice].flatten().to_numpy(),
            pieces_by_text[row_slice].value_lengths().to_numpy(),
        )
        slice_ids = [ids.take(slice_pieces.values) for ids in token_ids]
        a, b = (
            Tokens(
                ids.flatten().to_numpy(),
                slice_pieces.sums(ids.value_lengths().to_numpy()),
            )
            for ids in slice_ids
        )
        yield row_slice, _align_batch(a, b, *token_lengths, id_strings)


def _align_batch(
    a: Tokens,
    b: Tokens,
    a_lengths: np.ndarray,
    b_lengths: np.ndarray,
    id_strings: pa.Array,
) -> dict:
    a_ends = Tokens(np.cumsum(a_lengths[a.values]), a.counts)
    a_idx, b_idx, is_boundary = merge_token_offsets(
        a_ends, np.cumsum(b_lengths[b.values])
    )
    links = Tokens(
        a_idx, np.diff(np.searchsorted(a_idx, np.cumsum(a.counts)), prepend=0)
    )
    row_idx = links.owners
    n_groups = links.sums(is_boundary)
    a_groups, b_groups = (
        Tokens(tokens.values, np.diff(idx[is_boundary], prepend=-1))
        for tokens, idx in ((a, a_idx), (b, b_idx))
    )
    keys, link_counts = np.unique(
        (row_idx << ID_BITS | a.values[a_idx]) << ID_BITS | b.values[b_idx],
        return_counts=True,
    )
    n_pairs = np.bincount(keys >> 2 * ID_BITS, minlength=len(a.counts))
    return {
        "n_a": lambda: a.counts,
        "n_b": lambda: b.counts,
        "n_groups": lambda: n_groups,
        "n_links": lambda: links.counts,
        "a_groups": lambda: Tokens(a_groups.to_lists(), n_groups).to_lists(),
        "b_groups": lambda: Tokens(b_groups.to_lists(), n_groups).to_lists(),
        "groups_text": lambda: _format_token_groups(
            a_groups, b_groups, a.counts + b.counts, id_strings
        ),
        "link_a": lambda: Tokens(
            (a_idx - a.starts[row_idx]).astype(np.int32), links.counts
        ).to_lists(),
        "link_b": lambda: Tokens(
            (b_idx - b.starts[row_idx]).astype(np.int32), links.counts
        ).to_lists(),
        "id_pairs": lambda: Tokens(keys & (1 << 2 * ID_BITS) - 1, n_pairs).to_lists(),
        "id_pair_links": lambda: Tokens(
            link_counts.astype(np.int32), n_pairs
        ).to_lists(),
    }


def _build_id_strings(n_ids: int) -> pa.Array:
    """Format every id once per trailing delimiter: ``,`` within a group, ``|`` after its A ids, ``;`` after its B ids."""
    digits = pa.array(np.repeat(np.arange(n_ids), 3)).cast(pa.string())
    return pc.binary_join_element_wise(digits, pa.array(list(",|;") * n_ids), "")


def _format_token_groups(
    a_groups: Tokens, b_groups: Tokens, n_tokens: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    group_sizes = np.column_stack([a_groups.counts, b_groups.counts]).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_groups.counts)), group_sizes)
    string_idx = np.empty(len(is_b), np.int32)
    string_idx[~is_b], string_idx[is_b] = 3 * a_groups.values, 3 * b_groups.values
    string_idx[np.cumsum(group_sizes) - 1] += np.tile([1, 2], len(a_groups.counts))
    return pc.ascii_rtrim(
        pc.binary_join(Tokens(id_strings.take(string_idx), n_tokens).to_lists(), ""),
        ";",
    )
