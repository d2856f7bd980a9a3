"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets collapse into one node. Each node is indexed under every (coordinate, value)
pair of its signature, and two nodes match if they collide in enough posting lists. Matches are verified on the full
sets, and the connected components of the verified edges are the clusters. Two optimizations avoid most comparisons:

* Prefix filtering: a node is compared only within its rarest posting lists, since every match must collide in one
  of them. The long lists of common phrases are skipped, and their collisions are counted from the signatures instead.
* Component pruning: nodes that are already connected need no edge. Each node is first compared with the hub of
  its lists, which connects a large group of duplicates in linear time. The lists are then merged in full, but
  only across different components. No candidate is capped or dropped.

Posting lists and hub groups of any size are split into bounded tiles, and pairs are only generated inside a task.
The cost is quadratic only in the nodes that match each other but are not connected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.components import connected_components, map_nodes_to_components
from panelwright.llm.frames import (
    Materializer,
    unique_column_name,
    map_batches,
    batched_text_udf,
    stored,
    with_struct_fields,
    join_lookup,
    workspace,
)
from panelwright.llm.minhash import MinHashConfig, confirm_tiles, merge_lists, sign
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.skew import join_salted

NODES_PER_CELL = 128
# A node uses one extra slot in its cell per this many shingles, which bounds the cell's memory.
SHINGLES_PER_SLOT = 8192
# A node that is the leader of this many of another node's posting lists is unlikely to be a chance collision.
MIN_HUB_SHARED_LISTS = 3


def mark_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and ``kept`` (whether the row has that id).

    The full ``text`` is split into words on ASCII whitespace, and A-Z are lowercased. A text shorter than
    one shingle forms a single shingle. A null or blank text has no shingles and matches nothing.
    Duplicate rows get the same result. Null ids sort last; a cluster with only null ids has a null
    ``component_id`` and is kept. Empty input produces empty output.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_representative = match.doc_id.eqNullSafe(match.component_id)
        return {
            "n_shingles": match.n_shingles,
            "component_id": match.component_id,
            "kept": is_representative,
        }

    return join_lookup(
        docs,
        _cluster_documents(docs, similarity, cell_nodes),
        _row_keys(),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Return exactly one unchanged row per :func:`mark_near_duplicates` cluster, even with duplicate or null ids."""
    representatives = _cluster_documents(docs, similarity, cell_nodes).where("is_first")
    row_id_col = unique_column_name(docs)

    def select_matching_rows(keys_df: DataFrame) -> DataFrame:
        lookup = broadcast_if_small(
            keys_df.select("doc_id", "text_hash", "row"), keys_df.count()
        )
        return join_lookup(
            docs, lookup, _row_keys(), lambda match: {row_id_col: match.row}, "inner"
        )

    deduplicated_df = select_matching_rows(
        representatives.where("n_rows > 1")
    ).dropDuplicates([row_id_col])
    return (
        select_matching_rows(representatives.where("n_rows = 1"))
        .union(deduplicated_df)
        .drop(row_id_col)
    )


def _row_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _cluster_documents(
    docs: DataFrame, similarity: MinHashConfig, cell_nodes: int
) -> DataFrame:
    """Return one row per distinct id and text with its cluster; ``is_first`` flags the cluster's representative."""
    texts = docs.select(*[key.alias(name) for name, key in _row_keys().items()], "text")
    with workspace(docs.sparkSession) as materialize:
        # The full signature table is the largest intermediate, so release it as soon as the candidates are known.
        with workspace(docs.sparkSession) as materialize_temp:
            signatures = _compute_signatures(texts, similarity, materialize_temp)
            rows = materialize(signatures.drop("postings", "sketch"))
            digest_nodes = materialize(
                rows.groupBy("set_digest").agg(
                    F.min("row").alias("node"), F.count("*").alias("n")
                )
            )
            nodes = signatures.where("n_shingles > 0").withColumnRenamed("row", "node")
            nodes = nodes.join(
                broadcast_if_small(digest_nodes.select("node"), digest_nodes.count()),
                "node",
                "left_semi",
            )
            nodes, list_sizes = _find_candidate_nodes(nodes, similarity, materialize)

        prefixes = materialize(_compute_prefixes(nodes, list_sizes, similarity))
        components = _find_components(
            prefixes, texts, similarity, cell_nodes, materialize
        )

        distinct_docs = rows.groupBy("doc_id", "text_hash", "set_digest", "n_shingles")
        distinct_docs = distinct_docs.agg(
            F.count("*").alias("n_rows"), F.min("row").alias("row")
        )
        clusters = map_nodes_to_components(digest_nodes.drop("n"), ["node"], components)
        labelled = materialize(
            join_salted(
                distinct_docs, clusters, "set_digest", sizes=digest_nodes.drop("node")
            ).drop("set_digest")
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash"
        )
        representatives = materialize(
            labelled.groupBy("node").agg(
                F.min(sort_key).alias("best"), F.count("*").alias("n")
            )
        )
        joined_df = join_salted(
            labelled,
            representatives.drop("n"),
            "node",
            sizes=representatives.drop("best"),
        )
        output_columns = {
            "component_id": F.col("best.doc_id"),
            "is_first": sort_key.eqNullSafe(F.col("best")),
        }
        return stored(joined_df.withColumns(output_columns).drop("node", "best"))


def _compute_signatures(
    texts: DataFrame, similarity: MinHashConfig, materialize: Materializer
) -> DataFrame:
    """Compute each text's MinHash signature and ``set_digest``, and assign it a unique ``row`` id."""
    schema = "n_shingles long, set_digest binary, postings array<long>, sketch binary"
    signatures = with_struct_fields(
        texts, batched_text_udf(partial(sign, similarity=similarity), schema)("text")
    ).drop("text")
    # Empty shingle sets must not match each other, so only duplicates of the same row share a node.
    fallback_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.col("text_hash").cast("string")
    ).cast("binary")
    digest = F.when(F.col("n_shingles") > 0, F.col("set_digest")).otherwise(
        fallback_key
    )
    return materialize(
        signatures.withColumns(
            {"set_digest": digest, "row": F.monotonically_increasing_id()}
        )
    )


def _find_candidate_nodes(
    nodes: DataFrame, similarity: MinHashConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that may have a match, and the list ``length`` of each ``posting`` shared among them.

    Matching nodes differ in fewer than ``prefix_length`` coordinates, and each difference changes at most one
    LSH band (``trait``). A node with at least that many unique bands therefore cannot match any other.
    """
    isolated_nodes = materialize(
        nodes.select("node", F.explode(_traits(similarity)).alias("trait"))
        .groupBy("trait")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .count()
        .where(F.col("count") >= similarity.prefix_length)
        .select("node")
    )
    nodes = materialize(
        nodes.join(
            broadcast_if_small(isolated_nodes, isolated_nodes.count()),
            "node",
            "left_anti",
        )
    )
    list_sizes = (
        nodes.select(F.explode("postings").alias("posting"))
        .groupBy("posting")
        .agg(F.count("*").alias("length"))
    )
    return nodes, materialize(list_sizes.where("length > 1"))


def _traits(similarity: MinHashConfig) -> Column:
    """Return a node's LSH bands: pairs of postings, or single postings if a match could differ in every pair.

    Chance collisions of single postings become more common as the corpus grows, while pairs rarely collide.
    """
    n_pairs = similarity.coordinates // 2
    if n_pairs < similarity.prefix_length:
        return F.col("postings")
    halves = [F.slice("postings", start, n_pairs) for start in (1, n_pairs + 1)]
    return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))


def _compute_prefixes(
    nodes: DataFrame, list_sizes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute each node's ``prefix`` of rarest postings, keeping only those shared with another node.

    Unique postings are the rarest, so they occupy the start of the prefix and sometimes all of it.
    ``centrality`` is high for a node whose postings are widely shared, such as an original among its copies.
    """
    shared_prefix_length = F.size("lists") - (
        similarity.coordinates - similarity.prefix_length
    )
    return (
        join_salted(
            nodes.select("node", F.explode("postings").alias("posting")),
            list_sizes,
            "posting",
            sizes=list_sizes,
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("length", "posting")).alias("lists"),
            F.sum(F.floor(16 * F.log("length"))).alias("centrality"),
        )
        .where(shared_prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice(F.sort_array("lists").posting, 1, shared_prefix_length).alias(
                "prefix"
            ),
        )
        .join(
            nodes.select("node", "doc_id", "text_hash", "n_shingles", "sketch"), "node"
        )
    )


def _find_components(
    prefixes: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    cell_nodes: int,
    materialize: Materializer,
) -> DataFrame:
    """Find the ``component`` of each ``node`` with an edge, comparing first around hubs, then across all posting lists."""

    def verify(candidates: DataFrame) -> DataFrame:
        enriched_df = candidates.join(
            prefixes.select("node", "doc_id", "text_hash", "sketch"), "node"
        )
        return _verify_candidates(materialize(enriched_df), texts, similarity)

    hub_assignments = _assign_cells(
        materialize(_assign_hubs(prefixes, materialize)),
        ["hub"],
        cell_nodes,
        materialize,
    )
    non_hub_nodes = hub_assignments.where("node != hub")
    hub_candidates = non_hub_nodes.select("cell", "node").union(
        non_hub_nodes.select("cell", "hub").distinct()
    )
    hub_edges = materialize(
        verify(hub_candidates.selectExpr("cell AS tile", "node", "node AS component"))
    )

    hub_components = connected_components(hub_edges, materialize)
    members = hub_assignments.withColumnRenamed("cell", "first_cell").selectExpr(
        "*", "node AS component", "hub AS core"
    )
    members = map_nodes_to_components(members, ["component", "core"], hub_components)
    # Put the few nodes not connected to their hub in separate cells, so the other cells need no cross-comparison.
    members = materialize(members.selectExpr("*", "component = core AS in_core"))
    members = _assign_cells(members, ["hub", "in_core"], cell_nodes, materialize)
    members = materialize(
        members.join(prefixes.select("node", "prefix", "sketch"), "node")
    )

    matches = materialize(
        _tile_posting_lists(members, 4 * cell_nodes, materialize)
        .transform(
            map_batches,
            partial(merge_lists, similarity=similarity),
            "low long, high long, nodes array<long>",
        )
        .groupBy(F.xxhash64("low", "high").alias("tile"))
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("tile", F.explode("nodes").alias("node"))
    )
    remaining_edges = verify(
        map_nodes_to_components(
            matches.withColumn("component", F.col("node")),
            ["component"],
            hub_components,
        )
    )
    return connected_components(hub_edges.union(remaining_edges), materialize)


def _assign_hubs(prefixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each node a hub from the leaders (most central nodes) of its posting lists.

    Leaders are ranked by how many of those lists they lead, capped at ``MIN_HUB_SHARED_LISTS``, then by centrality.
    """
    postings = prefixes.select(
        "node", "n_shingles", "centrality", F.explode("prefix").alias("posting")
    )
    leader = F.max(F.struct("centrality", "node")).alias("leader")
    list_leaders = materialize(
        postings.groupBy("posting").agg(leader, F.count("*").alias("n")).where("n > 1")
    )
    hub_score = F.struct(
        F.least("count", F.lit(MIN_HUB_SHARED_LISTS)).alias("lists"), "leader"
    )
    return (
        join_salted(
            postings,
            list_leaders.drop("n"),
            "posting",
            sizes=list_leaders.drop("leader"),
        )
        .repartition("node")
        .groupBy("node", "n_shingles", "leader")
        .count()
        .groupBy("node", "n_shingles")
        .agg(F.max(hub_score).leader.node.alias("hub"))
    )


def _assign_cells(
    nodes: DataFrame, keys: list[str], cell_nodes: int, materialize: Materializer
) -> DataFrame:
    """Hash-partition each group of nodes with equal ``keys`` into cells of about ``cell_nodes`` slots."""
    n_slots = F.sum(F.floor(F.col("n_shingles") / SHINGLES_PER_SLOT) + 1)
    oversized_groups = materialize(
        nodes.groupBy(*keys)
        .agg(F.ceil(n_slots / cell_nodes).alias("n_cells"))
        .where("n_cells > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_cells", F.lit(1)))
    cell = F.shiftrightunsigned(F.xxhash64(*keys, salt), 1)
    return (
        nodes.join(broadcast_if_small(oversized_groups), keys, "left")
        .withColumn("cell", cell)
        .drop("n_cells")
    )


def _tile_posting_lists(
    members: DataFrame, block_nodes: int, materialize: Materializer
) -> DataFrame:
    """Split posting lists that may still yield an edge into tiles of one or two blocks of about ``block_nodes`` nodes.

    The blocks of a list's largest component are paired with all other blocks, but not with each other.
    """
    postings = members.withColumn("posting", F.explode("prefix"))
    list_stats = materialize(
        postings.groupBy("posting", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("first_cell").alias("lowest"),
            F.max("first_cell").alias("highest"),
        )
        .groupBy("posting")
        .agg(
            F.max_by("component", "n").alias("largest"),
            F.ceil(F.max("n") / block_nodes).alias("inner_blocks"),
            F.ceil((F.sum("n") - F.max("n")) / block_nodes).alias("outer_blocks"),
            (F.min("lowest") == F.max("highest")).alias("have_met"),
            F.sum("n").alias("length"),
        )
        .where("outer_blocks > 0 AND NOT have_met")
    )
    is_inner = F.expr("component = largest")
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    block = F.when(is_inner, n_outer + F.col("cell") % n_inner).otherwise(
        F.col("cell") % n_outer
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    member = F.struct(
        "cell", "node", "first_cell", "component", "block", "n_shingles", "sketch"
    )
    # Most posting lists are already resolved, so filter them out before joining in the sketches.
    list_sizes = list_stats.select("posting", "length")
    list_stats = list_stats.drop("have_met", "length")
    pending_postings = join_salted(
        postings.select("node", "posting"), list_stats, "posting", sizes=list_sizes
    )
    return (
        pending_postings.groupBy("node")
        .agg(F.collect_list(F.struct(*list_stats.columns)).alias("lists"))
        .join(members, "node")
        .select("*", F.inline("lists"))
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("posting", "low", "high")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .selectExpr("low = high AS is_one_block", "members")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return edges between similar nodes in each ``tile``. Shuffles texts because they are smaller than shingle sets."""
    join_keys = {name: F.col(name) for name in _row_keys()}
    # collect_set deduplicates rows before the shuffle, but only compares nested bytes by value if they are strings.
    member = F.struct("node", "component", F.hex("sketch").alias("sketch"), "text")
    return (
        join_lookup(
            texts,
            broadcast_if_small(candidates, candidates.count()),
            join_keys,
            how="inner",
        )
        .groupBy("tile")
        .agg(F.collect_set(member).alias("members"))
        .transform(
            map_batches, partial(confirm_tiles, similarity=similarity), "a long, b long"
        )
    )
