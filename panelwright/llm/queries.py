"""Queries that run each operator on the corpus tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.alignment import align_tokens, score_alignment_links
from panelwright.llm.archive import archive_pages
from panelwright.llm.chat import format_conversations
from panelwright.llm.copies import row_key
from panelwright.llm.decontamination import find_benchmark_passages
from panelwright.llm.extraction import extract_main_text
from panelwright.llm.frames import stored
from panelwright.llm.grading import train_grade_model, grade_documents
from panelwright.llm.kneser_ney import train_kneser_ney
from panelwright.llm.language import identify_language, train_language_filters
from panelwright.llm.minhash import MinHashConfig
from panelwright.llm.mixing import round_robin_weights, plan_mix, word_count
from panelwright.llm.near_duplicates import mark_near_duplicates
from panelwright.llm.periodic_runs import find_periodic_runs
from panelwright.llm.perplexity import apply_perplexity_bands, score_perplexity
from panelwright.llm.repeated_passages import remove_repeated_passages
from panelwright.llm.sharding import assign_shards, stored_size_bytes
from panelwright.llm.text_rules import base_rules_struct
from panelwright.llm.tokenizer_files import TokenizerFile
from panelwright.llm.typical_text import select_training_text
from panelwright.llm.warc import header_field

SOURCE_WEIGHTS = round_robin_weights([1, 2, 3])
SHARDS = 8


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def shard_dimensions(size: Column) -> list[Column]:
    """Return the sharding dimensions, which are the columns that readers filter on."""
    return [F.col("lang"), F.col("source"), F.log(size)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    docs = read_corpus(spark, data_dir, "documents")
    derived_cols = {"size": word_count(docs.text), "hash": F.xxhash64("text")}
    doc_sizes = stored(
        docs.withColumns(derived_cols).select("doc_id", "source", *derived_cols)
    )
    mix = plan_mix(
        doc_sizes, SOURCE_WEIGHTS, size=F.col("size"), identity=["doc_id", "hash"]
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "size * copies[0] AS taken",
        "copies[0] AS copies",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as ChatML with training spans, dropping snapshots of longer conversations."""
    transcripts = format_conversations(read_corpus(spark, data_dir, "conversations"))
    return transcripts.withColumn("trained_spans", F.to_json("trained_spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    filters = train_language_filters(docs.where("NOT held_out"))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's grade: one point for quality and one for being non-toxic. The passing grade is 2."""
    docs = read_corpus(spark, data_dir, "documents")
    ratings = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    graded = grade_documents(docs, train_grade_model(docs, ratings), pass_grade=2)
    return graded.select("doc_id", "expected_grade", "pass_probability", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's character 5-gram perplexity band.

    The model and bands are refitted without duplicates or the outliers from an initial fit, so that noise of any
    kind still gets a high perplexity even when it is frequent. All documents are scored and checked.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    selection = select_training_text(docs)
    scored = score_perplexity(
        docs.withColumn("row_key", row_key()),
        train_kneser_ney(selection.texts),
        base_rules_struct(),
    )
    return apply_perplexity_bands(
        scored.drop("text"), left_out=selection.left_out
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.expr("in_band AND NOT base_failed AS kept"),
        "perplexity",
        "band_low",
        "band_high",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return their metadata."""
    records = archive_pages(read_corpus(spark, data_dir, "pages")).records()
    return records.select(
        header_field(records.record, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        header_field(records.record, "WARC-Type").alias("record_type"),
        header_field(records.record, "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size, co-locating identical texts."""
    docs = read_corpus(spark, data_dir, "documents")
    derived_cols = {
        "size": stored_size_bytes(docs.text),
        "text_crc32": F.crc32("text"),
        "hash": F.xxhash64("text"),
    }
    metadata = docs.withColumns(derived_cols).select(
        "doc_id", "lang", "source", *derived_cols
    )
    size = F.col("size")
    sharded = assign_shards(
        metadata, shard_dimensions(size), shards=SHARDS, size=size, group=F.col("hash")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% word-bigram similarity, and flag the one to keep in each cluster."""
    marked = mark_near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens, and score the links by frequency."""
    a, b = (
        TokenizerFile.read(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    docs = read_corpus(spark, data_dir, "documents")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        docs.select("doc_id", "text"),
        a,
        b,
        [*count_cols, "groups_text", "id_pairs", "id_pair_links"],
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("if(n_a > 0, sha2(groups_text, 256), '')")
    )
    scored = score_alignment_links(hashed.drop("text", "groups_text"))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    longest_expr = "array_min(transform(runs, run -> struct(-run.length AS rank, run.start, run.period, run))).run"
    lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || char(10))"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("longest", F.expr(longest_expr))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.expr(f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256"),
            _words_digest("collapsed_text").alias("collapsed_sha256"),
        )
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that also occur in a document with a smaller id, and count the words removed."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest("kept_text").alias("kept_sha256"),
    )


def _words_digest(text: str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces. Null is treated as empty."""
    return F.sha2(
        F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " ")),
        256,
    )
