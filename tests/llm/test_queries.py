"""Test the queries and the pipeline on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter, defaultdict
from itertools import cycle, pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelwright.definitions import load_sql_definition
from panelwright.llm import queries
from panelwright.llm.grading import train_grade_model, grade_documents
from panelwright.sources.storage import get_shared_folder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SCHEMAS,
    colliding_columns_preserved,
    document,
    replace_random_words,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.tables import collect_by_key

EXPECTED_SCHEMAS = {
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "chat_transcripts": "conv_id bigint, part bigint, n_turns bigint, n_copies bigint, text string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_grades": "doc_id bigint, expected_grade double, pass_probability double, kept boolean",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "document_quality": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    "benchmark_overlap": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint",
    "near_duplicate_classes": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "token_alignments": (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string"
    ),
    "deduplicated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "pipeline": "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, slot bigint",
}
EDGE_CASE_SQL_QUERIES = [
    queries.benchmark_overlap,
    queries.archived_pages,
    queries.deduplicated_passages,
]


def get_query(name):
    return corpus_pipeline.run if name == "pipeline" else getattr(queries, name)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, for_selected_jobs):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return for_selected_jobs(lambda name: get_query(name)(spark, data_dir))


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_tables_return_empty_result_with_expected_schema(on_empty_tables, name):
    result_df = on_empty_tables[name].result()
    assert result_df.collect() == [] and ", ".join(
        map(" ".join, result_df.dtypes)
    ).startswith(EXPECTED_SCHEMAS[name])


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write synthetic edge-case rows, including chat turns, with nulls in every column and duplicates in every table."""
    html = f"<p>{generate_text(1)}"
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=[
            (9008, 1, 0),
            (9008, 1, 0),
            (9001, 0, 1),
            (9009, None, 0),
            (None, 1, None),
        ],
        benchmark=[
            (10, generate_text(9008, 12)),
            (9, generate_text(9008, 3)),
            (9, "12, 34"),
            (None, generate_text(9009, 10)),
            (4, None),
        ],
        pages=[
            (2, "u", html),
            (1, None, html),
            (1, None, html),
            (None, "u", html),
            (3, "u", None),
            (4, "", ""),
        ],
        conversations=[
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (2, None, None, None),
            (None, 0, "user", ""),
        ],
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir, for_selected_jobs):
    return for_selected_jobs(lambda name: get_query(name)(spark, odd_dir).collect())


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_returns_expected_rows_for_edge_cases(on_odd_rows, name):
    rows = on_odd_rows[name].result()
    if name == "pipeline":
        assert (
            {9005, 9006}
            <= {row.doc_id for row in rows}
            <= {9005, 9006, None, 9009, 9011}
        )
    else:
        row_count_overrides = {
            "chat_transcripts": 2,
            "page_texts": 6,
            "archived_pages": 6,
        }
        assert len(rows) == row_count_overrides.get(
            name, len(make_edge_case_documents())
        )


def assert_agrees_with_sql(spark, job, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        assert_same_rows(
            job(spark, data_dir).collect(),
            connection.sql(load_sql_definition(job)).fetchall(),
        )


@pytest.mark.parametrize(
    "job", [*EDGE_CASE_SQL_QUERIES, queries.near_duplicate_classes]
)
def test_query_matches_sql_definition(spark, sample_dir, job):
    assert_agrees_with_sql(spark, job, sample_dir)


@pytest.mark.parametrize("job", EDGE_CASE_SQL_QUERIES)
def test_query_matches_sql_definition_on_edge_cases(spark, odd_dir, job):
    assert_agrees_with_sql(spark, job, odd_dir)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).where("held_out")
    rows = held_out_df.join(
        queries.read_corpus(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows) > 200


def test_grading_error_rates_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).parent / "sf0.1")
    docs, labels = (
        queries.read_corpus(spark, larger_sample_dir, name)
        for name in ("documents", "labels")
    )
    ratings = labels.selectExpr("doc_id", "quality + 1 - toxic AS grade")
    model = train_grade_model(docs, ratings.where("doc_id % 4 > 0"))
    rows = grade_documents(
        docs.join(ratings.where("doc_id % 4 = 0"), "doc_id"), model, 2
    ).collect()
    confusion_matrix = Counter((row.grade == 2, row.kept) for row in rows)
    assert (
        confusion_matrix[True, False] < 0.02 * confusion_matrix[True, True]
        and confusion_matrix[False, True] < 0.15 * confusion_matrix[False, False]
    )


@pytest.mark.parametrize(
    ("n_copies", "debris"), [(0, "#*$%&|<>"), (500, "~^+=_/{}"), (3000, "#*$%&|<>")]
)
def test_perplexity_filters_low_quality_text_despite_near_duplicates(
    spark, sample_dir, tmp_path, n_copies, debris
):
    """The substituted noise symbols and the near-duplicates are synthetic."""
    translation_table = str.maketrans("#*$%&|<>", debris)
    rows = [
        (doc_id, text.translate(translation_table), *rest)
        for doc_id, text, *rest in read_sample_documents(sample_dir)
    ]
    base_text = next(
        text
        for _, text, lang, *_ in rows
        if lang == "en" and 200 < len(text.split()) < 400
    )
    rows += [
        document(10**6 + i, replace_random_words(base_text, i, 2), "en")
        for i in range(n_copies)
    ]
    quality_df = queries.document_quality(
        spark, write_corpus(tmp_path, documents=rows)
    ).where("NOT base_failed")
    labeled_rows = quality_df.join(
        queries.read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in labeled_rows)
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
    ), confusion_matrix


def read_sample_documents(sample_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


def test_mix_samples_whole_documents_to_meet_source_targets(spark, sample_dir):
    rows_by_id = collect_by_key(queries.source_mix(spark, sample_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for doc_id, text, _, source, _ in read_sample_documents(sample_dir):
        assert rows_by_id[doc_id].size == len(text.split()) and rows_by_id[
            doc_id
        ].taken in [n * len(text.split()) for n in range(4)]
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip(sorted(rows_by_source), cycle([1, 2, 3])))
    targets = {}
    for source in sorted(
        rows_by_source, key=lambda source: sizes[source] / weights[source]
    ):
        share = weights[source] / sum(
            weight for name, weight in weights.items() if name not in targets
        )
        targets[source] = min(
            3 * sizes[source], share * (sum(sizes.values()) - sum(targets.values()))
        )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_shards_have_balanced_sizes_contiguous_slots_and_colocated_duplicates(
    spark, sample_dir
):
    rows_by_id = collect_by_key(queries.document_shards(spark, sample_dir), "doc_id")
    shard_by_text = {}
    rows_by_shard = defaultdict(list)
    for doc_id, text, *_ in read_sample_documents(sample_dir):
        row = rows_by_id[doc_id]
        assert (
            row[1:4] == (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
            and row.grown_shard is None
        )
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        rows_by_shard[row.shard].append(row)
    mean_shard_size = sum(row.size for row in rows_by_id.values()) / 8
    for shard_rows in (rows_by_shard[shard] for shard in range(8)):
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_shard_size, rel=0.03
        )


def test_transcripts_match_python_reference(spark, sample_dir):
    transcripts = defaultdict(str)
    for turn in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        transcripts[
            turn["conv_id"]
        ] += f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
    min_id_by_text = {
        text: conv_id for conv_id, text in sorted(transcripts.items(), reverse=True)
    }
    expected = {
        min_id_by_text[text]: text
        for text, next_text in pairwise([*sorted(min_id_by_text), ""])
        if not next_text.startswith(text)
    }
    assert (
        dict(
            queries.chat_transcripts(spark, sample_dir)
            .select("conv_id", "text")
            .collect()
        )
        == expected
    )


def test_pipeline_retains_only_final_table_and_respects_target_shard_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", 2000)
    data_dir = write_corpus(
        tmp_path,
        documents=[document(i, generate_text(i), lang=None) for i in range(60)],
    )
    shared_dir = Path(str(get_shared_folder(spark)).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("*.parquet"))
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert [
        folder.name
        for folder in {
            file.parent for file in set(shared_dir.rglob("*.parquet")) - existing_files
        }
    ] == ["sharding"]
    assert len(rows) == 60 and len({row.shard for row in rows}) == -(
        -sum(len(row.text) + 1 for row in rows) // 2000
    )


def test_each_stage_transforms_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    question = generate_text(500, 25)
    clean_rows = [
        document(i, generate_text(i, 120), source=f"s{i % 3}") for i in range(90)
    ]
    duplicate_rows = [
        document(100, clean_rows[0][1]),
        document(101, replace_random_words(clean_rows[1][1], 1, 1)),
    ]
    contaminated_row = document(102, f"{generate_text(102)} {question.upper()}")
    data_dir = write_corpus(tmp_path, benchmark=[(1, question)])
    docs = add_colliding_columns(
        make_dataframe(
            spark,
            "documents",
            [
                *clean_rows,
                *duplicate_rows,
                contaminated_row,
                *make_edge_case_documents(),
            ],
        ),
        "score",
        "kept",
        "copies",
    )

    id_counts_per_stage = [Counter(row.doc_id for row in docs.collect())]
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        assert colliding_columns_preserved(rows, "score", "kept", "copies")
        id_counts_per_stage.append(Counter(row.doc_id for row in rows))

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_per_stage
    )
    assert set(raw - language_filtered) == {9001, 9002, 9003, 9004, 9011, None}
    assert set(language_filtered - deduplicated) == {100, 101, 9008}
    assert set(deduplicated - decontaminated) == {102}
    assert max(mixed[doc_id] for doc_id in range(90)) == 3 and sharded == mixed
