import random
import zlib
from collections import Counter
from itertools import accumulate
from statistics import fmean

import pytest

from panelwright.errors import DataError
from panelwright.llm.language import (
    identify_language,
    filter_by_language,
    train_language_filters,
)
from panelwright.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.tables import collect_by_key

TRAINING_DOCUMENTS = [
    document(i, generate_text(i, lang=lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 30)
]
UNKNOWN_SCRIPT_TEXT = " ".join(
    "".join(random.Random(seed).choices("αβγδεζηθικλμνξοπρστυφχψω", k=8))
    for seed in range(2000)
)


def ngrams(text, order):
    padded = f" {text} "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def generate_ideographic_texts(n_texts, n_words=300):
    """Generate synthetic texts of Zipf-distributed words over an alphabet of 3,500 ideographs."""
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + i) for i in range(3500)]
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(50_000)]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(words) + 1)))
    return [
        "".join(rng.choices(words, cum_weights=cum_weights, k=n_words))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        add_colliding_columns(
            make_dataframe(
                spark, "documents", TRAINING_DOCUMENTS + make_edge_case_documents()
            )
        )
    )


def test_identifies_unseen_documents_from_full_text_ignoring_labels(spark, filters):
    lang_by_text = {
        generate_text(500 + i, 6, lang).upper(): lang
        for i, lang in enumerate(list(SYLLABLES) * 20)
    }
    lang_by_text[f"{generate_text(1, 3000, 'aa')} {generate_text(2, 9000, 'bb')}"] = (
        "bb"
    )
    result = identify_language(
        make_dataframe(
            spark, "documents", [document(1, text, "zz") for text in lang_by_text]
        ),
        filters,
    ).collect()
    assert {row.text: row.lang_pred for row in result} == lang_by_text


def test_texts_without_letters_are_undetermined(spark, filters):
    result = identify_language(
        add_colliding_columns(
            make_dataframe(spark, "documents", make_edge_case_documents()), "score"
        ),
        filters,
    ).collect()
    assert count_documents(result) == count_documents(
        make_edge_case_documents()
    ) and colliding_columns_preserved(result)
    for row in result:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_score_is_fraction_of_typical_ngrams(spark):
    training_df = make_dataframe(spark, "documents", TRAINING_DOCUMENTS)
    filters = train_language_filters(
        training_df, orders=[3], min_rate=0.002, min_relative_rate=0
    )
    counts = Counter(
        gram
        for _, text, lang, *_ in TRAINING_DOCUMENTS
        if lang == "cc"
        for gram in ngrams(text, 3)
    )
    trigrams = ngrams(generate_text(777, 300, "cc"), 3)
    expected = sum(counts[gram] >= 0.002 * counts.total() for gram in trigrams) / len(
        trigrams
    )
    result = identify_language(
        make_dataframe(
            spark, "documents", [document(1, generate_text(777, 300, "cc"))]
        ),
        filters,
    ).first()
    assert 0.1 < expected < 0.99 and result.score == pytest.approx(expected, abs=1e-6)


def test_score_corrects_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        make_dataframe(spark, "documents", TRAINING_DOCUMENTS), slot_bits=11
    )
    assert saturated_filters.false_positive_rates.max() > 0.3
    assert (
        identify_language(
            make_dataframe(spark, "documents", [document(1, UNKNOWN_SCRIPT_TEXT)]),
            saturated_filters,
        )
        .first()
        .score
        < 0.1
    )


def test_supports_more_languages_than_bits_in_a_byte(spark):
    rows = [
        document(i, f"{letter * 3} {letter * 2}", letter)
        for i, letter in enumerate("abcdefghijk")
    ]
    docs = make_dataframe(spark, "documents", rows)
    assert all(
        row.lang_pred == row.lang
        for row in identify_language(docs, train_language_filters(docs)).collect()
    )


def test_filtering_keeps_rows_unchanged(spark, filters):
    rows = [
        document(1, generate_text(1)),
        document(2, generate_text(2, lang="bb")),
        document(3, UNKNOWN_SCRIPT_TEXT),
        document(4, None),
    ]
    docs = add_colliding_columns(make_dataframe(spark, "documents", rows), "score")
    filtered_rows = filter_by_language(docs, filters).collect()
    assert count_documents(filtered_rows) == count_documents(
        rows[:2]
    ) and colliding_columns_preserved(filtered_rows, "score")
    assert [
        row.doc_id
        for row in filter_by_language(docs, filters, languages=["bb"]).collect()
    ] == [2]


@pytest.mark.parametrize("n_texts", [100, 2000])
def test_keeps_clean_large_alphabet_texts_as_corpus_grows(spark, n_texts):
    texts = generate_ideographic_texts(n_texts)
    ideographic_rows = [document(1000 + i, text, "dd") for i, text in enumerate(texts)]
    filters = train_language_filters(
        make_dataframe(spark, "documents", TRAINING_DOCUMENTS + ideographic_rows)
    )
    mixed_script_row = document(1, f"{texts[0]} {generate_text(1, 36)}", "dd")
    docs = make_dataframe(
        spark,
        "documents",
        [
            *TRAINING_DOCUMENTS,
            *ideographic_rows,
            mixed_script_row,
            document(2, UNKNOWN_SCRIPT_TEXT),
            document(3, None),
        ],
    )
    assert count_documents(
        filter_by_language(docs, filters).collect()
    ) == count_documents([*TRAINING_DOCUMENTS, *ideographic_rows, mixed_script_row])
    assert filter_by_language(docs, filters, languages=["dd"]).count() == n_texts + 1


def test_retained_share_counts_occurrences_of_typical_ngrams(spark):
    training_df = make_dataframe(spark, "documents", TRAINING_DOCUMENTS)
    filters = train_language_filters(
        training_df, orders=[3], min_rate=0.002, min_relative_rate=0
    )
    for language, share in zip(filters.languages, filters.retained_shares, strict=True):
        counts = Counter(
            gram
            for _, text, lang, *_ in TRAINING_DOCUMENTS
            if lang == language
            for gram in ngrams(text, 3)
        )
        assert share == pytest.approx(
            sum(n for n in counts.values() if n >= 0.002 * counts.total())
            / counts.total()
        )


def test_empty_filters_reject_all_documents(spark):
    docs = make_dataframe(spark, "documents", TRAINING_DOCUMENTS)
    assert (
        filter_by_language(docs, train_language_filters(docs, min_rate=1)).count() == 0
    )


@pytest.mark.parametrize("n_changes", [0, 3])
def test_keeps_clean_texts_when_duplicates_dominate_corpus(spark, n_changes):
    def mutate_text(text, seed):
        chars, rng = list(text), random.Random(seed)
        for position in rng.sample(range(len(text)), n_changes):
            chars[position] = chr(0x4E00 + rng.randrange(3500))
        return "".join(chars)

    texts = generate_ideographic_texts(2000)
    texts += [mutate_text(texts[0], seed) for seed in range(6000)]
    docs = make_dataframe(
        spark, "documents", [document(i, text, "dd") for i, text in enumerate(texts)]
    )
    assert (
        filter_by_language(docs, train_language_filters(docs))
        .where("doc_id < 2000")
        .count()
        == 2000
    )


def test_unlabeled_corpus_keeps_all_rows_and_logs_warning(spark, caplog):
    docs = make_dataframe(
        spark, "documents", [document(i, generate_text(i), lang=None) for i in range(5)]
    )
    assert (
        filter_by_language(docs, train_language_filters(docs)).count() == 5
        and "no language" in caplog.text
    )


def test_breaks_ties_by_training_text_size_then_language_name(spark):
    rows = [
        document(1, "abc", "y"),
        document(2, "abc", "x"),
        document(3, "def", "a"),
        document(4, "def def", "b"),
    ]
    docs = make_dataframe(spark, "documents", [*rows, *[rows[0]] * 9])
    result = (
        identify_language(docs, train_language_filters(docs, orders=[2]))
        .where("doc_id IN (2, 3)")
        .collect()
    )
    assert sorted((row.text, row.lang_pred) for row in result) == [
        ("abc", "x"),
        ("def", "b"),
    ]
    with pytest.raises(DataError, match="more than 3 languages"):
        train_language_filters(docs, max_languages=3)


def test_query_matches_set_based_ngram_reference(spark, tmp_path):
    def extract_ngrams(text):
        return [*ngrams(text, 2), *ngrams(text, 4)]

    bilingual_rows = [
        document(
            100 + i,
            f"{generate_text(i, 3 + i, 'aa')} {generate_text(i, 9, 'bb')}",
            None,
        )
        for i in range(20)
    ]
    held_out_ids = {
        row[0]
        for row in TRAINING_DOCUMENTS + bilingual_rows
        if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    counts = {lang: Counter() for lang in SYLLABLES}
    for doc_id, text, lang, *_ in TRAINING_DOCUMENTS:
        counts[lang].update([] if doc_id in held_out_ids else extract_ngrams(text))
    rates = {
        lang: Counter(
            {gram: n / lang_counts.total() for gram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    typical_ngrams = {
        lang: {
            gram
            for gram, rate in lang_rates.items()
            if 4 * rate >= max(other_rates[gram] for other_rates in rates.values())
        }
        for lang, lang_rates in rates.items()
    }
    result = collect_by_key(
        document_languages(
            spark, write_corpus(tmp_path, documents=TRAINING_DOCUMENTS + bilingual_rows)
        ),
        "doc_id",
    )
    for doc_id, text, *_ in TRAINING_DOCUMENTS + bilingual_rows:
        score, lang = max(
            (fmean(gram in lang_ngrams for gram in extract_ngrams(text)), lang)
            for lang, lang_ngrams in typical_ngrams.items()
        )
        assert result[doc_id][1:] == (
            doc_id in held_out_ids,
            lang,
            pytest.approx(score, abs=1e-6),
        )
    assert {result[row[0]].lang_pred for row in bilingual_rows} == {"aa", "bb"}
