import math
import random
import re
from collections import Counter, defaultdict

import pytest

from panelwright.llm import perplexity
from panelwright.llm.kneser_ney import FALLBACK_DISCOUNTS, train_kneser_ney
from panelwright.llm.perplexity import apply_perplexity_bands, score_perplexity
from panelwright.llm.text_rules import apply_base_rules, base_rules_struct
from tests.llm.corpus import (
    colliding_columns_preserved,
    document,
    count_documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney model, implemented directly from its recursive definition."""

    def __init__(self, sequences, order):
        self.order = order
        counts = {
            order: Counter(
                gram for sequence in sequences for gram in self.grams(sequence)
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(gram[1:] for gram in counts[length + 1])
        self.discounts = {
            length: self.estimate(Counter(ngram_counts.values()))
            for length, ngram_counts in counts.items()
        }
        self.followers = defaultdict(Counter)
        for gram, count in (
            item for ngram_counts in counts.values() for item in ngram_counts.items()
        ):
            self.followers[gram[:-1]][gram[-1]] = count

    def grams(self, sequence):
        padded = ["<start>"] * (self.order - 1) + list(sequence) + ["<end>"]
        return list(zip(*(padded[i:] for i in range(self.order)))) if sequence else []

    @staticmethod
    def estimate(count_of_counts):
        discounts = [0.0]
        for n, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
            can_estimate = (
                count_of_counts[n] and count_of_counts[1] + count_of_counts[2]
            )
            discount = (
                n
                - (n + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[n + 1]
                / count_of_counts[n]
                if can_estimate
                else 0
            )
            discounts.append(discount if 1e-6 < discount < n else fallback)
        return discounts

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        followers = self.followers.get(gram[:-1])
        discounts = self.discounts[len(gram)]
        if not followers:
            return self.probability(gram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in followers.values())
        count = followers[gram[-1]]
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.probability(gram[1:])
        ) / followers.total()

    def perplexity(self, sequence):
        grams = self.grams(sequence)
        return (
            math.exp(
                -sum(math.log(self.probability(gram)) for gram in grams) / len(grams)
            )
            if grams
            else None
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed, 20) for seed in range(9)], 3)
    for context in ("ka", "zz", " s"):
        assert sum(
            model.probability((*context, symbol))
            for symbol in [*model.followers[()], "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "unit, order, split",
    [("characters", 5, lambda text: text or ""), ("words", 3, words_of)],
)
def test_scores_match_reference_model_with_and_without_broadcast(
    spark, monkeypatch, unit, order, split
):
    rows = [
        document(i, generate_text(i, 40, lang), lang)
        for i, lang in enumerate(["aa", "cc"] * 15)
    ]
    rows += [row for row in make_edge_case_documents() if row[0] != 9005]
    unseen_rows = [
        document(1, generate_text(70)),
        document(2, f"{generate_text(71, 5, 'cc')} ? {generate_text(72, 5)}"),
        document(3, "ka", "new"),
    ]
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [split(row[1]) for row in rows if row[2] == lang], order
        )
        for lang in ("aa", "cc", None)
    }

    model = train_kneser_ney(
        make_dataframe(spark, "documents", rows), order=order, unit=unit
    )
    docs = add_colliding_columns(
        make_dataframe(spark, "documents", rows + unseen_rows), "perplexity"
    )
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 4000)
    for broadcast_limit in (model.size, 0):
        result = score_perplexity(
            docs, model, broadcast_entries=broadcast_limit
        ).collect()
        assert count_documents(result) == count_documents(
            rows + unseen_rows
        ) and colliding_columns_preserved(result)
        expected = [
            (
                reference_models[row.lang].perplexity(split(row.text))
                if row.lang in reference_models
                else None
            )
            for row in result
        ]
        assert [row.perplexity for row in result] == [
            value and pytest.approx(value, rel=1e-5) for value in expected
        ]


def test_bands_reject_noise_and_repetition_and_keep_clean_text(spark):
    clean_rows = [
        document(i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean_rows.append(document(200, generate_text(200, 200_000)))
    # Synthetic, deliberately corrupted texts.
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    corrupted_rows = [
        document(301, noise),
        document(302, "berlich " * 3000, "bb"),
        document(303, None),
        document(304, ""),
    ]
    docs = make_dataframe(spark, "documents", clean_rows + corrupted_rows)
    scored_df = score_perplexity(docs, train_kneser_ney(docs, order=3)).drop("text")
    result = {
        row.doc_id: row
        for row in apply_perplexity_bands(
            add_colliding_columns(scored_df, "in_band", "band_low")
        ).collect()
    }
    assert {doc_id for doc_id, row in result.items() if not row.in_band} == {
        301,
        302,
        303,
        304,
    }
    assert (
        result[301].perplexity > result[301].band_high
        and result[302].perplexity < result[302].band_low
    )
    assert result[0].band_low != result[1].band_low and colliding_columns_preserved(
        result.values()
    )


@pytest.mark.parametrize("n_copies", [60, 600])
def test_duplicates_do_not_widen_or_collapse_band(spark, n_copies):
    clean_rows = [document(i, generate_text(i, 150)) for i in range(119)]
    duplicate_rows = [
        document(1000 + i, generate_text(1000, 60)) for i in range(n_copies)
    ]
    # Synthetic, deliberately corrupted text.
    corrupted_row = document(
        301,
        generate_text(301, 30)
        + "".join(random.Random(1).choices("aikmnorstu ", k=600)),
    )
    rows = [*clean_rows, *duplicate_rows, corrupted_row]
    docs = make_dataframe(spark, "documents", rows)
    model = train_kneser_ney(docs, order=4)
    for broadcast_limit in (model.size, 0):
        result = apply_perplexity_bands(
            score_perplexity(docs, model, broadcast_entries=broadcast_limit).drop(
                "text"
            )
        ).collect()
        assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
        assert {
            row.doc_id for row in result if row.doc_id < 1000 and not row.in_band
        } == {301}
        assert len({row.in_band for row in result if row.doc_id >= 1000}) == 1


def test_base_rules_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "é😀 ", "\n", "\n", " \n", "\r\n", "#|", " ", "A "]
    rows = [
        document(i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ] + make_edge_case_documents()
    rows += [
        document(1, " ".join(map(str, [*range(25), *range(100, stop), *range(25)])))
        for stop in (149, 150)
    ]

    def compute_expected_metrics(text):
        words = words_of(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            failed,
        )

    result = apply_base_rules(make_dataframe(spark, "documents", rows)).collect()
    assert len(result) == len(rows) and [row[5:] for row in result] == [
        compute_expected_metrics(row.text) for row in result
    ]


def test_rules_and_scores_share_one_python_worker(spark, capsys):
    docs = make_dataframe(spark, "documents", [document(1, generate_text(1))])
    scored_df = score_perplexity(
        docs, train_kneser_ney(docs, order=2), base_rules_struct()
    )
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert scored_df.select("n_words", "base_failed").collect() == [(80, False)]
