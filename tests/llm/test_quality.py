import base64
import random
from string import ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.quality import QualityRules, fit_bands, evaluate_quality
from tests.llm import brute_force, corpus
from tests.llm.corpus import generate_text, table


def make_clean_texts(n_texts):
    return [generate_text(seed, 80 + 37 * seed % 400) for seed in range(n_texts)]


def fit_and_get_rejections(spark, texts):
    docs = table(spark, list(enumerate(texts)))
    rows = evaluate_quality(docs, fit_bands(docs)).filter("NOT kept").collect()
    return {row.text: row.reason for row in rows}


def test_counts_match_brute_force(spark):
    texts = [
        "a b\na b\n \n \na b \na b\r\n\na b",
        "#*$%&|<> x ## y",
        "a b c a b c d",
        "a a a a",
    ]
    rows = [
        *corpus.generate_docs_with_duplicates(4),
        *enumerate([*texts, generate_text(1, 60_000)]),
        *[(None, "x")] * 2,
    ]
    result = evaluate_quality(
        corpus.with_clashing_columns(table(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    corpus.assert_clashing_columns_unchanged(result)
    for row in result:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.quality_counts(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)


def test_bands_reject_junk_that_passes_word_count_rules(spark):
    rng = random.Random(0)

    # Simulate encoded data with synthetic random bytes.
    def generate_noise(n_words):
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
        )

    def generate_padding(n_words):
        return " ".join(f"{'-' * 60}{i}" for i in range(n_words))

    expected = {generate_text(n, n): None for n in (50, 200, 1000, 20_000)} | {
        generate_text(1, 49): "too_short",
        "spam and eggs " * 40: "repeated_words",
        generate_padding(80): "repetitive",
        generate_noise(80): "incompressible",
        f"{generate_text(2, 500)} {generate_padding(40)} {generate_noise(60)}": "bad_chunks",
        f"{generate_text(3, 3000)} {generate_noise(40)}": None,
    }
    result = evaluate_quality(table(spark, list(enumerate(expected)))).collect()
    assert {row.text: row.reason for row in result} == expected


def test_fitted_bands_reject_padding_despite_many_duplicates(spark):
    clean_texts = [generate_text(seed, 250 + seed) for seed in range(300)] + [
        generate_text(1, 60),
        generate_text(2, 90_000),
    ]
    padded_texts = [
        generate_text(seed, 220).replace(" ", ">>>>> ") for seed in range(10)
    ]
    duplicates = [f"{clean_texts[0]} {i % 500}" for i in range(2000)]
    docs = table(
        spark, list(enumerate([*clean_texts, *padded_texts, *duplicates, None, ""]))
    )
    assert evaluate_quality(docs).filter("NOT kept").count() == 2
    rules = fit_bands(corpus.with_clashing_columns(docs))
    rejected = evaluate_quality(docs, rules).filter("NOT kept").collect()
    assert {row.text for row in rejected} == {*padded_texts, None, ""}
    assert fit_bands(table(spark, [])).band(700) == pytest.approx(
        QualityRules().band(700)
    )


@pytest.mark.parametrize("n_texts", [12, 400])
def test_rejects_padding_across_corpus_sizes_and_at_rare_text_lengths(spark, n_texts):
    # The padded texts are synthetic test data.
    padded_texts = [generate_text(n, n).replace(" ", ">>>>> ") for n in (220, 3000)]
    rejected = fit_and_get_rejections(
        spark, [*make_clean_texts(n_texts), generate_text(1, 9000), *padded_texts]
    )
    assert rejected == dict.fromkeys(padded_texts, "repetitive")


def test_fitted_bands_accept_single_text_and_equal_length_texts(spark):
    assert fit_and_get_rejections(spark, [generate_text(1, 200)]) == {}
    assert (
        fit_and_get_rejections(spark, [generate_text(seed, 200) for seed in range(20)])
        == {}
    )


@pytest.mark.parametrize("is_junk", [True, False])
def test_fitted_bands_are_robust_to_many_near_duplicates(spark, is_junk):
    # The padding and the single-word edits are synthetic test data.
    padded_text = generate_text(500, 100).replace(" ", ">>>>> ")
    bilingual_text = f"{generate_text(501, 60)} {generate_text(502, 60, 'south')}"
    words = (padded_text if is_junk else bilingual_text).split(" ")
    near_duplicates = []
    for i in range(3000):
        position = i % len(words)
        near_duplicates.append(
            " ".join([*words[:position], f"edit{i}", *words[position + 1 :]])
        )

    texts = [*make_clean_texts(200), padded_text, bilingual_text]
    docs, docs_with_duplicates = (
        table(spark, list(enumerate(rows))) for rows in (texts, texts + near_duplicates)
    )
    baseline_rules = fit_bands(docs)
    rules = fit_bands(docs_with_duplicates)
    for n_bytes in (512, 1024, 4096, 65536):
        assert rules.band(n_bytes) == pytest.approx(
            baseline_rules.band(n_bytes), rel=0.02
        )
    rejected = {
        row.text for row in evaluate_quality(docs, rules).filter("NOT kept").collect()
    }
    assert padded_text in rejected and rejected.isdisjoint(texts[:200])


def test_fitted_bands_reject_random_letters_and_hex_but_keep_names(spark):
    rng = random.Random(0)

    # The noise and the names are synthetic test data.
    def generate_word(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(4, 9)))

    alphabets = ascii_lowercase, ascii_lowercase + digits, "0123456789abcdef"
    lengths = 60, 200, 1000, 20_000
    noise_texts = [
        " ".join(generate_word(alphabet) for _ in range(n))
        for alphabet in alphabets
        for n in lengths
    ]
    text_with_names = " ".join(
        f"{generate_text(seed, 24)} {generate_word(ascii_lowercase).title()}"
        for seed in range(12)
    )
    rejected = fit_and_get_rejections(
        spark,
        [
            *make_clean_texts(200),
            generate_text(1, 20_000),
            text_with_names,
            *noise_texts,
        ],
    )
    assert rejected == dict.fromkeys(noise_texts, "incompressible")


def test_band_limits_depend_on_text_length():
    (low_short, low_long), (high_short, high_long) = QualityRules().band([300, 30_000])
    assert low_long < low_short < high_long < high_short


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    result = evaluate_quality(
        table(spark, [(1, None)]).withColumn("kept", F.lit("old"))
    )
    assert result.columns.count("kept") == 1 and result.first().kept is False
    assert evaluate_quality(table(spark, [])).collect() == []
