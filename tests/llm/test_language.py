import pytest

from ebbwatch.errors import InputError
from ebbwatch.llm.language import identify_languages, learn_dictionaries
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, generate_text, table

DDL = "doc_id long, text string, lang string"


def make_labelled_docs(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(2, 50), None),
    ]
    return learn_dictionaries(
        table(spark, make_labelled_docs(range(40), 120) + invalid_rows, DDL)
    )


def predict_languages(spark, dictionaries, texts):
    docs = corpus.with_clashing_columns(table(spark, list(enumerate(texts))))
    rows = sorted(
        identify_languages(docs, dictionaries).collect(), key=lambda row: row.doc_id
    )
    corpus.assert_clashing_columns_unchanged(rows)
    return rows


def test_identifies_language_of_held_out_documents(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    rows = make_labelled_docs(range(100, 130), 25) + make_labelled_docs(
        [200, 200], 30_000
    )
    rows += [(seed, text.upper(), lang) for seed, text, lang in rows[:6]]
    predictions = predict_languages(spark, dictionaries, [text for _, text, _ in rows])
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in rows]
    assert all(0 < row.score < 1 and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, dictionaries):
    text = generate_text(300, 1500, "north") + generate_text(301, 9000, "south")
    assert predict_languages(spark, dictionaries, [text])[0].lang_pred == "south"


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    for row in predict_languages(
        spark, dictionaries, [None, "", " \n", "12 + 34 = 46 🙂"]
    ):
        assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_low_margins_are_rejected_and_ties_resolve_to_first_language(
    spark, dictionaries
):
    (unknown_lang_row,) = predict_languages(
        spark, dictionaries, ["日本語のテキストです"]
    )
    assert unknown_lang_row.rejected and unknown_lang_row.lang_pred in SYLLABLES
    identical_dictionaries = {"b": dictionaries["north"], "a": dictionaries["north"]}
    (tied_row,) = predict_languages(
        spark, identical_dictionaries, [generate_text(400, 80)]
    )
    assert (tied_row.lang_pred, tied_row.score, tied_row.rejected) == ("b", 0, True)


def test_training_sample_is_bounded_and_ignores_ids_order_and_duplicates(spark):
    rows = make_labelled_docs(range(60), 120)
    baseline = learn_dictionaries(
        table(spark, rows, DDL), sample_docs=10, excerpt_chars=100
    )
    duplicated_rows = [(None, text, lang) for _, text, lang in reversed(rows * 3)]
    assert learn_dictionaries(table(spark, duplicated_rows, DDL), 10, 100) == baseline
    assert all(500 < len(content.decode()) <= 10 * 101 for content in baseline.values())
    with pytest.raises(InputError, match="languages"):
        learn_dictionaries(table(spark, rows, DDL), max_languages=2)


def test_training_sample_is_deduplicated_by_excerpt(spark):
    rows = make_labelled_docs(range(60), 120)
    text = generate_text(500, 120, "south")
    near_duplicates = [(i, f"{text} {i:04}", "south") for i in range(2000)]
    baseline = learn_dictionaries(
        table(spark, rows + near_duplicates[:1], DDL), 10, 100
    )
    assert (
        learn_dictionaries(table(spark, rows + near_duplicates, DDL), 10, 100)
        == baseline
    )


def test_handles_empty_input(spark, dictionaries):
    assert learn_dictionaries(table(spark, [], DDL)) == {}
    assert predict_languages(spark, {}, ["some text"])[0].lang_pred == "und"
    assert identify_languages(table(spark, []), dictionaries).collect() == []
