import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm import passages, suffix_dedup
from ebbwatch.llm.phrase_dedup import _WordWindows, remove_repeated_phrases
from ebbwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force, corpus
from tests.llm.corpus import generate_text, table
from tests.support import get_physical_plan


def assert_phrases_removed(rows, result, width):
    texts = dict(rows)
    words = {doc_id: tuple(brute_force.split_words(text)) for doc_id, text in rows}
    duplicate_masks = brute_force.duplicate_window_mask(words, width)
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        expected_words = [
            word
            for word, is_duplicate in zip(
                words[row.doc_id], duplicate_masks[row.doc_id]
            )
            if not is_duplicate
        ]
        assert brute_force.split_words(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words[row.doc_id]),
            sum(duplicate_masks[row.doc_id]),
        )
        text_bytes = bytearray((texts[row.doc_id] or "").encode())
        for start, end in reversed(row.removed_spans):
            del text_bytes[start:end]
        assert row.text == (None if texts[row.doc_id] is None else text_bytes.decode())


def assert_bytes_removed(rows, result, width):
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in rows}
    duplicate_masks = brute_force.duplicate_window_mask(bytes_by_id, width)
    assert sorted(row.doc_id for row in result) == sorted(bytes_by_id)
    for row in result:
        mask = duplicate_masks[row.doc_id]
        assert row.kept == bytes(
            b
            for b, is_duplicate in zip(bytes_by_id[row.doc_id], mask)
            if not is_duplicate
        )
        assert (row.n_bytes, row.n_removed) == (len(mask), sum(mask))
        assert len(row.removed_spans) == sum(
            is_duplicate for is_duplicate, _ in groupby(mask)
        )


def make_two_letter_rows(separator):
    rng = random.Random(5)
    return [
        (i, separator.join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)
    ]


@pytest.mark.parametrize(
    "width, shard_bytes", [(20, passages.SHARD_BYTES), (20, 400), (5, 100)]
)
def test_phrase_dedup_matches_brute_force(spark, spread_out, width, shard_bytes):
    rows = corpus.generate_docs_with_duplicates(seed=width + shard_bytes)
    docs = corpus.with_clashing_columns(table(spark, rows))
    result = remove_repeated_phrases(docs, width, shard_bytes).collect()
    assert_phrases_removed(rows, result, width)
    corpus.assert_clashing_columns_unchanged(result)


@pytest.mark.parametrize(
    "width, seed_bytes, shard_bytes",
    [(100, 25, passages.SHARD_BYTES), (100, 1, 400), (37, 8, 150)],
)
def test_byte_dedup_matches_brute_force(
    spark, spread_out, width, seed_bytes, shard_bytes
):
    rows = corpus.generate_docs_with_duplicates(seed=width + shard_bytes)
    docs = corpus.with_clashing_columns(table(spark, rows))
    result = remove_repeated_bytes(docs, width, seed_bytes, shard_bytes).collect()
    assert_bytes_removed(rows, result, width)
    corpus.assert_clashing_columns_unchanged(result)


def test_dedup_matches_brute_force_on_two_letter_alphabet(spark):
    rows = make_two_letter_rows(" ")
    assert_phrases_removed(
        rows, remove_repeated_phrases(table(spark, rows), 13, 300).collect(), 13
    )
    rows = make_two_letter_rows("")
    assert_bytes_removed(
        rows, remove_repeated_bytes(table(spark, rows), 13, 2, 60).collect(), 13
    )


def test_finds_duplicates_throughout_very_long_texts(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (2, f"{long_text} {long_text[65_400:65_700]} {long_text[-900:-300]}"),
        (1, long_text[131_000:131_200]),
    ]
    assert_phrases_removed(
        rows, remove_repeated_phrases(table(spark, rows)).collect(), 20
    )
    assert_bytes_removed(rows, remove_repeated_bytes(table(spark, rows)).collect(), 100)


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark, remove):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    rows = [(None, a), (7, a), (7, a), (8, b), (8, b), (9, f"{c} x"), (9, f"{c}\ny")]
    result = remove(table(spark, rows)).collect()
    removal_flags = {
        i: sorted(r.n_removed > 0 for r in result if r.doc_id == i)
        for i in (None, 7, 8, 9)
    }
    assert removal_flags == {
        None: [True],
        7: [False, False],
        8: [False, False],
        9: [False, True],
    }


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_invalid_width(spark, remove):
    result = remove(table(spark, []))
    assert result.collect() == [] and "removed_spans" in result.columns
    with pytest.raises(InputError):
        remove(table(spark, []), 1)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(spark):
    passage, shard_sizes = generate_text(0, 30), []
    rows = [(i, f"{generate_text(i, 5)} {passage}") for i in range(1, 301)]

    def record_shard_sizes(passages_df):
        shards = passages_df.groupBy("shard").agg(F.sum(F.length("content"))).collect()
        shard_sizes.extend(size for _, size in shards)
        return passages_df.select(
            *passages.LOCATION_COLUMNS, F.col("start").alias("end")
        )

    passages.find_spans(
        table(spark, rows), _WordWindows(20), record_shard_sizes, shard_bytes=8000
    )
    assert sum(shard_sizes) > 300 * len(passage) and max(shard_sizes) < 2 * 8000


def test_prefix_doubling_steps_add_sorts_but_no_shuffles(spark):
    ddl = "id_order long, text_hash long, start int, shard long, content binary"
    passages_df = spark.createDataFrame([(1, 1, 0, 1, b"x" * 100)], ddl)
    one_step_plan, five_step_plan = (
        get_physical_plan(
            suffix_dedup._find_duplicate_spans(passages_df, 100, seed_bytes)
        )
        for seed_bytes in (50, 4)
    )
    assert suffix_dedup._doubling_offsets(4, 100) == [4, 8, 16, 32, 36]
    assert five_step_plan.count("Sort [") == one_step_plan.count("Sort [") + 2 * 4
    assert (
        five_step_plan.count("Exchange") == one_step_plan.count("Exchange")
        and "ENSURE_REQUIREMENTS" not in five_step_plan
    )
