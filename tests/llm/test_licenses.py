import random
import re

import pyarrow as pa
import pytest

from ebbwatch.errors import InputError
from ebbwatch.llm.license_notices import NOTICES
from ebbwatch.llm.licenses import NoticeIndex, scan_licenses
from tests.llm import corpus
from tests.llm.corpus import generate_text, table


def word_bigrams(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return list(zip(words, words[1:]))


def containment(notice, text):
    notice_bigrams = word_bigrams(notice)
    text_bigrams = word_bigrams(text)
    windows = (
        text_bigrams[i : i + len(notice_bigrams)] for i in range(len(text_bigrams) + 1)
    )
    return max(len(set(notice_bigrams) & set(window)) for window in windows) / len(
        set(notice_bigrams)
    )


def test_detects_every_notice_at_correct_byte_offsets(spark):
    rows = [
        (i, f"{generate_text(i, 7 * i)}\n{text}\n{generate_text(i, i % 3)}")
        for i, (_, text) in enumerate(NOTICES)
    ]
    result = scan_licenses(corpus.with_clashing_columns(table(spark, rows))).collect()
    corpus.assert_clashing_columns_unchanged(result)
    for row in result:
        license_id, notice_text = NOTICES[row.doc_id]
        (match,) = row.matches
        assert (row.licenses, match.containment) == ([license_id], 1)
        assert row.text.encode()[
            match.start : match.end
        ].decode() == notice_text.rstrip(".")


def test_edited_notice_detection_matches_brute_force():
    rng, texts = random.Random(1), []
    for seed in range(300):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
        edited_notice = rng.choice([" ", "\n * "]).join(words)
        texts.append(
            f"{generate_text(seed, seed % 41)} {edited_notice.upper()} {generate_text(seed, seed % 5)}"
        )

    (matches_per_doc,) = NoticeIndex(NOTICES, 0.8, 1e-6).scan(pa.array(texts))
    best_scores = [
        max(containment(notice_text, text) for _, notice_text in NOTICES)
        for text in texts
    ]
    assert (
        sum(0.8 <= score < 1 for score in best_scores) > 20
        and sum(score < 0.8 for score in best_scores) > 20
    )
    for matches, score in zip(matches_per_doc, best_scores):
        assert max((m.containment for m in matches), default=0) == (
            score if score >= 0.8 else 0
        )


def test_lsh_bands_meet_false_negative_bound():
    for scale in NoticeIndex(NOTICES, 0.8, 1e-6).scales:
        assert (1 - scale.similarity**2) ** scale.n_bands <= 1e-6
        assert all(
            notice.length + scale.stride - 1 <= scale.width for notice in scale.notices
        )


def test_matches_do_not_cross_document_boundaries():
    (matches_per_doc,) = NoticeIndex(NOTICES, 0.8, 1e-6).scan(
        pa.array(["All rights", "", "reserved"])
    )
    assert matches_per_doc == [[], [], []]


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = f"All rights reserved. {generate_text(1, 50_000)} Released under the MIT License"
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    result = scan_licenses(table(spark, rows)).collect()
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert (
        sorted(row.licenses for row in result)
        == [[]] * (len(rows) - 2) + [expected_licenses] * 2
    )
    assert scan_licenses(table(spark, [(1, None)])).first().matches == []
    assert scan_licenses(table(spark, [])).collect() == []


def test_custom_notices(spark):
    notice_text = generate_text(9, 700)
    docs = table(
        spark,
        [(1, f"{generate_text(2, 900)} {notice_text[: len(notice_text) * 9 // 10]}")],
    )
    assert scan_licenses(
        docs, [("second", notice_text), ("first", notice_text)]
    ).first().licenses == ["first"]
    with pytest.raises(InputError):
        scan_licenses(docs, [("short", "word")])
