import operator
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ebbwatch.errors import InputError
from ebbwatch.llm import stream_vbyte
from ebbwatch.llm.bpe import merge_encodings, decode_documents, encode_documents
from ebbwatch.llm.token_files import read_token_files, write_token_files
from ebbwatch.llm.vocabulary import Vocabulary
from tests.llm import corpus
from tests.llm.corpus import generate_text, table

FRAGMENTS = [
    *[
        "a",
        "the",
        "ing",
        "é",
        "×",
        "÷",
        "ß",
        "я",
        "日本",
        "🙂",
        "7",
        "2024",
        "'s",
        "'ll",
        "'",
        "l",
    ],
    *[" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "\u0085", "　", "\x00", "\x1c"],
    *[".", ",", "!", '"', "#", "&", "...", "-", "<|endoftext|>", "<|end", "́"],
]
mixed_text_strategy = st.lists(
    st.builds(
        operator.mul, st.sampled_from(FRAGMENTS), st.sampled_from([1] * 9 + [150])
    ),
    max_size=120,
).map("".join)

TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    *[generate_text(n, n, "south") for n in (5, 300, 30_000)],
    "a" * 70_001,
    " " * 5000 + "x",
    "".join(random.Random(0).choices("abcdefgh日本", k=30_000)),
    "".join(random.Random(1).choices(FRAGMENTS, k=20_000)),
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_path):
    return Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(mixed_text_strategy, min_size=1, max_size=3))
def test_per_word_encoding_matches_reference_tokenizer(library, vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]
    assert vocabulary.decode(ids, offsets).to_pylist() == texts


def test_cache_overflow_and_collisions_do_not_change_token_ids(
    library, tokenizer_path, monkeypatch
):
    monkeypatch.setattr("ebbwatch.llm.vocabulary._MEMO_WORD_BYTES", 2000)
    monkeypatch.setattr("ebbwatch.llm.vocabulary._SLOT_BITS", 4)
    small_cache_vocab = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    for text in [*(generate_text(seed, 80) for seed in range(20)), *TEXTS]:
        assert small_cache_vocab.encode(pa.array([text], pa.string()))[
            0
        ].tolist() == encode_token_ids(library, text)


def test_merged_encodings_match_full_encoding_for_random_splits(library, vocabulary):
    rng = random.Random(3)
    for _ in range(300):
        parts = rng.choices(
            rng.sample(FRAGMENTS, rng.randrange(1, 9)), k=rng.randrange(900)
        )
        text = "".join(part * rng.choice([1] * 30 + [200]) for part in parts)
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=3)), len(text)]
        chunk_encodings = [
            np.array(encode_token_ids(library, text[start:end]), np.int32)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        assert merge_encodings(
            vocabulary, chunk_encodings
        ).tolist() == encode_token_ids(library, text)


@pytest.mark.parametrize("leaf_bytes", [300, 2**14])
def test_encode_documents_matches_reference_tokenizer(
    spark, spread_out, library, leaf_bytes
):
    rows = [*enumerate(TEXTS), (None, TEXTS[-1]), (None, TEXTS[-1]), (None, TEXTS[-2])]
    docs = corpus.with_clashing_columns(table(spark, rows))
    result = encode_documents(docs, with_decoded=True, leaf_bytes=leaf_bytes).collect()
    expected = Counter(
        (i, tuple(encode_token_ids(library, text)), text or "") for i, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in result) == expected
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    rng = random.Random(4)
    id_sequences = [rng.choices([*range(300), 50_256, 60_000], k=n) for n in range(60)]
    rows = [*enumerate(id_sequences), (60, None), (61, [64, None])]
    encoded_df = table(spark, rows, "n int, ids array<int>")
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a"]
    assert [
        row.decoded for row in decode_documents(encoded_df).orderBy("n").collect()
    ] == expected


def test_rejects_lossy_tokenizers(spark, tokenizer_path):
    with pytest.raises(InputError, match="byte-level"):
        encode_documents(
            table(spark, []), str(Path(tokenizer_path).with_name("word_bpe_49k.json"))
        )


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_stream_vbyte_round_trip(numbers):
    control, data = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


def test_token_files_round_trip_in_doc_id_order(spark, spread_out, library, tmp_path):
    rows = [
        (100 - 7 * i, text)
        for i, text in enumerate([*TEXTS, generate_text(1, 150_000), "last"])
    ]
    sorted_rows = [*reversed(rows), rows[0], (None, "no id")]
    output_dir = str(tmp_path / "my tokens")
    docs = corpus.with_clashing_columns(table(spark, [*rows, *sorted_rows[-2:]]))
    manifest = write_token_files(docs, output_dir, end_id=2).collect()

    expected, token_offset = [], 0
    for doc_id, text in sorted_rows:
        ids = [*encode_token_ids(library, text), 2]
        expected.append((doc_id, token_offset, len(ids), ids))
        token_offset += len(ids)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    packed_rows = (
        read_token_files(spark, output_dir, packed=True).orderBy("start").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows] == [
        e[3] for e in expected
    ]

    token_counts = Counter(i for *_, ids in expected for i in ids)
    ids_by_rank = np.fromfile(f"{output_dir}/ids_by_rank.u32", "<u4").tolist()
    assert ids_by_rank == sorted(token_counts, key=lambda i: (-token_counts[i], i))
    assert len(manifest) > 1
    assert (
        sum(os.path.getsize(f"{output_dir}/{entry.file}") for entry in manifest)
        < 1.5 * token_offset
    )
    with pytest.raises(InputError, match="exists"):
        write_token_files(docs, output_dir, end_id=2)


def test_read_ignores_orphan_files_from_failed_task_attempts(
    spark, tokenizer_path, tmp_path
):
    output_dir = tmp_path / "tokens"
    write_token_files(table(spark, [(1, "a b")]), str(output_dir), end_id=2)
    # Simulate partial files left by failed task attempts.
    for name in (".part-000000.svb.attempt", "part-000007.svb"):
        (output_dir / name).write_bytes(b"half a frame")
    assert read_token_files(spark, str(output_dir)).collect() == [
        (1, 0, 3, [64, 275, 2])
    ]


def test_read_fails_on_truncated_token_file(spark, tokenizer_path, tmp_path):
    output_dir = tmp_path / "tokens"
    (entry,) = write_token_files(
        table(spark, [(1, "a b")]), str(output_dir), end_id=2
    ).collect()
    # Simulate data loss by truncating the file.
    (output_dir / entry.file).write_bytes(b"")
    with pytest.raises(PythonException, match="holds 0 of 3 tokens"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, tokenizer_path, tmp_path):
    assert encode_documents(table(spark, [])).collect() == []
    assert (
        write_token_files(table(spark, []), str(tmp_path / "none"), 2).collect() == []
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
