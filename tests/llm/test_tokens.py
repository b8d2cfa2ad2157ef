"""Tests for token counts and token files against the reference tokenizer libraries run on unsplit texts."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from careerrank.llm import queries
from careerrank.llm.batches import balanced_ranges
from careerrank.llm.encoding import (
    Encoder,
    Vocabulary,
    split_into_pieces,
    tokenizer_path,
)
from careerrank.llm.planes import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from careerrank.llm.token_counts import count_tokens
from careerrank.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301.,!?'#()é×ΣİЖ語がン。、，！🏀7",
    *("the", " word", "'s", "'LL", "\n\n", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def library(name: str):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(name).suffix, Path(tokenizer_path(name)).read_bytes())


def serialize_token_ids(text: str | None) -> bytes:
    return np.array(
        [*library(BYTES)(text or ""), queries.EOS_TOKEN_ID], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
        ).map("".join)
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    """Tiny batch and cache limits force frequent text splits and cache evictions."""
    encoder = Encoder(vocabulary(name), batch_bytes=24, memory_bytes=200)
    expected = list(map(library(name), texts))
    batch = pa.array(["skipped", *texts], pa.binary())[1:]
    ids, lengths = encoder.encode(batch)
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert lengths.tolist() == encoder.count(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_split_after_any_character_preserves_token_ids(name):
    text = "".join(
        f" {character}. a{character}  " for character in map(chr, range(0x3100))
    )
    assert Encoder(vocabulary(name)).encode(pa.array([text], pa.binary()))[
        0
    ].tolist() == library(name)(text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_text_without_spaces_is_split_before_cjk_punctuation(name):
    text = "".join(
        chr(codepoint) + "、。！，：；？"[codepoint % 7]
        for codepoint in [*range(0x3000, 0x3100), *range(0x4E00, 0xA000)]
    )
    texts = pa.array([text], pa.binary())
    assert Encoder(vocabulary(name)).encode(texts)[0].tolist() == library(name)(text)
    assert max(map(len, split_into_pieces(texts)[0].to_pylist())) < 1000


def test_detects_which_tokenizers_support_safe_splitting():
    assert [vocabulary(name).cuts_safely for name in (BYTES, WORDS, PIECES)] == [
        True,
        True,
        False,
    ]


def test_batches_are_balanced_by_bytes():
    assert balanced_ranges(np.array([1] * 30 + [10] * 3 + [95, 0, 4]), 32) == [
        (0, 30),
        (30, 33),
        (33, 36),
    ]


def test_sample_token_counts_match_reference(spark, sample_folder, sample_rows):
    counts = [
        (row[0], len(row[1].encode()), len(library(WORDS)(row[1])))
        for row in sample_rows
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_folder),
        [(*row, row[2] > 2048) for row in counts],
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "null", "none"]
)
def test_edge_case_token_counts_match_reference(spark, rows):
    expected = [
        (row[0], len((row[1] or "").encode()), len(library(WORDS)(row[1] or "")))
        for row in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer_path(WORDS), batch_bytes=50_000),
        expected,
    )


def test_sample_token_files_contain_all_ids_in_order(spark, sample_folder, sample_rows):
    buffers = [serialize_token_ids(row[1]) for row in sample_rows]
    starts = accumulate((len(buf) // 4 for buf in buffers), initial=0)
    expected = [
        (row[0], start, len(buf) // 4, zlib.crc32(buf))
        for row, start, buf in zip(sample_rows, starts, buffers)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_folder), expected)


def test_edge_case_rows_round_trip_with_small_files_and_orphan_file(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    folder = str(tmp_path / "token files")
    write_token_files(
        docs,
        folder,
        tokenizer_path(BYTES),
        queries.EOS_TOKEN_ID,
        plane_bits=1,
        block_ids=1001,
        file_ids=10,
    )
    Path(folder, "ids", "0000000-00000-lost.planes").write_bytes(
        b"what a lost task left behind"
    )
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [(row[0], serialize_token_ids(row[1])) for row in EDGE_CASE_ROWS]
    assert_same_rows(((row.doc_id, bytes(row.ids)) for row in actual), expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, tokenizer_path(BYTES), queries.EOS_TOKEN_ID)


def build_byte_plane_file(layout: Layout, ids: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout, level=3)
    for doc_id, chunk in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([(doc_id, True, len(chunk))], DOCUMENT_DTYPE), chunk)
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "layout",
    [Layout(100, 2, 8), Layout(37, 2, 1), Layout(64, 3, 1), Layout(5000, 4, 8)],
    ids=str,
)
def test_reads_arbitrary_token_id_ranges(layout):
    ids = np.random.default_rng(0).integers(
        0, 256**layout.id_bytes, 1000, dtype=np.uint32
    )
    reader = PlaneReader(pa.BufferReader(build_byte_plane_file(layout, ids)))
    assert reader.documents["n_tokens"].tolist() == [334, 333, 333]
    for start, stop in [
        (0, 1000),
        (0, 0),
        (99, 101),
        (370, 407),
        (999, 2000),
        (1000, 1000),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_truncated_or_corrupted_file_raises():
    content = build_byte_plane_file(
        Layout(500, 2, 8),
        np.random.default_rng(0).integers(0, 50_000, 1000, dtype=np.uint32),
    )
    with pytest.raises(ValueError, match="not a whole token file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(content[:50] + bytes([content[50] ^ 1]) + content[51:])
        ).ids(0, 1)
