"""Batch tokenization with a pretrained tokenizer and a per-piece cache.

Most tokenizers never produce a token that spans a non-whitespace character and the whitespace after it, or
a letter and the punctuation after it. Splitting texts at these safe boundaries bounds memory use for long
texts and lets repeated pieces be encoded once. The token IDs are identical to those of the unsplit text.
"""

import codecs
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, count, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from careerrank.llm.batches import balanced_ranges, sizes_to_offsets

BATCH_BYTES = 2 << 20
CACHE_BYTES = 16 << 20
_LIBRARY_BATCH_BYTES = 1 << 16

# Latin and Cyrillic letters that are stable across Unicode versions, and the punctuation that may follow them.
# İ is excluded because its lowercase form ends in a combining mark.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]"
_PUNCTUATION = '!"#$%&()*,.:;?'

# Hiragana, katakana and CJK ideographs, which are written without spaces, and their punctuation. All are 3 bytes in UTF-8.
_WIDE_LETTERS = ("ぁん", "ァン", "一龥")
_WIDE_PUNCTUATION = "、。！，：；？"

# Sample words and separators, tried in every combination to check that splitting is safe for a tokenizer.
_PROBE_WORDS = ("of", "The", "it's", "12", "?!", "é", "語", "が")
_PROBE_GAPS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n ",
    "\t",
    "\r\n",
    *_PUNCTUATION,
    *_WIDE_PUNCTUATION,
)


def _boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build bitmask lookup tables for split points: bit 0 is whitespace and bit 1 is punctuation.

    The first table classifies a byte. The second maps the two preceding bytes to the classes that allow a split.
    """
    starts = np.zeros(256, np.uint8)
    endings = np.zeros((256, 256), np.uint8)
    starts[list(b"\t\n\v\f\r ")], starts[list(_PUNCTUATION.encode())] = 1, 2
    endings[:, ord("!") :] = 1
    for character in re.findall(rf"{_LETTER}|\s", "".join(map(chr, range(0x3001)))):
        endings[(..., *character.encode()[-2:])] = 0 if character.isspace() else 3
    return starts, endings.ravel()


_STARTS, _ENDINGS = _boundary_tables()


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Wrapper for a tokenizers ``.json`` or sentencepiece ``.model`` file, without special tokens, padding or truncation."""

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".json":
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.size = max(tokenizer.get_vocab().values()) + 1
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            self._encode = _make_batch_encoder(tokenizer, added_tokens)
        elif suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.size = processor.vocab_size()
            added_tokens = []
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            raise ValueError(
                f"A vocabulary file ends in .json or .model, not in {suffix!r}."
            )
        self.cuts_safely = self._cuts_safely(added_tokens)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, encoded without splitting."""
        encoded = self._encode(
            [
                text.decode(errors="replace")
                for text in texts.to_numpy(zero_copy_only=False)
            ]
        )
        ids = np.fromiter(
            chain.from_iterable(encoded), np.min_scalar_type(self.size - 1)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, encoded))).astype(np.int32), ids
        )

    def lengths(self, texts: pa.Array) -> pa.Array:
        return self.ids(texts).value_lengths()

    def _cuts_safely(self, added_tokens: list[str]) -> bool:
        probes = [
            "".join(parts) for parts in product(_PROBE_WORDS, _PROBE_GAPS, _PROBE_WORDS)
        ]
        texts = pa.array(
            [*probes, *(f"a {token} b{token}\n" for token in added_tokens)], pa.binary()
        )
        return (
            self.ids(texts)
            .flatten()
            .equals(self.ids(split_into_pieces(texts)[0]).flatten())
        )


class Encoder:
    """Text encoder with a bounded piece cache. Texts are encoded whole if splitting is unsafe for the vocabulary."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        batch_bytes: int = BATCH_BYTES,
        memory_bytes: int = CACHE_BYTES,
    ):
        self._cuts_safely = vocabulary.cuts_safely
        self._batch_bytes = batch_bytes
        self._ids = _PieceCache(vocabulary.ids, memory_bytes)
        self._lengths = _PieceCache(vocabulary.lengths, memory_bytes)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without retaining the token IDs."""
        batches, piece_offsets = self._batches(texts)
        lengths = np.concatenate(
            [self._lengths.recall(pieces).to_numpy() for pieces in batches]
        )
        return np.diff(sizes_to_offsets(lengths)[piece_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        batches, piece_offsets = self._batches(texts)
        ids = pa.concat_arrays([self._ids.recall(pieces) for pieces in batches])
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[piece_offsets]
        ).astype(np.int64)

    def _batches(self, texts: pa.Array) -> tuple[Iterator[pa.Array], np.ndarray]:
        """Return piece batches of similar byte size and per-text piece offsets. A long text can span several batches."""
        pieces, piece_offsets = (
            split_into_pieces(texts)
            if self._cuts_safely
            else (texts, np.arange(len(texts) + 1))
        )
        return _iter_batches(pieces.cast(pa.binary()), self._batch_bytes), piece_offsets


class SharedEncoder:
    """Broadcasts a vocabulary file to the executors. Each Python worker builds one encoder and reuses it across tasks."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        vocab_file = (Path(path).suffix, Path(path).read_bytes())
        self.size = Vocabulary(*vocab_file).size
        self._batch_bytes = batch_bytes
        self._kept_by_worker = spark.sparkContext.broadcast({"file": vocab_file})

    def get(self) -> Encoder:
        worker_cache = self._kept_by_worker.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(
                Vocabulary(*worker_cache["file"]), self._batch_bytes
            )
        return worker_cache["encoder"]


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts at every safe boundary without copying the data.

    Returns the pieces and their offsets: the index of each text's first piece, followed by the total piece count.
    """
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data.slice(text_offsets[0], text_offsets[-1] - text_offsets[0])
    text_offsets = text_offsets - text_offsets[0]
    content = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero(content[1:] < ord("A")) + 1
    prev_bytes = content[positions - 2].astype(np.uint16) << 8 | content[positions - 1]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[positions] = _STARTS[content[positions]] & _ENDINGS[prev_bytes]
    is_boundary[_wide_boundaries(content)] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data]
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


def _wide_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the byte offsets where CJK punctuation follows a CJK letter, comparing UTF-8 bytes as packed integers."""

    def pack_bytes_at(positions: np.ndarray) -> np.ndarray:
        return (
            content[positions].astype(np.int32) << 16
            | content[positions + 1].astype(np.int32) << 8
            | content[positions + 2]
        )

    def pack_chars(characters: str) -> list[int]:
        return [int.from_bytes(character.encode()) for character in characters]

    positions = np.flatnonzero(content[3:-2] >= min(_WIDE_PUNCTUATION).encode()[0]) + 3
    positions = positions[
        np.isin(pack_bytes_at(positions), pack_chars(_WIDE_PUNCTUATION), kind="sort")
    ]
    prev = pack_bytes_at(positions - 3)
    return positions[
        np.any(
            [
                (low <= prev) & (prev <= high)
                for low, high in map(pack_chars, _WIDE_LETTERS)
            ],
            axis=0,
        )
    ]


def _make_batch_encoder(
    tokenizer: tokenizers.Tokenizer, added_tokens: list[str]
) -> Callable[[list[str]], list]:
    """Build a batch encoding function with a fast path for plain byte-level BPE.

    For those tokenizers, a space followed by letters is a single word, so it can skip pre-tokenization.
    """

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize_word = tokenizer.model.tokenize
    is_plain_bpe = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
    )
    if not is_plain_bpe or any(
        re.fullmatch(f" ?{_LETTER}*", token) for token in added_tokens
    ):
        return encode
    is_word = re.compile(f" {_LETTER}+").fullmatch
    alphabet = ByteLevel.alphabet()
    substitute_codes = count(256)
    byte_to_char = "".join(
        chr(byte if chr(byte) in alphabet else next(substitute_codes))
        for byte in range(256)
    )

    def encode_with_fast_path(texts: list[str]) -> list[list[int]]:
        words = [
            is_word(text)
            and codecs.charmap_decode(text.encode(), "strict", byte_to_char)[0]
            for text in texts
        ]
        fallback_ids = iter(
            encode([text for text, word in zip(texts, words) if not word])
        )
        return [
            [token.id for token in tokenize_word(word)] if word else next(fallback_ids)
            for word in words
        ]

    return encode_with_fast_path


def _iter_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Iterate over slices of similar byte size. Empty input yields a single empty slice."""
    return (
        texts[start:end]
        for start, end in balanced_ranges(
            pc.binary_length(texts).to_numpy(), batch_bytes
        )
        or [(0, 0)]
    )


class _PieceCache:
    """Memoizes a function per piece. When full, it evicts the newer half, which tends to hold the rarer pieces."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._results = compute(self._pieces)

    def recall(self, pieces: pa.Array) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = dict_encoded.dictionary.take(misses)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._results = pa.concat_arrays(
            [
                self._results,
                *map(self._compute, _iter_batches(new_pieces, _LIBRARY_BATCH_BYTES)),
            ]
        )
        results = self._results.take(cache_indices).take(dict_encoded.indices)
        if self._pieces.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._pieces) // 2
            self._pieces, self._results = self._pieces[:half], self._results[:half]
        # Arrow's memory pool would otherwise retain the replaced buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return results
