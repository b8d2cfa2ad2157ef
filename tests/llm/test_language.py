"""Test language identification on held-out data, and its Viterbi search against a reference implementation."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from careerrank.llm import language, queries
from careerrank.llm.letters import Words, letter_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows

# Synthetic languages, each with its own alphabet. The first two share a script.
ALPHABETS = {
    "front": "abcdefghijklmnop",
    "back": "aeioqrstuvwxyz",
    "cyrillic": "абвгдежзиклмно",
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    languages = [*ALPHABETS, "front"] * 10
    rows = [
        (n, generate_prose(n, 400, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return language.train_language_model(
        documents(spark, [*rows, (98, None, "back"), (99, generate_prose(99), None)])
    )


def test_identifies_language_of_held_out_documents(spark, sample_folder, sample_rows):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample_folder).collect()
    }
    held_out = [row for row in sample_rows if zlib.crc32(str(row[0]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row[0] for row in held_out
    }
    assert len(predictions) == len(sample_rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == lang for doc_id, _, lang, _ in held_out]
        )
        >= 0.98
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    """A single foreign word does not trigger a language switch unless its script forces one."""
    segments = [
        ("front", f"{generate_prose(50, 30)} zu {generate_prose(51, 30)} dhkm"),
        ("back", f"xwzq {generate_prose(52, 20, ALPHABETS['back'])}".upper()),
        ("cyrillic", "да"),
        ("front", generate_prose(53, 10)),
    ]
    text = "🏀 " + " — ".join(segment for _, segment in segments)
    prediction = language.identify_languages(
        documents(spark, [(1, text)]), model
    ).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    letter_labels = [
        lang for lang, segment in segments for char in segment if char.isalpha()
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "front",
        pytest.approx(letter_labels.count("front") / len(letter_labels)),
    )


def test_word_labels_match_reference_implementation(spark):
    def hash_ngrams(word: str):
        code_points = [0, *map(ord, word), 0]
        for prev_code, code, next_code in zip(
            code_points, code_points[1:], code_points[2:]
        ):
            unigram = code * 0x9E3779B1 % 2**32
            bigram = (unigram ^ (prev_code + 1)) * 0x85EBCA77 % 2**32
            yield from (
                hashed >> 15
                for hashed in (
                    unigram,
                    bigram,
                    (bigram ^ (next_code + 1)) * 0xC2B2AE3D % 2**32,
                )
            )

    def score_word(word: str, lang: str) -> float:
        background = {
            ngram: (sum(probs[ngram] for probs in ngram_probs.values()) + 2**-17) / 4
            for ngram in hash_ngrams(word)
        }
        return (
            sum(
                math.log(0.95 * ngram_probs[lang][ngram] + 0.05 * background[ngram])
                for ngram in hash_ngrams(word)
            )
            / 3
        )

    alphabets = {"one": "abcdefgh", "two": "cdefghij", "three": "abefijkl"}
    rows = [
        (n, generate_prose(n, 900, alphabet), lang)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    ]
    ngram_probs = {}
    for _, text, lang in rows:
        counts = Counter(
            ngram for word in re.findall(r"\w+", text) for ngram in hash_ngrams(word)
        )
        ngram_probs[lang] = Counter(
            {ngram: count / counts.total() for ngram, count in counts.items()}
        )
    mixed_text = " ".join(
        generate_prose(50 + n, 2 + 5 * n % 17, list(alphabets.values())[n % 3])
        for n in range(20)
    )
    best_paths = {lang: (0.0, []) for lang in alphabets}
    for word in re.findall(r"\w+", mixed_text):
        transitions = {
            dst: max(
                (total - 20 * (src != dst), path)
                for src, (total, path) in best_paths.items()
            )
            for dst in alphabets
        }
        best_paths = {
            dst: (total + score_word(word, dst), [*path, dst])
            for dst, (total, path) in transitions.items()
        }
    model = language.train_language_model(documents(spark, rows))
    spans = (
        language.identify_languages(documents(spark, [(1, mixed_text)]), model)
        .first()
        .spans
    )
    labels = [
        span.lang
        for span in spans
        for _ in re.findall(r"\w+", mixed_text[span.start : span.end])
    ]
    assert labels == max(best_paths.values())[1] and 3 < len(spans) < 20


def test_handles_edge_case_rows_and_unknown_script(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "ภาษาไทย"), (21, "\N{COMBINING ACUTE ACCENT} ²")]
    predictions = language.identify_languages(
        documents(spark, rows).repartition(12), model
    ).collect()
    has_letters = [(row[0], any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert_same_rows(
        ((row.doc_id, row.lang_pred in ALPHABETS) for row in predictions), has_letters
    )
    assert {(row.lang_pred, row.score) for row in predictions if not row.spans} == {
        ("und", 0.0)
    }
    assert_same_rows(
        (row[:3] for row in predictions if row.doc_id in (8, 20)),
        [(8, "front", 1.0), (20, "front", 1 / 3)],
    )


def test_scales_to_300_languages_and_long_text(spark):
    alphabets = [
        "".join(chr(0x4E00 + 6 * index + offset) for offset in range(6))
        for index in range(300)
    ]
    train_df = documents(
        spark,
        [
            (n, generate_prose(n, 60, alphabet), str(n))
            for n, alphabet in enumerate(alphabets)
        ],
    )
    model = language.train_language_model(train_df)
    held_out_df = documents(
        spark,
        [
            (n, generate_prose(900 + n, 20, alphabet))
            for n, alphabet in enumerate(alphabets)
        ],
    )
    assert all(
        row.lang_pred == str(row.doc_id)
        for row in language.identify_languages(held_out_df, model).collect()
    )
    assert sum(map(len, model.grams)) < language.FEATURES

    words = Words(
        pa.array(
            [
                f"{generate_prose(1, 90_000, alphabets[7])} {generate_prose(2, 60_000, alphabets[8])}".encode()
            ]
        ),
        letter_table(),
    )
    tracemalloc.start()
    _, _, spans = language.label_words(words, model, 20.0, characters_at_once=10_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [span["lang"] for span in spans[0].as_py()] == ["7", "8"]
    assert peak_bytes < 8 * len(alphabets) * len(words.starts) / 4


def test_chunk_size_does_not_change_labels(model):
    segments = [
        generate_prose(n, 3 + 7 * n % 40, list(ALPHABETS.values())[n % 5 % 3])
        for n in range(40)
    ]
    texts = pa.array(
        [" ".join(segments), "", "a", " ".join(segments[::-3]), "ภาษาไทย " * 9],
        pa.binary(),
    )
    unchunked, chunked = (
        language.label_words(Words(texts, letter_table()), model, 20.0, size)
        for size in (10**6, 11)
    )
    assert (unchunked[0], unchunked[2]) == (chunked[0], chunked[2]) and unchunked[
        1
    ] == pytest.approx(chunked[1])
    assert len(unchunked[2][0]) > 20


@pytest.mark.parametrize("rows", [[], [(1, "No label")]], ids=["empty", "unlabelled"])
def test_language_is_undetermined_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert_same_rows(predictions_df, [(row[0], "und", 0.0, []) for row in rows])


@pytest.mark.parametrize(
    "states, penalty", [(1, 2.0), (2, 0.0), (3, 1.5), (4, 4.0), (3, 1e3)]
)
def test_path_scores_match_reference_viterbi(states, penalty):
    rng = np.random.default_rng(states)
    lengths = rng.choice([0, 1, 2, 7, 40, 150], 60)
    scores = rng.normal(size=(states, lengths.sum()))
    scores[np.arange(lengths.sum()) // 55 % states, np.arange(lengths.sum())] += 2
    paths = language.best_paths(scores, lengths, penalty)
    boundaries = np.cumsum(lengths)[:-1]
    for path, doc_scores in zip(
        np.split(paths, boundaries), np.split(scores.T, boundaries)
    ):
        best_scores = np.zeros(states)
        for word_scores in doc_scores:
            best_scores = word_scores + [
                max(best_scores[src] - penalty * (src != dst) for src in range(states))
                for dst in range(states)
            ]
        path_score = doc_scores[
            np.arange(len(path)), path
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == pytest.approx(best_scores.max())
