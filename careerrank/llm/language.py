"""Language identification with span-level labels for multilingual texts.

A word's script determines its candidate languages, which are scored by character n-grams. The
Viterbi algorithm then finds the best language for every word, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careerrank.llm import corpus
from careerrank.llm.batches import (
    cast_text_to_binary,
    rebatch_by_bytes,
    balanced_ranges,
    group_into_lists,
    map_texts,
    sizes_to_offsets,
)
from careerrank.llm.letters import SCRIPT_CODES, Words, letter_table
from careerrank.operators.joins import aggregate

UNDETERMINED = "und"
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS

# Minimum fraction of a language's words that must use a script for the language to count as written in it.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight of the cross-language n-gram distribution, which accounts for names and loanwords.
BACKGROUND_SHARE = 0.05

_GRAMS_PER_LETTER = 3
_IMPOSSIBLE = -1e4
_SCORES_PER_BATCH = 6 << 20
_MAX_LANGUAGES_IN_MEMORY = 64


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Character n-gram model. ``languages`` is ordered most common first, and ``written_in`` flags each one's scripts.

    Per language, ``grams`` holds the observed n-gram hashes and ``boosts`` their log-likelihood ratios against a
    language that lacks them. This sparse layout takes at most a megabyte per language, and far less for rare ones.
    """

    languages: list[str]
    grams: list[np.ndarray]
    boosts: list[np.ndarray]
    written_in: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram and script counts of every full text with a non-NULL ``lang``, for any number of languages."""
    labelled_df = (
        corpus.texts(docs, docs["lang"].cast("string"))
        .where("lang IS NOT NULL")
        .select("lang", "text")
    )
    doc_counts = aggregate(labelled_df, ["lang"], docs="count(*)").collect()
    languages = [
        row.lang for row in sorted(doc_counts, key=lambda row: (-row.docs, row.lang))
    ]
    broadcast_table = docs.sparkSession.sparkContext.broadcast(letter_table())
    lang_to_id = {language: lang_id for lang_id, language in enumerate(languages)}
    partial_counts_df = cast_text_to_binary(labelled_df).mapInArrow(
        lambda batches: _count_features(batches, lang_to_id, broadcast_table.value),
        "language int, feature int, seen bigint",
    )
    totals = (
        aggregate(partial_counts_df, ["language", "feature"], seen="sum(seen)")
        .toArrow()
        .sort_by("language")
    )
    (ngram_langs, ngrams, ngram_freqs), (
        script_langs,
        script_features,
        script_freqs,
    ) = (
        _relative_frequencies(totals.filter(predicate))
        for predicate in (
            pc.field("feature") < FEATURES,
            pc.field("feature") >= FEATURES,
        )
    )
    written_in = np.zeros((len(languages), SCRIPT_CODES), bool)
    written_in[script_langs, script_features - FEATURES] = (
        script_freqs >= MIN_SCRIPT_SHARE
    )
    background = (np.bincount(ngrams, ngram_freqs, FEATURES) + 1 / FEATURES) / (
        len(languages) + 1
    )
    boosts = np.log1p(
        (1 - BACKGROUND_SHARE) * ngram_freqs / (BACKGROUND_SHARE * background[ngrams])
    ).astype(np.float32)
    split_indices = np.searchsorted(ngram_langs, np.arange(1, len(languages)))
    return LanguageModel(
        languages,
        np.split(ngrams, split_indices),
        np.split(boosts, split_indices),
        written_in,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return each row's language ``spans`` and ``lang_pred``, the language that covers the most letters.

    ``switch_penalty`` is in natural-log units. ``score`` is the fraction of letters assigned to the predicted
    language, times the probability that they belong to it. Ties, such as for a script no language uses, resolve
    to the most common language. The result is ``und`` with score 0 if the text is NULL or has no letters, or if
    the model has no languages. Duplicate rows are preserved, and no shuffle is needed.
    """
    batch_bytes = _SCORES_PER_BATCH // max(len(model.languages), 4) + 1
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (letter_table(), astuple(model))
    )

    def identify_batch(texts: pa.Array) -> tuple:
        table, model_fields = broadcast_model.value
        return label_words(
            Words(texts, table),
            LanguageModel(*model_fields),
            switch_penalty,
            batch_bytes,
        )

    schema = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    return map_texts(corpus.texts(docs), identify_batch, schema, batch_bytes)


def label_words(
    words: Words, model: LanguageModel, penalty: float, characters_at_once: int
) -> tuple:
    """Return the dominant language, its score and the language spans for each text.

    The full score matrix of a long text would not fit in memory, so it is computed in chunks over
    two passes: one to decode the path and one to score it.
    """
    if not model.languages or not len(words.starts):
        return (
            [UNDETERMINED] * words.text_count,
            [0.0] * words.text_count,
            [[]] * words.text_count,
        )
    slices = [
        slice(*bounds)
        for bounds in balanced_ranges(
            np.diff(words.starts, append=words.ends[-1]), 2 * characters_at_once
        )
    ]
    if len(slices) == 1:
        chunks = [_word_scores(words, slices[0], model)]
        path = best_paths(chunks[0], words.counts, penalty)
    else:
        chunks = (_word_scores(words, word_slice, model) for word_slice in slices)
        path = best_paths_chunked(
            (_word_scores(words, word_slice, model) for word_slice in slices),
            words.counts,
            penalty,
        )
    return _summarise_predictions(words, zip(slices, chunks), path, model.languages)


def best_paths_chunked(
    chunks: Iterable[np.ndarray], lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute ``best_paths`` over chunks of word scores, storing one backpointer bit per state and word."""
    text_starts = set(sizes_to_offsets(lengths).tolist())
    best_states = []
    stay_bits = []
    prev_scores, word_count = None, 0
    for scores in chunks:
        trellis = scores.T.copy()
        for row in trellis:
            if word_count not in text_starts:
                row += np.maximum(prev_scores, prev_scores.max() - penalty)
            prev_scores, word_count = row, word_count + 1
        best_states.append(trellis.argmax(axis=1))
        stay_bits.append(
            np.packbits(
                trellis >= trellis.max(axis=1, keepdims=True) - penalty,
                axis=1,
                bitorder="little",
            )
        )
    path = np.concatenate(best_states)
    stay_bits = np.concatenate(stay_bits)
    for index in range(word_count - 1, 0, -1):
        state = path.item(index)
        if (
            index not in text_starts
            and stay_bits.item(index - 1, state >> 3) >> (state & 7) & 1
        ):
            path[index - 1] = state
    return path


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's Viterbi state, given ``scores`` of shape (states, words) and text ``lengths`` in words.

    A word can only differ from its text's best single state within a run that gains more than one penalty in
    other states. All other words are fixed to that state, so only such runs and their adjacent words are decoded.
    """
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    path = np.argmax(
        [np.bincount(text_indices, state_scores) for state_scores in scores], axis=0
    )[text_indices]
    on_path = np.arange(len(scores))[:, None] == path
    gains = np.where(
        on_path, _IMPOSSIBLE, scores - scores[path, np.arange(len(path))]
    ).max(axis=0)
    cum_gains = np.append(0, np.cumsum(gains))
    can_switch = (
        np.maximum.accumulate(cum_gains[:0:-1])[::-1]
        - np.minimum.accumulate(cum_gains[:-1])
        > penalty
    )
    decode_indices = np.flatnonzero(
        can_switch | np.roll(can_switch, 1) | np.roll(can_switch, -1)
    )
    masked_scores = np.where(
        can_switch[decode_indices] | on_path[:, decode_indices],
        scores[:, decode_indices],
        -np.inf,
    )
    path[decode_indices] = _viterbi(
        masked_scores, np.bincount(text_indices[decode_indices]), penalty
    )
    return path


def _viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Run Viterbi decoding, vectorized across texts.

    Words are packed by position, longest text first, so the texts still active at each step form a prefix.
    """
    length_ranks = np.empty(len(lengths), np.int64)
    length_ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    positions = np.arange(scores.shape[1]) - np.repeat(
        sizes_to_offsets(lengths)[:-1], lengths
    )
    active_counts = np.bincount(positions)
    step_offsets = sizes_to_offsets(active_counts)
    packed_indices = step_offsets[positions] + np.repeat(length_ranks, lengths)
    steps = list(
        zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
        )
    )

    trellis = np.empty(scores.shape)
    trellis[:, packed_indices] = scores
    for prev, curr, count in steps:
        prev_scores = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - penalty
        )

    states = trellis.argmax(axis=0)
    stay_mask = trellis >= trellis.max(axis=0) - penalty
    columns = np.arange(len(packed_indices))
    for prev, curr, count in reversed(steps):
        curr_states = states[curr : curr + count]
        np.copyto(
            states[prev : prev + count],
            curr_states,
            where=stay_mask[curr_states, columns[prev : prev + count]],
        )
    return states[packed_indices]


def _ngram_features(letters: np.ndarray) -> list[np.ndarray]:
    """Return the hashed unigram, bigram (with the previous letter) and centred trigram features at each position."""
    unigrams = letters * np.uint32(0x9E3779B1)
    bigrams = (unigrams ^ (np.roll(letters, 1) + np.uint32(1))) * np.uint32(0x85EBCA77)
    trigrams = (bigrams ^ (np.roll(letters, -1) + np.uint32(1))) * np.uint32(0xC2B2AE3D)
    return [
        (hashed >> (32 - FEATURE_BITS)).astype(np.intp)
        for hashed in (unigrams, bigrams, trigrams)
    ]


def _count_features(
    batches: Iterator[pa.RecordBatch], lang_to_id: dict[str, int], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial feature counts by language. Per-script word counts are indexed after the n-grams."""
    counts = defaultdict(lambda: np.zeros(FEATURES + SCRIPT_CODES, np.int64))

    def flush_counts(max_retained: int) -> Iterator[pa.RecordBatch]:
        while len(counts) > max_retained:
            lang_id, lang_counts = counts.popitem()
            features = np.flatnonzero(lang_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": np.full_like(features, lang_id),
                    "feature": features,
                    "seen": lang_counts[features],
                }
            )

    for batch in rebatch_by_bytes(batches):
        for language in batch["lang"].unique():
            words = Words(
                batch["text"].filter(pc.equal(batch["lang"], language)), table
            )
            lang_counts, letter_positions = counts[
                lang_to_id[language.as_py()]
            ], np.flatnonzero(words.letters)
            for features in _ngram_features(words.letters):
                lang_counts[:FEATURES] += np.bincount(
                    features[letter_positions], minlength=FEATURES
                )
            lang_counts[FEATURES:] += np.bincount(words.scripts, minlength=SCRIPT_CODES)
            yield from flush_counts(_MAX_LANGUAGES_IN_MEMORY)
    yield from flush_counts(0)


def _relative_frequencies(
    count_table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the language IDs, the features and each feature's relative frequency within its language."""
    lang_ids, features, counts = (column.to_numpy() for column in count_table.columns)
    return lang_ids, features, counts / np.bincount(lang_ids, counts)[lang_ids]


def _word_scores(words: Words, word_slice: slice, model: LanguageModel) -> np.ndarray:
    """Return log odds relative to each word's best language, with shape (languages, words in the slice).

    Only languages that use a word's script are candidates. If there are none, the word scores 0 in every language.
    """
    boundaries = np.stack(
        [words.starts[word_slice], words.ends[word_slice]], axis=1
    ).ravel()
    ngrams = _ngram_features(words.letters[boundaries[0] - 1 : boundaries[-1] + 1])
    boundaries = boundaries - boundaries[0] + 1
    candidates = model.written_in[:, words.scripts[word_slice]]
    scores = np.tile(
        np.where(candidates.any(axis=0), _IMPOSSIBLE, 0.0), (len(candidates), 1)
    )
    for lang_id in np.flatnonzero(candidates.any(axis=1)):
        boosts = np.zeros(FEATURES, np.float32)
        boosts[model.grams[lang_id]] = model.boosts[lang_id]
        letter_scores = sum(boosts.take(features) for features in ngrams)
        np.copyto(
            scores[lang_id],
            np.add.reduceat(letter_scores, boundaries)[::2],
            where=candidates[lang_id],
        )
    max_scores = np.where(candidates, scores, -np.inf).max(
        axis=0, initial=np.finfo(np.float32).min
    )
    return np.where(
        candidates,
        np.maximum((scores - max_scores) / _GRAMS_PER_LETTER, _IMPOSSIBLE),
        scores,
    )


def _summarise_predictions(
    words: Words,
    chunks: Iterable[tuple[slice, np.ndarray]],
    path: np.ndarray,
    languages: list[str],
) -> tuple:
    n_texts = words.text_count
    labels = pa.array([*languages, UNDETERMINED])
    text_lang_keys = words.owners * len(languages) + path
    letter_counts = np.bincount(
        text_lang_keys, words.ends - words.starts, n_texts * len(languages)
    ).reshape(n_texts, -1)
    dominant = letter_counts.argmax(axis=1)
    is_dominant = path == dominant[words.owners]
    log_odds = sum(
        np.stack(
            [
                np.bincount(
                    words.owners[word_slice], row * is_dominant[word_slice], n_texts
                )
                for row in scores
            ],
            axis=1,
        )
        for word_slice, scores in chunks
    )
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    score = (
        letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1)
        * odds[np.arange(n_texts), dominant]
        / odds.sum(axis=1)
    )

    span_starts = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
    spans = words.spans(
        span_starts,
        np.append(span_starts[1:], len(text_lang_keys)) - 1,
        lang=labels.take(path[span_starts]),
    )
    predicted = labels.take(np.where(words.counts > 0, dominant, len(languages)))
    return predicted, score, group_into_lists(words.owners[span_starts], n_texts, spans)
