"""Toxicity classification with multiple-instance learning: train on document labels and score sentences.

A sentence's toxicity probability is a logistic function of its cues (word and word-prefix features). Each cue
has a base weight, plus a context weight that applies when another cue is nearby, because many words are only
offensive in context. A document is toxic if any sentence is, so its score is the noisy-OR of its sentence scores.
The weights are fitted through that noisy-OR and are non-negative, so benign words cannot offset an insult.
A leak term covers toxicity that no cue explains. It applies once per document, so length alone never makes a text toxic.

The model also drives feature selection. It is first fitted on all features associated with toxic documents.
Features it does not need should not trigger context weights either, so they are dropped and the rest are refitted.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from careerrank.llm import corpus
from careerrank.llm.batches import group_into_lists, map_texts
from careerrank.llm.letters import Words, letter_table
from careerrank.operators.joins import aggregate, union_all
from careerrank.operators.keep import first_per_key
from careerrank.sources.scratch import briefly_materialized, materialize

THRESHOLD = 0.5
STEM_LETTERS = range(3, 9)
CONTEXT_WORDS = 100
# The sentence-level intercept. It is fixed because fitting it would add unpenalized weight to every cue.
BASE_LOGIT = -7.0

# Full stops, question marks and exclamation marks in several scripts, plus the newline.
SENTENCE_TERMINATORS = "\n!.?؟।。！？"

_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_LOGIT = -30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``rows_per_label`` full documents per label are sampled by id hash.

    Candidate features are at least ``min_lift`` times as frequent in toxic documents and have a G statistic
    of at least ``min_evidence``. A feature is retained for the next of the ``refits`` if its two weights sum to at least
    ``min_weight`` under the L1 penalty ``sparsity``. A feature that reaches ``clear_evidence`` is also retained if it
    occurs in a toxic document with no such cue, since many features that always co-occur may each get near-zero weight.
    """

    rows_per_label: int = 5000
    min_lift: float = 3.0
    min_evidence: float = 4.0
    clear_evidence: float = 12.0
    min_weight: float = 0.05
    refits: int = 2
    sparsity: float = 0.4
    steps: int = 600
    learning_rate: float = 0.3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted parameters: hashed ``cues``, their ``weights`` (all base, then all context), and the ``leak`` logit."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model to ``labels``, which has a ``doc_id`` column and a 0/1 ``toxic`` column.

    NULL labels, NULL ids and labels with no matching document are ignored. A duplicate id counts once and is
    toxic if any of its labels is. With no toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = aggregate(
        labels.where("toxic IS NOT NULL"), ["doc_id"], toxic="max(int(toxic)) > 0"
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = dict(aggregate(doc_labels, ["toxic"], docs="count(*)").collect())
    if True not in label_counts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _MIN_LOGIT)
    sampled_labels = union_all(
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.rows_per_label)
        for label in label_counts
    )
    sample_counts = {
        label: min(label_counts.get(label, 0), config.rows_per_label)
        for label in (False, True)
    }
    labelled_docs = corpus.keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
    class_weights = np.array(
        [
            label_counts.get(label, 0) / max(sample_counts[label], 1)
            for label in (False, True)
        ]
    )
    with briefly_materialized(
        first_per_key(labelled_docs, ["doc_id"], ["row_hash"])
    ) as sample:
        cues, g_stats = _select_candidate_features(sample, sample_counts, config)
        for _ in range(config.refits + 1):
            bags = _build_feature_bags(sample, cues).toArrow().sort_by("doc_id")
            hits, is_toxic = bags["hits"].combine_chunks(), bags["toxic"].to_numpy()
            sample_weights = np.take(class_weights / class_weights[1], is_toxic)
            model = ToxicityModel(
                cues, *_fit(hits, is_toxic, sample_weights, 2 * len(cues), config)
            )
            keep_mask = _needed(model, hits, is_toxic, g_stats, config)
            if keep_mask.all():
                break
            cues, g_stats = cues[keep_mask], g_stats[keep_mask]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``score`` from 0 to 1 and, if it reaches ``THRESHOLD``, its ``offending`` sentences.

    Offending sentences score at least half as high as the document's top sentence, and span from their first
    letter to their last. A text without letters, including NULL, has no sentences and scores 0. Duplicate rows
    are preserved. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (letter_table(), *astuple(model))
    )

    def score_batch(texts: pa.Array) -> tuple:
        table, cues, weights, leak = broadcast_model.value
        sentences = _SentenceBatch(texts, table)
        sentence_idx, weight_idx = sentences.find(cues)
        matched, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        doc_idx = sentences.owners[matched]
        hazards, doc_hazards = _hazards(
            np.bincount(sentence_idx, weights[weight_idx]), doc_idx, leak, len(texts)
        )
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-doc_hazards) * (sentences.words.counts > 0)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        is_offending = (doc_scores >= THRESHOLD)[doc_idx] & (
            sentence_scores >= max_scores[doc_idx] / 2
        )
        first_words = sentences.first_words[matched[is_offending]]
        last_words = sentences.last_words[matched[is_offending]]
        spans = sentences.words.spans(
            first_words, last_words, score=sentence_scores[is_offending]
        )
        return doc_scores, group_into_lists(doc_idx[is_offending], len(texts), spans)

    output_schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(corpus.texts(docs), score_batch, output_schema)


class _SentenceBatch:
    """The sentences in a batch of texts and their ``features``: the hashes of each word and its prefixes."""

    def __init__(self, texts: pa.Array, table: np.ndarray):
        self.words = words = Words(texts, table)
        terminator_idx = np.flatnonzero(
            np.isin(words.points, list(map(ord, SENTENCE_TERMINATORS)), kind="sort")
        )
        is_sentence_start = (
            np.diff(np.searchsorted(terminator_idx, words.starts), prepend=0) > 0
        )
        self.first_words = np.flatnonzero(is_sentence_start)
        self.last_words = np.append(self.first_words, len(is_sentence_start))[1:] - 1
        self.owners = words.owners[self.first_words]

        # The polynomial hash of any substring is a difference of prefix sums, rescaled to the substring's start.
        bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        powers, inverses = (
            np.cumprod(np.full(len(words.letters), base, np.uint64)) for base in bases
        )
        prefix_sums = np.cumsum(words.letters * powers)
        start_sums = prefix_sums[words.starts - 1]
        scale = inverses[words.starts - 1]
        word_idx = [np.arange(len(is_sentence_start))]
        hashes = [~((prefix_sums[words.ends - 1] - start_sums) * scale)]
        for stem_len in STEM_LETTERS:
            word_idx.append(
                long_words := np.flatnonzero(words.ends - words.starts > stem_len)
            )
            hashes.append(
                (
                    prefix_sums[words.starts[long_words] + stem_len - 1]
                    - start_sums[long_words]
                )
                * scale[long_words]
            )
        self.features = np.concatenate(hashes).view(np.int64)
        self.word_of_feature = np.concatenate(word_idx)
        self._of_word = np.cumsum(is_sentence_start) - 1

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, weight index) pairs for the weights that apply to each sentence."""
        matches = pc.index_in(self.features, value_set=pa.array(cues))
        word_idx = self.word_of_feature[
            matches.is_valid().to_numpy(zero_copy_only=False)
        ]
        cue_idx = matches.drop_null().to_numpy()
        positions, position_idx = np.unique(
            word_idx + self.words.owners[word_idx] * CONTEXT_WORDS, return_inverse=True
        )
        in_context = np.diff(positions, prepend=-np.inf, append=np.inf) <= CONTEXT_WORDS
        base_keys = self._of_word[word_idx] * 2 * len(cues) + cue_idx
        context_keys = base_keys[
            (in_context[:-1] | in_context[1:])[position_idx]
        ] + len(cues)
        return np.divmod(np.union1d(base_keys, context_keys), max(2 * len(cues), 1))


def _select_candidate_features(
    sample: DataFrame, sample_counts: dict[bool, int], config: TrainingConfig
) -> list[np.ndarray]:
    """Return the features that are overrepresented in the sample's toxic documents, and their G statistics."""
    broadcast_table = sample.sparkSession.sparkContext.broadcast(letter_table())

    def extract_features(texts: pa.Array) -> list:
        sentences = _SentenceBatch(texts, broadcast_table.value)
        doc_idx = sentences.words.owners[sentences.word_of_feature]
        order = np.argsort(doc_idx, kind="stable")
        return [
            group_into_lists(
                doc_idx[order], len(texts), pa.array(sentences.features[order])
            )
        ]

    doc_features = map_texts(
        sample.select("toxic", "text"), extract_features, "features array<bigint>"
    )
    exploded = doc_features.selectExpr(
        "toxic", "explode(array_distinct(features)) AS feature"
    )
    counts = aggregate(
        exploded,
        ["feature"],
        bad="count_if(toxic)",
        good="count_if(NOT toxic)",
        docs="count(*)",
    )
    toxic_rate = sample_counts[True] / (sum(sample_counts.values()) + 1)
    g_stat_expr = f"2 * (bad * ln(bad / docs / {toxic_rate}) + IF(good = 0, 0, good * ln(good / docs / {1 - toxic_rate})))"
    lift_filter = f"bad * {1 - toxic_rate} >= {config.min_lift} * good * {toxic_rate}"
    overrepresented = counts.where(lift_filter).selectExpr(
        "feature", f"{g_stat_expr} AS evidence"
    )
    candidates = (
        overrepresented.where(f"evidence >= {config.min_evidence}")
        .toArrow()
        .sort_by("feature")
    )
    return [column.to_numpy() for column in candidates.columns]


def _needed(
    model: ToxicityModel,
    hits: pa.ListArray,
    is_toxic: np.ndarray,
    g_stats: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return a mask of the cues to retain.

    A cue is retained if it reaches ``min_weight``, or if it reaches ``clear_evidence`` and occurs in
    a toxic document where no cue reaches ``min_weight``.
    """
    is_active = sum(np.split(model.weights, 2)) >= config.min_weight
    doc_idx = pc.list_parent_indices(hits).to_numpy()
    cue_idx = hits.flatten().field("weight").to_numpy() % max(len(is_active), 1)
    is_unexplained = is_toxic & (
        np.bincount(doc_idx, is_active[cue_idx], len(is_toxic)) == 0
    )
    return is_active | (g_stats >= config.clear_evidence) & (
        np.bincount(cue_idx, is_unexplained[doc_idx], len(is_active)) > 0
    )


def _build_feature_bags(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Represent each document as ``hits``, a list of (sentence index, weight index) pairs."""
    broadcast_lookups = sample.sparkSession.sparkContext.broadcast(
        (letter_table(), cues)
    )

    def extract_hits(texts: pa.Array) -> list:
        table, cues = broadcast_lookups.value
        sentences = _SentenceBatch(texts, table)
        sentence_idx, weight_idx = sentences.find(cues)
        doc_idx = sentences.owners[sentence_idx]
        fields = [sentence_idx - np.searchsorted(sentences.owners, doc_idx), weight_idx]
        hits = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in fields], ["sentence", "weight"]
        )
        return [group_into_lists(doc_idx, len(texts), hits)]

    return map_texts(
        sample, extract_hits, "hits array<struct<sentence: int, weight: int>>"
    )


def _hazards(
    weight_sums: np.ndarray, doc_idx: np.ndarray, leak: float, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hazard, -log P(not toxic), per sentence and per document. Noisy-OR reduces to a sum of hazards."""
    hazards = np.logaddexp(0, BASE_LOGIT + weight_sums)
    return hazards, np.bincount(doc_idx, hazards, num_docs) + np.logaddexp(0, leak)


def loss_gradient(
    hits: pa.ListArray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Return the gradient function of the L1-regularized weighted log loss, with respect to the weights, then the leak."""
    sentence_idx, weight_idx = (
        hits.flatten().field(name).to_numpy() for name in ("sentence", "weight")
    )
    sentence_keys, sentence_idx = np.unique(
        pc.list_parent_indices(hits).to_numpy() << 32 | sentence_idx,
        return_inverse=True,
    )
    doc_idx = sentence_keys >> 32

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        hazards, doc_hazards = _hazards(
            np.bincount(sentence_idx, weights[weight_idx]), doc_idx, leak, len(is_toxic)
        )
        grad_doc_hazards = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-9, 50)), 1
        )
        grad_logits = grad_doc_hazards[doc_idx] * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(weight_idx, grad_logits[sentence_idx], len(weights))
            + l1_penalty
        )
        return np.append(grad_weights, grad_doc_hazards.sum() / (1 + np.exp(-leak)))

    return compute_gradient


def _fit(
    hits: pa.ListArray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    num_weights: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and the leak by penalized maximum likelihood, using projected Adam."""
    compute_gradient = loss_gradient(hits, is_toxic, sample_weights, config.sparsity)
    params = np.append(np.zeros(num_weights), BASE_LOGIT)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = config.learning_rate * min(1.0, 3 * (1 - step / config.steps))
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
