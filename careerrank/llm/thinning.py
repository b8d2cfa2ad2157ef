"""Prune term occurrences that cannot affect a vectorizer's fitted vocabulary.

With no limit on vocabulary size, fitting only checks whether a term reaches the minimum document frequency.
Repeats within a document are therefore redundant, as are occurrences after a task has emitted the term often enough.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careerrank.llm.batches import rebatch_by_bytes, group_into_lists

# A task's vocabulary is rehashed for every batch of texts, so avoid small batches.
RUN_BYTES = 6 << 20


def prune_terms(
    texts: DataFrame, min_documents: int, run_bytes: int = RUN_BYTES
) -> DataFrame:
    """Split each space-delimited ``text`` into distinct ``terms``, emitting each at most ``min_documents`` times per task.

    A term appears in at least ``min_documents`` output rows if and only if it appears in at least that many texts.
    """
    return texts.select("text").mapInArrow(
        partial(_prune_batches, min_documents, run_bytes), "terms array<string>"
    )


def _prune_batches(
    min_documents: int, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune one partition. ``prior_freq`` holds each ``vocab`` term's document frequency in earlier batches."""
    vocab = pa.array([], pa.string())
    prior_freq = np.zeros(0, np.int64)
    for texts in _rebatch_texts(batches, run_bytes):
        vocab, term_idx, doc_idx = _term_document_pairs(vocab, texts)
        batch_freq = np.bincount(term_idx, minlength=len(vocab))
        prior_freq = np.pad(prior_freq, (0, len(vocab) - len(prior_freq)))
        keep_mask = (
            np.arange(len(term_idx))
            < (np.cumsum(batch_freq) - batch_freq + min_documents - prior_freq)[
                term_idx
            ]
        )
        prior_freq += batch_freq
        doc_idx, term_idx = np.divmod(
            np.sort(doc_idx[keep_mask] * len(vocab) + term_idx[keep_mask]), len(vocab)
        )
        yield pa.record_batch(
            {"terms": group_into_lists(doc_idx, len(texts), vocab.take(term_idx))}
        )


def _term_document_pairs(
    vocab: pa.Array, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary with new terms appended, and the sorted, distinct (term index, document index) pairs."""
    term_lists = pc.ascii_split_whitespace(texts)
    encoded = pa.concat_arrays([vocab, term_lists.flatten()]).dictionary_encode()
    term_idx = encoded.indices[len(vocab) :].to_numpy()
    doc_idx = pc.list_parent_indices(term_lists).to_numpy()
    pairs = np.sort(term_idx.astype(np.int64) * len(texts) + doc_idx)
    return encoded.dictionary, *np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
    )


def _rebatch_texts(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for batch in rebatch_by_bytes(batches):
        buffer.append(batch["text"].cast(pa.string()))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= run_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
