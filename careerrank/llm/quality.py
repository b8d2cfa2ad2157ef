"""Rule-based quality filtering using per-document text metrics and per-host failure rates."""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_replace, try_parse_url

from careerrank.functions.literals import literal
from careerrank.llm import corpus
from careerrank.llm.batches import map_texts
from careerrank.operators.joins import aggregate, broadcast_if_small, lookup
from careerrank.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, given by its mean and its pseudo-count in documents (alpha + beta)."""

    mean: float
    strength: float


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (base rules) reject a document; the first four feed its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    max_host_failure_rate: float = 0.5


def score_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``METRIC_COLUMNS``, rule failure flags, host failure rate and ``kept`` flag.

    A document is kept unless it fails a base rule or its host is rejected; see ``score_hosts``. Words
    are split on ASCII whitespace. NULL or empty text has no words and therefore fails. Rows with a NULL
    host are excluded from host scoring and evaluated individually. Duplicate rows are counted separately.
    """
    keyed_docs = corpus.keyed_texts(
        docs,
        (col(host) if isinstance(host, str) else host).cast("string").alias("host"),
    )
    metrics = map_texts(
        keyed_docs,
        _compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in (*METRIC_COLUMNS, "n_lines")),
    )
    fails_base = f"n_words < {rules.min_words:d} OR 100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    fails_other = f"n_symbols > {rules.max_symbols_per_word} * n_words OR n_dup_lines > {rules.max_dup_line_share} * n_lines"
    scored_docs = materialize(
        metrics.selectExpr(
            "*",
            f"{fails_base} AS base_failed",
            f"{fails_base} OR {fails_other} AS rule_failed",
        )
    )
    hosts = score_hosts(scored_docs, rules.max_host_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return lookup(scored_docs, broadcast_if_small(hosts), ["host"]).selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND host_rejected IS NOT TRUE AS kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "row_hash",
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as ``kept``, preserving all input columns."""
    return corpus.exclude_by_key(
        docs, score_documents(docs, host, rules).where("NOT kept")
    )


def score_hosts(scored_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's smoothed ``rule_failed`` rate and whether it exceeds ``max_failure_rate``.

    The smoothed rate is the posterior mean under a beta prior fitted to all hosts, so a small host is
    not rejected for a few bad pages, while a large host stays close to its observed rate.
    """
    docs_with_host = scored_docs.where("host IS NOT NULL")
    hosts = materialize(
        aggregate(
            docs_with_host,
            ["host"],
            n_docs="count(*)",
            n_failed="count_if(rule_failed)",
        )
    )
    mean, strength = map(literal, fit_beta_prior(hosts))
    rate_expr = f"{mean} + (n_failed - {mean} * n_docs) / (n_docs + {strength})"
    return hosts.selectExpr(
        "*",
        f"{rate_expr} AS host_failure_rate",
        f"{rate_expr} > {max_failure_rate} AS host_rejected",
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments. Hosts are weighted equally so that a large host cannot dominate.

    The expected sampling variance is subtracted from the observed variance first. If no excess variance remains,
    or it cannot be estimated, the strength is infinite and every host gets the prior mean. If the variance
    between hosts is maximal, the strength is 0 and each host keeps its observed rate.
    """
    mean, variance, mean_inv_size = hosts.selectExpr(
        "coalesce(avg(n_failed / n_docs), 0)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
    ).first()
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
        if variance and mean_inv_size < 1
        else 0
    )
    return BetaPrior(
        mean, max(1 / correlation - 1, 0.0) if correlation > 0 else math.inf
    )


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a ``www.`` or ``m.`` prefix, or NULL if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def _compute_batch_metrics(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_compute_text_metrics(text) for text in texts.to_pylist()], dtype=np.int64
    ).T


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
