"""Detect license names and notices in a corpus using n-gram matching and diagonal voting.

Each word n-gram is joined on its hash to an index of template n-grams. Every hit votes for a diagonal:
its position in the document minus its position in the template. An exact match puts all its votes on
one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged, and spans with enough votes are verified by word-level edit distance.

The corpus is read once and never shuffled: each hit includes the context words needed for verification.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careerrank.functions.literals import literal, literal_list
from careerrank.llm import corpus
from careerrank.llm.license_texts import TEMPLATES, LicenseTemplate
from careerrank.operators.joins import aggregate, broadcast_if_small, lookup
from careerrank.sources.in_memory import create_small_df
from careerrank.sources.scratch import materialize

# Matches runs of digits, letters and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_KEY = (*corpus.KEY, "template")
_SPAN_COLUMNS = (*_MATCH_KEY, "edits", "first_word", "last_word")


@dataclass(frozen=True)
class ScanRules:
    """Matching settings: ``gram_words`` is the n-gram size and ``edit_percent`` the maximum edits per 100 template words.

    A template shorter than ``gram_words`` is a single n-gram. Verification uses ``context_words`` words on each
    side of a hit, and any word outside every hit's context counts as an edit.
    """

    gram_words: int = 3
    edit_percent: int = 20
    context_words: int = 6

    def width(self, template_length: int) -> int:
        return min(self.gram_words, template_length)

    def allowed_edits(self, template: LicenseTemplate) -> int:
        """Return the maximum edit distance, capped so at least one vote remains. An edit removes up to ``width`` votes."""
        size = len(tokenize(template.text))
        return (
            0
            if template.base
            else min(size * self.edit_percent // 100, size // self.width(size) - 1)
        )


def tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.translate(_LOWER_CASE))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Return verified spans with ``label``, zero-based ``first_word`` and ``last_word``, ``edits`` and ``similarity``.

    Among overlapping spans, the one with the most matching words is flagged ``best``; ties are broken by fewest
    edits, then template order. Duplicate rows are reported once. NULL and empty texts have no spans.
    """
    return _verify_spans(_scan(docs, templates, rules), templates, rules)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Return each row's ``n_words``, base phrase positions and detected licenses.

    ``n_base`` counts base phrase matches, and ``first_word`` and ``last_word`` are their minimum and maximum
    start positions, or NULL. ``base_labels`` lists their labels, and ``labels`` adds those of the best spans; both
    are sorted and comma-separated. ``score`` is the highest similarity, or 0 if nothing matched, as for a NULL
    or empty text. Duplicate rows are preserved.
    """
    hits_df = _scan(docs, templates, rules)
    summary_df = aggregate(
        _verify_spans(hits_df, templates, rules).where("base OR best"),
        corpus.KEY,
        n_base="count_if(base)",
        first_word="min(first_word) FILTER (WHERE base)",
        last_word="max(first_word) FILTER (WHERE base)",
        base_labels="array_join(sort_array(collect_set(label) FILTER (WHERE base)), ',')",
        labels="array_join(sort_array(collect_set(label)), ',')",
        score="max(similarity)",
    )
    result_df = lookup(
        hits_df.where("n_words IS NOT NULL").select(*corpus.KEY, "n_words"),
        summary_df,
        corpus.KEY,
    )
    return result_df.drop("row_hash").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def closest_span(template: np.ndarray, words: Sequence[str]) -> tuple[int, int, int]:
    """Return the minimum edit distance from any span of ``words`` to the template, and that span's first and last index.

    Uses Sellers' algorithm, one column at a time. Each cell packs the edit count and start index into one integer,
    so a single minimum compares both in that order. Ties are broken by earliest start, then latest end.
    """
    edit_cost = len(words) + 1
    gap_costs = np.arange(len(template) + 1) * edit_cost
    column = gap_costs
    best_cost = gap_costs[-1]
    best_end = 0
    for index, word in enumerate(words):
        costs = np.append(
            index + 1,
            np.minimum(
                column[:-1] + edit_cost * (template != word), column[1:] + edit_cost
            ),
        )
        column = np.minimum.accumulate(costs - gap_costs) + gap_costs
        if column[-1] <= best_cost:
            best_cost, best_end = column[-1], index
    return *divmod(int(best_cost), edit_cost), best_end


def _scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate], rules: ScanRules
) -> DataFrame:
    """Materialize the n-gram hits and, in the same pass, one extra row per document holding only its ``n_words``."""
    template_tokens = [tokenize(template.text) for template in templates]
    if not template_tokens or not all(template_tokens):
        raise ValueError("There must be a template, and each must have a word.")
    widths = sorted({rules.width(len(words)) for words in template_tokens})
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    hash_args = ", ".join(
        f"IF(width > {offset}, words[position + {offset}], NULL)"
        for offset in range(widths[-1])
    )
    ngrams_df = (
        corpus.keyed_texts(docs)
        .selectExpr(
            *corpus.KEY,
            f"regexp_extract_all({lowercase_expr}, {literal(WORD)}, 0) AS words",
        )
        .selectExpr("*", f"explode(array(0, {literal_list(widths)})) AS width")
        .selectExpr(
            "*",
            """explode(CASE WHEN width = 0 THEN array(0)
                            WHEN width <= size(words) THEN sequence(0, size(words) - width) END) AS position""",
        )
        .selectExpr("*", f"xxhash64({hash_args}) AS gram_hash")
    )
    index_df = broadcast_if_small(
        _build_ngram_index(docs.sparkSession, template_tokens, rules)
    )
    start_expr = f"greatest(position - {rules.context_words:d}, 0)"
    context_expr = f"array_join(slice(words, {start_expr} + 1, position + width + {rules.context_words:d} - {start_expr}), ' ')"
    return materialize(
        ngrams_df.join(index_df, "gram_hash", "left")
        .where("IF(gram IS NULL, width = 0, gram = slice(words, position + 1, width))")
        .selectExpr(
            *_MATCH_KEY,
            "IF(width = 0, bigint(size(words)), NULL) AS n_words",
            "position - place AS diagonal",
            f"IF(width = 0, NULL, struct(place, {start_expr} AS start, {context_expr} AS context)) AS hit",
        )
    )


def _build_ngram_index(
    spark: SparkSession, wordings: list[list[str]], rules: ScanRules
) -> DataFrame:
    """Build a lookup table of every template's n-grams with their positions and hashes."""
    template_ids, positions, ngrams = zip(
        *(
            (template_id, position, words[position : position + rules.gram_words])
            for template_id, words in enumerate(wordings)
            for position in range(len(words) - rules.width(len(words)) + 1)
        )
    )
    hash_args = ", ".join(f"get(gram, {offset})" for offset in range(rules.gram_words))
    index_df = create_small_df(
        spark, template=template_ids, place=positions, gram=ngrams
    )
    return index_df.selectExpr("*", f"xxhash64({hash_args}) AS gram_hash")


def _verify_spans(
    hits_df: DataFrame, templates: Sequence[LicenseTemplate], rules: ScanRules
) -> DataFrame:
    """Return the candidate spans that are within their template's maximum edit distance.

    Hits were already compared word by word, so a diagonal with every vote is an exact match and skips alignment.
    """
    template_tokens = [np.array(tokenize(template.text)) for template in templates]
    templates_df = create_small_df(
        hits_df.sparkSession,
        template=range(len(templates)),
        label=[template.label for template in templates],
        base=[template.base for template in templates],
        size=list(map(len, template_tokens)),
        width=[rules.width(len(words)) for words in template_tokens],
        allowed=list(map(rules.allowed_edits, templates)),
    )
    candidates_df = materialize(_candidate_diagonals(hits_df, templates_df))
    exact_df = candidates_df.where("hits IS NULL").selectExpr(
        *_MATCH_KEY, "0L", "diagonal", "diagonal + size - 1"
    )
    fuzzy_df = candidates_df.where("hits IS NOT NULL").select(*_MATCH_KEY, "hits")
    aligned_df = fuzzy_df.mapInArrow(
        partial(_align_candidates, template_tokens),
        ", ".join(f"{column} bigint" for column in _SPAN_COLUMNS),
    )
    verified_df = (
        aligned_df.union(exact_df)
        .join(templates_df, "template")
        .where("edits <= allowed")
    )
    return _flag_best_spans(verified_df).selectExpr(
        *corpus.KEY,
        "label",
        "first_word",
        "last_word",
        "edits",
        "1 - edits / size AS similarity",
        "base",
        "best",
    )


def _candidate_diagonals(hits_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the diagonals with the most votes among their neighbours, with their merged ``hits`` (NULL if exact).

    The diagonals of a match are at most ``allowed`` apart. They are grouped into overlapping bands, so each
    diagonal's own band contains all its neighbours and repetitive text cannot cause unbounded chaining.
    """
    diagonals_df = aggregate(
        hits_df.where("hit IS NOT NULL"),
        [*_MATCH_KEY, "diagonal"],
        hits="collect_set(hit)",
    )
    band_format = "floor({} / (allowed + 1))"
    band_expr = band_format.format("diagonal")
    exploded_df = diagonals_df.join(templates_df, "template").selectExpr(
        "*",
        f"explode(sequence({band_expr} - least(allowed, 1), {band_expr} + least(allowed, 1))) AS band",
    )
    bands_df = aggregate(
        exploded_df,
        [*_MATCH_KEY, "size", "width", "allowed", "band"],
        votes="sum(size(hits))",
        diagonals="collect_list(struct(size(hits) AS votes, -diagonal AS earliness, diagonal, hits))",
    )
    ngram_count = "size - width + 1"
    min_votes = f"{ngram_count} - width * allowed"
    return (
        bands_df.where(f"votes >= {min_votes}")
        .selectExpr(
            "*",
            f"explode(filter(diagonals, d -> {band_format.format('d.diagonal')} = band)) AS peak",
        )
        .selectExpr(
            "*",
            "filter(diagonals, d -> abs(d.diagonal - peak.diagonal) <= allowed) AS merged",
        )
        .where(
            f"array_max(merged) = peak AND aggregate(merged, 0, (total, d) -> total + d.votes) >= {min_votes}"
        )
        .selectExpr(
            *_MATCH_KEY,
            "size",
            "peak.diagonal",
            f"IF(peak.votes < {ngram_count}, flatten(merged.hits), NULL) AS hits",
        )
    )


def _align_candidates(
    wordings: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reconstruct each candidate's words from its hit contexts and find the span closest to its template."""

    def align_candidate(
        template_id: pa.Scalar, hits: pa.ListScalar
    ) -> tuple[int, int, int]:
        words_by_pos = {
            pos: word
            for hit in hits.as_py()
            for pos, word in enumerate(hit["context"].split(" "), hit["start"])
        }
        start = min(words_by_pos)
        words = [
            words_by_pos.get(pos, "") for pos in range(start, max(words_by_pos) + 1)
        ]
        edits, first, last = closest_span(wordings[template_id.as_py()], words)
        return edits, start + first, start + last

    for batch in filter(len, batches):
        spans = np.array(
            list(map(align_candidate, batch["template"], batch["hits"])), np.int64
        )
        yield pa.record_batch(
            [*batch.select(_MATCH_KEY).columns, *map(pa.array, spans.T)],
            list(_SPAN_COLUMNS),
        )


def _flag_best_spans(spans_df: DataFrame) -> DataFrame:
    """Flag the best span in each overlapping group, since related licenses that differ by one word all match."""
    doc_partition = f"PARTITION BY {', '.join(corpus.KEY)}"
    position_window = f"{doc_partition} ORDER BY first_word, last_word, template"
    prev_max_end = f"max(last_word) OVER ({position_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rank_window = (
        f"{doc_partition}, run ORDER BY size - edits DESC, edits, template, first_word"
    )
    return (
        spans_df.distinct()
        .selectExpr("*", f"IF(first_word <= {prev_max_end}, NULL, first_word) AS opens")
        .selectExpr("*", f"max(opens) OVER ({position_window}) AS run")
        .selectExpr("*", f"row_number() OVER ({rank_window}) = 1 AS best")
    )
