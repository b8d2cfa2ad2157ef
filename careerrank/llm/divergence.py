"""Measure term distribution divergence between the sources of each language, and find their overrepresented terms.

A ``CountVectorizer`` per language converts its documents into exact sparse vectors, which are summed by source.
Each sum becomes a smoothed fixed-point distribution scaled by 10^9, and pairs are compared by triangular
discrimination (Topsoe, 2000): the sum of (p - q)^2 / (p + q) over all terms. All arithmetic uses integers.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    monotonically_increasing_id,
    unwrap_udt,
)

from careerrank.llm import corpus
from careerrank.llm.batches import group_into_lists, map_texts
from careerrank.llm.thinning import prune_terms
from careerrank.llm.vector_sums import BLOCK_INDICES, sum_vectors
from careerrank.operators.joins import aggregate, lookup, repartition_for_fanout
from careerrank.operators.keep import top_per_key
from careerrank.operators.numbering import number_rows
from careerrank.session import run_concurrently
from careerrank.sources import files, scratch
from careerrank.sources.in_memory import create_empty_df
from careerrank.sources.schemas import Table
from careerrank.sources.scratch import briefly_materialized, materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
PSEUDO_COUNT = 2
MAX_TERMS_PER_MODEL = 4_000_000
MAX_CONCURRENT_MODELS = 4
SOURCES_PER_TILE = 256
# Fitting shuffles each task's distinct terms, so tasks should be large enough to see each term many times.
WORDS_PER_FITTING_TASK = 20_000_000

_MAX_VOCAB_SIZE = 2**31 - 1
# Byte translation table: lowercase A-Z, map non-letter ASCII to a space, and leave other bytes unchanged.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_TERMS = "split(text, ' ')"
_SIZING_SLICES = 32
_SALT_BUCKETS = 64
_GROUP_KEY = ("lang", "source")
_TEXTS_SCHEMA = "lang string, source string, text string"
_SUMS_TABLE = Table(
    "sums",
    "model string, lang string, source string, block int, indices array<int>, values array<bigint>",
)
_VOCABULARY_TABLE = Table(
    "vocabulary", "model string, lang string, index bigint, term string"
)


class TermCounts(NamedTuple):
    """Blockwise ``sums`` of each source's document vectors, and the ``vocabulary`` that maps indices to terms.

    Indices are local to a ``model``. Each language has one model, unless its vocabulary is too large.
    """

    sums: DataFrame
    vocabulary: DataFrame

    def by_term(self) -> DataFrame:
        """Return every nonzero ``count`` by ``lang``, ``source`` and ``term``."""
        entries = self.sums.selectExpr(
            "model", "source", "inline(arrays_zip(indices, values)) AS (index, count)"
        )
        return entries.join(self.vocabulary.hint("merge"), ["model", "index"]).select(
            *_GROUP_KEY, "term", "count"
        )


class _VectorizerInput(NamedTuple):
    """The stored texts used to fit one vectorizer: a whole language, or one hash slice of its terms."""

    lang: str
    folder: str
    words: int


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    terms_per_model: int = MAX_TERMS_PER_MODEL,
    tile_sources: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Return two kinds of ranked rows per ``lang`` and ``source``, each with an ``item`` and a ``value``.

    Rows with ``part`` = ``pair`` hold the divergence from every other source of the language. Rows with
    ``part`` = ``term`` hold the ``top_terms`` overrepresented terms, by contribution to the divergence from the
    language as a whole. ``rank`` starts at 1, by descending value, with ties broken by the item's UTF-8 bytes.

    A NULL text, language or source is treated as empty, and duplicate rows each count. A source with no vocabulary
    terms has the uniform distribution. If a language's vocabulary is empty, all its divergences are 0.
    """
    counts = count_terms(docs, min_documents, terms_per_model)
    groups = _groups(docs, counts)
    freq_expr = (
        f"transform(values, count -> {_scaled_frequency('count', 'total')}) AS shares"
    )
    frequencies = materialize(
        lookup(counts.sums, groups, _GROUP_KEY, "inner").selectExpr(
            "* EXCEPT (values)", freq_expr
        )
    )
    pairs = _pair_divergences(frequencies, groups, tile_sources).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
    )
    return pairs.union(_overrepresented_terms(frequencies, counts, top_terms))


def count_terms(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    terms_per_model: int = MAX_TERMS_PER_MODEL,
) -> TermCounts:
    """Count terms by language and source, keeping those in at least ``min_documents`` of the language's rows.

    Terms are runs of ASCII letters and non-ASCII characters, with only A-Z lowercased. The texts are
    written once, partitioned by language, so that each vectorizer reads only its own partition.

    A vectorizer holds its vocabulary in one process, so distinct terms are estimated first. A language with more
    than ``terms_per_model`` is split into hash slices, each with its own vectorizer. This does not affect the counts.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    spark = docs.sparkSession
    texts_path = scratch.new_scratch_path(spark, "languages")
    counts_path = scratch.new_scratch_path(spark, "term-counts")
    labelled = _select_group_key(docs, corpus.text_or_empty(docs).alias("text"))
    tokenized = map_texts(
        labelled, _tokenize_texts, "text string, words int, sized string"
    ).where("text != ''")

    def vectorize(worker_id: int) -> None:
        for model_id in range(worker_id, len(inputs), MAX_CONCURRENT_MODELS):
            _fit_and_store_counts(
                spark, inputs[model_id], min_documents, counts_path, model=str(model_id)
            )

    def read_or_empty(table: Table) -> DataFrame:
        if not files.exists(spark, f"{counts_path}/{table.name}"):
            return create_empty_df(spark, table)
        return spark.read.schema(table.schema).parquet(
            f"{counts_path}/{table.name}", recursiveFileLookup=True
        )

    with files.short_lived_folder(spark, texts_path):
        tokenized.selectExpr("*", "sha2(lang, 256) AS language").write.parquet(
            f"{texts_path}/whole", partitionBy="language"
        )
        inputs = list(
            _plan_vectorizer_inputs(spark, texts_path, min_documents, terms_per_model)
        )
        run_concurrently(
            spark,
            *(
                partial(vectorize, worker_id)
                for worker_id in range(MAX_CONCURRENT_MODELS)
            ),
        )
    return TermCounts(read_or_empty(_SUMS_TABLE), read_or_empty(_VOCABULARY_TABLE))


def _select_group_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        *(
            coalesce(docs[name].cast("string"), lit("")).alias(name)
            for name in _GROUP_KEY
        ),
        *extra_cols,
    )


def _tokenize_texts(texts: pa.Array) -> list[pa.Array]:
    """Return each text's space-separated terms, its term count, and the sample of terms in the first checksum slice."""
    normalized = pa.array(
        [text.translate(_TERM_BYTES).strip() for text in texts.to_pylist()], pa.binary()
    )
    term_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = term_lists.flatten()
    doc_indices = pc.list_parent_indices(term_lists).to_numpy()
    _, offsets, data = terms.buffers()
    prefix_sums = np.cumsum(
        np.append(np.uint8(0), np.frombuffer(data, np.uint8)), dtype=np.uint8
    )
    sample_indices = np.flatnonzero(
        np.diff(prefix_sums[np.frombuffer(offsets, np.int32, len(terms) + 1)])
        % _SIZING_SLICES
        == 0
    )
    sampled_terms = group_into_lists(
        doc_indices[sample_indices], len(texts), terms.take(sample_indices)
    )
    return [
        pc.binary_join(term_lists, " "),
        term_lists.value_lengths(),
        pc.binary_join(sampled_terms, " "),
    ]


def _plan_vectorizer_inputs(
    spark: SparkSession, folder: str, min_documents: int, terms_per_model: int
) -> Iterator[_VectorizerInput]:
    """Yield the input for each vectorizer, skipping languages with too few documents to keep any term.

    Vocabulary size is estimated from one slice of the terms, counted across all documents.
    """
    tokenized = spark.read.schema(
        "lang string, words int, sized string, language string"
    ).parquet(f"{folder}/whole")
    sizes = aggregate(
        tokenized.selectExpr(
            "lang",
            "language",
            "words",
            "posexplode(split(sized, ' ')) AS (place, term)",
        ),
        ["lang", "language"],
        documents="count_if(place = 0)",
        words="sum(IF(place = 0, words, 0))",
        terms=f"{_SIZING_SLICES} * approx_count_distinct(term)",
    )
    eligible_langs = (
        sizes.where(f"documents >= {min_documents:d}").drop("documents").collect()
    )
    for lang, lang_hash, num_words, distinct_terms in sorted(
        eligible_langs, key=lambda row: -row.words
    ):
        lang_path, num_slices = f"{folder}/whole/language={lang_hash}", math.ceil(
            distinct_terms / terms_per_model
        )
        if num_slices <= 1:
            yield _VectorizerInput(lang, lang_path, num_words)
            continue
        _split_by_term_hash(
            spark.read.schema(_TEXTS_SCHEMA).parquet(lang_path), num_slices
        ).write.parquet(f"{folder}/{lang_hash}", partitionBy="slice")
        paths = (
            f"{folder}/{lang_hash}/slice={slice_id}" for slice_id in range(num_slices)
        )
        yield from (
            _VectorizerInput(lang, path, num_words // num_slices)
            for path in paths
            if files.exists(spark, path)
        )


def _split_by_term_hash(texts: DataFrame, num_slices: int) -> DataFrame:
    """Split each document into one row per non-empty hash ``slice``, with only that slice's terms as its ``text``."""
    terms = (
        texts.withColumn("document", monotonically_increasing_id())
        .selectExpr("document", *_GROUP_KEY, f"explode({_TERMS}) AS term")
        .selectExpr("*", f"pmod(xxhash64(term), {num_slices}) AS slice")
    )
    return aggregate(
        terms,
        ["document", *_GROUP_KEY, "slice"],
        text="array_join(collect_list(term), ' ')",
    ).drop("document")


def _fit_and_store_counts(
    spark: SparkSession,
    share: _VectorizerInput,
    min_documents: int,
    folder: str,
    model: str,
) -> None:
    """Fit a vectorizer on one input, then write its vocabulary and its document vectors summed by source.

    The vocabulary is never fetched from the model. Tasks get a term's index by vectorizing that term alone.
    """

    def write_table(table: Table, rows: DataFrame) -> None:
        labelled = rows.withColumns({"model": lit(model), "lang": lit(share.lang)})
        labelled.write.parquet(f"{folder}/{table.name}/{model}")

    texts = spark.read.schema(_TEXTS_SCHEMA).parquet(share.folder)
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=_MAX_VOCAB_SIZE,
    )
    coalesced = texts.coalesce(share.words // WORDS_PER_FITTING_TASK + 1)
    with briefly_materialized(prune_terms(coalesced, min_documents)) as pruned:
        doc_freqs = aggregate(
            pruned.selectExpr("explode(terms) AS term"), ["term"], documents="count(*)"
        )
        vocab_terms = materialize(
            doc_freqs.where(f"documents >= {min_documents:d}").select("term")
        )
        if vocab_terms.isEmpty():
            return
        fitted_model = vectorizer.fit(pruned)

    def vectorize(rows: DataFrame, label: str, terms: str) -> DataFrame:
        vectorized = fitted_model.transform(rows.selectExpr(label, f"{terms} AS terms"))
        return vectorized.select(label, unwrap_udt("vector").alias("vector")).select(
            label, "vector.*"
        )

    write_table(_SUMS_TABLE, sum_vectors(vectorize(texts, "source", _TERMS), "source"))
    write_table(
        _VOCABULARY_TABLE,
        vectorize(vocab_terms, "term", "array(term)").selectExpr(
            "bigint(indices[0]) AS index", "term"
        ),
    )


def _groups(docs: DataFrame, counts: TermCounts) -> DataFrame:
    """Return each language and source with its ``number``, ``total`` term count and ``unseen`` term frequency."""
    block_totals = counts.sums.selectExpr(
        *_GROUP_KEY, "aggregate(values, 0L, (total, count) -> total + count) AS count"
    )
    groups = number_rows(
        aggregate(
            block_totals.union(_select_group_key(docs, lit(0))),
            _GROUP_KEY,
            total="sum(count)",
        ),
        _GROUP_KEY,
        "number",
    )
    lang_stats = aggregate(
        groups,
        ["lang"],
        first_peer="min(number)",
        last_peer="max(number)",
        lang_total="sum(total)",
    )
    languages = lang_stats.join(
        aggregate(counts.vocabulary, ["lang"], terms="count(*)"), "lang", "left"
    )
    return materialize(
        lookup(groups, languages, ["lang"]).selectExpr(
            "*", f"{_scaled_frequency('0', 'total')} AS unseen"
        )
    )


def _overrepresented_terms(
    frequencies: DataFrame, counts: TermCounts, top: int
) -> DataFrame:
    """Return each source's ``top`` overrepresented terms.

    Language-level blocks are dense. Only top-ranked entries, including ties, are joined to the vocabulary.
    """
    lang_sums = sum_vectors(counts.sums, "model").selectExpr(
        "model", "block", "values AS lang_counts"
    )
    lang_count = f"lang_counts[index % {BLOCK_INDICES}]"
    candidates = (
        lookup(frequencies, lang_sums.hint("merge"), ["model", "block"], "inner")
        .selectExpr("*", "inline(arrays_zip(indices, shares)) AS (index, p)")
        .selectExpr(
            *_GROUP_KEY,
            "model",
            "index",
            "p",
            f"{_scaled_frequency(lang_count, 'lang_total')} AS q",
            "number",
        )
        .where("p > q")
        .selectExpr("*", f"{_divergence_term('p', 'q')} AS value")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY number ORDER BY value DESC) AS place"
        )
        .where(f"place <= {top:d}")
    )
    with_terms = lookup(
        candidates,
        counts.vocabulary.drop("lang").hint("merge"),
        ["model", "index"],
        "inner",
    )
    term_rows = with_terms.selectExpr(
        *_GROUP_KEY, "'term' AS part", "term AS item", "value"
    )
    return top_per_key(term_rows, _GROUP_KEY, [desc("value"), "item"], top)


def _scaled_frequency(count: str, total: str) -> str:
    """Return SQL for a term's smoothed, scaled frequency (at least 1), using decimals if 64 bits would overflow."""
    smoothed = f"bigint({count} + {PSEUDO_COUNT})"
    denominator = f"({total} + {PSEUDO_COUNT} * terms)"
    return f"""1 + IF({smoothed} <= {(2**63 - 1) // SCALE}, {smoothed} * {SCALE} DIV {denominator},
                      CAST({smoothed} AS decimal(19, 0)) * {SCALE} DIV {denominator})"""


def _divergence_term(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _pair_divergences(
    frequencies: DataFrame, groups: DataFrame, tile_sources: int
) -> DataFrame:
    """Compute the divergence of each pair of sources in a language, without scanning terms unseen in both.

    The baseline assumes every term is unseen in both. A one-sided correction then treats each source's terms as
    unseen in the other, which needs only a frequency histogram. Only shared terms are processed individually.
    """
    baseline = _divergence_term("a.unseen", "b.unseen")
    pair_keys = [
        "least(a.number, b.number) AS one",
        "greatest(a.number, b.number) AS other",
    ]
    histograms = aggregate(
        frequencies.selectExpr("number", "explode(shares) AS p"),
        ["number", "p"],
        alike="count(*)",
    )
    one_sided = _pair_with_other_sources(
        lookup(histograms, groups.drop(*_GROUP_KEY), ["number"], "inner"),
        groups,
        tile_sources,
    ).selectExpr(
        *pair_keys,
        f"a.alike * ({_divergence_term('a.p', 'b.unseen')} - {baseline}) AS value",
    )
    source_tile, last_tile = _tile_columns(tile_sources)
    shared = (
        frequencies.selectExpr(
            "*", f"{source_tile} AS tile", f"explode(sequence(0, {last_tile})) AS met"
        )
        .selectExpr(
            *(
                "model",
                "block",
                "least(tile, met) AS tile_a",
                "greatest(tile, met) AS tile_b",
            ),
            *("tile", "number", "unseen", "indices", "shares"),
        )
        .groupBy("model", "block", "tile_a", "tile_b")
        .applyInArrow(_shared_corrections, "one bigint, other bigint, value bigint")
    )
    corrections = aggregate(
        shared.union(one_sided), ["one", "other"], correction="sum(value)"
    )
    pairs = _pair_with_other_sources(groups, groups, tile_sources).selectExpr(
        "a", "b", *pair_keys
    )
    return pairs.join(corrections, ["one", "other"], "left").selectExpr(
        *("a.lang", "a.source", "'pair' AS part", "b.source AS item"),
        f"coalesce(a.terms * {baseline}, 0) + coalesce(correction, 0) AS value",
    )


def _shared_corrections(block: pa.Table) -> pa.Table:
    """Compute what one block's shared terms add beyond the one-sided corrections, for source pairs from two tiles."""

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    source_ids = block["number"].to_numpy()
    unseen = block["unseen"].to_numpy()
    in_a, in_b = (
        pc.equal(block["tile"], block[tile]).to_numpy() for tile in ("tile_a", "tile_b")
    )
    indices = block["indices"].combine_chunks()
    freqs = np.zeros((len(block), BLOCK_INDICES), np.int64)
    cells = (
        pc.list_parent_indices(indices).to_numpy(),
        indices.flatten().to_numpy() % BLOCK_INDICES,
    )
    freqs[cells] = block["shares"].combine_chunks().flatten().to_numpy()
    corrections = np.zeros((len(block), len(block)), np.int64)
    for a in np.flatnonzero(in_a):
        b_rows = np.flatnonzero(in_b & (source_ids > source_ids[a]))
        a_terms = np.flatnonzero(freqs[a])
        b_freqs = freqs[np.ix_(b_rows, a_terms)]
        b, term = np.nonzero(b_freqs)
        p, q, b_unseen = freqs[a, a_terms][term], b_freqs[b, term], unseen[b_rows][b]
        delta = (
            divergence(p, q)
            - divergence(p, b_unseen)
            - divergence(unseen[a], q)
            + divergence(unseen[a], unseen[b_rows])[b]
        )
        np.add.at(corrections[a], b_rows[b], delta)
    row_indices, col_indices = np.nonzero(corrections)
    return pa.table(
        {
            "one": source_ids[row_indices],
            "other": source_ids[col_indices],
            "value": corrections[row_indices, col_indices],
        }
    )


def _tile_columns(tile_sources: int) -> list[str]:
    """Return SQL for a source's tile index and the last tile index of its language.

    Each pair of tiles has its own shuffle key, which avoids skew when a language has very many sources.
    """
    return [
        f"({column} - first_peer) DIV {tile_sources:d}"
        for column in ("number", "last_peer")
    ]


def _pair_with_other_sources(
    rows: DataFrame, groups: DataFrame, tile_sources: int
) -> DataFrame:
    """Join each source's rows (``a``) to every other source of its language (``b``), salting rows within a tile."""
    (source_tile, last_tile), join_keys = _tile_columns(tile_sources), [
        "first_peer",
        "tile",
        "salt",
    ]
    a = rows.selectExpr(
        "first_peer",
        f"explode(sequence(0, {last_tile}))",
        f"pmod(hash(*), {_SALT_BUCKETS})",
        "struct(*)",
    )
    b = groups.selectExpr(
        "first_peer",
        source_tile,
        f"explode(sequence(0, {_SALT_BUCKETS - 1}))",
        "struct(*)",
    )
    joined = repartition_for_fanout(a.toDF(*join_keys, "a"), *join_keys).join(
        repartition_for_fanout(b.toDF(*join_keys, "b"), *join_keys).hint("merge"),
        join_keys,
    )
    return joined.where("a.number != b.number")
