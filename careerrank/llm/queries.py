"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). The SQL files in this package are DuckDB reference queries that the tests
compare results against.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from careerrank.llm import (
    chat,
    decontamination,
    divergence,
    language,
    licenses,
    merkle,
    mixing,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from careerrank.llm.corpus import read_table, texts
from careerrank.llm.encoding import tokenizer_path
from careerrank.llm.token_counts import count_tokens
from careerrank.operators.joins import union_all
from careerrank.sources import scratch

SOURCE_WEIGHTS = mixing.cycling_weights((1, 2, 3))
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2)
NUM_SHARDS = 16
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_VOCABULARY = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def statement(name: str) -> str:
    """Read ``<name>.sql`` from this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's copy count in a corpus-sized mix, with source weights 1, 2, 3 assigned round-robin."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    docs = texts(read_table(spark, sf_dir, "documents")).selectExpr(
        "*", "crc32(text) AS text_crc32"
    )
    return sharding.assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out the labels of one of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary language and language spans, holding out one of four folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole corpus to token files and return each document's offset and checksum."""
    return token_file_digests(
        read_table(spark, sf_dir, "documents"),
        scratch.new_scratch_path(spark, "tokens"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the source-level filter."""
    return quality.score_documents(read_table(spark, sf_dir, "documents")).drop(
        "row_hash"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of the three base phrases."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise word distribution divergence and each source's ten most distinctive terms, per language."""
    return divergence.audit_sources(read_table(spark, sf_dir, "documents"))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Build each document's Merkle proof and verify it with ``presented_text`` substituted for ``text``."""
    presented_text = docs["presented_text"]
    claimed_hash = when(
        ~presented_text.eqNullSafe(docs["text"]),
        merkle.leaf_hash(docs, text=presented_text),
    )
    return merkle.build_proofs(merkle.build_manifest(docs, claimed_hash))


def token_file_digests(
    docs: DataFrame, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Write token files to a new directory, then read back each document's offset and token id checksum."""
    token_files.write_token_files(
        docs,
        path,
        tokenizer_path(TRAINING_VOCABULARY),
        EOS_TOKEN_ID,
        shuffle_seed=shuffle_seed,
    )
    stored_tokens = token_files.read_token_files(docs.sparkSession, path)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, and read back checksums of their turns and of their trainable text."""
    return union_all(map(chat.read_back, chat.expand_in_parts(turns))).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained_text)) AS loss_chars",
        "sha2(trained_text, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. NULL ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}")
