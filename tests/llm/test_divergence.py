"""Test the source audit against a dense, pure-Python reference implementation. All documents are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel

from careerrank.llm import divergence, queries
from careerrank.llm.thinning import prune_terms
from careerrank.llm.vector_sums import sum_vectors
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df


def expected_audit(
    counts: dict[tuple[str, str], Counter],
    vocabulary: dict[str, list[str]],
    top: int = 10,
) -> list[tuple]:
    def compute_distribution(lang: str, term_counts: Counter) -> dict[str, int]:
        smoothed_total = sum(term_counts[term] + 2 for term in vocabulary[lang])
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // smoothed_total
            for term in vocabulary[lang]
        }

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    rows = []
    for (lang, source), term_counts in counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in counts.items()
            if peer_lang == lang
        }
        p, q = compute_distribution(lang, term_counts), compute_distribution(
            lang, sum(peers.values(), Counter())
        )
        pair_scores = {
            peer: sum(
                map(
                    term_divergence,
                    p.values(),
                    compute_distribution(lang, peer_counts).values(),
                )
            )
            for peer, peer_counts in peers.items()
        }
        del pair_scores[source]
        term_scores = {
            term: term_divergence(p[term], q[term])
            for term in p
            if term_counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top),
        ):
            ranked = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            rows += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return rows


def count_terms(rows: list[tuple], min_documents: int) -> tuple[dict, dict]:
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return counts, {
        lang: [term for term in freqs if freqs[term] >= min_documents]
        for lang, freqs in doc_freqs.items()
    }


def build_mixed_source_rows() -> list[tuple]:
    """Build sources with varied term weights, two identical ones, one without terms, and a language with no vocabulary."""
    rng = random.Random(3)
    words = [
        *"abcdefghijkl",
        "É",
        "é",
        "Word",
        "WORD",
        "￿",
        "🏀",
        "a\xa0b",
        "x1y",
        "a_b",
    ]
    term_weights = {
        source: [rng.random() ** 4 for _ in words]
        for source in ("a", "b", "é", "Z", "🏀", "￿", None)
    }
    rows = [
        (
            n,
            " ".join(rng.choices(words, term_weights[source], k=rng.randint(0, 9))),
            ["en", "a/b=%", None][n % 3],
            source,
        )
        for n, source in enumerate(
            rng.choices(list(term_weights), [9, 1, 1, 1, 1, 1, 1], k=150)
        )
    ]
    identical_source_rows = [
        (0, "a b c", "en", source) for source in ("twin 1", "twin 2")
    ]
    rare_term_rows = [(0, text, "xx", text) for text in ("one", "two", "three", "four")]
    return (
        rows
        + identical_source_rows
        + rare_term_rows
        + [(0, "12 34", "en", "figures")]
        + EDGE_CASE_ROWS
    )


def test_query_matches_reference_sql(spark, sql_tables, sample_folder):
    result_df = queries.source_divergence(spark, sample_folder)
    sql_tables(sample_folder).assert_matches(
        result_df, queries.statement("source_divergence")
    )


def test_edge_case_rows_with_sources_in_multiple_tiles(spark):
    audit_df = divergence.audit_sources(
        documents(spark, build_mixed_source_rows()),
        min_documents=3,
        top_terms=4,
        tile_sources=3,
    )
    assert_same_rows(
        audit_df, expected_audit(*count_terms(build_mixed_source_rows(), 3), top=4)
    )


def test_large_vocabulary_is_sharded_across_vectorizers(spark, monkeypatch):
    def fit_and_record_size(vectorizer: CountVectorizer, df):
        model = original_fit(vectorizer, df)
        vocab_sizes.append(len(model.vocabulary))
        return model

    vocab_sizes = []
    original_fit = CountVectorizer.fit
    monkeypatch.setattr(CountVectorizer, "fit", fit_and_record_size)
    rows = [(n, generate_prose(n % 50, 100), "en", "abc"[n % 3]) for n in range(80)]
    counts, vocabulary = count_terms(rows, 2)
    expected = [
        (*group, term, term_counts[term])
        for group, term_counts in counts.items()
        for term in vocabulary["en"]
        if term_counts[term]
    ]
    assert_same_rows(
        divergence.count_terms(
            documents(spark, rows), 2, terms_per_model=1500
        ).by_term(),
        expected,
    )
    assert len(vocab_sizes) > 1 and sum(vocab_sizes) == len(vocabulary["en"])


def test_resolves_terms_without_fetching_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(
        CountVectorizerModel,
        "vocabulary",
        property(lambda _: pytest.fail("vocabulary fetched")),
    )
    rows = [(1, "a b b c", "en", "x"), (2, "b a d", "en", "y"), (3, "b", "en", "y")]
    expected = [
        ("en", "x", "a", 1),
        ("en", "x", "b", 2),
        ("en", "y", "a", 1),
        ("en", "y", "b", 2),
    ]
    assert_same_rows(
        divergence.count_terms(documents(spark, rows), 2).by_term(), expected
    )


@pytest.mark.parametrize("run_bytes", [1, 900, 10**6])
def test_pruning_keeps_each_term_in_its_first_n_documents(spark, configure, run_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [generate_prose(n, n % 40 + 1, "aé") for n in range(100)]
    doc_freqs = Counter()
    expected = []
    for text in texts:
        doc_freqs.update(terms := set(text.split()))
        expected.append(sorted(term for term in terms if doc_freqs[term] <= 4))
    pruned_df = prune_terms(
        create_df(spark, "text string", zip(texts)).coalesce(1), 4, run_bytes
    )
    assert [sorted(row.terms) for row in pruned_df.collect()] == expected


def test_vector_sums_are_correct_beyond_task_memory_limit(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng, expected = random.Random(6), Counter()
    vectors = [
        (
            rng.choice("aab"),
            Counter(rng.choices(range(0, 3000, 50), k=rng.randint(0, 30))),
        )
        for _ in range(90)
    ]
    for group, counts in vectors:
        expected.update({(group, index): count for index, count in counts.items()})
    rows = [(group, list(counts), list(counts.values())) for group, counts in vectors]
    sums_df = sum_vectors(
        spark.createDataFrame(
            rows, "g string, indices array<int>, values array<bigint>"
        ),
        "g",
        16,
    )
    entries_df = sums_df.selectExpr("g", "inline(arrays_zip(indices, values))")
    assert_same_rows(entries_df, [(*key, count) for key, count in expected.items()])


def test_large_counts_do_not_cause_int64_overflow(spark, monkeypatch):
    counts = {
        ("en", "a"): Counter(the=7 * 10**12, rare=1),
        ("en", "b"): Counter(the=9_223_372_035, of=9_223_372_034),
    }
    terms = ["the", "of", "rare"]
    sums = [
        (
            "0",
            *group,
            0,
            list(map(terms.index, term_counts)),
            list(term_counts.values()),
        )
        for group, term_counts in counts.items()
    ]
    stub_counts = divergence.TermCounts(
        spark.createDataFrame(sums, divergence._SUMS_TABLE.schema),
        create_df(
            spark,
            divergence._VOCABULARY_TABLE.schema,
            [("0", "en", *entry) for entry in enumerate(terms)],
        ),
    )
    monkeypatch.setattr(divergence, "count_terms", lambda *_: stub_counts)
    audit_df = divergence.audit_sources(
        documents(spark, [(0, "", *group) for group in counts])
    )
    assert_same_rows(audit_df, expected_audit(counts, {"en": terms}))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "few", "", "b")]])
def test_handles_empty_vocabulary(spark, rows):
    assert_same_rows(
        divergence.audit_sources(documents(spark, rows)),
        expected_audit(*count_terms(rows, 10)),
    )
