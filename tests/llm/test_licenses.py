"""Test license scans against naive searches and a full edit-distance table. All documents are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careerrank.llm import licenses, queries
from careerrank.llm.license_texts import BASE_PHRASES, NOTICES, LicenseTemplate
from careerrank.llm.licenses import ScanRules, closest_span, tokenize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows


def distance(source: list, target: list, anywhere: bool = False) -> int:
    """Return the edit distance from ``source`` to ``target``, or to its closest span if ``anywhere`` is set."""
    row = [0 if anywhere else index for index in range(len(target) + 1)]
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for index, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[index] + (source_word != target_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text or "")
    matches = [
        (start, phrase.label)
        for phrase, phrase_words in (
            (phrase, tokenize(phrase.text)) for phrase in BASE_PHRASES
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zzz"], [words[index], "zzz"]])
    return words


def test_query_matches_reference_sql_and_adds_labels(spark, sql_tables, sample_folder):
    scanned_df = queries.license_scan(spark, sample_folder)
    sql_tables(sample_folder).assert_matches(
        scanned_df.drop("labels", "score"), queries.statement("base_license_phrases")
    )
    rows = scanned_df.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    for label, phrase in (
        ("cc-by-nc", "CC BY-NC"),
        ("all-rights-reserved", "All rights reserved"),
    ):
        expected_ids = sql_tables(sample_folder).rows(
            f"SELECT doc_id FROM documents WHERE text ILIKE '%{phrase}%'"
        )
        assert expected_ids and sorted(expected_ids) == sorted(
            (row.doc_id,) for row in rows if label in row.labels
        )


def test_finds_base_phrases_in_edge_case_rows(spark):
    texts = [
        "MIT License",
        "mit",
        "mit license " * 3000,
        "general general public\n--public license; GENERAL_PUBLIC_LICENSE apache\x00license",
        "MİT license, mit licensé, mit\xa0license, submit license, mit license2",
        "GNU Lesser General Public License",
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(20 + n, text) for n, text in enumerate(texts)]
        + [(None, "a mit license")] * 2
    )
    scanned_df = licenses.scan_licenses(documents(spark, rows))
    assert_same_rows(
        scanned_df.drop("labels", "score"),
        [expected_base_columns(*row[:2]) for row in rows],
    )
    labelled = {
        (row.doc_id, row.labels, row.score)
        for row in scanned_df.where("score > 0 OR labels != ''").collect()
    }
    assert labelled == {
        (20, "mit", 1),
        (22, "mit", 1),
        (23, "apache,gpl", 1),
        (25, "gpl,lgpl", 1),
        (None, "mit", 1),
    }


def test_fuzzy_notice_matches_agree_with_brute_force_alignment(spark):
    rng = random.Random(1)
    rules = ScanRules()
    rows = []
    for index in range(180):
        notice = tokenize(NOTICES[index % len(NOTICES)].text)
        edited_notice = " ".join(
            apply_random_edits(notice, rng.randint(0, len(notice) // 3), rng)
        )
        rows.append(
            (
                index,
                f"{generate_prose(index, index % 20)} {edited_notice} {generate_prose(900 + index, index % 7)}",
            )
        )
    distances = {
        (doc_id, notice): distance(tokenize(notice.text), tokenize(text), anywhere=True)
        for doc_id, text in rows
        for notice in NOTICES
    }
    expected = {
        (doc_id, notice.label, edits)
        for (doc_id, notice), edits in distances.items()
        if edits <= rules.allowed_edits(notice)
    }
    assert 100 < len({doc_id for doc_id, _, _ in expected}) < len(rows)

    def collect_matches(rules: ScanRules) -> list:
        return licenses.find_licenses(documents(spark, rows), NOTICES, rules).collect()

    spans = collect_matches(ScanRules(context_words=60))
    words_by_label = {notice.label: tokenize(notice.text) for notice in NOTICES}
    assert {(span.doc_id, span.label, span.edits) for span in spans} == expected
    for span in spans:
        span_words = tokenize(rows[span.doc_id][1])[
            span.first_word : span.last_word + 1
        ]
        assert distance(words_by_label[span.label], span_words) == span.edits
    default_matches = {(span.doc_id, span.label) for span in collect_matches(rules)}
    assert default_matches <= {match[:2] for match in expected} and len(
        default_matches
    ) >= 0.98 * len(expected)


def test_selects_closest_related_license_and_ignores_fragments(spark):
    gpl, lgpl, bsd = (
        next(n.text for n in NOTICES if n.label == label)
        for label in ("gpl", "lgpl", "bsd")
    )
    bsd_words = tokenize(bsd)
    rows = [
        (1, gpl.replace("version 3", "version 2")),
        (2, lgpl),
        (3, "Shared under CC BY-NC-SA 4.0."),
        (4, " ".join(bsd_words[10:] + bsd_words[:10])),
        (5, "with or without " * 2000 + bsd + " " + bsd),
    ]
    best_matches_df = (
        licenses.find_licenses(documents(spark, rows))
        .where("best")
        .select("doc_id", "label", "first_word", "edits")
    )
    expected = [
        (1, "gpl", 0, 1),
        (2, "lgpl", 0, 0),
        (3, "cc-by-nc-sa", 2, 0),
        (5, "bsd", 6000, 0),
        (5, "bsd", 6021, 0),
    ]
    assert_same_rows(best_matches_df, expected)


def test_corpus_is_scanned_once_without_shuffle(spark, sample_folder, written_plans):
    queries.license_scan(spark, sample_folder)
    (scan_plan,) = [plan for plan in written_plans if "documents.parquet" in plan]
    assert (
        "BroadcastHashJoin" in scan_plan
        and "hashpartitioning" not in scan_plan
        and scan_plan.count("regexp_extract_all") == 1
    )


def test_accepts_empty_corpus_and_rejects_empty_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    for templates in ([], [LicenseTemplate("none", "...")]):
        with pytest.raises(ValueError, match="template"):
            licenses.scan_licenses(documents(spark, []), templates)


@given(st.text("abc", min_size=1, max_size=8), st.text("abcd", min_size=1, max_size=14))
def test_closest_span_minimizes_edit_distance(template, words):
    edits, first, last = closest_span(np.array(list(template)), words)
    assert (
        edits
        == distance(template, words, anywhere=True)
        == distance(template, words[first : last + 1])
    )
