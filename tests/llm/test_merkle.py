"""Test the Merkle manifest against reference trees built with hashlib. All rows and modifications are synthetic."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, length, lit

from careerrank.llm import merkle, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

COLLIDING_COLUMNS = (
    "hash",
    "claimed",
    "copy",
    "serial",
    "tree",
    "level",
    "width",
    "start",
    "parent",
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path: the left and right siblings at every level."""
    paths, leaves_per_node = [[] for _ in hashes], 1
    while len(hashes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % 3
            path.append(
                (
                    "".join(hashes[group_start:node_index]),
                    "".join(hashes[node_index + 1 : group_start + 3]),
                )
            )
        hashes, leaves_per_node = [
            sha256_hex(*hashes[start : start + 3]) for start in range(0, len(hashes), 3)
        ], leaves_per_node * 3
    return hashes[0], paths


def expected_proofs(rows: list[tuple], tamper=lambda row: row) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[3] is not None,
            (row[3] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(*row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[3])
    ]
    trees = [
        build_merkle_tree([hash_leaf(*row) for row in source_rows])
        for source_rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees])
    proofs = []
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, trees, subroot_paths
    ):
        for row, path in zip(source_rows, paths):
            computed_hash, steps = hash_leaf(*tamper(row)), path + subroot_path
            for left, right in steps:
                computed_hash = sha256_hex(left, computed_hash, right)
            digest = sha256_hex(*(left + right for left, right in steps))
            proofs.append(
                (
                    row[0],
                    hash_leaf(*row),
                    subroot,
                    root,
                    digest,
                    computed_hash,
                    computed_hash == root,
                    steps,
                )
            )
    return proofs


def with_lengths(rows: list[tuple]) -> list[tuple]:
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def create_corpus_df(spark, rows: list[tuple]):
    return documents(spark, rows).withColumns(
        {"n_chars": length("text")} | {name: lit(0) for name in COLLIDING_COLUMNS}
    )


def collect_proofs(manifest: merkle.Manifest, **options) -> list[tuple]:
    rows = merkle.build_proofs(manifest, with_siblings=True, **options).collect()
    return [(*row[:-1], list(map(tuple, row.proof))) for row in rows]


def build_rows_by_source_size(*sizes: int) -> list[tuple]:
    return [
        (100 * size + n, f"text {n}", "en", f"s{size}")
        for size in sizes
        for n in range(size)
    ]


def test_only_unmodified_texts_pass_verification(spark):
    def tamper(row: tuple) -> tuple:
        return (
            row[0],
            {None: "", "": None, "One": "one"}.get(row[1], row[1]),
            *row[2:],
        )

    tamper_sql = "CASE WHEN text IS NULL THEN '' WHEN text = 'One' THEN 'one' ELSE nullif(text, '') END"
    expected = [
        proof[:-1] for proof in expected_proofs(with_lengths(EDGE_CASE_ROWS), tamper)
    ]
    assert sorted(proof[0] for proof in expected if not proof[-1]) == [1, 2, 4]
    docs_df = create_corpus_df(spark, EDGE_CASE_ROWS).withColumn(
        "presented_text", expr(tamper_sql)
    )
    assert_same_rows(queries.manifest_proofs(docs_df), expected)


def test_proofs_for_edge_cases_and_tree_shapes_with_and_without_shortcuts(
    spark, configure, written_plans
):
    configure({"spark.sql.cteRecursionRowLimit": "10"})
    rows = (
        EDGE_CASE_ROWS
        + build_rows_by_source_size(1, 2, 3, 4, 9, 10, 27, 28, 82)
        + [(1, "x", "en", "￿"), (1, "x", "en", "🏀")]
    )
    manifest = merkle.build_manifest(create_corpus_df(spark, rows), levels_per_pass=2)
    for options in (
        {"shortcut_level": None, "lane_leaves": 7},
        {"shortcut_level": 2, "lane_leaves": 5},
    ):
        assert_same_rows(
            collect_proofs(manifest, **options), expected_proofs(with_lengths(rows))
        )
    assert "UnionLoop" in written_plans[-1]
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "10"


@pytest.mark.parametrize("size", [1, 4])
def test_single_source_subroot_equals_root(spark, size):
    rows = build_rows_by_source_size(size)
    assert_same_rows(
        collect_proofs(merkle.build_manifest(create_corpus_df(spark, rows))),
        expected_proofs(with_lengths(rows)),
    )


def test_empty_corpus_has_no_root(spark):
    manifest = merkle.build_manifest(create_corpus_df(spark, []))
    assert manifest.root() is None and collect_proofs(manifest) == []


def test_verifies_copy_against_saved_manifest(spark, tmp_path):
    rows = build_rows_by_source_size(2, 5)
    merkle.build_manifest(create_corpus_df(spark, rows)).write(
        str(tmp_path / "manifest")
    )
    modified_rows = [
        (200, "text 0 ", "en", "s2"),
        (201, "text 1", None, "s2"),
        (7, "text 0", "en", "s5"),
    ]
    verification_df = merkle.verify_copy(
        merkle.Manifest.read(spark, str(tmp_path / "manifest")),
        create_corpus_df(spark, [*modified_rows, *rows[2:], rows[2]]),
    )
    assert_same_rows(
        verification_df,
        [(row[0], row in rows) for row in [*modified_rows, *rows[2:], rows[2]]],
    )
