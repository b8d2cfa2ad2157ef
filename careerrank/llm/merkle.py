"""Merkle manifest for a corpus: a root hash that commits to every row, and an inclusion proof per row.

Hashes are SHA-256, and child digests are encoded as lowercase hex before being hashed. Each source has its
own tree with one leaf per row, in which every three consecutive nodes are hashed into a parent until a single
``subroot`` remains. The subroots are the leaves of the top tree, whose root is the corpus ``root``.

All levels are stored as node rows with parent pointers. A recursive query follows these pointers from each
leaf, collecting sibling hashes and combining them with the claimed leaf hash to recompute the root.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from careerrank.functions.literals import literal
from careerrank.operators.joins import aggregate, lookup, union_all
from careerrank.operators.keep import first_per_key
from careerrank.operators.numbering import number_rows
from careerrank.sources.scratch import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
LEVELS_PER_PASS = 6
SHORTCUT_LEVEL = 3
LEAVES_PER_SALT = 100_000

_DIGEST_BYTES = 32
_TOP_TREE_ID = "0L"
_EMPTY_PATH = "CAST(array() AS array<struct<before: binary, after: binary>>)"
_LEVEL_COLUMNS = (
    "tree",
    "level",
    "position",
    "width",
    "first_leaf",
    "last_leaf",
    "hash",
    "children",
)
_RECURSION_ROW_LIMIT_CONF = "spark.sql.cteRecursionRowLimit"


@dataclass(frozen=True)
class Manifest:
    """Merkle trees stored as three tables with 32-byte hashes. Tree 0 is the top tree; sources are 1, 2, ... in order.

    ``leaves`` holds each row's ``serial`` number, ``doc_id``, ``tree`` and ``hash``. ``nodes`` holds each internal
    node's ``node`` key, its ``hash`` and the concatenated hashes of its ``children``. Both have a ``parent``
    (NULL for the root) and a ``slot``, the index among that parent's children. ``sources`` holds the
    ``source``, ``size`` and ``subroot`` of each tree.
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame

    def root(self) -> str | None:
        """Return the root hash as hex, or None for an empty corpus."""
        roots = union_all(
            df.where("parent IS NULL").select("hash")
            for df in (self.nodes, self.leaves)
        )
        return roots.selectExpr(_to_hex("max(hash)")).first()[0]

    def write(self, path: str) -> None:
        """Write the manifest as Parquet to a new directory, so copies of the corpus can be verified later."""
        for table in fields(self):
            getattr(self, table.name).write.parquet(f"{path}/{table.name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )


def leaf_hash(docs: DataFrame, **overrides: Column) -> Column:
    """Return the SHA-256 of a row's ``LEAF_COLUMNS``, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if NULL."""
    values = (overrides.get(name, docs[name]).cast("string") for name in LEAF_COLUMNS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def build_manifest(
    docs: DataFrame,
    claimed: Column | None = None,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> Manifest:
    """Build the manifest for all rows. The text is scanned once and never shuffled.

    Sources are ordered by their UTF-8 bytes and leaves by ``doc_id``, both with NULLs first. Ties are broken
    by hash, and each duplicate row gets its own leaf. Unlike elsewhere in this package, NULL text is distinct
    from empty text. ``claimed`` is a ``leaf_hash`` for ``build_proofs`` to verify instead of the row's actual
    hash. Other columns are ignored, and an empty table has no leaves and no root.
    """
    hashed = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        docs["source"].cast("string").alias("source"),
        unhex(leaf_hash(docs)).alias("hash"),
        unhex(lit(None) if claimed is None else claimed).alias("claimed"),
        monotonically_increasing_id().alias("copy"),
    )
    ordered = number_rows(
        materialize(hashed),
        ["source", "doc_id", "hash", "copy"],
        "serial",
        keep=["* EXCEPT (copy)"],
    )
    sources = number_rows(
        aggregate(ordered, ["source"], start="min(serial)", width="count(*)"),
        ["start"],
        "tree",
    )
    n_trees, max_width = sources.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    leaves = lookup(ordered, sources, ["source"], "inner").selectExpr(
        *("*", "0 AS level", "serial - start AS position"),
        *("serial AS first_leaf", "serial AS last_leaf", "binary(NULL) AS children"),
    )
    source_nodes = _build_upper_levels(leaves, max_width, levels_per_pass)
    subroots = materialize(
        union_all(
            df.where("width = 1").select(*_LEVEL_COLUMNS)
            for df in (leaves, source_nodes)
        )
    )
    top_leaves = subroots.selectExpr(
        f"{_TOP_TREE_ID} AS tree",
        "tree - 1 AS position",
        f"{n_trees}L AS width",
        "* EXCEPT (tree, position, width)",
    )
    nodes = source_nodes.union(
        _build_upper_levels(top_leaves, n_trees, levels_per_pass)
    )
    return Manifest(
        leaves.selectExpr(
            "serial", "doc_id", "tree", "hash", "claimed", *_parent_link(n_trees)
        ),
        nodes.selectExpr(
            "struct(tree, level, position) AS node",
            *_LEVEL_COLUMNS[4:],
            *_parent_link(n_trees),
        ),
        sources.selectExpr("tree", "source", "width AS size").join(
            subroots.selectExpr("tree", "hash AS subroot"), "tree"
        ),
    )


def build_proofs(
    manifest: Manifest,
    with_siblings: bool = False,
    shortcut_level: int | None = SHORTCUT_LEVEL,
    lane_leaves: int = LEAVES_PER_SALT,
) -> DataFrame:
    """Build an inclusion proof for every leaf and set ``verified`` if its claimed hash reproduces the root.

    Each row has ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the hash of all its siblings)
    and ``folded_root`` (the root recomputed from the siblings and the claimed hash). ``with_siblings`` adds the
    ``proof`` itself: for each level, the hex digests concatenated ``before`` and ``after`` the running hash.

    Each recursive step shuffles the whole accumulated path, so the cost is quadratic in tree height. All
    leaves under a node share its path to the root, so paths are precomputed for the nodes at ``shortcut_level``,
    and a leaf that reaches one of them applies the remaining siblings in a single step. With ``None``, every
    leaf is traversed one level at a time. The results are identical.
    """
    nodes = manifest.nodes.selectExpr("*", f"{_EMPTY_PATH} AS above")
    if shortcut_level:
        nodes = _with_shortcuts(nodes, shortcut_level, lane_leaves)
    start_nodes = manifest.leaves.selectExpr(
        "struct(doc_id, tree, hash) AS climber",
        "serial",
        "parent",
        "slot",
        "coalesce(claimed, hash) AS hash",
    )
    paths = _traverse_to_root(start_nodes, nodes, lane_leaves, with_siblings).select(
        "climber.*", "folded", "digest", "path"
    )
    root_expr = f"string({literal(manifest.root())})"
    proof_expr = f"transform(path, s -> struct({_to_hex('s.before')} AS before, {_to_hex('s.after')} AS after)) AS proof"
    return lookup(
        paths, manifest.sources.select("tree", "subroot"), ["tree"]
    ).selectExpr(
        "doc_id",
        f"{_to_hex('hash')} AS leaf",
        f"{_to_hex('subroot')} AS subroot",
        f"{root_expr} AS root",
        f"{_to_hex('digest')} AS proof_sha256",
        f"{_to_hex('folded')} AS folded_root",
        f"{_to_hex('folded')} = {root_expr} AS verified",
        *([proof_expr] if with_siblings else []),
    )


def verify_copy(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against the manifest's root, returning ``doc_id`` and ``verified`` for each row.

    Modified or added rows fail verification. Duplicate rows are verified once and share the result.
    """
    hashed = materialize(
        docs.select(
            docs["doc_id"].cast("bigint").alias("doc_id"), leaf_hash(docs).alias("leaf")
        )
    )
    matched = lookup(
        manifest.leaves,
        hashed.selectExpr("unhex(leaf) AS hash").distinct(),
        ["hash"],
        "left_semi",
    )
    leaves = first_per_key(matched, ["hash"], ["serial"]).withColumn(
        "claimed", col("hash")
    )
    results = build_proofs(Manifest(leaves, manifest.nodes, manifest.sources)).select(
        "leaf", "verified"
    )
    return lookup(hashed, results, ["leaf"]).selectExpr(
        "doc_id", "verified IS TRUE AS verified"
    )


def _to_hex(digests: str) -> str:
    return f"lower(hex({digests}))"


def _hash(digests: str) -> str:
    return f"unhex(sha2({_to_hex(digests)}, 256))"


def _parent_link(n_trees: int) -> list[str]:
    """Return ``parent`` and ``slot`` expressions. Subroots link into the top tree, and the root has no parent."""
    return [
        f"""CASE WHEN width > 1 THEN struct(tree, level + 1 AS level, position DIV {FAN_OUT} AS position)
                 WHEN tree != {_TOP_TREE_ID} AND {n_trees} > 1
                 THEN struct({_TOP_TREE_ID} AS tree, 1 AS level, (tree - 1) DIV {FAN_OUT} AS position) END AS parent""",
        f"int(IF(width > 1, position, tree - 1) % {FAN_OUT}) AS slot",
    ]


def _build_upper_levels(
    leaves: DataFrame, max_width: int, levels_per_pass: int
) -> DataFrame:
    """Build and materialize all internal nodes above ``leaves``. ``width`` is the node count per tree and level."""
    frontier = leaves.select(*_LEVEL_COLUMNS)
    level = 0
    passes = [frontier.limit(0)]
    while max_width > FAN_OUT**level:
        passes.append(
            materialize(
                _build_next_levels(frontier.where("width > 1"), level, levels_per_pass)
            )
        )
        level += levels_per_pass
        frontier = passes[-1].where(f"level = {level}")
    return union_all(passes)


def _build_next_levels(frontier: DataFrame, level: int, n_levels: int) -> DataFrame:
    """Build the next ``n_levels`` levels in one shuffle, as one subtree per block of ``FAN_OUT ** n_levels`` nodes."""
    block_size = FAN_OUT**n_levels
    blocks = aggregate(
        frontier.selectExpr("*", f"position DIV {block_size} AS block"),
        ["tree", "width", "block"],
        nodes_0="sort_array(collect_list(struct(first_leaf, last_leaf, hash)))",
    )
    children_expr = "aggregate(run, X'', (joined, child) -> concat(joined, child.hash))"
    parent_expr = f"""struct(array_min(run.first_leaf) AS first_leaf, array_max(run.last_leaf) AS last_leaf,
                        {_hash(children_expr)} AS hash, {children_expr} AS children)"""
    for step in range(n_levels):
        groups_expr = f"transform(sequence(1, size(nodes_{step}), {FAN_OUT}), at -> slice(nodes_{step}, at, {FAN_OUT}))"
        blocks = blocks.selectExpr(
            "*", f"transform({groups_expr}, run -> {parent_expr}) AS nodes_{step + 1}"
        )
    stack_args = ", ".join(
        f"{level + step}, {FAN_OUT**step}L, nodes_{step}"
        for step in range(1, n_levels + 1)
    )
    return (
        blocks.selectExpr(
            "tree",
            "width",
            "block",
            f"stack({n_levels}, {stack_args}) AS (level, span, nodes)",
        )
        .where(f"width * {FAN_OUT} > span")
        .selectExpr("* EXCEPT (nodes)", "posexplode(nodes) AS (place, node)")
        .selectExpr(
            *("tree", "level", f"block * ({block_size} DIV span) + place AS position"),
            *("(width + span - 1) DIV span AS width", "node.*"),
        )
    )


def _with_shortcuts(nodes: DataFrame, level: int, lane_leaves: int) -> DataFrame:
    """Return the nodes up to ``level``, replacing that level's parent pointers with precomputed paths in ``above``.

    Source trees shorter than ``level`` use the precomputed paths on level 1 of the top tree instead.
    """
    offset_expr = f"node.level - IF(node.tree = {_TOP_TREE_ID}, 1, {level:d})"
    start_nodes = nodes.where(f"{offset_expr} = 0").selectExpr(
        "node AS climber", "first_leaf AS serial", "parent", "slot", "hash"
    )
    paths = _traverse_to_root(
        start_nodes,
        nodes.where(f"{offset_expr} > 0 OR node.tree = {_TOP_TREE_ID}"),
        lane_leaves,
        keep_path=True,
    )
    shortcuts = nodes.where(f"{offset_expr} = 0").drop("parent", "above")
    shortcuts = shortcuts.join(
        paths.selectExpr("climber AS node", "path AS above"), "node"
    )
    return nodes.where(f"{offset_expr} < 0").unionByName(
        materialize(shortcuts), allowMissingColumns=True
    )


def _traverse_to_root(
    start_nodes: DataFrame, nodes: DataFrame, lane_leaves: int, keep_path: bool
) -> DataFrame:
    """Return each start node's key (``climber``), recomputed root (``folded``), sibling ``path`` and path ``digest``.

    All paths share the few nodes near the root, which skews the join. The join key is therefore salted with
    ``lane``, a bucket of ``lane_leaves`` consecutive leaves, and each node is replicated to every bucket it spans.
    """
    salt_expr = f"explode(sequence(first_leaf DIV {lane_leaves:d}, last_leaf DIV {lane_leaves:d})) AS lane"
    siblings_expr = "aggregate(concat(path, steps), X'', (joined, s) -> concat(joined, s.before, s.after))"
    query = f"""
        WITH RECURSIVE climb (climber, lane, parent, slot, folded, digest, path) AS (
            SELECT climber, serial DIV {lane_leaves:d}, parent, slot, hash,
                   IF(parent IS NULL, {_hash("X''")}, NULL), {_EMPTY_PATH}
            FROM {{climbers}}
            UNION ALL
            SELECT climber, lane, parent, slot,
                   aggregate(steps, folded, (own, s) -> {_hash("concat(s.before, own, s.after)")}),
                   IF(parent IS NULL, {_hash(siblings_expr)}, NULL),
                   IF(parent IS NOT NULL OR {keep_path}, concat(path, steps), {_EMPTY_PATH})
            FROM (
                SELECT /*+ MERGE(n) */ c.climber, c.lane, n.parent, n.slot, c.folded, c.path,
                       array_prepend(n.above, struct(
                           substr(n.children, 1, {_DIGEST_BYTES} * c.slot) AS before,
                           substr(n.children, {_DIGEST_BYTES} * (c.slot + 1) + 1) AS after)) AS steps
                FROM climb c JOIN {{nodes}} n ON c.parent = n.node AND c.lane = n.lane
            )
        )
        SELECT climber, folded, digest, path FROM climb WHERE parent IS NULL"""
    spark = start_nodes.sparkSession
    with _disable_recursion_row_limit(spark):
        return materialize(
            spark.sql(
                query, climbers=start_nodes, nodes=nodes.selectExpr("*", salt_expr)
            )
        )


@contextmanager
def _disable_recursion_row_limit(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable Spark's million-row recursive CTE limit. This is safe as the traversal always terminates."""
    previous_limit = spark.conf.get(_RECURSION_ROW_LIMIT_CONF)
    spark.conf.set(_RECURSION_ROW_LIMIT_CONF, -1)
    try:
        yield
    finally:
        spark.conf.set(_RECURSION_ROW_LIMIT_CONF, previous_limit)
