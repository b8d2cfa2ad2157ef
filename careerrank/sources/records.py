"""Split text files of any size into records in parallel, allowing for separators inside quotes.

Spark's text reader splits a file into blocks, and each block into fragments (``piece``) at every separator.
Whether a separator is a record boundary depends on the parser state: the quotes and brackets open before it.
Each block is therefore summarized by its effect on that state, for both a quoted and an unquoted start.
A prefix scan over these summaries, one row per block, then gives each block's actual initial state.

Usually every fragment in a block is a complete record, and the block passes through unchanged. Only the
remaining blocks are shuffled to reassemble their records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careerrank.functions.literals import literal
from careerrank.functions.text import replace_pattern
from careerrank.operators.joins import aggregate, broadcast_if_small
from careerrank.sources.scratch import materialize

_QUOTE = '"'
_QUOTED_TEXT_PATTERN = '"[^"]*+"?'
_BOM_LENGTH = 3
_BLOCK_KEYS = ["file", "block"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BLOCK_WINDOW = "PARTITION BY file, block ORDER BY serial"
_FILE_WINDOW = "PARTITION BY file ORDER BY block"


@dataclass(frozen=True)
class RecordSyntax:
    """Record boundary rules: a record ends at a ``separator`` that leaves double quotes and ``brackets`` balanced.

    Text matching the ``escape`` pattern is never treated as a quote or bracket. A file may end with a
    separator only if ``may_end_file`` is set.
    """

    separator: str
    brackets: str = ""
    escape: str | None = None
    may_end_file: bool = False


def read_records(spark: SparkSession, path: str, syntax: RecordSyntax) -> DataFrame:
    """Read the files under a path as one row per ``record``, with ``place`` as its sort key within its ``file``.

    ``is_first`` and ``is_last`` flag each file's first and last records. All but the last include their separator.
    An unclosed quote or bracket raises immediately, and an empty file yields no records.

    Fragments are materialized first: block sizes depend on the available cores, so a rescan could split differently.
    """
    pieces = materialize(_pieces(spark, path, syntax))
    blocks_df = materialize(_scanned_blocks(pieces, syntax))
    malformed_file, needs_reassembly = blocks_df.selectExpr(
        "min(file) FILTER (WHERE ends_badly)", "any(tangled)"
    ).first()
    if malformed_file:
        raise ValueError(
            f"MALFORMED file {malformed_file}: it is cut short, or its quotes or brackets do not pair up"
        )
    annotated_df = pieces.join(broadcast_if_small(blocks_df), _BLOCK_KEYS).selectExpr(
        "*",
        "serial <=> opening_serial AS is_first",
        "serial <=> closing_serial AS is_last",
    )
    records_df = annotated_df.where("NOT tangled").selectExpr(
        "file",
        "struct(block, serial) AS place",
        "piece AS record",
        "is_first",
        "is_last",
    )
    if needs_reassembly:
        records_df = records_df.unionByName(
            _reassemble_records(annotated_df.where("tangled"))
        )
    return records_df.selectExpr(
        "* EXCEPT (record)",
        f"IF(is_last, left(record, length(record) - {len(syntax.separator)}), record) AS record",
    )


def has_odd_quotes(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` contains an odd number of double quotes."""
    return f"{_count_occurrences(text, _QUOTE)} % 2 = 1"


def _count_occurrences(text: str, character: str) -> str:
    return (
        f"(octet_length({text}) - octet_length(replace({text}, {literal(character)})))"
    )


def _pieces(spark: SparkSession, path: str, syntax: RecordSyntax) -> DataFrame:
    """Read fragments and their effect on parser state. A separator is appended to each, including a file's last.

    ``flips`` is 1 if the fragment toggles the quote state. ``opens`` is its net change in bracket depth when
    it starts outside quotes, and ``opens_if_quoted`` is the change when it starts inside them.
    """

    def bracket_balance_expr(text: str) -> str:
        return (
            " - ".join(_count_occurrences(text, bracket) for bracket in syntax.brackets)
            or "0"
        )

    return (
        spark.read.text(path, lineSep=syntax.separator)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "_metadata.file_size",
            f"concat(value, {literal(syntax.separator)}) AS piece",
        )
        .selectExpr(
            "*",
            f"{replace_pattern('piece', syntax.escape) if syntax.escape else 'piece'} AS bare",
        )
        .selectExpr(
            "*",
            f"{bracket_balance_expr(replace_pattern('bare', _QUOTED_TEXT_PATTERN))} AS opens",
        )
        .selectExpr(
            "* EXCEPT (bare)",
            f"{bracket_balance_expr('bare')} - opens AS opens_if_quoted",
            f"int({has_odd_quotes('bare')}) AS flips",
        )
    )


def _with_parser_state(
    rows: DataFrame, window: str, flips: str = "0", depth: str = "0"
) -> DataFrame:
    """Add the parser state at the start of each fragment or block: the ``quoted`` flag and the bracket ``depth``."""
    quoted_expr = f"({flips} + coalesce(sum(flips) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0)) % 2 = 1 AS quoted"
    return (
        rows.selectExpr("*", quoted_expr)
        .selectExpr("*", "IF(quoted, opens_if_quoted, opens) AS change")
        .selectExpr(
            "*",
            f"{depth} + coalesce(sum(change) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0) AS depth",
        )
    )


def _scanned_blocks(pieces: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute each block's initial parser state. ``tangled`` flags blocks whose fragments need reassembly."""
    transitions_df = _with_parser_state(
        pieces.drop("piece").where("flips != 0 OR opens != 0 OR opens_if_quoted != 0"),
        _BLOCK_WINDOW,
    )
    deltas_df = aggregate(
        transitions_df,
        _BLOCK_KEYS,
        flips="sum(flips)",
        opens="sum(change)",
        opens_if_quoted="sum(opens + opens_if_quoted - change)",
        first_mark="min(serial)",
    )
    bounds_df = aggregate(
        pieces,
        [*_BLOCK_KEYS, "file_size"],
        first="min(serial)",
        last="max(serial)",
        size="sum(octet_length(piece))",
    )
    blocks_df = bounds_df.join(deltas_df, _BLOCK_KEYS, "left").fillna(
        0, ["flips", "opens", "opens_if_quoted"]
    )
    # The end-of-file state still includes the separator appended to the last fragment.
    is_balanced_expr = (
        f"(int(quoted) + flips + {syntax.separator.count(_QUOTE)}) % 2 = 0"
        f" AND depth + change + {sum(map(syntax.separator.count, syntax.brackets[1:]))} = 0"
    )
    trailing_separator_expr = (
        f"file_size - sum(size) OVER (PARTITION BY file) IN (0, {_BOM_LENGTH})"
    )
    valid_eof_expr = (
        is_balanced_expr
        if syntax.may_end_file
        else f"{is_balanced_expr} AND NOT {trailing_separator_expr}"
    )
    return (
        _with_parser_state(blocks_df, _FILE_WINDOW)
        .selectExpr(
            "*",
            f"IF(lead(block) OVER ({_FILE_WINDOW}) IS NULL, last, NULL) AS closing_serial",
        )
        .selectExpr(
            *(
                *_BLOCK_KEYS,
                "int(quoted) AS flips_before",
                "depth AS depth_before",
                "closing_serial",
            ),
            f"IF(lag(block) OVER ({_FILE_WINDOW}) IS NULL, first, NULL) AS opening_serial",
            "quoted OR depth != 0 OR nullif(first_mark, closing_serial) IS NOT NULL AS tangled",
            f"closing_serial IS NOT NULL AND NOT ({valid_eof_expr}) AS ends_badly",
        )
    )


def _reassemble_records(pieces: DataFrame) -> DataFrame:
    """Concatenate fragments within each block, then merge the partial records that span block boundaries."""
    agg_exprs = {
        "record": "array_join(sort_array(collect_list(struct(block, serial, piece))).piece, '')",
        "is_first": "any(is_first)",
        "is_last": "any(is_last)",
    }
    states_df = _with_parser_state(
        pieces, _BLOCK_WINDOW, "flips_before", "depth_before"
    ).selectExpr(
        "*",
        f"max(IF(quoted OR depth != 0, NULL, serial)) OVER ({_BLOCK_WINDOW}) AS start",
    )
    finished_expr = "any(is_last OR int(quoted) = flips AND depth + change = 0)"
    segments_df = aggregate(
        states_df, [*_BLOCK_KEYS, "start"], **agg_exprs, finished=finished_expr
    ).selectExpr(
        "*", "IF(start IS NULL, NULL, struct(block, start AS serial)) AS place"
    )
    partial_df = segments_df.where("place IS NULL OR NOT finished").selectExpr(
        *(*_BLOCK_KEYS, "start AS serial", "record AS piece", "is_first", "is_last"),
        f"max(place) OVER ({_FILE_WINDOW}, start) AS place",
    )
    complete_df = segments_df.where("place IS NOT NULL AND finished").select(
        "file", "place", *agg_exprs
    )
    return complete_df.union(aggregate(partial_df, ["file", "place"], **agg_exprs))
