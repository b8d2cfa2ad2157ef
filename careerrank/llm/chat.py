"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from careerrank.functions.literals import literal
from careerrank.functions.text import replace_pattern
from careerrank.operators.joins import (
    aggregate,
    broadcast_if_small,
    lookup,
    repartition_for_fanout,
    union_all,
)
from careerrank.operators.numbering import number_rows
from careerrank.sources.scratch import materialize

# A turn is serialized as TURN_START, its role, a newline, its text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

BLOCK_TURNS = 256


def expand_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = True,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Return one row per ``trained_role`` turn: ``conv_id``, ``n_turns``, the ``text`` so far and its loss mask.

    The mask covers only the text of that reply: ``loss_length`` code points from the zero-based offset
    ``loss_start``. With ``keep_unanswered``, a conversation that ends with another role's turn gets a
    final example with a NULL mask, so that no turn is lost.

    Rows are ordered by ``turn`` (NULLs last), with ties broken by role and text. A NULL role or text is
    treated as empty, duplicate rows are separate turns, NULL is a valid ``conv_id``, and other columns are ignored.

    A conversation of up to ``block_turns`` turns is shuffled once, before it is exploded into examples.
    Longer ones are split into blocks of that size to distribute their examples across tasks. For each
    conversation or block, a task collects at most the text up to its last turn.
    """
    return union_all(expand_in_parts(turns, trained_role, keep_unanswered, block_turns))


def expand_in_parts(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = True,
    block_turns: int = BLOCK_TURNS,
) -> list[DataFrame]:
    """Return the rows of ``expand_examples`` as separate DataFrames for short and, if any, long conversations.

    The first is partitioned by ``conv_id`` and, unlike their union, can be grouped by it without a shuffle.
    """
    normalized = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    long_convs = materialize(
        aggregate(normalized, ["conv_id"], all_turns="count(*)").where(
            f"all_turns > {block_turns:d}"
        )
    )
    if long_convs.isEmpty():
        return [_expand_by_conversation(normalized, trained_role, keep_unanswered)]
    with_counts = lookup(normalized, broadcast_if_small(long_convs), ["conv_id"])
    return [
        _expand_by_conversation(
            with_counts.where("all_turns IS NULL"), trained_role, keep_unanswered
        ),
        _expand_by_block(
            with_counts.where("all_turns IS NOT NULL"),
            trained_role,
            keep_unanswered,
            block_turns,
        ),
    ]


def _expand_by_conversation(
    turns: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    turn_number = "count(*) OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)"
    numbered = turns.repartition("conv_id").selectExpr("*", f"{turn_number} AS n_turns")
    return _slice_examples(
        _build_transcripts(
            numbered, ["conv_id"], "size(turns)", trained_role, keep_unanswered
        )
    )


def _expand_by_block(
    turns: DataFrame, trained_role: str, keep_unanswered: bool, block_turns: int
) -> DataFrame:
    # The serial is a tiebreaker that lets the sort split runs of identical turns. The struct makes joins null-safe.
    materialized = materialize(
        turns.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    order = [asc_nulls_last("turn"), "role", "text", "serial"]
    numbered = number_rows(
        materialized, order, "n_turns", within=["conv_id"]
    ).selectExpr(
        "*",
        "struct(conv_id) AS conversation",
        f"(n_turns - 1) DIV {block_turns:d} AS block",
    )
    keys = ["conversation", "block"]
    blocks = materialize(
        _build_transcripts(
            numbered, [*keys, "all_turns"], "all_turns", trained_role, keep_unanswered
        )
    )
    required_blocks = repartition_for_fanout(
        blocks.where("size(ends) > 0").select(*keys), *keys
    ).selectExpr(
        "conversation", "block AS target", "explode(sequence(0, block)) AS block"
    )
    context_blocks = repartition_for_fanout(required_blocks, *keys).join(
        repartition_for_fanout(blocks, *keys).hint("merge"), keys
    )
    context_blocks = context_blocks.selectExpr(
        *keys, "target", "transcript", "IF(block = target, ends, NULL) AS ends"
    )
    transcripts = aggregate(
        repartition_for_fanout(context_blocks, "conversation", "target"),
        ["conversation", "target"],
        transcript="array_join(sort_array(collect_list(struct(block, transcript))).transcript, '')",
        ends="first(ends, true)",
        context_chars="int(sum(IF(block < target, length(transcript), 0)))",
    )
    return _slice_examples(
        transcripts.selectExpr("*", "conversation.conv_id"), "context_chars"
    )


def _build_transcripts(
    numbered: DataFrame,
    keys: list[str],
    last_turn: str,
    trained_role: str,
    keep_unanswered: bool,
) -> DataFrame:
    """Group turns by ``keys`` into a ``transcript`` and the end offsets (``ends``) of its examples."""
    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY n_turns ROWS UNBOUNDED PRECEDING)"
    header = f"concat({literal(TURN_START)}, url_encode(role), '\\n') AS head"
    with_offsets = numbered.selectExpr(
        "*", header, f"{escape('text')} AS body"
    ).selectExpr(
        *keys,
        "n_turns",
        f"concat(head, body, {literal(TURN_END)}) AS written",
        f"IF(role = {literal(trained_role)}, length(body), NULL) AS loss_length",
        f"int(sum(length(head) + length(body) + {len(TURN_END)}) {running_window}) AS stop",
    )
    grouped = aggregate(
        with_offsets,
        keys,
        turns="sort_array(collect_list(struct(n_turns, stop, loss_length, written)))",
    )
    is_end = f"t -> t.loss_length IS NOT NULL OR {keep_unanswered} AND t.n_turns = {last_turn}"
    return grouped.selectExpr(
        *keys,
        "array_join(turns.written, '') AS transcript",
        f"filter(turns, {is_end}) AS ends",
    )


def _slice_examples(transcripts: DataFrame, context_chars: str = "0") -> DataFrame:
    """Return one example per entry in ``ends``, whose offsets start ``context_chars`` into the transcript."""
    return transcripts.selectExpr("* EXCEPT (ends)", "inline(ends)").selectExpr(
        "conv_id",
        "n_turns",
        f"substr(transcript, 1, {context_chars} + stop) AS text",
        f"{context_chars} + stop - {len(TURN_END)} - loss_length AS loss_start",
        "loss_length",
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation using only the texts and loss masks of its examples.

    ``turns`` is parsed from the longest example, ``trained_text`` is the text covered by the masks,
    unescaped and concatenated in order, and ``formatted_chars`` is the total length of all examples.
    """
    masked_text = unescape("substr(text, loss_start + 1, loss_length)")
    grouped = aggregate(
        examples,
        ["conv_id"],
        longest="max_by(text, octet_length(text))",
        replies=f"sort_array(collect_list(struct(loss_start, {masked_text} AS reply)))",
        formatted_chars="sum(length(text))",
        n_examples="count(*)",
    )
    turn_pattern = literal(
        rf"(?s){re.escape(TURN_START)}([^\n]*+)\n(.*?){re.escape(TURN_END)}"
    )
    roles, bodies = (
        f"regexp_extract_all(longest, {turn_pattern}, {group})" for group in (1, 2)
    )
    return grouped.selectExpr(
        "conv_id",
        f"zip_with({roles}, {bodies}, (r, b) -> struct(url_decode(r) AS role, {unescape('b')} AS text)) AS turns",
        "array_join(replies.reply, '') AS trained_text",
        "formatted_chars",
        "n_examples",
    )


def escape(text: str) -> str:
    """Return SQL that escapes control tokens by adding one backslash between ``<`` and ``|``. Other text is unchanged."""
    return replace_pattern(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return replace_pattern(text, r"<\\(\\*+)\|", "<$1|")
