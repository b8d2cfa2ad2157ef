"""Distributed reads and writes of single JSON documents of any size: arrays of records or objects of strings."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careerrank.functions.literals import literal
from careerrank.operators.joins import aggregate
from careerrank.operators.numbering import number_rows
from careerrank.session import register_module_by_value
from careerrank.sources import files
from careerrank.sources.records import RecordSyntax, read_records
from careerrank.sources.schemas import Table

register_module_by_value(__name__)

_ARRAY_SYNTAX = RecordSyntax("}", brackets="{}", escape=r"(?s)\\.")
_OBJECT_SYNTAX = RecordSyntax('",', escape=r"(?s)\\.")

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ENTRY_PATTERN = rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
_STRICT_READ_OPTIONS = "map('mode', 'FAILFAST', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_ASCII_WRITE_OPTIONS = (
    "map('writeNonAsciiCharacterAsCodePoint', 'true', 'ignoreNullFields', 'false')"
)

_MEMBER_SEPARATOR = ",\n"
_COPY_BUFFER_BYTES = 1 << 20


def read_array(
    spark: SparkSession, path: str, table: Table, position: str | None = None
) -> DataFrame:
    """Read a compact or indented JSON array of objects. ``position`` optionally names a 1-based index column.

    Missing fields are NULL and unknown fields are ignored. Fails if the file is missing or is not a single valid
    array of objects matching the table schema. Multiple files are read as one array, ordered by file name.
    """
    records_df = _read_json_records(spark, path, _ARRAY_SYNTAX)
    opening = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}"
    separator = rf"\A{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}"
    closing = rf"\]{_WHITESPACE_PATTERN}\z"
    patterns = (
        opening + closing,
        rf"\A{_WHITESPACE_PATTERN}{closing}",
        opening + r"\{",
        separator + r"\{",
    )
    element_expr = f"from_json(substr(record, instr(record, '{{')), {literal(table.schema)}, {_STRICT_READ_OPTIONS}) AS element"
    is_valid_expr = _case_by_position_expr(
        *(f"record RLIKE {literal(pattern)}" for pattern in patterns)
    )
    elements_df = records_df.where(
        f"IF({is_valid_expr}, NOT is_last, {_malformed_error_expr('array of objects')})"
    )
    if not position:
        return elements_df.selectExpr(element_expr).select("element.*")
    return number_rows(
        elements_df, ["file", "place"], position, keep=[element_expr]
    ).selectExpr(position, "element.*")


def read_object(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the keys and string values of a compact or indented JSON object into the table's two columns.

    Duplicate keys resolve to their last value, and keys that resolve to null are dropped. Fails if the file is missing
    or is not a single valid object of strings. Input is splittable only where a comma directly follows a string.
    """
    entries_pattern = rf"{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+"
    opening = rf"\A{_WHITESPACE_PATTERN}\{{"
    closing = rf"\}}{_WHITESPACE_PATTERN}\z"
    patterns = (
        rf"{opening}({entries_pattern}|{_WHITESPACE_PATTERN}){closing}",
        rf"\A({entries_pattern}){closing}",
        rf"{opening}({entries_pattern}),\z",
        rf"\A({entries_pattern}),\z",
    )
    entries_expr = _case_by_position_expr(
        *(
            f"get(regexp_extract_all(record, {literal(pattern)}), 0)"
            for pattern in patterns
        )
    )
    object_expr = f"concat('{{', coalesce({entries_expr}, {_malformed_error_expr('object of texts')}), '}}')"
    entries_df = _read_json_records(spark, path, _OBJECT_SYNTAX).selectExpr(
        "file",
        "place",
        f"posexplode_outer(from_json({object_expr}, 'map<string, string>', {_STRICT_READ_OPTIONS}))",
    )
    return (
        aggregate(entries_df, ["key"], value="max_by(value, struct(file, place, pos))")
        .dropna()
        .toDF(*table.columns)
    )


def _read_json_records(
    spark: SparkSession, path: str, syntax: RecordSyntax
) -> DataFrame:
    if spark.read.text(path, lineSep=syntax.separator).isEmpty():
        raise ValueError(f"MALFORMED file {path}: it is empty")
    return read_records(spark, path, syntax)


def _case_by_position_expr(only: str, last: str, first: str, other: str) -> str:
    return f"IF(is_last, IF(is_first, {only}, {last}), IF(is_first, {first}, {other}))"


def _malformed_error_expr(expected: str) -> str:
    return f"raise_error(concat('MALFORMED file ', file, ': no JSON {expected} at ', left(record, 60)))"


class StagedDocument(NamedTuple):
    """A fully staged document. ``members`` is its member count; ``publish`` atomically replaces the target file."""

    members: int
    publish: Callable[[], None]


def serialize_array_members(rows: DataFrame) -> DataFrame:
    """Serialize each row as an ASCII-only JSON object with explicit nulls."""
    return rows.selectExpr(f"to_json(struct(*), {_ASCII_WRITE_OPTIONS})")


def serialize_object_members(entries_df: DataFrame) -> DataFrame:
    """Serialize each key-value row as an ASCII-only JSON object member."""
    json_df = entries_df.selectExpr(
        f"to_json(map({', '.join(entries_df.columns)}), {_ASCII_WRITE_OPTIONS}) AS entry"
    )
    return json_df.selectExpr("substr(entry, 2, length(entry) - 2)")


@contextmanager
def drafted(members: DataFrame, brackets: str, path: str) -> Iterator[StagedDocument]:
    """Stage ``members``, in order and enclosed in ``brackets``, as one uncompressed file hidden until published.

    Tasks write regular part files, whose sizes determine their offsets. On a mounted file system, the parts are
    then copied in parallel. Other storage allows only one writer per file, so the parts are streamed sequentially.
    """
    spark = members.sparkSession
    folder = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with files.short_lived_folder(spark, folder):
        members.write.text(
            f"{folder}/parts", compression="none", lineSep=_MEMBER_SEPARATOR
        )
        part_files = sorted(
            files.list_files(spark, f"{folder}/parts"),
            key=lambda part: int(part.name.split("-")[1]),
        )
        part_sizes = {
            f"{folder}/parts/{part.name}": part.size for part in part_files if part.size
        }
        head, tail = brackets.encode(), b""
        if part_sizes:
            part_sizes[next(reversed(part_sizes))] -= len(_MEMBER_SEPARATOR)
            head, tail = f"{brackets[0]}\n".encode(), f"\n{brackets[1]}\n".encode()
        assemble = (
            _assemble_in_place if _mounted(spark, folder) else _assemble_as_stream
        )
        publish = assemble(spark, head, part_sizes, tail, f"{folder}/document", path)
        yield StagedDocument(spark.read.text(f"{folder}/parts").count(), publish)


def _mounted(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    parsed_uri = urlsplit(files.get_qualified_uri(spark, path))
    return unquote(parsed_uri.path) if parsed_uri.scheme == "file" else None


def _assemble_in_place(
    spark: SparkSession,
    head: bytes,
    parts: dict[str, int],
    tail: bytes,
    draft: str,
    target: str,
) -> Callable[[], None]:
    *offsets, tail_offset = accumulate(parts.values(), initial=len(head))
    draft = _mounted(spark, draft)
    part_paths = [_mounted(spark, part_path) for part_path in parts]
    with open(draft, "xb") as sink:
        sink.write(head)
        sink.seek(tail_offset)
        sink.write(tail)
    if copies := list(zip(part_paths, parts.values(), offsets)):
        tasks_df = spark.range(len(copies), numPartitions=len(copies))
        tasks_df.mapInArrow(
            partial(_copy_parts, copies, draft), tasks_df.schema
        ).collect()
    return partial(os.replace, draft, _mounted(spark, target))


def _copy_parts(
    copies: Sequence[tuple[str, int, int]],
    draft: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Copy part files to fixed offsets in the staged file, so task retries are idempotent."""
    for batch in batches:
        for part_path, size, offset in (
            copies[index] for index in batch["id"].to_pylist()
        ):
            with open(part_path, "rb") as source, open(draft, "r+b") as sink:
                sink.seek(offset)
                for bytes_copied in range(0, size, _COPY_BUFFER_BYTES):
                    sink.write(
                        source.read(min(size - bytes_copied, _COPY_BUFFER_BYTES))
                    )
        yield batch


def _assemble_as_stream(
    spark: SparkSession,
    head: bytes,
    parts: dict[str, int],
    tail: bytes,
    draft: str,
    target: str,
) -> Callable[[], None]:
    files.concatenate_files(spark, head, parts, tail, draft)
    return partial(files.put_in_place, spark, draft, target)
