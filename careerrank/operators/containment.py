"""Substring and phrase matching as equi-joins, avoiding a cross join of terms and texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from careerrank.functions.literals import literal_list
from careerrank.operators.joins import (
    broadcast_if_small,
    lookup,
    repartition_for_fanout,
)

KEY_CHARACTERS = 32


def substring_join(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Join each row to every ``term`` that is a literal substring of its non-null ``text_col``.

    Distinct texts are exploded into character n-grams, only for the term lengths present, and joined to
    the terms. A term longer than ``KEY_CHARACTERS`` is joined on a prefix of that length and then
    verified in full. ``terms`` must be distinct; both inputs are read several times.
    """
    keyed_terms = terms.selectExpr("term", f"left(term, {KEY_CHARACTERS}) AS _piece")
    lengths = keyed_terms.selectExpr("collect_set(length(_piece))").first()[0] or [0]
    ngrams = (
        repartition_for_fanout(df.selectExpr(f"{text_col} AS _text").distinct())
        .selectExpr("_text", "md5(_text) AS _text_id")
        .selectExpr("*", f"explode(array({literal_list(lengths)})) AS _size")
        .where("_size <= length(_text)")
        .selectExpr(
            "*",
            "explode(sequence(1, IF(_size = 0, 1, length(_text) - _size + 1))) AS _start",
        )
        .selectExpr("_text_id", "substr(_text, _start, _size) AS _piece")
    )
    hits = (
        lookup(ngrams, broadcast_if_small(keyed_terms), ["_piece"], "inner")
        .select("_text_id", "term")
        .distinct()
    )
    candidates = lookup(
        df.selectExpr("*", f"md5({text_col}) AS _text_id"), hits, ["_text_id"], "inner"
    )
    return candidates.where(f"contains({text_col}, term)").drop("_text_id")


def phrase_join(texts: DataFrame, key: str, phrases: DataFrame) -> DataFrame:
    """Return the text's ``key`` and the matching ``phrases`` row for each occurrence of a phrase in a text.

    ``texts`` needs a ``words`` array. ``phrases`` needs a non-empty ``phrase`` of words separated by single spaces,
    and is read several times. Texts are exploded into word n-grams, only for the phrase lengths present.
    """
    lengths = phrases.selectExpr("collect_set(size(split(phrase, ' ')))").scalar()
    ngrams = (
        texts.select(key, "words", explode(lengths).alias("_size"))
        .where("_size <= size(words)")
        .selectExpr("*", "explode(sequence(1, size(words) - _size + 1)) AS _start")
        .selectExpr(key, "array_join(slice(words, _start, _size), ' ') AS phrase")
    )
    return lookup(ngrams, broadcast_if_small(phrases), ["phrase"], "inner")
