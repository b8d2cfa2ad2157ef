"""Normalize names, search terms and free text."""

import string
import unicodedata
from functools import cache

from careerrank.functions.literals import literal

# Generational suffixes, which the providers append inconsistently.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")

_IGNORED_IN_NAMES = r"[\p{Mn}.'-]"
_SIMPLE_NAME_PATTERN = (
    rf"\A[A-Za-z]++ [A-Za-z]{{{max(map(len, NAME_SUFFIXES)) + 1},}}+\z"
)

# A Hangul syllable's code point encodes its leading consonant, vowel and trailing consonant (the three jamo ranges).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_JAMO = (range(0x1100, 0x1113), range(0x1161, 0x1176), range(0x11A8, 0x11C3))
_PLANES_WITH_DECOMPOSITIONS = 3


def replace_pattern(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return replace_pattern(text, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z")


def name_key(name: str) -> str:
    """Build a normalized join key for matching different spellings of a name.

    The key ignores accents in any script, periods, apostrophes, hyphens, case, one generational suffix
    and middle initials. Most names are two ASCII words and take a fast path that only lowercases them.
    """
    unaccented = (
        f"IF(octet_length({name}) = length({name}), {name}, {_strip_accents(name)})"
    )
    normalized = f"lower({replace_pattern(unaccented, _IGNORED_IN_NAMES)})"
    without_suffix = replace_pattern(
        normalized, rf"(?<!\s)\s++(?:{'|'.join(NAME_SUFFIXES)})\z"
    )
    without_initials = replace_pattern(without_suffix, r"\s[a-z]\s", " ")
    return f"IF({name} RLIKE {literal(_SIMPLE_NAME_PATTERN)}, lower({name}), {without_initials})"


def normalize_search_text(text: str) -> str:
    """Lowercase text for search, preserving accents and treating NULL as an empty string."""
    return f"lower(coalesce({text}, ''))"


def normalize_ascii_words(text: str) -> str:
    """Normalize text to lowercase ASCII alphanumeric tokens separated by single spaces."""
    space_separated = replace_pattern(text, "[^A-Za-z0-9]+", " ")
    return f"translate(trim({space_separated}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_decode(text: str) -> str:
    """Decode ``+`` and percent escapes as a browser does, leaving malformed escapes unchanged."""
    escaped = replace_pattern(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return f"url_decode({escaped})"


def parse_double(text: str) -> str:
    """Parse decimal or scientific notation as a double. Any other input yields NULL.

    A cast alone would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    pattern = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    return f"IF({text} RLIKE {literal(pattern)}, try_cast({text} AS double), NULL)"


def _strip_accents(text: str) -> str:
    """Replace each character with its canonical decomposition (NFD), excluding nonspacing marks.

    Spark SQL has no Unicode decomposition, and calling into Java would block predicate pushdown.
    Nearly all characters map to a single letter, which ``translate`` handles; the rest are expanded first.
    """
    single_char_map, multi_char_map = _build_decomposition_maps()
    leading, vowels, trailing = (
        literal("".join(map(chr, code_points))) for code_points in _JAMO
    )
    syllable_index = f"(ascii(c) - {_HANGUL_SYLLABLES.start})"
    trailing_count = len(_JAMO[2]) + 1
    hangul_expr = (
        f"concat(substr({leading}, {syllable_index} DIV {len(_JAMO[1]) * trailing_count} + 1, 1), "
        f"substr({vowels}, {syllable_index} DIV {trailing_count} % {len(_JAMO[1])} + 1, 1), "
        f"substr({trailing}, {syllable_index} % {trailing_count}, least({syllable_index} % {trailing_count}, 1)))"
    )
    map_entries = ",".join(
        f"{character}:{base_chars}" for character, base_chars in multi_char_map.items()
    )
    lookup_expr = f"coalesce(str_to_map({literal(map_entries)})[c], c)"
    decompose_expr = f"IF({syllable_index} BETWEEN 0 AND {len(_HANGUL_SYLLABLES) - 1}, {hangul_expr}, {lookup_expr})"
    multi_char_pattern = literal(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}{''.join(multi_char_map)}]"
    )
    expanded = f"IF({text} RLIKE {multi_char_pattern}, array_join(transform(split({text}, ''), c -> {decompose_expr}), ''), {text})"
    return f"translate({expanded}, {literal(''.join(single_char_map))}, {literal(''.join(single_char_map.values()))})"


@cache
def _build_decomposition_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character decomposition maps, excluding nonspacing marks.

    Hangul syllables are decomposed arithmetically instead: listing them all in a regex overflows the JVM stack.
    """
    single_char_map, multi_char_map = {}, {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(_PLANES_WITH_DECOMPOSITIONS << 16))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base_chars = "".join(
            part for part in decomposed if unicodedata.category(part) != "Mn"
        )
        if (
            base_chars not in ("", character)
            and ord(character) not in _HANGUL_SYLLABLES
        ):
            (single_char_map if len(base_chars) == 1 else multi_char_map)[
                character
            ] = base_chars
    return single_char_map, multi_char_map
