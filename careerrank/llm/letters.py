"""Word segmentation of text batches into NumPy arrays, for word-level scoring models."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from careerrank.llm.batches import sizes_to_offsets

# The Unicode blocks of each script. A mixed-script word is assigned whichever of its scripts is listed last.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}
_MARK, _OTHER_LETTER, _FIRST_SCRIPT = 1, 2, 3
SCRIPT_CODES = _FIRST_SCRIPT + len(SCRIPT_RANGES)
_SCRIPT_SHIFT = 24
_PLANES_WITH_LETTERS = 4


@cache
def letter_table() -> np.ndarray:
    """Build a code point lookup table with the script code in the high bits and the lowercase form in the low bits.

    Code points that are neither letters nor combining marks map to 0.
    """
    characters = list(map(chr, range(_PLANES_WITH_LETTERS << 16)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(len(characters), _OTHER_LETTER, np.uint32)
    for code, ranges in enumerate(SCRIPT_RANGES.values(), _FIRST_SCRIPT):
        for first, last in ranges:
            scripts[first : last + 1] = code
    scripts[categories == "M"] = _MARK
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return np.where(
        np.isin(categories, ("L", "M")),
        scripts << _SCRIPT_SHIFT | lowercase,
        np.uint32(0),
    )


class Words:
    """Word segmentation of texts concatenated with a newline around each. A word is a run of letters and their marks.

    Per character, ``points`` holds the code point and ``letters`` the lowercase letter or 0. Per word,
    ``starts`` and ``ends`` hold its offsets, ``scripts`` its script code and ``owners`` the index of its text.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        self.text_count = len(decoded)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in decoded]) + 1
        self.points = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        packed_codes = table.take(self.points, mode="clip")
        self.letters = packed_codes & ((1 << _SCRIPT_SHIFT) - 1)
        boundaries = np.flatnonzero(np.diff(packed_codes != 0)) + 1
        scripts = np.maximum.reduceat(packed_codes, boundaries[::2]) >> _SCRIPT_SHIFT
        has_letter = scripts > _MARK
        self.starts = boundaries[::2][has_letter]
        self.ends = boundaries[1::2][has_letter]
        self.scripts = scripts[has_letter]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(self.text_count), self.counts)

    def spans(
        self,
        first_words: np.ndarray,
        last_words: np.ndarray,
        **extra_fields: np.ndarray | pa.Array
    ) -> pa.StructArray:
        """Convert word ranges to zero-based ``start`` and exclusive ``end`` code point offsets within each text."""
        text_offsets = self.text_starts[self.owners[first_words]]
        fields = {
            "start": self.starts[first_words] - text_offsets,
            "end": self.ends[last_words] - text_offsets,
        } | extra_fields
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
