"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row_hash copies size shard slot kept host score fingerprint component_id words position key range row a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, num_words: int = 80, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words, with different text for each seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 9 == 0) for position, word in enumerate(words, 1)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\v\f\r ", "en", "a"),
    (4, "One", None, "b"),
    (5, "two WORDS", "en", None),
    (6, "É\xa0é İ 🏀 \x00 \x1c\x85 語。#*$%&|<> <|endoftext|>", "fr", "é"),
    (7, "a b c\n\na b c\n \n \na b c\r\nd", "en", "a"),
    (8, generate_prose(8, 70_000), "en", "b"),
    (9, "x" * 30_000, "en", "a"),
    (10, generate_prose(10), "en", "a"),
    (10, generate_prose(10), "en", "a"),
    (11, generate_prose(10), "en", "b"),
    (12, generate_prose(12), "en", "a"),
    (12, "12 345 ...", "de", "a"),
    (None, generate_prose(13), "en", "B"),
    (None, generate_prose(14), None, None),
    (-(2**63), generate_prose(15), "en", ""),
    (2**63 - 1, generate_prose(16), "en", "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ID, text and optional language and source, plus extra columns with colliding names."""
    df = create_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    return df.coalesce(2).select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )
