"""Count tokens per document without storing the token ids."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careerrank.llm import corpus
from careerrank.llm.batches import map_texts
from careerrank.llm.encoding import BATCH_BYTES, SharedEncoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` for each row's full text, using the vocabulary file at ``tokenizer_path``.

    Texts are encoded in batches of about ``batch_bytes``, with longer texts split at safe boundaries,
    and only lengths are returned to Spark. No special tokens are added; any that appear literally in a text
    get the tokenizer library's default handling. NULL and empty texts count as 0, and duplicate rows are
    preserved. No shuffle is required.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, batch_bytes)
    return map_texts(
        corpus.texts(docs),
        lambda texts: (pc.binary_length(texts), encoder.get().count(texts)),
        "n_bytes bigint, n_tokens bigint",
        batch_bytes,
    )
