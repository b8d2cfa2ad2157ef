"""Write and read a corpus as compressed token ids.

A dataset directory contains ``planes``-format files under ``ids`` and a Parquet ``manifest`` that lists
them. Each task attempt writes uniquely named files, and Spark commits the file names from only one
attempt. A lost executor may therefore leave orphaned files, but the manifest never lists them.
"""

import math
from collections.abc import Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from careerrank.llm import corpus
from careerrank.llm.batches import (
    cast_text_to_binary,
    rebatch_by_bytes,
    balanced_ranges,
    sizes_to_offsets,
)
from careerrank.llm.encoding import BATCH_BYTES, Encoder, SharedEncoder
from careerrank.llm.planes import (
    DOCUMENT_DTYPE,
    TOKEN_ID_DTYPE,
    Layout,
    PlaneReader,
    PlaneWriter,
)
from careerrank.operators.joins import repartition_for_fanout
from careerrank.sources import files
from careerrank.sources.files import get_arrow_filesystem
from careerrank.sources.scratch import materialize

BLOCK_IDS = 1 << 17
FILE_IDS = 1 << 27


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
    compression_level: int = 3,
    shuffle_seed: int | None = None,
) -> None:
    """Tokenize each full text, append ``eos_token_id``, and write the ids to a new ``output_dir`` in ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A file is closed once it reaches ``file_ids``
    tokens, and documents never span files. A NULL or empty text produces only the EOS token. Duplicate rows
    are all written, rows with the same ``doc_id`` are ordered by content hash, and NULL ids sort last.
    Texts are shuffled once and tokenized as they stream out of the sort.

    If ``shuffle_seed`` is set, rows are instead ordered by a hash of their id and input position, so
    that copies of a document upsampled by data mixing are not adjacent during training.
    """
    spark = docs.sparkSession
    if plane_bits not in (1, 8):
        raise ValueError("A plane has 1 or 8 bits of each id.")
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files.")
    encoder = SharedEncoder(spark, tokenizer_path)
    ids_uri = files.get_qualified_uri(spark, f"{output_dir}/ids")
    layout = Layout(
        block_ids,
        math.ceil(max(encoder.size - 1, eos_token_id).bit_length() / 8),
        plane_bits,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id = (
            get_arrow_filesystem(ids_uri),
            TaskContext.get().partitionId(),
        )
        encoded = (
            _encode(batch, encoder.get(), eos_token_id)
            for batch in rebatch_by_bytes(batches, BATCH_BYTES)
        )
        file_counter = count()
        for first_batch in encoded:
            file_name = (
                f"{partition_id:07d}-{next(file_counter):05d}-{uuid4().hex}.planes"
            )
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                writer = PlaneWriter(sink, layout, compression_level)
                for documents, token_ids in chain([first_batch], encoded):
                    writer.append(documents, token_ids)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_docs": [writer.n_documents],
                    "n_tokens": [writer.n_ids],
                }
            )

    if shuffle_seed is None:
        texts = corpus.keyed_texts(docs)
        sort_cols = [asc_nulls_last("doc_id"), "row_hash"]
    else:
        shuffle_key = xxhash64(
            lit(shuffle_seed), docs["doc_id"], monotonically_increasing_id()
        )
        texts = corpus.texts(docs, shuffle_key.alias("draw"))
        sort_cols = ["draw"]
    sorted_texts = (
        cast_text_to_binary(texts)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    written_files = materialize(
        sorted_texts.mapInArrow(
            write_partition, "file string, n_docs bigint, n_tokens bigint"
        )
    )
    manifest = written_files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and token ``ids``.

    The ids include the EOS token and are packed as little-endian unsigned 32-bit integers in a binary column.
    """
    ids_uri = files.get_qualified_uri(spark, f"{input_dir}/ids")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_arrow_filesystem(ids_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _documents(PlaneReader(source), entry["start"])

    manifest = repartition_for_fanout(
        spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode(
    batch: pa.RecordBatch, encoder: Encoder, eos_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, lengths = encoder.encode(batch["text"])
    documents = np.zeros(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths + 1
    return documents, np.insert(
        token_ids.astype(TOKEN_ID_DTYPE), np.cumsum(lengths), eos_token_id
    )


def _documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    token_offsets = sizes_to_offsets(reader.documents["n_tokens"])
    for start, end in balanced_ranges(
        reader.documents["n_tokens"] * TOKEN_ID_DTYPE.itemsize, BATCH_BYTES
    ):
        documents = reader.documents[start:end]
        token_ids = reader.ids(int(token_offsets[start]), int(token_offsets[end]))
        byte_offsets = (
            (token_offsets[start : end + 1] - token_offsets[start])
            * TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": file_start + token_offsets[start:end],
                "n_tokens": documents["n_tokens"].copy(),
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    end - start,
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
                ),
            }
        )
