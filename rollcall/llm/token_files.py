"""Write a tokenised corpus to binary files sorted by document id, and read it back as a DataFrame.

Each task writes uniquely named files and returns one row per file. Spark commits these rows as the
directory's manifest. Readers only open files listed in the manifest, so orphan files from failed or
retried tasks are never read. The directory must be on a file system supported by ``pyarrow.fs``.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.batches import Ragged, lengths_to_offsets, iter_batch_slices
from rollcall.llm.chunks import (
    ChunkEncoder,
    validate_byte_level_tokenizer,
    coalesce_chunks,
)
from rollcall.llm.corpus import (
    ARROW_BATCH_BYTES,
    configure_for_text,
    cache_per_worker,
    sanitized_text,
)
from rollcall.llm.ordering import add_prefix_sums
from rollcall.llm.pfor import TokenFileReader, TokenFileWriter
from rollcall.sources.scratch import materialize
from rollcall.sources.storage import Location

MANIFEST = "manifest"
CHUNKS_PER_CALL = 256
TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenise each text, append ``eos_token_id``, and write the token ids to a new directory.

    Documents are sorted by ``doc_id`` (nulls first), then by text hash. Duplicate rows are
    preserved, and a null or empty text produces only the EOS token. The writer rolls over to a new
    file after the batch that reaches ``tokens_per_file``, so no document spans two files.
    """
    spark = configure_for_text(docs.sparkSession)
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    target = Location(spark, output_dir)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    get_encoder = cache_per_worker(
        spark, ChunkEncoder(_HuggingFaceEncoder(tokenizer_path).encode_chunks)
    )
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = _encode_batches(batches, get_encoder(), eos_token_id)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:06}-{file_index:04}-{uuid4().hex}.pfor"
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for doc_ids, token_ids in chain([first_batch], encoded_batches):
                    writer.append(doc_ids, token_ids)
                    if writer.tokens >= tokens_per_file:
                        break
                writer.finish()
            entry = {
                "task": partition_id,
                "number": file_index,
                "file": file_name,
                "tokens": writer.tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    written_files = materialize(
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write_partition, "task long, number long, file string, tokens long")
    )
    manifest = add_prefix_sums(written_files, ["task", "number"], start=F.col("tokens"))
    manifest.select("file", "start", "tokens").write.parquet((target / MANIFEST).path)


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    source = Location(spark, input_dir)
    uri = source.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _documents(TokenFileReader(stream), entry["start"], packed)

    manifest = spark.read.parquet((source / MANIFEST).path)
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


class _HuggingFaceEncoder:
    """Adapter for a byte-level tokenizer from the Hugging Face ``tokenizers`` library."""

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        validate_byte_level_tokenizer(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.array(
            [byte_lengths.get(i, 0) for i in range(max(byte_lengths) + 1)]
        )

    def encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Return the token ids of each chunk.

        Per-call overhead exceeds the cost of encoding a chunk, so chunks are coalesced and the
        resulting ids are split back up by byte offset.
        """
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in coalesce_chunks(chunks, CHUNKS_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[token_ids])
        return Ragged(
            token_ids, byte_offsets.searchsorted(Ragged.from_bytes(chunks).bounds)
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, eos_token_id: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield ``(doc_ids, token_ids)`` batches, with the EOS token appended to each document."""
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], ARROW_BATCH_BYTES)
    ):
        for doc_slice, token_ids in encoder.encode(docs["text"]):
            ids_with_eos = np.insert(
                token_ids.values, token_ids.bounds[1:], eos_token_id
            )
            yield docs["doc_id"][doc_slice], Ragged(
                ids_with_eos, lengths_to_offsets(token_ids.lengths() + 1)
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _documents(
    reader: TokenFileReader, file_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    start_doc = 0
    while start_doc < len(reader.doc_ids):
        start_token = reader.bounds[start_doc]
        end_doc = min(
            int(reader.bounds.searchsorted(start_token + TOKENS_PER_BATCH)),
            len(reader.doc_ids),
        )
        values = reader.ids(start_token, reader.bounds[end_doc])
        offsets = reader.bounds[start_doc : end_doc + 1] - start_token
        if packed:
            token_ids = Ragged(values.astype("<u4"), 4 * offsets).to_binary()
        else:
            token_ids = Ragged(values.view(np.int32), offsets).to_arrow()
        columns = [
            reader.doc_ids[start_doc:end_doc],
            file_offset + reader.bounds[start_doc:end_doc],
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])
        start_doc = end_doc
