import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall import session
from rollcall.llm import pfor, queries
from rollcall.llm.batches import Ragged, lengths_to_offsets
from rollcall.llm.token_files import read_token_files, write_token_files
from tests.llm.documents import EDGE_CASE_ROWS
from tests.support import read_table

SMALL_BATCH_MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 32), min_size=1, max_size=6),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pack_unpack_round_trips_any_bit_width(bit_widths, percentile):
    rng = np.random.default_rng(len(bit_widths))
    blocks = np.array(
        [rng.integers(1 << width, size=pfor.BLOCK_SIZE) for width in bit_widths],
        np.uint32,
    )
    blocks[1::2, ::37] = 2**32 - 1
    assert (pfor.unpack(pfor.pack(blocks, percentile)) == blocks).all()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    block = np.array([[1000, 1001, 1002, 1003] * 64], np.uint32)
    block[0, 4] = 1000 + (0x1234 << 2)
    header = (1000).to_bytes(4, "little") + bytes([2, 2, 1, 0])
    low_bits = bytes([0b11100100] * 64)
    exceptions = bytes([4, 0x34, 0x12])
    assert pfor.pack(block, 90).values.tobytes() == header + low_bits + exceptions


def test_reader_supports_random_access_via_index():
    token_ids = np.random.default_rng(0).zipf(1.5, 1000).astype(np.uint32)
    stream = io.BytesIO()
    writer = pfor.TokenFileWriter(stream, 90)
    writer.append(
        pa.array([7, None]),
        Ragged(token_ids[:300], lengths_to_offsets(np.array([1, 299]))),
    )
    writer.append(
        pa.array([9]), Ragged(token_ids[300:], lengths_to_offsets(np.array([700])))
    )
    writer.finish()

    reader = pfor.TokenFileReader(stream)
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [7, None, 9],
        [0, 1, 300, 1000],
    )
    for start, stop in (0, 1000), (255, 257), (256, 512), (999, 1000), (512, 512):
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        pfor.TokenFileReader(io.BytesIO(stream.getvalue()[:-1]))


def test_sample_corpus_round_trips_in_order(spark, sample_folder, tokenizer):
    expected, offset = [], 0
    for row in sorted(
        read_table(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(queries.token_file_contents(spark, sample_folder).collect()) == expected
    )


def test_edge_case_rows_round_trip_across_files_ignoring_failed_task_output(
    spark, odd_docs, tokenizer, tmp_path
):
    output_dir = tmp_path / "token files"
    output_dir.mkdir()
    (output_dir / "tokens-000000-0000-lost.pfor").write_bytes(b"half written")
    with session.settings(spark, SMALL_BATCH_MULTI_TASK_CONF):
        write_token_files(
            odd_docs,
            str(output_dir),
            queries.resolve_tokenizer_path(),
            7,
            tokens_per_file=1,
        )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert len(list(output_dir.glob("*.pfor"))) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -11,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        8,
        2**62,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 7)
        for doc_id, text in EDGE_CASE_ROWS
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            odd_docs, str(output_dir), queries.resolve_tokenizer_path(), 7
        )


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), queries.resolve_tokenizer_path(), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
