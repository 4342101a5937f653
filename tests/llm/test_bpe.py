import os
import sys
import unicodedata
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bpe, queries
from rollcall.llm.batches import Ragged
from rollcall.llm.chunks import ChunkEncoder, coalesce_chunks
from tests.llm.documents import EDGE_CASE_ROWS
from tests.support import bag, read_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,!'0aséß東🙂",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)
repeated_char_texts = st.builds(
    lambda char, count: char * count, st.sampled_from("a0=. \n"), st.integers(0, 200)
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(vocabulary) -> ChunkEncoder:
    """Return an encoder whose cache is small enough to fill up and reset many times."""
    return ChunkEncoder(vocabulary.encode, cache_bytes=3000)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    texts=st.lists(
        edge_case_texts | repeated_char_texts | st.text(max_size=30), max_size=8
    )
)
def test_encoding_matches_reference_tokenizer(vocabulary, encoder, tokenizer, texts):
    ((_, ids),) = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_arrow().to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_new_unicode_letters_and_digits_match_reference_tokenizer(
    vocabulary, tokenizer
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    new_chars = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    # After a letter or digit, 's is one token. Other characters are grouped with the apostrophe.
    texts = [f"{char}'s" for char in [*new_chars, *map(chr, range(0x400))]]
    expected = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    assert vocabulary.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@settings(deadline=None)
@given(chunks=st.lists(edge_case_texts.filter(bool), max_size=8))
def test_coalescing_chunks_preserves_tokens(tokenizer, chunks):
    def encode_all(texts: list[str]) -> list[int]:
        return [token for text in texts for token in tokenizer.encode(text).ids]

    assert encode_all(coalesce_chunks(pa.array(chunks, pa.string()), 5)) == encode_all(
        chunks
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_256), max_size=12))
def test_decoding_invalid_utf8_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoded = vocabulary.decode(Ragged.from_lists([ids])).to_pylist()
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, sample_folder, tokenizer
):
    expected = Counter()
    for row in read_table(sample_folder, "documents"):
        ids = np.array(tokenizer.encode(row["text"]).ids, "<u4")
        digests = sha256(ids).hexdigest(), sha256(row["text"].encode()).hexdigest()
        expected[row["doc_id"], len(ids), *digests] += 1
    assert bag(queries.bpe_round_trip(spark, sample_folder)) == expected


def test_round_trip_preserves_edge_case_rows(odd_docs, no_docs, vocabulary, tokenizer):
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row.ids == tokenizer.encode(row.text or "").ids for row in rows)
    assert all(row.decoded == (row.text or "") for row in rows)
    assert bpe.encode_and_decode(no_docs, vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [([64, None, -1, 99_999, 65],), (None,)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()] == [
        "ab",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
