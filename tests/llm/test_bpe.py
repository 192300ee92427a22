import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filequay.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    to_multiset,
    with_conflicting_columns,
)

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    "\n",
    *"<|endoftext|> <|startoftext|> <|END 's 'LL aaa !! é Σ".split(),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def both(name):
    path = get_tokenizer_path(name)
    return bpe.BytePairCodec(json.loads(path.read_text())), Tokenizer.from_file(
        str(path)
    )


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids) == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_latin_character_tokenization_matches_reference(name):
    characters = map(chr, [*range(0x250), *range(0x2010, 0x2028), 0x20AC])
    assert_matches_reference_tokenizer(
        name, [f"a{c}b {c}{c} 1{c}'S{c}" for c in characters]
    )


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
@pytest.mark.parametrize(
    "letters", [ascii_lowercase, "acgt", "日本語の文章ภาษา", "!?-=</>"]
)
def test_long_word_splitting_does_not_affect_merges(name, letters):
    assert_matches_reference_tokenizer(
        name, ["".join(random.Random(0).choices(letters, k=100_000))]
    )


def test_merge_enabling_higher_priority_merge_is_applied_sequentially():
    a, b, ab, aba = range(4)
    table = bpe.MergeTable([(ab, a, aba), (a, b, ab)])
    symbols, sizes = table.merge(
        np.array([a, b, a, b, a, b], np.int32), np.array([4, 2])
    )
    assert (symbols.tolist(), sizes.tolist()) == ([aba, b, ab], [2, 1])


def test_corpus_digests_match_reference(spark, corpus, corpus_sql):
    _, reference = both(WORD_FILE)
    expected = []
    for doc_id, text in corpus_sql("SELECT doc_id, coalesce(text, '') FROM documents"):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(output.encode()).hexdigest() for output in outputs)
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.token_digests(spark, corpus).collect()) == to_multiset(
        expected
    )


def test_byte_level_round_trip_preserves_edge_case_rows(spark, odd_docs, no_docs):
    codec = bpe.load_codec(spark, get_tokenizer_path(BYTE_FILE).as_uri())
    docs = with_conflicting_columns(odd_docs, "token_ids", "decoded")
    rows = bpe.decode_ids(bpe.encode_texts(docs, codec), codec).collect()
    assert [(*row[:3], row.decoded) for row in rows] == [
        (*row, row[1] or "") for row in EDGE_CASE_ROWS
    ]
    assert_colliding_columns_preserved(rows)
    assert bpe.encode_and_decode(no_docs, codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**9, 65],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode_ids(df, both(BYTE_FILE)[0]).collect()
    ] == ["", "ab"]


def test_rejects_unsupported_normalizer():
    tokenizer_config = json.loads(get_tokenizer_path(WORD_FILE).read_text()) | {
        "normalizer": {"type": "Strip"}
    }
    with pytest.raises(ValueError, match="Unsupported normalizer"):
        bpe.BytePairCodec(tokenizer_config)
