"""Round-trip tests for token files, compared with tokenizing each text individually."""

import itertools
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_docs,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tillstar.llm.jobs import token_files
from tillstar.llm.token_files import read_manifest, read_token_files, write_token_files
from tillstar.llm.tokenizing import TextEncoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ́'sΣİé9.中😀",
    "ll",
    "<|endoftext|>",
    "<|",
    "word",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def encode_each(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "word_by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(name, word_by_word):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.word_by_word == word_by_word

    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    @example(
        [
            f"{chr(code_point)}: a{chr(code_point)}b {chr(code_point)}'s"
            for code_point in range(0x500)
        ]
    )
    @settings(database=None, deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_each(
            tokenizer, texts
        )

    assert_encodings_match()


@pytest.mark.parametrize(("end_id", "id_type"), [(50256, "<u2"), (70_000, "<u4")])
def test_shards_store_flattened_token_ids_in_doc_id_order(
    spark, tmp_path, end_id, id_type
):
    texts = [generate_text(seed, seed % 40) for seed in range(200)]
    tokenizer_path = tokenizer_file("byte_bpe_50k")
    expected = [
        [*ids, end_id]
        for ids in encode_each(Tokenizer.from_file(tokenizer_path), texts)
    ]
    docs_df = make_docs(spark, list(enumerate(texts))[::-1])
    path = str(tmp_path / "token files")
    write_token_files(docs_df, path, tokenizer_path, end_id)
    # Simulate a partial file left by a task whose executor was lost.
    Path(path, "shard-000000-lost.ids").write_bytes(b"half")

    shards = collect_records(read_manifest(spark, path).orderBy("shard"))
    assert len(shards) > 1 and {shard["id_type"] for shard in shards} == {id_type}
    token_ids = np.concatenate(
        [np.memmap(f"{path}/{shard['name']}.ids", id_type, "r") for shard in shards]
    )
    end_offsets = np.concatenate(
        [
            np.fromfile(f"{path}/{shard['name']}.offsets", "<u8")[1:] + shard["base"]
            for shard in shards
        ]
    )
    assert [
        ids.tolist() for ids in np.split(token_ids, end_offsets[:-1].astype(int))
    ] == expected
    records = collect_records(read_token_files(spark, path).orderBy("doc_id"))
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in records] == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, tokenizer_path, end_id)


def test_edge_case_documents_round_trip(spark, odd_corpus):
    doc_ids, texts, *_ = zip(*make_edge_case_documents())
    encoded = encode_each(Tokenizer.from_file(tokenizer_file("word_bpe_49k")), texts)
    expected = [
        (doc_id, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for doc_id, ids in zip(doc_ids, encoded)
    ]

    rows = sorted(
        collect_records(token_files(spark, odd_corpus)), key=lambda row: row["start"]
    )
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in rows
    ) == Counter(expected)
    assert [row["doc_id"] for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row["start"] for row in rows] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
