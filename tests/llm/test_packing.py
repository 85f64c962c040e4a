"""Tests for best-fit packing against a list-based reference, and the text-to-sequence round trip."""

import os
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlab.llm import assemble_sequences, pack_documents, queries, tokenizing
from basketlab.llm.packing import BestFitPacker
from tests.llm.corpus import (
    generate_edge_case_documents,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, max_open_bins):
    packer, free_spaces, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        best_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_space < 20:
            free_spaces.remove(best_space)
        if best_space > length:
            free_spaces = sorted(free_spaces)[len(free_spaces) == max_open_bins :] + [
                best_space - length
            ]
        bin_id, offset = packer.place(length)
        assert offset == used_by_bin[bin_id] == 20 - best_space
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(docs, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 20_000)
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = tokenizing.TextEncoder(reference_tokenizer.to_str())
    edge_cases = ["ΟΔΟΣ ΟΔΟΣ", "J̌ e ́x", "it 's <|endoftext|>!. \x1c\x85 x y"]
    for texts in (
        [""],
        edge_cases,
        *np.array_split([text or "" for _, text in docs], 9),
    ):
        ids, counts = encoder.encode(pa.array(map(str, texts)))
        actual = [
            [*token_ids, 0] for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            encode_with_eos(reference_tokenizer, str(text)) for text in texts
        ]


def test_chunks_cover_every_document_and_nearly_fill_sequences(
    spark, docs, folder, tokenizer
):
    rows = queries.packed_pieces(spark, folder).collect()
    expected = [
        (doc_id, start // 2048, start, len(chunk), crc32(np.array(chunk, "<u4")))
        for doc_id, text in docs
        for ids in [encode_with_eos(tokenizer, text)]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) < sum(row["length"] for row in rows) / 2048 + 2


def test_edge_case_rows_round_trip_across_multiple_lanes(spark, tokenizer):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_documents())
    )
    chunks_df = pack_documents(
        docs_df, queries.tokenizer_path(), capacity=500, lane_bytes=1000
    )
    actual = [
        (str(doc_id), list(ids))
        for row in assemble_sequences(chunks_df).collect()
        for sequence in [np.frombuffer(row["ids"], "<u4")]
        for doc_id, ids in zip(row["doc_ids"], np.split(sequence, row["offsets"][1:]))
    ]
    expected = [
        (str(doc_id), encode_with_eos(tokenizer, text))
        for doc_id, text in generate_edge_case_documents()
    ]
    assert sorted(actual) == sorted(expected)
