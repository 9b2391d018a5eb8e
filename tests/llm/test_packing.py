"""Tests that packing places every token exactly once and tokenization matches the reference libraries."""

import base64
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studydays.llm import jobs, packing
from studydays.llm.tokenizing import SPLIT_PATTERN, Vocabulary
from tests.llm import corpus

TRICKY_TEXTS = st.lists(
    st.text(" \n\t\r\0\x1c\x85\xa0\N{EM SPACE}aés'1.中") | st.text(), min_size=1
)


def tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.VOCABULARY_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(spans: list[tuple[int, int]]) -> int:
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


@settings(deadline=None)
@given(TRICKY_TEXTS)
def test_token_ids_match_tokenizers_library(encoder, plain_ids, texts):
    assert [
        token_ids.tolist() for token_ids in encoder(pa.chunked_array([texts]))
    ] == list(map(plain_ids, texts))


def test_tiktoken_and_word_bpe_vocabularies_match_reference(spark):
    texts = [
        *filter(None, corpus.EDGE_CASE_TEXTS),
        corpus.generate_text(0, 900, "fr").replace(" ", ""),
        corpus.generate_text(1, 900, "de"),
    ]
    lines = tokenizer_path("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    tiktoken_encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    word_tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    expected = {
        "byte_bpe_multi_50k.tiktoken": [
            tiktoken_encoding.encode_ordinary(text) for text in texts
        ],
        "word_bpe_49k.json": [
            word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ],
    }
    for filename, expected_ids in expected.items():
        assert [
            token_ids.tolist()
            for token_ids in Vocabulary(spark, filename).encoder()(
                pa.chunked_array([texts])
            )
        ] == expected_ids


@given(st.dictionaries(st.integers(1, 24), st.integers(0, 30)), st.booleans())
def test_plan_places_every_token_once_without_gaps(histogram, cut_to_fit):
    sequence_spans = defaultdict(list)
    chunk_spans = defaultdict(list)
    for step in packing.plan_packs(histogram, 24, cut_to_fit):
        assert cut_to_fit or step.taken == step.length
        for index in range(step.count):
            sequence_spans[step.first_sequence + index].append(
                (step.offset, step.taken)
            )
            chunk_spans[step.length, step.first_rank + index].append(
                (step.skipped, step.taken)
            )
    expected_lengths = {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert {
        chunk: assert_gapless(spans) for chunk, spans in chunk_spans.items()
    } == expected_lengths
    assert all(
        assert_gapless(sequence_spans[sequence_id]) in range(1, 25)
        for sequence_id in range(len(sequence_spans))
    )
    assert not cut_to_fit or len(sequence_spans) == -(
        -sum(expected_lengths.values()) // 24
    )


def test_chunk_is_assigned_to_shortest_sequence_with_capacity():
    plan = packing.plan_packs({7: 1, 6: 1, 3: 1}, 10)
    assert [(step.length, step.first_sequence, step.offset) for step in plan] == [
        (7, 0, 0),
        (6, 1, 0),
        (3, 1, 6),
    ]


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist()
    assert len(packing.plan_packs(dict(enumerate(counts, 1)), 1024)) < 50_000


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_dir, plain_ids
):
    token_ids_by_doc = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in corpus.read_texts(sample_dir).items()
    }
    document_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for row in jobs.packed_pieces(spark, sample_dir).collect():
        token_ids = token_ids_by_doc[row.doc_id]
        chunk = np.array(token_ids[row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(chunk), len(token_ids))
        document_spans[row.doc_id].append((row.start, row.length))
        sequence_spans[row.sequence_id].append((row.offset, row.length))
    assert all(
        assert_gapless(document_spans[doc_id]) == len(token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    assert max(map(assert_gapless, sequence_spans.values())) == 1024
    assert len(sequence_spans) == -(-sum(map(len, token_ids_by_doc.values())) // 1024)


def test_edge_cases_and_duplicates_round_trip_through_padded_sequences(
    spark, vocabulary, plain_ids
):
    texts = corpus.assign_random_ids(
        [*corpus.EDGE_CASE_TEXTS, " the" * 47, " the" * 48, *["the same text"] * 200]
    )
    docs = corpus.make_documents_df(spark, texts).selectExpr(
        "*", "explode(array(0, 1)) AS copy"
    )
    packed_df = packing.pack_documents(
        docs, vocabulary, 48, key=("doc_id", "copy"), cut_to_fit=False
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 48, pad_id=7).collect()
    }
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        )
    restored = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id, row["copy"]] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {
        (doc_id, copy): [*plain_ids(text), 0]
        for doc_id, text in texts.items()
        for copy in (0, 1)
    }
