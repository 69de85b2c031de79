"""Test that harmonic packing preserves all tokens, respects size classes and keeps padding low."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.packing import (
    LEFTOVER_CLASS,
    HarmonicPackingConfig,
    pack_documents,
    explode_pieces,
)
from duebook.llm.recipe import VOCABULARY
from duebook.llm.tokens import Vocabulary
from tests.llm.corpus import documents, generate_text, add_colliding_columns
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples

# Deliberately malformed: combining marks after spaces, rare whitespace, control characters, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  THEIR\tcafé, isn't it?!",
    "e ́ é ΟΔΟΣ İ",
    "a\xa0b　c\x1cd",
    "x\x01 \x01 y\x01z",
    "<|endoftext|> in<|startoftext|>side",
    "12 345 日本語 😀",
    "z" * 5000,
]


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    eos_id = vocabulary.end_id
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def assert_valid_packing(pieces, token_ids_by_doc, capacity):
    positions_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        piece_token_ids = np.array(
            token_ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_token_ids),
            len(token_ids),
        )
        positions_by_doc[piece["doc_id"]] += range(
            piece["start"], piece["start"] + piece["length"]
        )
        positions_by_sequence[piece["sequence_id"]] += range(
            piece["offset"], piece["offset"] + len(piece_token_ids)
        )
    assert {
        doc_id: sorted(positions) for doc_id, positions in positions_by_doc.items()
    } == {
        doc_id: list(range(len(token_ids)))
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    for positions in positions_by_sequence.values():
        assert (
            sorted(positions) == list(range(len(positions)))
            and len(positions) <= capacity
        )


def test_sample_is_fully_packed_with_low_padding(spark, sample_dir):
    encode = make_encoder(VOCABULARY)
    token_ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_rows(sample_dir, "documents")
    }

    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))

    assert_valid_packing(pieces, token_ids_by_doc, 4096)
    num_sequences = len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.98 * 4096 * num_sequences


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, Vocabulary("byte_bpe_50k.json", end_id=50256)]
)
def test_token_ids_match_tokenizer_for_edge_case_and_long_texts(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(0, 30_000))]
    docs_df = add_colliding_columns(
        documents(spark, rows), "ids", "offset", "sequence_id"
    )

    pieces = collect_dicts(
        explode_pieces(
            pack_documents(docs_df, vocabulary, HarmonicPackingConfig(capacity=100))
        )
    )

    encode = make_encoder(vocabulary)
    assert_valid_packing(pieces, {doc_id: encode(text) for doc_id, text in rows}, 100)


def test_duplicate_rows_are_all_packed_regardless_of_input_order(spark):
    rows = [(i % 5, generate_text(i % 5, 20)) for i in range(10)]

    forward_pieces, reversed_pieces = (
        collect_sorted_tuples(
            explode_pieces(
                pack_documents(documents(spark, ordered_rows).coalesce(1), VOCABULARY)
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )

    assert forward_pieces == reversed_pieces
    first_piece_counts = Counter(
        doc_id for doc_id, start, *_ in forward_pieces if start == 0
    )
    assert first_piece_counts == dict.fromkeys(range(5), 2)


def test_empty_input_returns_no_sequences(spark):
    assert collect_dicts(pack_documents(documents(spark, []), VOCABULARY)) == []


def test_missing_vocabulary_error_includes_filename(tmp_path):
    with pytest.raises(FileNotFoundError, match="word_bpe_49k.json"):
        replace(VOCABULARY, folder=str(tmp_path)).definition()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 700), max_size=200), st.sampled_from([0, 0.1, 1]))
def test_sequence_piece_count_matches_size_class(lengths, slack):
    config = HarmonicPackingConfig(capacity=240, classes=6, slack=slack)

    sequences = list(config.fill(enumerate(map(np.arange, lengths))))

    sequence_layouts = [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in sequences
    ]
    assert sum(sum(piece_sizes) for _, piece_sizes in sequence_layouts) == sum(lengths)
    assert (
        sum(size_class == LEFTOVER_CLASS for size_class, _ in sequence_layouts)
        <= config.classes
    )
    for size_class, piece_sizes in sequence_layouts:
        assert sum(piece_sizes) <= 240
        if size_class not in (LEFTOVER_CLASS, config.classes):
            assert [240 // size for size in piece_sizes] == [size_class] * size_class
            assert sum(piece_sizes) >= (1 - slack) * 240
    if slack == 1:
        assert sum(len(piece_sizes) for _, piece_sizes in sequence_layouts) == sum(
            -(-length // 240) for length in lengths
        )
