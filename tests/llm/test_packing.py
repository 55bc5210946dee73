"""Test that pieces and packed sequences preserve token IDs and that packing is efficient."""

import string
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    assign_random_ids,
)
from wattloom.llm import tokenizing
from wattloom.llm.packing import arrange, assemble_sequences, pack_pieces
from wattloom.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    load_tokenizer,
    tokenize_pieces,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_document_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "RUN_BYTES", 500)
    monkeypatch.setattr(tokenizing, "LEXICON_BYTES", 9000)
    rng, tokenizer = Random(1), load_tokenizer(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's e \u0301 ΟΣ Σ x<|endoftext|>y",
        "so, it's. a.b, c!, . ,d;",
    ]
    texts += ["a " * 63, "a " * 64, "a " * 127]
    texts = assign_random_ids(
        rng, texts + [generate_text(rng, size) for size in [*range(40), 5000]]
    )
    pieces_df = tokenize_pieces(
        make_edge_case_documents(spark, texts), tokenizer, 1, 64
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=100)
    assert packed_df.where("start != 64 * piece").isEmpty()

    actual = []
    for sequence in collect_dicts(assemble_sequences(packed_df)):
        token_ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        assert len(token_ids) == sequence["length"] <= 64
        actual += [
            (doc_id, piece, token_ids[offset : offset + n])
            for doc_id, piece, offset, n in sequence["pieces"]
        ]
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, offset // 64, token_ids[offset : offset + 64])
            for offset in range(0, len(token_ids), 64)
        ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("lexicon_bytes", [0, 1 << 20])
def test_word_encoder_matches_full_text_tokenization(monkeypatch, lexicon_bytes):
    monkeypatch.setattr(tokenizing, "LEXICON_BYTES", lexicon_bytes)
    rng = Random(3)
    tokenizer = load_tokenizer("word_bpe_49k.json")
    # Synthetic fragments: punctuation, contractions, special tokens, combining and cased characters.
    fragments = [
        *string.printable,
        *"ΣςİßẞǅÅ\u212b\u0301\u0338\u00a0\u2003\u1100\u1161\x00漢😀",
    ]
    fragments += [
        "'s",
        "'LL",
        "n't",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *20 * "ae ",
        "word",
        "Été",
    ]
    code_point_texts = [
        f"{chr(code)} x{chr(code)}, {2 * chr(code)}É" for code in range(0x600)
    ]
    random_batches = [
        ["".join(rng.choices(fragments, k=n % 30)) for n in range(900)]
        for _ in range(3)
    ]
    encoder = WordEncoder(tokenizer, [])
    for texts in [[""], [" "], code_point_texts, *random_batches]:
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected


def test_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    placements = arrange([70, 60, 50, 45, 40, 34, 30, 33 - 28, 4], 100)
    assert placements == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 50),
        (1, 60),
        (3, 0),
        (0, 70),
        (2, 95),
        (3, 34),
    ]


def test_packing_is_contiguous_and_near_optimal():
    rng = Random(2)
    lengths = sorted(
        min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(20_000)
    )[::-1]
    packed_pieces = sorted(zip(arrange(lengths, 4096), lengths))
    for _, pieces in groupby(packed_pieces, lambda piece: piece[0][0]):
        used_tokens = 0
        for (_, offset), length in pieces:
            assert offset == used_tokens
            used_tokens += length
        assert used_tokens <= 4096
    assert packed_pieces[-1][0][0] + 1 <= 1.001 * sum(lengths) / 4096


@pytest.mark.parametrize("piece", [(1, 0, 65), (1, 0, None), (None, 0, 3)])
def test_invalid_piece_raises_value_error(spark, piece):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(frame(spark, "doc_id long, piece int, length long", [piece]), 64)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_pieces(
        frame(spark, DOCS_SCHEMA, []), load_tokenizer("word_bpe_49k.json"), 1, 64
    )
    assert collect_rows(assemble_sequences(pack_pieces(pieces_df, 64))) == []
