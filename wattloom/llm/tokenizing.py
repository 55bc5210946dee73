"""Tokenizes documents and splits the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattloom.llm import arrays
from wattloom.llm.frames import deduplicate_by_id

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker clears its word cache once it exceeds this size.
LEXICON_BYTES = 48 << 20
RUN_BYTES = 4 << 20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_LIST_TYPE = pa.list_(pa.uint32())
_ENCODE_BATCH_SIZE = 512
# Latin, Greek and Cyrillic. Unicode normalization never composes two of these letters into one.
_ALPHABET_CODE_POINTS = range(0x530)


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, max_length: int
) -> DataFrame:
    """Encode each ``text``, append ``eos_id`` and split into chunks of up to ``max_length`` tokens.

    Each row has the ``doc_id``, the zero-based chunk index ``piece``, the token offset ``start``,
    the ``length``, and the ``ids`` as little-endian unsigned 32-bit integers. Null text is treated
    as empty and yields only the EOS token. Rows with a null id are dropped, and duplicate ids keep
    the row with the greatest text.
    """
    if max_length < 1:
        raise ValueError("the capacity must be positive")
    use_word_encoder = _ignores_whitespace(tokenizer)
    slice_bytes = RUN_BYTES if use_word_encoder else arrays.RUN_BYTES
    # Workers reuse broadcast values, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, word_cache = broadcast_state.value
        encode = (
            WordEncoder(worker_tokenizer, word_cache)
            if use_word_encoder
            else partial(_encode, worker_tokenizer)
        )
        for batch in batches:
            for row_slice in arrays.chunk_texts(batch["text"], slice_bytes):
                ids = encode(batch["text"][row_slice].fill_null(""))
                yield _chunk_token_ids(
                    batch["doc_id"][row_slice].to_numpy(), ids, eos_id, max_length
                )
            pa.default_memory_pool().release_unused()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return deduplicate_by_id(docs, "doc_id", "text").mapInArrow(
        tokenize, _PIECES_SCHEMA
    )


class WordEncoder:
    """Encodes texts word by word, for a tokenizer that ignores whitespace.

    ``word_cache`` stores the token ids of previously seen words to avoid re-encoding them.
    """

    def __init__(self, tokenizer: Tokenizer, word_cache: list[pa.Table]):
        self._tokenizer = tokenizer
        self._lexicon = word_cache
        self._letters = _build_letter_normalization_map(tokenizer)
        self._marks = _find_split_punctuation(tokenizer)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_words(texts, self._marks)
        dict_encoded = words.dictionary_encode()
        flat_ids, word_offsets = arrays.from_list_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return arrays.to_list_array(flat_ids, word_offsets[text_offsets])

    def _look_up(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of distinct words, running the tokenizer only on cache misses."""
        if sum(table.nbytes for table in self._lexicon) > LEXICON_BYTES:
            self._lexicon.clear()
        cached = pa.concat_tables([self._entries(words[:0]), *self._lexicon])
        word_indices = pc.index_in(cached["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        self._lexicon.append(self._entries(words.take(miss_indices)))
        entries = pa.concat_tables(
            [cached.filter(word_indices.is_valid()), self._lexicon[-1]]
        )
        return entries["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _entries(self, words: pa.Array) -> pa.Table:
        """Build cache entries that pair each word with its token ids.

        Words made up entirely of letters in the normalization map take a fast path that calls the
        tokenizer's model directly.
        """
        trimmed = pc.utf8_trim(words, "".join(map(chr, self._letters)))
        is_fast_path = pc.binary_length(trimmed).to_numpy() == 0
        normalized = (
            word.translate(self._letters)
            for word in words.filter(is_fast_path).to_pylist()
        )
        token_lists = map(self._tokenizer.model.tokenize, normalized)
        fast_path_ids = pa.array(
            ([token.id for token in tokens] for tokens in token_lists), _TOKEN_LIST_TYPE
        )
        ids = pa.concat_arrays(
            [fast_path_ids, _encode(self._tokenizer, words.filter(~is_fast_path))]
        )
        positions = np.where(
            is_fast_path,
            np.cumsum(is_fast_path),
            len(fast_path_ids) + np.cumsum(~is_fast_path),
        )
        return pa.table({"word": words, "ids": ids.take(positions - 1)})


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a text gives the same ids as encoding its words separately."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.content.split() != [token.content] for token in added_tokens):
        return False
    words = ["It's", "of", "the", "42,", "(été)", "!"]
    texts = [
        separator + separator.join(words) + separator
        for separator in [*" \t\n\v\f\r", " \n  "]
    ]
    expected_ids = _encode(tokenizer, pa.array(words)).flatten().to_pylist()
    return all(
        ids == expected_ids for ids in _encode(tokenizer, pa.array(texts)).to_pylist()
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded_batches = [pa.array([], _TOKEN_LIST_TYPE)]
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        flat_ids = np.fromiter(chain.from_iterable(batch_ids), np.uint32)
        encoded_batches.append(
            arrays.to_list_array(
                flat_ids, arrays.counts_to_offsets([len(ids) for ids in batch_ids])
            )
        )
    return pa.concat_arrays(encoded_batches)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the inputs of the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    if not tokenizer.pre_tokenizer:
        return [text]
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their normalized forms.

    Only includes letters that never split a word and normalize identically at any position.
    """
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    normalization_map = {}
    for letter in filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)):
        normalized = "".join(_pre_tokenize(tokenizer, letter))
        if _pre_tokenize(tokenizer, f"{letter}a{letter}{letter}") == [
            f"{normalized}a{normalized}{normalized}"
        ]:
            normalization_map[ord(letter)] = normalized
    return normalization_map


def _find_split_punctuation(tokenizer: Tokenizer) -> list[int]:
    """Return the punctuation code points that the pre-tokenizer splits from a preceding letter."""
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pre_tokenize = partial(_pre_tokenize, tokenizer)

    def splits_from_letter(mark: str) -> bool:
        return all(
            pre_tokenize(f"a{suffix}") == ["a", *pre_tokenize(suffix)]
            for suffix in (mark, 2 * mark, f"{mark}s")
        )

    return [
        ord(mark)
        for mark in string.punctuation
        if mark not in added_token_chars and splits_from_letter(mark)
    ]


def _split_words(texts: pa.Array, marks: list[int]) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words with per-text offsets.

    Also splits between a lowercase ASCII letter and any punctuation in ``marks`` to reduce the
    number of distinct words.
    """
    words = pc.ascii_split_whitespace(texts)
    data, offsets = arrays.to_utf8_bytes(words.flatten())
    split_offsets = np.flatnonzero(np.isin(np.arange(256), marks)[data])
    insert_indices = np.searchsorted(offsets, split_offsets)
    prev_bytes = data[split_offsets - 1]
    follows_letter = (
        (offsets[insert_indices] != split_offsets)
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    insert_indices = insert_indices[follows_letter]
    split_offsets = split_offsets[follows_letter]
    offsets = np.insert(offsets, insert_indices, split_offsets).astype(np.int32)
    flat_words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    text_offsets = words.offsets.to_numpy()
    return flat_words, text_offsets + np.searchsorted(
        insert_indices, text_offsets, "right"
    )


def _chunk_token_ids(
    doc_ids: np.ndarray, ids: pa.ListArray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    flat_ids, doc_offsets = arrays.from_list_array(ids)
    flat_ids = np.insert(flat_ids, doc_offsets[1:], eos_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    chunk_indices = arrays.concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        np.repeat(doc_lengths, chunk_counts) - chunk_indices * max_length, max_length
    )
    byte_offsets = (
        arrays.counts_to_offsets(chunk_lengths) * TOKEN_ID_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, chunk_counts),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )
