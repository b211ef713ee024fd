"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fraudmart.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from fraudmart.llm.tasks import (
    map_partitions,
    iter_slice_bounds,
    slice_batches,
    valid_text,
)

MAX_SEQUENCE_LENGTH = 2048

# Bytes of text whose words are deduplicated together. Larger batches re-encode fewer words.
_VOCABULARY_BYTES = 36 << 20
_WORD_BATCH_SIZE = 64
_LETTER_PUNCTUATION_PATTERN = r"(\pL)([.,!?:;])"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into chunks of up to ``max_length``.

    Args:
        documents: ``doc_id`` and ``text``. Every row is encoded regardless of its id. A null or
            empty text produces one chunk containing only ``eos_token_id``.
        tokenizer_path: a ``tokenizers`` JSON file, read on the driver and shipped with the tasks.
        by_word: encode each distinct word once, which is several times faster. Only correct for a
            tokenizer that discards whitespace and treats each run of letters as one word.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = _encode_texts_by_word if by_word else _encode_texts

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        tokenizer = None
        for batch in slice_batches(batches, "text", _VOCABULARY_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            for first_row, ids in encode(tokenizer, batch["text"]):
                ids_with_eos = np.insert(
                    ids.values, ids.offsets[1:], eos_token_id
                ).astype("<u4")
                chunk_counts = ids.sizes // max_length + 1
                doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
                chunk_indices = concat_ranges(0, chunk_counts)
                lengths = np.minimum(
                    ids.sizes[doc_indices] + 1 - chunk_indices * max_length, max_length
                )
                chunk_bytes = (
                    RaggedArray(ids_with_eos, sizes_to_offsets(lengths))
                    .view(np.uint8)
                    .to_binary()
                )
                doc_ids = batch["doc_id"].take(first_row + doc_indices)
                yield doc_ids, chunk_indices, chunk_indices * max_length, lengths, chunk_bytes

    texts = documents.select("doc_id", valid_text("text").alias("text"))
    return map_partitions(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[int, RaggedArray]]:
    for start, end in iter_slice_bounds(texts):
        batch = texts[start:end].to_pylist()
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        yield start, RaggedArray(
            flat_ids, sizes_to_offsets(np.array([len(text_ids) for text_ids in ids]))
        )


def _encode_texts_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[int, RaggedArray]]:
    word_indices, vocabulary = _dictionary_encode_words(texts)
    # Split off trailing punctuation so a word is not re-encoded for each mark that follows it.
    part_indices, parts = _dictionary_encode_words(
        pc.replace_substring_regex(vocabulary, _LETTER_PUNCTUATION_PATTERN, r"\1 \2")
    )
    word_token_ids = _expand_to_token_ids(
        part_indices, _encode_words_individually(tokenizer, parts)
    )
    for start, end in iter_slice_bounds(texts):
        yield start, _expand_to_token_ids(
            word_indices.take(np.arange(start, end)), word_token_ids
        )


def _encode_words_individually(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode each word, skipping pre-tokenization (the slowest step) for ASCII-alphabetic words."""
    is_ascii_alpha = pc.ascii_is_alpha(words)
    ids = array("I")
    sizes = array("q")
    tokenize_word = tokenizer.model.tokenize
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    for batch in _iter_word_batches(words.filter(pc.invert(is_ascii_alpha))):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoding.ids)
        sizes.extend(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    for batch in _iter_word_batches(words.filter(is_ascii_alpha)):
        for tokens in map(tokenize_word, normalize(" ".join(batch)).split(" ")):
            ids.extend([token.id for token in tokens])
            sizes.append(len(tokens))
    encoded = RaggedArray(np.array(ids), sizes_to_offsets(np.array(sizes)))
    return encoded.take(np.argsort(pc.sort_indices(is_ascii_alpha).to_numpy()))


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield words[start : start + _WORD_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        ).tolist()


def _expand_to_token_ids(
    texts: RaggedArray, word_token_ids: RaggedArray
) -> RaggedArray:
    """Replace each word index in ``texts`` with that word's token ids."""
    starts = word_token_ids.offsets[texts.values]
    expanded = word_token_ids.cut(
        starts, word_token_ids.offsets[texts.values + 1] - starts
    )
    return RaggedArray(expanded.values, expanded.offsets[texts.offsets])


def _dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's word indices and the dictionary of distinct words they refer to."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    return RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary
