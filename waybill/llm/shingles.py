"""Batched computation of word shingles as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_to_bytes,
    mix64,
    sliding_uint64,
    concat_ranges,
    row_slices,
)

_CHUNK_BYTES = 2**18
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `shingle_size`-word shingles.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    `shingle_size` words produces one shingle. Null or blank text produces none.
    """
    for row_slice in row_slices(texts, _CHUNK_BYTES):
        word_hashes, word_counts = _hash_words(texts[row_slice])
        # Zero-pad each text so that a short text still forms one full shingle.
        starts = np.cumsum(word_counts + shingle_size) - (word_counts + shingle_size)
        padded = np.zeros(starts[-1] + word_counts[-1] + 2 * shingle_size, np.uint64)
        padded[concat_ranges(starts, word_counts)] = word_hashes
        rolling_hashes = padded[:-shingle_size].copy()
        for shift in range(1, shingle_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift - shingle_size]
        shingles = mix64(rolling_hashes)
        ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        for start, end in zip(starts.tolist(), ends.tolist()):
            doc_shingles = np.sort(shingles[start:end])
            is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
            yield (
                np.delete(doc_shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else doc_shingles
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    lowercased = pc.ascii_lower(texts.fill_null(empty))
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(lowercased, empty, space)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64(data)
    heads = blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tails = (
        blocks[starts[word_idx] + block_offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(tails) + block_offsets.astype(np.uint64)))
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))
