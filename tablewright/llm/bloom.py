"""A blocked Bloom filter over 64-bit hashes: all bits of a key lie in one machine word, so a probe is one read."""

import numpy as np

BITS_PER_KEY = 5


def get_bit_positions(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask in a filter of `num_words` 64-bit words."""
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        masks |= np.uint64(1) << ((keys >> (6 * i)) & 63)
    return (((keys >> 32) * np.uint64(num_words)) >> 32).view(np.int64), masks


def add(bitset: np.ndarray, keys: np.ndarray) -> None:
    """Add the keys to the filter in place."""
    np.bitwise_or.at(bitset, *get_bit_positions(keys, len(bitset)))


def contains(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    word_indices, masks = get_bit_positions(keys, len(bitset))
    return (bitset[word_indices] & masks) == masks
