"""Compressed lengths of text windows under raw-content zstandard dictionaries."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard


# Set outright: by default zstandard chooses a method by the dictionary's size, and
# lengths under dictionaries of different sizes could not be compared.
COMMON = {"window_log": 18, "hash_log": 16, "chain_log": 16, "write_content_size": False, "write_dict_id": False}
# Finds most repetitions: the length tells how familiar the whole window is.
THOROUGH = zstandard.ZstdCompressionParameters(
    **COMMON, search_log=4, min_match=4, target_length=32, strategy=zstandard.STRATEGY_LAZY2
)
# Leaves single bytes as they are and finds only repetitions of six or more, so
# the length falls by whole words and by nothing else.
WORDWISE = zstandard.ZstdCompressionParameters(
    **COMMON, search_log=1, min_match=6, target_length=1, strategy=zstandard.STRATEGY_FAST
)


@lru_cache(maxsize=64)
def compressor(dictionary: bytes, wordwise: bool) -> zstandard.ZstdCompressor:
    """A compressor primed with ``dictionary`` as if it preceded every window."""
    parameters = WORDWISE if wordwise else THOROUGH
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def cut_windows(texts: list[bytes], size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every byte of every text.

    Returns the number of windows of each text, and (offset, length) pairs into
    the joined texts. Windows overlap by ``size - stride`` bytes; the last one of
    a text may be shorter. An empty text has none.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.where(lengths > 0, np.maximum(0, lengths - size + stride - 1) // stride + 1, 0)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(np.cumsum(lengths) - lengths, counts)
    offset = number * stride
    length = np.minimum(size, np.repeat(lengths, counts) - offset)
    return counts, np.stack([begin + offset, length], axis=1).astype(np.uint64)


def compressed_lengths(joined: bytes, windows: np.ndarray, dictionary: bytes, wordwise: bool = False) -> np.ndarray:
    """Compressed length of every window on its own, given the dictionary."""
    if not len(windows):
        return np.zeros(0, np.int64)
    parts = zstandard.BufferWithSegments(joined, np.ascontiguousarray(windows).tobytes())
    results = compressor(dictionary, wordwise).multi_compress_to_buffer(parts, threads=1)
    return np.fromiter(map(len, results), np.int64, len(windows))
