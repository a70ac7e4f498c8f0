"""Splitting whole batches of texts into words with Arrow kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at once; a longer text goes alone.
CHUNK_BYTES = 4 << 20
#: White space between words: space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(texts):
        before = ends[at] - sizes[at]
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array, separators: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts as dictionary indices, and the number of the text that each is from."""
    listed = pc.split_pattern_regex(pc.fill_null(texts, ""), pattern=separators)
    flat = pc.list_flatten(listed)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
    real = pc.not_equal(flat, "")
    return pc.dictionary_encode(flat.filter(real)), owner[real.to_numpy(zero_copy_only=False)]
