"""Vectorised helpers for the Arrow batches that a task works on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_TEXT_BYTES = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of neighbours that are equal in all columns."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    edges = np.flatnonzero(changes)
    return edges[:-1], edges[1:]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start so many consecutive integers, all in one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, of which word arrays take many times as much."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in zip(
            *find_run_bounds(np.cumsum(sizes) // MAX_BATCH_TEXT_BYTES), strict=True
        ):
            yield batch.slice(start, end - start)


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in a row, and how many each text has."""
    pieces = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    words = pieces.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    bounds = pieces.offsets.to_numpy().astype(np.int64)
    counts = np.diff(bounds - np.searchsorted(np.flatnonzero(~is_word), bounds))
    return (words if is_word.all() else words.filter(is_word)), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


class SpanHasher:
    """Hashes any stretch of a row of words in constant time, from prefix sums of a polynomial."""

    def __init__(self, words: pa.Array):
        encoded = words.dictionary_encode()
        hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._inverses = np.cumprod(
            np.full(len(words) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)
