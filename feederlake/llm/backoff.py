"""Score documents with a stupid-backoff n-gram model built from their own or a reference corpus.

The model (Brants et al., 2007) is one count table per n-gram length, partitioned by n-gram hash.
Documents are hashed into blocks. Each block is exploded into its distinct n-grams, so even the
most frequent n-gram has only one entry per block. Each hash partition aggregates its entries into
its part of the count table and joins the totals back to them. The counts are then shuffled back
to the blocks and aggregated per document. Entries are shuffled as arrays, which is much cheaper
than shuffling individual rows.

Beyond bigrams, each length is counted in its own pass, because an n-gram can only repeat if both
of its (n-1)-grams do. This prunes most n-grams before the shuffle without changing any score.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feederlake.llm.arrays import (
    hash_strings,
    to_list_array,
    tokenize_lowercase,
    mix64,
    concat_ranges,
    find_run_bounds,
)
from feederlake.operators.conform import conform_to_schema, to_ddl
from feederlake.storage.scratch import materialize_and_release_shuffles

PUNCTUATION = ".,;:!?\"'()"

_ROW_BYTES = 64
_PAIR_SHIFT_BITS = 32
_NGRAMS_SCHEMA = (
    "block int, length int, part int, grams array<long>, occurrences array<int>"
)
_COUNTS_SCHEMA = {
    "block": "int",
    "length": "int",
    "part": "int",
    "elsewhere": "array<long>",
}
_SCORES_SCHEMA = "n_words long, log10_score double, matches array<long>"


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 6 * 2**20,
    bigram_slices: int = 2,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``matches`` and ``perplexity`` per row.

    Scoring is leave-one-out: a word's score is the relative frequency of the longest n-gram ending
    in it that occurs in the *other* rows, multiplied by ``backoff`` for each context word dropped.
    An out-of-vocabulary word, found in no other row, counts as ``backoff`` occurrences.
    ``matches[n]`` is the number of words scored by an n-gram of length n, with out-of-vocabulary
    words at index 0. Text is lowercased, split on whitespace and stripped of sentence punctuation;
    n-grams are identified by a 64-bit hash. If a reference ``corpus`` is given, such as a set of
    trusted documents, all counts come from it instead.

    Each task holds about ``block_bytes`` of text at a time. The bigram table, which is the largest,
    is built sequentially in ``bigram_slices`` hash ranges to limit shuffle disk usage. Neither
    parameter affects the scores.

    Null and empty texts score 0 and have null perplexity. Texts are not truncated. Duplicate rows
    are treated as separate documents and contribute to each other's counts. IDs may be null, and
    other columns are ignored. Empty input gives empty output.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    rows = docs.select("doc_id", "text", F.lit(True).alias("scored"))
    if corpus is not None:
        rows = rows.union(corpus.select("doc_id", "text", F.lit(False)))
    total_bytes = rows.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    make_block = partial(_Block, n_parts=n_blocks, self_scoring=corpus is None)
    digest = F.xxhash64(*rows.columns)
    block_id = F.pmod(digest, F.lit(n_blocks)).cast("int")
    text = F.make_valid_utf8("text")
    blocks = _group_round_robin(
        rows.withColumns({"block": block_id, "digest": digest, "text": text}), "block"
    )

    counts_df = conform_to_schema(docs.sparkSession.range(0), _COUNTS_SCHEMA)
    passes = [
        ([1, 2][:order], bigram_slices),
        *(([length], 1) for length in range(3, order + 1)),
    ]
    for lengths, n_slices in passes:
        cogrouped = blocks.cogroup(_group_round_robin(counts_df, "block"))
        for slice_id in range(n_slices):
            ngrams_df = cogrouped.applyInArrow(
                _make_ngram_exploder(make_block, lengths, slice_id, n_slices),
                _NGRAMS_SCHEMA,
            )
            joined_df = _group_round_robin(ngrams_df, "part").applyInArrow(
                _count_and_join, to_ddl(_COUNTS_SCHEMA)
            )
            counts_df = counts_df.union(
                materialize_and_release_shuffles(joined_df, "ngram-counts")
            )

    def score_block(rows: pa.Table, external_counts: pa.Table) -> pa.Table:
        return make_block(rows, external_counts).scores(order, backoff)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scores_df = blocks.cogroup(_group_round_robin(counts_df, "block")).applyInArrow(
        score_block, f"doc_id {id_type}, {_SCORES_SCHEMA}"
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
    """Group by a sequential ID, partitioning round-robin to avoid the skew of hashing it."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(n_partitions, id_col).groupBy(id_col)


def _make_ngram_exploder(
    make_block: Callable[..., "_Block"],
    lengths: Sequence[int],
    slice_id: int,
    n_slices: int,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that emits a block's distinct n-grams for one slice of hash partitions."""

    def explode(rows: pa.Table, external_counts: pa.Table) -> pa.Table:
        block = make_block(rows, external_counts)
        tables = []
        for length, ngrams in islice(
            enumerate(block.grams(), 1), min(lengths) - 1, max(lengths)
        ):
            slots, partition_ids = _sort_slots_by_partition(
                ngrams.hashes, block.n_parts
            )
            in_slice = partition_ids % n_slices == slice_id
            slots = slots[in_slice]
            partition_ids = partition_ids[in_slice]
            run_starts, run_ends = find_run_bounds(partition_ids)
            entries = {
                "block": pa.repeat(rows["block"][0], len(run_starts)),
                "length": np.full(len(run_starts), length, np.int32),
                "part": partition_ids[run_starts],
                "grams": to_list_array(
                    ngrams.hashes[slots].view(np.int64), run_ends - run_starts
                ),
                "occurrences": to_list_array(
                    ngrams.counts[slots].astype(np.int32), run_ends - run_starts
                ),
            }
            tables.append(pa.table(entries))
        return pa.concat_tables(tables)

    return explode


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Aggregate one partition's n-gram counts and return each entry's count in other blocks."""
    entries = pa.table(
        {name: pc.list_flatten(partition[name]) for name in ("grams", "occurrences")}
    )
    count_table = entries.group_by("grams", use_threads=False).aggregate(
        [("occurrences", "sum")]
    )
    totals = count_table["occurrences_sum"].take(
        pc.index_in(entries["grams"], count_table["grams"])
    )
    external_counts = pc.subtract(totals, entries["occurrences"]).to_numpy()
    list_lengths = pc.list_value_length(partition["grams"]).to_numpy()
    keys = partition.drop_columns(entries.column_names)
    return keys.append_column("elsewhere", to_list_array(external_counts, list_lengths))


def _sort_slots_by_partition(
    hashes: np.ndarray, n_parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram slots sorted by hash partition, along with their partition IDs.

    N-grams are emitted in this order, and their counts are returned in the same order.
    """
    partition_ids = (hashes % n_parts).astype(np.min_scalar_type(n_parts))
    slots = np.argsort(partition_ids, kind="stable")
    return slots, partition_ids[slots].astype(np.int32)


class _BlockNgrams(NamedTuple):
    """A block's n-grams of one length.

    Each distinct n-gram has a slot, which is its index into ``hashes`` and ``counts``.
    """

    ends: np.ndarray
    slots: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class _Block:
    """A block's words in deterministic order, with the n-gram counts from other blocks."""

    def __init__(
        self,
        rows: pa.Table,
        external_counts: pa.Table,
        n_parts: int,
        self_scoring: bool,
    ):
        rows = rows.sort_by("digest")
        words, self._sizes = tokenize_lowercase(rows["text"].combine_chunks())
        encoded = pc.ascii_trim(words, PUNCTUATION).dictionary_encode()
        self._words = encoded.indices.to_numpy()
        self._word_hashes = hash_strings(encoded.dictionary)
        self._owners = np.repeat(np.arange(len(rows), dtype=np.int32), self._sizes)
        self._ids = rows["doc_id"]
        self._scored = rows["scored"]
        self._is_counted = np.repeat(
            self_scoring | ~self._scored.to_numpy(), self._sizes
        )
        # Self-scoring is leave-one-out, so an n-gram must occur at least twice to match.
        self._least_count = 2 if self_scoring else 1
        self._received = external_counts.sort_by("part")
        self.n_parts = n_parts

    def grams(self) -> Iterator[_BlockNgrams]:
        """Yield the n-grams that may repeat, by increasing length, with the counts known so far."""
        # The last unigram slot holds the empty n-gram, whose count is the total number of words.
        ends = np.arange(len(self._words), dtype=np.int32)
        slots = self._words
        hashes = np.append(self._word_hashes, np.uint64(0))
        counts = np.append(self._count(ends, slots), self._is_counted.sum())
        for length in count(1):
            external_counts = self._received.filter(
                pc.equal(self._received["length"], length)
            )
            if len(external_counts):
                sorted_slots, _ = _sort_slots_by_partition(hashes, self.n_parts)
                counts[sorted_slots] += pc.list_flatten(
                    external_counts["elsewhere"]
                ).to_numpy()
            yield _BlockNgrams(ends, slots, hashes, counts)

            if length > 1:
                meets_min_count = (counts >= self._least_count)[slots]
                ends = ends[meets_min_count]
                slots = slots[meets_min_count]
            is_adjacent = (np.diff(ends) == 1) & (np.diff(self._owners[ends]) == 0)
            ends = ends[1:][is_adjacent]
            slots, pairs = pd.factorize(
                _pack_pair(slots[:-1][is_adjacent], self._words[ends])
            )
            last_word_hashes = self._word_hashes[pairs & (2**_PAIR_SHIFT_BITS - 1)]
            hashes = mix64(mix64(hashes)[pairs >> _PAIR_SHIFT_BITS] + last_word_hashes)
            counts = self._count(ends, slots)

    def scores(self, order: int, backoff: float) -> pa.Table:
        doc_indices = self._owners
        doc_lengths = self._sizes
        match_lengths = np.zeros(len(doc_indices), np.int16)
        for length, ngrams in enumerate(islice(self.grams(), order), 1):
            if length == 1:
                own_word_counts = self._count(ngrams.ends, doc_indices)
                context_counts = np.maximum(ngrams.counts[-1] - own_word_counts, 1)[
                    doc_indices
                ]
                frequencies = 1 / context_counts
            ends, counts = self._seen_elsewhere(ngrams)
            frequencies[ends] = counts / context_counts[ends]
            match_lengths[ends] = length
            context_counts = np.zeros(len(doc_indices) + 1, np.int64)
            context_counts[ends + 1] = counts
        backoff_steps = (
            np.minimum(concat_ranges(np.ones_like(doc_lengths), doc_lengths), order)
            - match_lengths
        )
        word_scores = np.log10(frequencies) + backoff_steps * math.log10(backoff)
        match_counts = np.bincount(
            doc_indices * (order + 1) + match_lengths,
            minlength=len(doc_lengths) * (order + 1),
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": doc_lengths,
                "log10_score": np.bincount(
                    doc_indices, word_scores, len(doc_lengths)
                ).astype(float),
                "matches": to_list_array(
                    match_counts, np.full(len(doc_lengths), order + 1)
                ),
            }
        ).filter(self._scored)

    def _count(self, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return np.bincount(
            slots[self._is_counted[ends]], minlength=slots.max(initial=-1) + 1
        )

    def _seen_elsewhere(self, ngrams: _BlockNgrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions of n-grams found in other documents, and their counts there."""
        meets_min_count = (ngrams.counts >= self._least_count)[ngrams.slots]
        ends = ngrams.ends[meets_min_count]
        slots = ngrams.slots[meets_min_count]
        doc_ngram_ids, _ = pd.factorize(_pack_pair(self._owners[ends], slots))
        counts = ngrams.counts[slots] - self._count(ends, doc_ngram_ids)[doc_ngram_ids]
        return ends[counts > 0], counts[counts > 0]


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << _PAIR_SHIFT_BITS | low
