"""Feature extraction and feature selection for the toxicity classifier.

A *cue* is a feature: a word, or a prefix of a longer word, which matches inflected forms. Texts are
split into fixed-length *segments*, and each pair of adjacent segments forms a *passage*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bloom import BloomFilter
from barlake.llm.ragged import RaggedArray, to_contiguous, concat_ranges
from barlake.llm.staging import scratch
from barlake.llm.texts import struct_array, slice_text_batch
from barlake.llm.words import PUNCTUATION_AND_WHITESPACE, Words, split_words

SEGMENT_WORDS = 250
CUE_MATRIX_SCHEMA = "cues binary, counts binary, segment_sizes binary"

_STEM_LENGTHS = range(3, 10)

# Sublinear term frequency, indexed by a cue's count in a segment.
_SUBLINEAR_TF_WEIGHTS = 1 + np.log(np.maximum(np.arange(SEGMENT_WORDS + 1), 1))

# Minimum log-likelihood ratio for a cue to count as significant.
_MIN_EVIDENCE = 5.0

# Bytes needed to store a cue's offset and weight.
_CUE_OVERHEAD_BYTES = 12

# A task pre-aggregates about this many partial counts before emitting them to Spark.
_COUNT_BUFFER_ROWS = 1_000_000


@dataclass(frozen=True)
class CueMatrix:
    """A sparse matrix with one row per segment, holding its ``cues`` and their ``counts``.

    Text ``i`` spans segments ``texts[i]`` to ``texts[i + 1]`` (exclusive) and has at least one.
    """

    cues: RaggedArray
    counts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: pa.Array) -> Self:
        words = _words(texts)
        n_segments = np.maximum(-(-words.codes.sizes // SEGMENT_WORDS), 1)
        starts = np.repeat(words.codes.bounds[:-1], n_segments)
        starts += concat_ranges(np.zeros_like(n_segments), n_segments) * SEGMENT_WORDS
        segments = RaggedArray(
            words.codes.values, np.append(starts, len(words.codes.values))
        )
        segment_cues, counts = _count_cues_per_row(
            segments, _extract_word_cues(words, cues)[1]
        )
        return cls(
            segment_cues, counts.astype(np.uint8), np.append(0, np.cumsum(n_segments))
        )

    @classmethod
    def from_rows(cls, batch: pa.RecordBatch) -> Self:
        sizes = RaggedArray.from_binary(batch["segment_sizes"], np.uint16)
        cues = RaggedArray.of_sizes(
            RaggedArray.from_binary(batch["cues"], np.int32).values, sizes.values
        )
        return cls(cues, RaggedArray.from_binary(batch["counts"]).values, sizes.bounds)

    def to_rows(self) -> pa.StructArray:
        """Serialize to one ``CUE_MATRIX_SCHEMA`` row per text."""
        return struct_array(
            cues=self.cues.merged(self.texts).to_binary(),
            counts=RaggedArray(self.counts, self.cues.bounds)
            .merged(self.texts)
            .to_binary(),
            segment_sizes=RaggedArray(
                self.cues.sizes.astype(np.uint16), self.texts
            ).to_binary(),
        )

    def strongest_passages(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum weighted sum over a passage, and each segment's share of it.

        The share is 1 inside the top passage and 0 elsewhere. Tied passages split it evenly.
        """
        terms = _SUBLINEAR_TF_WEIGHTS[self.counts] * weights[self.cues.values]
        segment_scores = np.zeros(len(self.cues))
        has_cues = self.cues.sizes > 0
        segment_scores[has_cues] = np.add.reduceat(
            terms, self.cues.bounds[:-1][has_cues]
        )
        n_segments = np.diff(self.texts)
        has_next = np.ones(len(segment_scores), bool)
        has_next[self.texts[1:] - 1] = False
        passage_scores = segment_scores + np.roll(segment_scores, -1) * has_next
        passage_scores[self.texts[1:][n_segments > 1] - 1] = -np.inf

        max_scores = np.maximum.reduceat(passage_scores, self.texts[:-1])
        is_best = passage_scores == np.repeat(max_scores, n_segments)
        shares = is_best / np.repeat(
            np.add.reduceat(is_best, self.texts[:-1]), n_segments
        )
        return max_scores, shares + np.roll(shares * has_next, 1)

    def transposed_times(self, segment_values: np.ndarray, n_cues: int) -> np.ndarray:
        terms = _SUBLINEAR_TF_WEIGHTS[self.counts] * self.cues.spread(segment_values)
        return np.bincount(self.cues.values, terms, n_cues)


def select_discriminative_cues(
    examples: DataFrame,
    docs: DataFrame,
    example_share: float,
    prior: float,
    max_bytes: int,
) -> pa.Array:
    """Return the cues significantly more frequent in ``examples`` than in its superset ``docs``.

    Every worker holds the result, so this raises instead of collecting more than ``max_bytes``.
    """
    observed = F.col("in_examples")

    # Even a cue unique to toxic texts occurs in the corpus at ``prior`` times its rate in them.
    expected = F.greatest(F.col("in_corpus") * example_share, observed * prior)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    with scratch(docs.sparkSession, "cues") as stage:
        candidates = stage(
            compute_document_frequencies(examples, "in_examples").where(observed > 1)
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            BloomFilter.of(candidates, "cue")
        )
        counts = compute_document_frequencies(docs, "in_corpus", bloom_filter).join(
            candidates, "cue"
        )
        selected = stage(
            counts.where(
                (observed > expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
            ).select("cue")
        )
        bloom_filter.destroy()
        n_bytes = (
            selected.agg(F.sum(F.octet_length("cue") + _CUE_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        if n_bytes > max_bytes:
            raise ValueError(
                f"the model would take {n_bytes} bytes, more than {max_bytes}"
            )
        return to_contiguous(selected.toArrow()["cue"]).sort()


def compute_document_frequencies(
    docs: DataFrame, output_col: str, wanted: Broadcast | None = None
) -> DataFrame:
    """Count the texts that contain each ``cue``.

    Cues rejected by the broadcast ``BloomFilter`` in ``wanted`` are dropped before the shuffle.
    """
    partial_counts = docs.select("text").mapInArrow(
        partial(_iter_partial_counts, wanted), "cue string, n long"
    )
    return partial_counts.groupBy("cue").agg(F.sum("n").alias(output_col))


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_AND_WHITESPACE)


def _extract_word_cues(
    words: Words, cues: pa.Array | None
) -> tuple[pa.Array, RaggedArray]:
    """Return ``cues`` (all cues found, if None) and the cue indices of each vocabulary word."""
    lengths = pc.utf8_length(words.vocabulary)
    forms = [words.vocabulary]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms[0], 0, stem_length), "", "*"
        )
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    all_forms = pa.concat_arrays(forms)
    if cues is None:
        encoded = all_forms.dictionary_encode()
        cues = encoded.dictionary
        cue_indices = encoded.indices
    else:
        cue_indices = pc.index_in(all_forms, cues)
    cue_indices = cue_indices.fill_null(-1).to_numpy().reshape(len(forms), -1).T
    return cues, RaggedArray.of_sizes(
        cue_indices[cue_indices >= 0], (cue_indices >= 0).sum(axis=1)
    )


def _count_cues_per_row(
    words: RaggedArray, cues_by_word: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct cues in each row of words, and their counts."""
    row_cues = cues_by_word.take(words.values).merged(words.bounds)
    row_prefixes = np.arange(len(words) + 1) << 32
    keys, counts = np.unique(
        row_cues.spread(row_prefixes[:-1]) | row_cues.values, return_counts=True
    )
    return (
        RaggedArray(keys.astype(np.int32), np.searchsorted(keys, row_prefixes)),
        counts,
    )


def _iter_partial_counts(
    wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_cue = pa.Table.from_batches(partial_counts).group_by(
            "cue", use_threads=False
        )
        for sums in (
            by_cue.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        ):
            yield (
                sums
                if wanted is None
                else sums.filter(wanted.value.may_hold(sums["cue"]))
            )

    buffer = []
    for batch in batches:
        for rows in slice_text_batch(batch["text"]):
            words = _words(batch["text"][rows])
            cues, cues_by_word = _extract_word_cues(words, None)
            cue_indices = _count_cues_per_row(words.codes, cues_by_word)[0].values
            buffer.append(pa.record_batch({"cue": cues, "n": np.bincount(cue_indices)}))
            if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)
