"""A string Bloom filter, built in Spark and probed in Python tasks to prefilter join input.

Each string sets a few bits in a single 64-bit word, so the build is one aggregation and a probe is
one lookup. Both sides hash with XXH64, using Spark's seed of 42.
"""

from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

_SPARK_HASH_SEED = 42

# The low bits of a hash select four bits within a word, and the high bits select the word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12, 18), 24

# Gives a false positive rate of about 0.5%.
_STRINGS_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_bytes: int = 16 << 20) -> Self:
        """Build a filter from the non-null strings in ``column``. Scans the input twice.

        The size is capped at ``max_bytes``. Beyond that, only the false positive rate grows.
        """
        hashes = df.dropna(subset=column).select(F.xxhash64(column).alias("hash"))
        n_words = max(min(hashes.count() // _STRINGS_PER_WORD, max_bytes // 8), 1)
        word_index = F.shiftrightunsigned("hash", _WORD_FIELD) % n_words
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        indices, values = (
            hashes.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
            .columns
        )
        words = np.zeros(n_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, strings: pa.Array) -> np.ndarray:
        """Test each string for membership, with rare false positives. Nulls are not allowed."""
        encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = map(xxh64_intdigest, encoded, repeat(_SPARK_HASH_SEED))
        hashes = np.fromiter(digests, np.uint64, len(encoded))
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_FIELDS]
        )
        return self.words[(hashes >> _WORD_FIELD) % len(self.words)] & masks == masks
