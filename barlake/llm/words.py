"""Word tokenisation and shingling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barlake.llm.ragged import RaggedArray

# Two alternative sets of word separators. Non-ASCII characters are never separators.
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION_AND_WHITESPACE = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

_SPACE = ord(" ")

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenised batch: each word's index in ``vocabulary`` (``codes``) and byte offset (``starts``)."""

    vocabulary: pa.StringArray
    codes: RaggedArray
    starts: np.ndarray
    texts: RaggedArray

    def spans(self, row: int) -> np.ndarray:
        """Return the start and end offsets, in code points, of each word in one text."""
        starts = (
            RaggedArray(self.starts, self.codes.bounds)[row] - self.texts.bounds[row]
        )
        starts -= np.searchsorted(np.flatnonzero(self.texts[row] >> 6 == 0b10), starts)
        lengths = pc.utf8_length(self.vocabulary.take(self.codes[row])).to_numpy()
        return np.column_stack([starts, starts + lengths])

    def indices_in(self, known_words: pa.StringArray) -> RaggedArray:
        """Return each word's index in ``known_words``, or -1 if it is absent."""
        indices = pc.index_in(self.vocabulary, known_words).fill_null(-1).to_numpy()
        return RaggedArray(indices[self.codes.values], self.codes.bounds)

    def shingles(self, size: int) -> RaggedArray:
        """Return 64-bit hashes of all ``size``-word shingles. A shorter, non-empty text has one."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes.values
        ]
        remaining_words = self.codes.spread(self.codes.bounds[1:]) - np.arange(
            len(word_hashes)
        )
        shingle_hashes = word_hashes
        for offset in range(1, size):
            shingle_hashes = mix64(shingle_hashes) + np.roll(word_hashes, -offset) * (
                remaining_words > offset
            )
        min_words = self.codes.spread(np.minimum(self.codes.sizes, size))
        return RaggedArray(mix64(shingle_hashes), self.codes.bounds).where(
            remaining_words >= min_words
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split each text into words on the ASCII ``separators``."""
    raw_bytes = RaggedArray.from_binary(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    normalised_bytes = np.frombuffer(
        raw_bytes.values.tobytes().lower().translate(translation_table), np.uint8
    )
    in_word = normalised_bytes != _SPACE
    is_word_start = in_word & ~np.roll(in_word, 1)
    text_starts = raw_bytes.bounds[:-1][raw_bytes.sizes > 0]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = normalised_bytes[in_word]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = words.to_binary().dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    codes = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, raw_bytes.bounds)
    )
    return Words(encoded.dictionary.cast(pa.string()), codes, starts, raw_bytes)
