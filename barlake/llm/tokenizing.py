"""Encode whole texts with a ``tokenizers`` tokenizer file, caching repeated words.

BPE never merges across pre-tokenizer boundaries, so a text can be split wherever such a boundary is
guaranteed. The resulting substrings are called words here, and each distinct word only needs to be
encoded once.
"""

import os
from array import array
from itertools import chain, pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barlake.llm.ragged import RaggedArray

# The ids are stored twice: as an array, and as the little-endian uint32 bytes that a trainer reads.
ID_COLUMNS = "n_tokens long, ids array<int>, id_bytes binary"

# A word starts at a space or newline before a letter or digit, and at punctuation that follows a
# letter. An empty text is a single empty word.
_WORD_START_PATTERN = r"[ \n][\p{L}\p{N}]|(?<=\p{L})[.,;:!?，。、]"
WORD_PATTERN = rf"(?s).(?:\p{{L}}++|(?!{_WORD_START_PATTERN}).)*+|^"

# The same rule applied to UTF-8 bytes. It excludes lead bytes that may start Unicode whitespace,
# and recognises letters of up to two bytes that are still letters when lowercased.
_LEAD_BYTES = set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3}
_IS_WORD_START = np.isin(
    np.arange(256), [*(ascii_letters + digits).encode(), *_LEAD_BYTES]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_TWO_BYTE_LETTERS = "".join(
    c for c in map(chr, range(0x80, 0x800)) if c.lower().isalpha()
)
_IS_TWO_BYTE_LETTER = np.isin(
    np.arange(1 << 16), np.frombuffer(_TWO_BYTE_LETTERS.encode(), ">u2")
)
_BLANKS, _MARKS = b" \n", b".,;:!?"
_BLANK, _MARK, _OPENER = 1, 2, 3
_BYTE_CLASSES = bytes(
    _BLANK * (code in _BLANKS)
    + _MARK * (code in _MARKS)
    + _OPENER * int(_IS_WORD_START[code])
    for code in range(256)
)

_TOKEN_DTYPE = np.dtype([("id", np.int32), ("start", np.int32), ("end", np.int32)])
_WORDS_PER_CALL = 200

# A full cache uses about 150 MB per worker.
_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 40

PROBE_TEXT = "It's  a probe,\n\nof 12 345 Cuts... \nand  naïve ΟΔΟΣ; blanks!? End.\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Raises ``ValueError`` if encoding a probe text word by word differs from encoding it whole, as
    happens with tokenizers that add a prefix space.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = "\n\n".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
    ids_by_word = CachingEncoder(tokenizer).ids(pa.array([probe])).values.tolist()
    if ids_by_word != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"the tokenizer in {path} cannot encode a text word by word")
    return tokenizer


def build_id_columns(ids: RaggedArray) -> dict[str, pa.Array]:
    """Build the Arrow arrays for ``ID_COLUMNS``."""
    ids = RaggedArray(ids.values.astype("<i4", copy=False), ids.bounds)
    return {
        "n_tokens": pa.array(ids.sizes),
        "ids": ids.to_lists(),
        "id_bytes": ids.to_binary(),
    }


def pretokenize(
    texts: pa.Array, inseparable: np.ndarray | None = None
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words. Return all words in order and the index of each text's first word.

    A text is never split between bytes ``x`` and ``y`` where ``inseparable[x, y]`` is true.
    """
    text_bytes = RaggedArray.from_binary(texts)
    padded = np.append(text_bytes.values, np.uint8(0))
    byte_classes = np.frombuffer(padded.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_start = byte_classes == _BLANK
    is_start[:-1] &= byte_classes[1:] == _OPENER
    is_start[text_bytes.bounds - 1] = False
    punct_positions = np.flatnonzero(byte_classes == _MARK)
    prev_byte = padded[punct_positions - 1]
    prev_two_bytes = padded[punct_positions - 2].astype(np.uint16) << 8 | prev_byte
    is_start[punct_positions] = (
        _IS_LETTER[prev_byte] | _IS_TWO_BYTE_LETTER[prev_two_bytes]
    )
    if inseparable is not None:
        split_points = np.flatnonzero(is_start)
        is_start[split_points] = ~inseparable[
            padded[split_points - 1], padded[split_points]
        ]
    is_start[text_bytes.bounds] = True
    starts = np.flatnonzero(is_start)
    words = RaggedArray(text_bytes.values, starts).to_binary().dictionary_encode()
    return words, np.searchsorted(starts, text_bytes.bounds)


def encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> RaggedArray:
    """Return each word's tokens, with their ``id`` and ``start``/``end`` offsets within the word.

    The overhead of a tokenizer call is as high as the cost of encoding a word, so words are batched.
    A word that starts at a boundary in any context is concatenated to the previous one, and tokens
    are mapped back to their words by offset.
    """
    word_bytes = RaggedArray.from_binary(words)
    word_list = words.to_pylist()
    padded = np.append(word_bytes.values, np.zeros(2, np.uint8))
    byte_starts = word_bytes.bounds[:-1]
    can_append = (
        np.isin(padded[byte_starts], list(_BLANKS))
        & _IS_WORD_START[padded[byte_starts + 1]]
    )
    can_append[::_WORDS_PER_CALL] = False
    batch_starts = np.flatnonzero(~can_append | (word_bytes.sizes < 2))

    ids = array("i")
    offsets = array("i")
    token_counts = []
    for start, end in pairwise([*batch_starts, len(words)]):
        encoding = tokenizer.encode(
            "".join(word_list[start:end]), add_special_tokens=False
        )
        ids.extend(encoding.ids)
        offsets.extend(chain.from_iterable(encoding.offsets))
        token_counts.append(len(encoding))

    word_starts = np.cumsum([0, *map(len, word_list)])
    starts, ends = np.asarray(offsets).reshape(-1, 2).T + np.repeat(
        word_starts[batch_starts], token_counts
    )
    word_indices = np.searchsorted(word_starts, ends) - 1
    tokens = np.empty(len(ids), _TOKEN_DTYPE)
    tokens["id"] = ids
    tokens["start"], tokens["end"] = (
        starts - word_starts[word_indices],
        ends - word_starts[word_indices],
    )
    return RaggedArray.of_sizes(tokens, np.bincount(word_indices, minlength=len(words)))


class CachingEncoder:
    """Encodes whole texts exactly as the tokenizer does, using a bounded word cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, without adding special tokens."""
        words, text_bounds = pretokenize(texts)
        tokens = self._tokens(words)
        return RaggedArray(tokens.values["id"], tokens.bounds).merged(text_bounds)

    def spans(self, texts: pa.Array) -> RaggedArray:
        """Return each token's start and end as code point offsets into the concatenated texts."""
        words, text_bounds = pretokenize(texts)
        tokens = self._tokens(words)
        lengths = (
            pc.utf8_length(words.dictionary.cast(pa.string()))
            .take(words.indices)
            .to_numpy()
        )
        word_offsets = tokens.spread(np.cumsum(lengths) - lengths)
        spans = np.array(
            [tokens.values["start"] + word_offsets, tokens.values["end"] + word_offsets]
        )
        return RaggedArray(spans.T, tokens.bounds).merged(text_bounds)

    def _tokens(self, words: pa.DictionaryArray) -> RaggedArray:
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_tokens = list(map(self._known.get, distinct_words))
        miss_indices = [
            index for index, tokens in enumerate(packed_tokens) if tokens is None
        ]
        uncached_words = words.dictionary.take(np.array(miss_indices, int)).cast(
            pa.string()
        )
        encoded = encode_words(self._tokenizer, uncached_words).to_binary()
        for index, tokens in zip(miss_indices, encoded.to_numpy(zero_copy_only=False)):
            packed_tokens[index] = tokens
            if len(distinct_words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[distinct_words[index]] = tokens
        # Evict the newest entries (LIFO), since frequent words tend to be cached early.
        if len(self._known) > _CACHED_WORDS:
            for _ in range(len(self._known) - _CACHED_WORDS * 7 // 8):
                self._known.popitem()
        return RaggedArray.from_binary(
            pa.array(packed_tokens, pa.large_binary()).take(words.indices), _TOKEN_DTYPE
        )
