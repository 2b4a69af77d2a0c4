"""Fast encoding of whole texts to token ids, for jobs that do not need offsets.

Most words are resolved by a vectorised lookup in a NumPy hash table. On a cache miss, words made of
plain letters go directly to the tokenizer's model, which is much faster than the full pipeline.
"""

import re
from collections.abc import Callable
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from barlake.llm.ragged import RaggedArray
from barlake.llm.tokenizing import pretokenize, encode_words
from barlake.llm.words import mix64

# Capacity of a cache entry. The last byte of the word field stores the word's length plus one.
_WORD_BYTES, _WORD_IDS = 24, 11

_NEVER_MATCH_PATTERN = r"[^\s\S]"
_DELIMITER = "\0"
_WORDS_PER_CALL = 200


class WordCache:
    """Caches the ids that ``encode`` returns for short words, in a hash table of ``n_slots`` entries.

    Each word hashes to two slots. It uses the first if that is free, and otherwise overwrites the
    second. Lookups compare the full word, never just its hash. With 16-bit ids, a full cache of the
    default size uses 100 MB.
    """

    def __init__(
        self,
        encode: Callable[[pa.StringArray], RaggedArray],
        vocab_size: int,
        n_slots: int = 1 << 21,
    ):
        self._encode = encode
        self._dtype = np.min_scalar_type(vocab_size - 1)
        entry_dtype = [
            ("word", f"S{_WORD_BYTES}"),
            ("n", self._dtype),
            ("ids", self._dtype, _WORD_IDS),
        ]
        self._rows = np.zeros(n_slots, entry_dtype)

    def ids(self, words: pa.DictionaryArray) -> RaggedArray:
        """Return one row of token ids per word."""
        word_bytes = RaggedArray.from_binary(words.dictionary)
        padded = _pad_rows(word_bytes, _WORD_BYTES)
        padded[:, -1] = np.minimum(word_bytes.sizes, _WORD_BYTES) + 1
        keys = padded.view(self._rows.dtype["word"]).ravel()
        slots, entries = self._look_up(keys)

        is_hit = entries["word"] == keys
        hits = entries[is_hit]
        miss_indices = np.flatnonzero(~is_hit)
        cached_ids = hits["ids"][np.arange(_WORD_IDS) < hits["n"][:, None]]
        encoded = self._encode(words.dictionary.take(miss_indices).cast(pa.string()))
        encoded = RaggedArray(encoded.values.astype(self._dtype), encoded.bounds)

        new_entries = np.empty(len(miss_indices), entries.dtype)
        new_entries["word"], new_entries["n"] = keys[miss_indices], encoded.sizes
        new_entries["ids"] = _pad_rows(encoded, _WORD_IDS)
        is_cacheable = (word_bytes.sizes[miss_indices] < _WORD_BYTES) & (
            encoded.sizes <= _WORD_IDS
        )
        self._rows.put(slots[miss_indices[is_cacheable]], new_entries[is_cacheable])
        return _interleave_rows(
            is_hit, RaggedArray.of_sizes(cached_ids, hits["n"]), encoded, words.indices
        )

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot where each key is stored or would be inserted, and that slot's current entry."""
        hashes = np.zeros(len(keys), np.uint64)
        for chunk in keys.view(np.uint64).reshape(-1, _WORD_BYTES // 8).T:
            hashes = mix64(hashes + chunk)
        slots, fallback_slots = hashes.view(np.uint32).reshape(-1, 2).T.astype(
            np.intp
        ) % len(self._rows)
        stored_keys = self._rows.take(slots)["word"]
        slots = np.where(
            (stored_keys == keys) | (stored_keys == b""), slots, fallback_slots
        )
        return slots, self._rows.take(slots)


class WordEncoder:
    """Encodes words like the tokenizer, but skips the normalizer and pre-tokenizer for plain words.

    A plain word is a space or newline followed by cased letters. These letters never combine, so
    the model's input form of each one is computed only once. If a plain word is followed by a symbol
    that ends a run of letters, the remainder is a *tail*. Tails are deduplicated before encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(_DELIMITER)
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self.n_ids = max(vocab.values()) + 1
        self._lengths = np.zeros(self.n_ids, np.int64)
        self._lengths[list(vocab.values())] = [
            len(x.removesuffix(suffix)) for x in vocab
        ]

        added_tokens = [
            token.content.strip()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        reserved_letters = "".join(
            content for content in added_tokens if content.isalpha()
        )
        cased_letters = [
            c for c in map(chr, range(0x2000)) if c.swapcase() != c and c.isalpha()
        ]
        letter_map = {
            c: self._spelling("a", c)
            for c in cased_letters
            if c not in reserved_letters
        }
        letter_map = {
            letter: normalized
            for letter, normalized in letter_map.items()
            if normalized
        }
        space_map = {space: self._spelling("", space) for space in " \n"}
        space_map = {
            space: normalized
            for space, normalized in space_map.items()
            if normalized is not None
        }
        self._spellings = str.maketrans(letter_map | space_map)
        has_fast_path = letter_map and space_map and all(added_tokens)
        word_pattern = (
            f"[{''.join(space_map)}][{''.join(letter_map)}]+"
            if has_fast_path
            else _NEVER_MATCH_PATTERN
        )
        symbols = "".join(rf"\x{ord(c):02x}" for c in self._symbols_that_end_letters())
        tail_pattern = f"[{symbols}].*" if symbols else _NEVER_MATCH_PATTERN
        self._plain = f"^{word_pattern}$"
        self._tailed = f"(?s)^(?P<head>{word_pattern})(?P<tail>{tail_pattern})$"

    def __call__(self, words: pa.StringArray) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, self._plain).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._other_ids(words.filter(~is_plain))
        return _interleave_rows(
            is_plain, self._plain_ids(words.filter(is_plain)), other_ids
        )

    def _other_ids(self, words: pa.StringArray) -> RaggedArray:
        matches = pc.extract_regex(words, self._tailed)
        has_tail = matches.is_valid().to_numpy(zero_copy_only=False)
        heads, tails = matches.drop_null().flatten()
        tails = tails.dictionary_encode()
        tail_ids = self._library_ids(tails.dictionary).take(tails.indices.to_numpy())
        interleaved = _interleave_rows(
            np.tile([True, False], len(heads)), self._plain_ids(heads), tail_ids
        )
        merged_ids = interleaved.merged(np.arange(len(heads) + 1) * 2)
        return _interleave_rows(
            has_tail, merged_ids, self._library_ids(words.filter(~has_tail))
        )

    def _library_ids(self, words: pa.StringArray) -> RaggedArray:
        tokens = encode_words(self._tokenizer, words)
        return RaggedArray(np.ascontiguousarray(tokens.values["id"]), tokens.bounds)

    def _symbols_that_end_letters(self) -> list[str]:
        """Return the symbols at which the pre-tokenizer ends a run of letters.

        The list is empty if an added token could overlap the letters. The apostrophe is excluded
        because it may attach to them.
        """
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        may_overlap = (
            x.single_word or x.content.lstrip()[:1].isalpha()
            for x in added_tokens.values()
        )
        if pre_tokenizer is None or any(may_overlap):
            return []
        symbols = f" {punctuation}".replace("'", "")
        return [
            c for c in symbols if pre_tokenizer.pre_tokenize_str(f"a{c}a")[0][0] == "a"
        ]

    def _plain_ids(self, words: pa.StringArray) -> RaggedArray:
        pieces = [
            word.translate(self._spellings)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        batches = (
            [_DELIMITER.join(pieces[start : start + _WORDS_PER_CALL])]
            for start in range(0, len(pieces), _WORDS_PER_CALL)
        )
        batch_ids = (self._model.encode_batch_fast(batch)[0].ids for batch in batches)
        ids = np.fromiter(chain.from_iterable(batch_ids), np.int32)
        piece_ends = np.cumsum([0, *map(len, pieces)])
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self._lengths[ids]), piece_ends, "right")
        )

    def _spelling(self, prefix: str, character: str) -> str | None:
        """Return the model's input form of ``character`` when placed between ``prefix`` and "a".

        Returns None unless they pre-tokenize to a single piece that the model's tokens fully cover.
        """
        text = f"{prefix}{character}a"
        tokenizer = self._tokenizer
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        pre_tokenizer = tokenizer.pre_tokenizer
        pieces = [] if pre_tokenizer is None else pre_tokenizer.pre_tokenize_str(text)
        if len(pieces) != 1 or not (
            match := re.fullmatch(f"{prefix}(.*)a", pieces[0][0])
        ):
            return None
        ids = [token.id for token in tokenizer.model.tokenize(match[0])]
        return match[1] if self._lengths[ids].sum() == len(match[0]) else None


class IdEncoder:
    """Encodes whole texts to the same ids as the tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        word_encoder = WordEncoder(tokenizer)
        self._cache = WordCache(word_encoder, word_encoder.n_ids)

    def ids(self, texts: pa.Array) -> RaggedArray:
        words, text_bounds = pretokenize(texts)
        return self._cache.ids(words).merged(text_bounds)


def _pad_rows(rows: RaggedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` values."""
    values = np.append(rows.values, np.zeros(width, rows.values.dtype))
    mask = np.tri(width + 1, width, -1, values.dtype).take(
        np.minimum(rows.sizes, width), axis=0
    )
    return sliding_window_view(values, width)[rows.bounds[:-1]] * mask


def _interleave_rows(
    mask: np.ndarray,
    true_rows: RaggedArray,
    false_rows: RaggedArray,
    indices: pa.Array | None = None,
) -> RaggedArray:
    """Restore the original order of rows split by ``mask``, then select ``indices`` (default: all)."""
    positions = np.where(mask, np.cumsum(mask), len(true_rows) + np.cumsum(~mask)) - 1
    combined = pa.concat_arrays([true_rows.to_binary(), false_rows.to_binary()]).cast(
        pa.large_binary()
    )
    selected_positions = (
        positions if indices is None else positions.take(indices.to_numpy())
    )
    return RaggedArray.from_binary(
        combined.take(selected_positions), true_rows.values.dtype
    )
