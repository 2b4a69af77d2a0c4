"""A byte-level BPE and a SentencePiece BPE tokenizer whose tokens can be aligned by byte offset."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.llm.ragged import RaggedArray
from barlake.llm.token_ids import WordCache, WordEncoder
from barlake.llm.tokenizing import PROBE_TEXT, pretokenize, load_tokenizer

# SentencePiece represents a space with this character.
_PIECE_SPACE = "▁"

# Prepended to a word to absorb the leading space that SentencePiece adds. It never merges.
_SENTINEL = "\n"


@dataclass(frozen=True)
class Tokens:
    """The token ``ids`` of each text, and each token's end byte offset in the concatenated texts."""

    ids: RaggedArray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.append(0, self.ends)[:-1]


def load_tokenizer_pair(
    byte_level_path: str, sentencepiece_path: str
) -> tuple[Tokenizer, bytes]:
    """Load the :class:`TokenizerPair` arguments, which can be sent to workers that lack the files.

    Raises ``ValueError`` if encoding a probe text word by word differs from encoding it whole with
    the underlying libraries.
    """
    tokenizer = load_tokenizer(byte_level_path)
    model_proto = Path(sentencepiece_path).read_bytes()
    tokens_a, tokens_b = TokenizerPair(tokenizer, model_proto, n_slots=64).encode(
        pa.array([PROBE_TEXT])
    )
    expected_a = tokenizer.encode(f" {PROBE_TEXT}", add_special_tokens=False).ids
    expected_b = SentencePieceProcessor(model_proto=model_proto).encode(PROBE_TEXT)
    if (tokens_a.ids.values.tolist(), tokens_b.ids.values.tolist()) != (
        expected_a,
        expected_b,
    ):
        raise ValueError(
            f"{byte_level_path} and {sentencepiece_path} cannot be aligned by bytes"
        )
    return tokenizer, model_proto


class TokenizerPair:
    """Encodes space-prefixed texts with both tokenizers, treating special tokens as plain text."""

    def __init__(
        self, tokenizer: Tokenizer, model_proto: bytes, n_slots: int = 1 << 21
    ):
        tokenizer.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=model_proto)
        vocabs = _byte_level_vocab_bytes(tokenizer), _sentencepiece_vocab_bytes(
            self._pieces
        )
        self.n_ids = tuple(map(len, vocabs))
        self._spellings = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self._caches = [
            WordCache(WordEncoder(tokenizer), self.n_ids[0], n_slots),
            WordCache(self._piece_ids, self.n_ids[1], n_slots),
        ]
        # SentencePiece has no word boundaries, so only split between bytes never adjacent in a piece.
        self._inseparable = np.zeros((256, 256), bool)
        for pair in {pair for piece in vocabs[1] for pair in pairwise(piece)}:
            self._inseparable[pair] = True

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode the texts with both tokenizers.

        A text yields no tokens if it is empty or if either tokenizer fails to round-trip its bytes.
        """
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
        words, text_bounds = pretokenize(prefixed, self._inseparable)
        is_valid, encodings = pc.not_equal(texts, ""), []
        for cache, vocab in zip(self._caches, self._spellings, strict=True):
            ids = cache.ids(words).merged(text_bounds)
            token_bytes = RaggedArray.from_binary(vocab.take(ids.values))
            decoded = token_bytes.merged(ids.bounds).to_binary()
            is_valid = pc.and_(is_valid, pc.equal(decoded, prefixed.cast(pa.binary())))
            encodings.append((ids, token_bytes.sizes))
        text_mask = is_valid.to_numpy(zero_copy_only=False)
        tokens_a, tokens_b = (
            _filter_tokens(text_mask, ids, token_sizes)
            for ids, token_sizes in encodings
        )
        return tokens_a, tokens_b

    def _piece_ids(self, words: pa.StringArray) -> RaggedArray:
        prefixed = pc.utf8_replace_slice(words, 0, 0, _SENTINEL).to_pylist()
        *encoded, sentinel_ids = self._pieces.encode(
            [*prefixed, _SENTINEL], num_threads=1
        )
        ids = RaggedArray.from_lists(pa.array(encoded, pa.list_(pa.int32())))
        return ids.where(
            np.arange(len(ids.values))
            >= ids.spread(ids.bounds[:-1] + len(sentinel_ids))
        )


def _filter_tokens(
    text_mask: np.ndarray, ids: RaggedArray, token_sizes: np.ndarray
) -> Tokens:
    token_mask = ids.spread(text_mask)
    return Tokens(
        RaggedArray.of_sizes(ids.values[token_mask], ids.sizes * text_mask),
        np.cumsum(token_sizes[token_mask]),
    )


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary.

    The vocabulary stores visible bytes as themselves and maps the rest, in order, from U+0100 up.
    """
    remapped_bytes = [
        code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    tokens = (tokenizer.id_to_token(token_id) or "" for token_id in range(vocab_size))
    return [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_vocab_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    def get_piece_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()

    return list(map(get_piece_bytes, range(processor.get_piece_size())))
