"""Document token counts, attributed to sections or fields.

Encoding sections separately gives counts that don't sum to the document total, because tokens can
cross section boundaries. Instead, the whole document is tokenized using a cache of encoded words,
and each token's character span is interval-joined to the sections. Both lists are sorted and
belong to the same row, so the join is a merge within the task and needs no shuffle.
"""

import re
from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.ragged import RaggedArray, concat_ranges
from barlake.llm.texts import (
    apply_text_udf,
    broadcast_per_worker,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from barlake.llm.tokenizing import CachingEncoder, load_tokenizer

# How to attribute a token that overlaps several sections: to the one with the largest character
# overlap (ties go to the earlier section), to the first, or to the last.
AttributionRule = Literal["largest", "first", "last"]

SENTENCE_END = r"[.!?]\s+|\n\s*"
PARAGRAPH_END = r"\n\n+"

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long,"
    " section_ends array<long>, section_tokens array<long>"
)


def with_section_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    boundary: str = PARAGRAPH_END,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Count tokens per text and per section, splitting sections after each ``boundary`` match.

    Adds ``n_tokens``; ``section_ends``, in code points; ``section_tokens``; ``n_crossing``, the
    number of tokens extending beyond the section assigned by ``rule``; and ``n_outside``, the
    number overlapping no section. ``section_tokens`` and ``n_outside`` sum to ``n_tokens``.

    Null or empty texts have no tokens or sections. Each row is counted independently and in full,
    regardless of its length or ID. Empty input produces empty output.
    """
    encoder = _broadcast_encoder(docs.sparkSession, tokenizer_path, rule)
    pattern = re.compile(boundary)

    def get_section_sizes(text: str) -> np.ndarray:
        sizes = np.diff(
            [0, *(match.end() for match in pattern.finditer(text)), len(text)]
        )
        return sizes[sizes > 0]

    def count_tokens(texts: pa.Array) -> pa.Array:
        sizes = RaggedArray.of_rows(
            list(map(get_section_sizes, texts.to_pylist())), np.int64
        )
        return _count_section_tokens(texts, encoder.value.spans(texts), sizes, 0, rule)

    return with_struct_fields(
        docs, apply_text_udf(count_tokens, _COUNTS_SCHEMA, sanitize_text())
    )


def with_field_tokens(
    records: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Like ``with_section_tokens``, for text formed by concatenating ``fields`` with ``separator``.

    Each field is one section, and null fields are empty sections. Separators belong to no section.
    """
    encoder = _broadcast_encoder(records.sparkSession, tokenizer_path, rule)

    def count_tokens(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        token_spans = encoder.value.spans(texts)
        return _count_section_tokens(
            texts, token_spans, RaggedArray.from_lists(sizes), len(separator), rule
        )

    field_cols = [sanitize_text(field) for field in fields]
    text = F.concat_ws(separator, *field_cols)
    sizes = F.array(*map(F.length, field_cols))
    return with_struct_fields(
        records, apply_text_udf(count_tokens, _COUNTS_SCHEMA, text, sizes)
    )


def _broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, rule: AttributionRule
) -> Broadcast:
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, got {rule!r}"
        )
    return broadcast_per_worker(spark, CachingEncoder, load_tokenizer(tokenizer_path))


def _count_section_tokens(
    texts: pa.Array,
    token_spans: RaggedArray,
    sizes: RaggedArray,
    gap: int,
    rule: AttributionRule,
) -> pa.Array:
    """Compute token counts for sections of the given ``sizes``, ``gap`` code points apart."""
    text_lengths = pc.utf8_length(texts).to_numpy()
    offsets = np.concatenate(([0], np.cumsum(sizes.values + gap)))
    ends_in_text = offsets[1:] - gap - sizes.spread(offsets[sizes.bounds[:-1]])
    non_empty = np.flatnonzero(sizes.values)
    section_ends = (
        ends_in_text + sizes.spread(np.cumsum(text_lengths) - text_lengths)
    )[non_empty]
    section_starts = section_ends - sizes.values[non_empty]

    token_starts, token_ends = token_spans.values.T
    section_ids = _owners(token_starts, token_ends, section_starts, section_ends, rule)
    is_assigned = section_ids >= 0
    section_ids = section_ids[is_assigned]
    is_crossing = np.zeros(len(is_assigned), bool)
    is_crossing[is_assigned] = (
        token_starts[is_assigned] < section_starts[section_ids]
    ) | (token_ends[is_assigned] > section_ends[section_ids])
    counts = np.bincount(non_empty[section_ids], minlength=len(sizes.values))
    return struct_array(
        n_tokens=token_spans.sizes,
        n_crossing=token_spans.sums(is_crossing),
        n_outside=token_spans.sizes - sizes.sums(counts),
        section_ends=RaggedArray(ends_in_text, sizes.bounds).to_lists(),
        section_tokens=RaggedArray(counts, sizes.bounds).to_lists(),
    )


def _owners(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: AttributionRule,
) -> np.ndarray:
    """Return the index of the section that ``rule`` assigns to each token, or -1 if none overlaps.

    Sections must be sorted and disjoint.
    """
    first_section = np.searchsorted(section_ends, token_starts, side="right")
    n_overlaps = np.searchsorted(section_starts, token_ends) - first_section
    section_ids = np.where(
        n_overlaps > 0, first_section + (n_overlaps - 1) * (rule == "last"), -1
    )
    if rule == "largest":
        ambiguous = np.flatnonzero(n_overlaps > 1)
        token_idx = np.repeat(ambiguous, n_overlaps[ambiguous])
        section_idx = concat_ranges(first_section[ambiguous], n_overlaps[ambiguous])
        overlap = np.minimum(token_ends[token_idx], section_ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], section_starts[section_idx])
        sort_order = np.lexsort((section_idx, -overlap, token_idx))
        section_ids[ambiguous] = section_idx[sort_order][
            np.searchsorted(token_idx, ambiguous)
        ]
    return section_ids
