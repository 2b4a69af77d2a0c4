"""Secret scanning that classifies matches by how widely their values occur in the corpus.

A regex alone cannot distinguish a leaked key from a tutorial's sample key. Corpus frequency can: a
sample appears in many repositories across many owners, while a real credential is confined to its
owner. Values are compared by hash and are never included in a finding.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barlake.llm.texts import (
    apply_text_udf,
    replace_spans,
    temp_column_name,
    sanitize_text,
)
from barlake.operators.joins import join_lookup
from barlake.storage import checkpoint_to_storage


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose last group (or whole match) is a value at least ``min_length`` long."""

    name: str
    pattern: str
    min_length: int


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)

# Matches of these are reported only if classified as live and not fully covered by earlier matches.
SUSPECTED_PATTERNS = (
    SecretPattern(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)", 32
    ),
    SecretPattern("url_password", r"://[A-Za-z0-9._~%-]+:([!-.0-?A-~]+)@", 8),
    SecretPattern("opaque", r"[A-Za-z0-9_]{32,}", 32),
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Substrings commonly found in placeholder values.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|xxxxx", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.0
_MIN_DIGIT_RUNS = 3

_SPAN_FIELDS = "start long, kind_order int, kind string, end long, value_start long, value_end long"
_CANDIDATES_SCHEMA = (
    f"array<struct<{_SPAN_FIELDS}, value_hash string, looks_random boolean>>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and thresholds for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    min_repositories: int = 10
    min_owners: int = 3


def with_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` column of each text's findings, sorted by start offset, then pattern order.

    Each finding includes its ``kind``; the ``start`` and ``end`` offsets of the match and of the
    value, in code points; ``value_hash``; ``n_repositories`` and ``n_owners``, the distinct counts
    for the value across ``docs``; and a ``verdict``. The verdict is ``example`` if both counts meet
    their thresholds, otherwise ``live`` if the value looks random, otherwise ``placeholder``.

    Null or empty texts have no findings, and long texts are scanned in full. Null repositories and
    owners do not count toward the thresholds. Duplicate rows are counted once but preserved in the
    output. Empty input produces empty output.
    """
    clean_docs, flagged_docs, findings_col = _scan_documents(docs, ownership)
    all_docs = flagged_docs.union(clean_docs.withColumn(findings_col, F.array()))
    return all_docs.withColumn("secrets", F.col(findings_col)).drop(findings_col)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact values that ``with_secrets`` classifies as live, preserving all rows and columns."""

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [replace_spans(*pair, replacement) for pair in pairs], pa.string()
        )

    clean_docs, flagged_docs, findings_col = _scan_documents(docs, ownership)
    live_findings = F.filter(findings_col, lambda finding: finding.verdict == LIVE)
    spans = F.transform(
        live_findings, lambda finding: F.array(finding.value_start, finding.value_end)
    )
    redacted = flagged_docs.withColumn(
        "text", apply_text_udf(redact, "string", sanitize_text(), spans)
    )
    return clean_docs.union(redacted.drop(findings_col))


def _scan_documents(
    docs: DataFrame, ownership: OwnershipConfig
) -> tuple[DataFrame, DataFrame, str]:
    """Return rows without candidates, flagged rows with findings, and the findings column name.

    Only the flagged rows are checkpointed and shuffled.
    """
    matches_col = temp_column_name()
    row_id_col = temp_column_name()
    scanned = docs.withColumn(matches_col, _candidates(sanitize_text()))
    flagged_docs = scanned.where(F.size(matches_col) > 0).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    flagged_docs = checkpoint_to_storage(flagged_docs)
    candidates = flagged_docs.select(
        row_id_col,
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
        F.inline(matches_col),
    )
    classified = _classify_candidates(candidates, ownership)
    finding = F.struct(
        *classified.drop(row_id_col, "repository", "owner", "looks_random").columns
    )
    is_reported = (F.col("kind_order") < len(BASE_PATTERNS)) | (
        F.col("verdict") == LIVE
    )
    findings = classified.groupBy(row_id_col).agg(
        F.sort_array(F.collect_list(F.when(is_reported, finding))).alias(matches_col)
    )
    clean_docs = scanned.where(F.size(matches_col) == 0).drop(matches_col)
    return (
        clean_docs,
        flagged_docs.drop(matches_col).join(findings, row_id_col).drop(row_id_col),
        matches_col,
    )


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Add ownership counts and the verdict. Distinct aggregation spreads hot keys across tasks."""
    ownership_counts = candidates.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )
    is_widespread = (F.col("n_repositories") >= ownership.min_repositories) & (
        F.col("n_owners") >= ownership.min_owners
    )
    verdict = F.when(is_widespread, EXAMPLE).when(F.col("looks_random"), LIVE)
    with_counts = join_lookup(candidates, ownership_counts, ["value_hash"])
    return with_counts.withColumn("verdict", verdict.otherwise(PLACEHOLDER))


def _candidates(text: Column) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))
    combined_pattern = "|".join(
        kind.pattern for kind in BASE_PATTERNS + SUSPECTED_PATTERNS
    )

    def scan(texts: pa.Array) -> pa.Array:
        candidates = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)):
            candidates[row] = _find_candidates(texts[row].as_py())
        return pa.array(candidates, result_type)

    return apply_text_udf(scan, _CANDIDATES_SCHEMA, text)


def _find_candidates(text: str) -> list[tuple]:
    candidates = []
    covered = np.zeros(len(text), bool)
    for kind_order, kind in enumerate(BASE_PATTERNS + SUSPECTED_PATTERNS):
        for match in re.finditer(kind.pattern, text, re.ASCII):
            value_start, value_end = match.span(match.re.groups)
            is_eligible = (
                kind_order < len(BASE_PATTERNS)
                or not covered[value_start:value_end].all()
            )
            if value_end - value_start >= kind.min_length and is_eligible:
                covered[value_start:value_end] = True
                value = text[value_start:value_end]
                features = (
                    hashlib.sha256(value.encode()).hexdigest(),
                    _looks_random(value, kind),
                )
                candidates.append(
                    (
                        match.start(),
                        kind_order,
                        kind.name,
                        match.end(),
                        value_start,
                        value_end,
                        *features,
                    )
                )
    return candidates


def _looks_random(value: str, kind: SecretPattern) -> bool:
    """Check that a value has high Shannon entropy and contains no placeholder text.

    Opaque strings must also contain several digit runs, or every long identifier would qualify.
    """
    if kind.name == "opaque" and len(re.findall("[0-9]+", value)) < _MIN_DIGIT_RUNS:
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)
