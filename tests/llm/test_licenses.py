"""Tests for license detection, checked against injected notices and a brute-force search."""

import math
import random

import pytest

from barlake.llm.license_templates import TEMPLATES, LicenseTemplate
from barlake.llm.licenses import ROWS_PER_BAND, min_lsh_bands, with_licenses
from barlake.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_corpus,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows, sample_data_dir

LICENSE_BY_NOTICE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def brute_force(text: str) -> list[tuple[str, float]]:
    """Try every template at every position and return non-overlapping ``(license, containment)`` matches."""
    words, matches = alphanumeric_words(text), []
    bigrams = list(zip(words, words[1:]))
    for template_index, template in enumerate(TEMPLATES):
        template_words = alphanumeric_words(template.text)
        template_bigrams, window_size = set(
            zip(template_words, template_words[1:])
        ), math.ceil(1.25 * (len(template_words) - 1))
        for start in (
            pos for pos, bigram in enumerate(bigrams) if bigram in template_bigrams
        ):
            window = bigrams[start : start + window_size]
            matched = template_bigrams.intersection(window)
            if 5 * len(matched) >= 4 * len(template_bigrams):
                length = max(map(window.index, matched)) + 2
                containment = len(matched) / len(template_bigrams)
                matches.append(
                    (
                        len(template_bigrams) - 2 * len(matched),
                        length,
                        start,
                        template_index,
                        containment,
                    )
                )
    covered_positions, match_by_start = set(), {}
    for _, length, start, template_index, containment in sorted(matches):
        if covered_positions.isdisjoint(range(start, start + length)):
            covered_positions.update(range(start, start + length))
            match_by_start[start] = (TEMPLATES[template_index].license, containment)
    return [match_by_start[start] for start in sorted(match_by_start)]


def test_lsh_search_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed, template in enumerate(TEMPLATES * 6):
        words = template.text.split()
        for _ in range(rng.randint(0, len(words) // 7 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"]
        texts.append(
            " ".join(
                [
                    random_text(seed, rng.randint(0, 90)),
                    *words,
                    random_text(-seed, seed % 3),
                ]
            )
        )

    results = rows(
        with_licenses(make_corpus(spark, texts)), "doc_id", "license_matches"
    )
    actual = [
        [(m["license"], m["containment"]) for m in matches] for _, matches in results
    ]
    assert actual == list(map(brute_force, texts))
    assert sum(containment < 1 for matches in actual for _, containment in matches) > 30


def test_each_template_matches_only_its_own_license(spark):
    result_df = with_licenses(
        make_corpus(spark, [template.text for template in TEMPLATES])
    )
    assert [
        row[1:] for row in rows(result_df, "doc_id", "licenses", "license_terms")
    ] == [([template.license], template.terms) for template in TEMPLATES]


def test_detects_spdx_tags_and_prefers_license_over_all_rights_reserved_header(spark):
    bsd_text = max((t.text for t in TEMPLATES if t.license == "BSD-3-Clause"), key=len)
    tags = ["GPL-2.0", "GPL-3.0-or-later", "AGPL-3.0-only", "MPL-2.0"]
    texts = [f"// SPDX-License-Identifier: {tag}\nint x;" for tag in tags]
    texts.append(
        f"Copyright (c) 2020, Made-Up Authors\nAll rights reserved.\n\n{bsd_text}"
    )
    results = rows(
        with_licenses(make_corpus(spark, texts)), "doc_id", "licenses", "license_terms"
    )
    assert [(licenses[0], terms) for _, licenses, terms in results] == [
        *[(name, "copyleft") for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "MPL-2.0")],
        ("BSD-3-Clause", "permissive"),
    ]


def test_detects_notices_at_end_of_long_text(spark):
    text = f"é👩 Under the MIT license; {random_text(1, 400_000)} ALL RIGHTS\nRESERVED"
    (row,) = with_licenses(make_corpus(spark, [text])).drop("text").collect()
    matched_texts = [text[match.start : match.end] for match in row.license_matches]
    assert matched_texts == ["Under the MIT license", "ALL RIGHTS\nRESERVED"]
    assert row.license_terms == "reserved"


def test_handles_edge_case_rows(spark):
    assert rows(
        with_licenses(make_corpus(spark, EDGE_CASE_TEXTS)), "licenses", "license_terms"
    ) == [([], None)] * len(EDGE_CASE_TEXTS)
    duplicates_df = documents(
        spark, [(None, "CC0 1.0"), (1, "All rights"), (1, "reserved")] * 2
    )
    result_df = with_licenses(
        with_conflicting_columns(duplicates_df, "licenses", "license_matches", "start")
    )
    assert (
        rows(result_df, "licenses", "start")
        == [([], "mine")] * 4 + [(["CC0-1.0"], "mine")] * 2
    )
    assert with_licenses(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.15, 0.5, 1.0])
def test_min_lsh_bands_returns_fewest_bands_for_miss_rate(similarity):
    bands = min_lsh_bands(similarity, 1e-6)
    band_miss_rate = 1 - similarity**ROWS_PER_BAND
    assert band_miss_rate**bands <= 1e-6 < band_miss_rate ** (bands - 1)


def test_single_word_template_raises(spark):
    with pytest.raises(ValueError, match="needs 2 words"):
        with_licenses(
            make_corpus(spark, []), [LicenseTemplate("MIT", "permissive", "MIT")]
        )


def test_job_detects_notices_in_sample_corpus(spark):
    def normalize(text: str) -> str:
        return f" {' '.join(alphanumeric_words(text))} "

    licenses_by_doc = dict(
        rows(license_scan(spark, sample_data_dir("sf0.001")), "doc_id", "licenses")
    )
    for doc in read_sample_table("documents").to_pylist():
        expected = [
            name
            for notice, name in LICENSE_BY_NOTICE.items()
            if normalize(notice) in normalize(doc["text"])
        ]
        assert licenses_by_doc[doc["doc_id"]] == ",".join(sorted(expected))
    assert any(licenses_by_doc.values())
