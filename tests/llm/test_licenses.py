"""Tests for license phrase matching, checked against a brute-force search, and SPDX expressions."""

import pytest

from enrichflow.llm.license_expressions import RestrictionLevel, evaluate_expression
from enrichflow.llm.licenses import COMMON_LICENSE_NAMES, drop_restricted, scan_licenses
from enrichflow.llm.queries import license_scan
from enrichflow.sources.dataset import Dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    tokenize_alphanumeric,
    random_text,
)
from tests.support import to_multiset


def reference_result(text):
    words = tokenize_alphanumeric(text)
    matches = [
        (start, label)
        for phrase, label in COMMON_LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrase_matches_agree_with_reference(spark, folder, small_tables):
    texts = [
        *EDGE_CASE_TEXTS,
        *("ends with MIT", "License begins"),
        *("CC-BY cc_by\nCC BY-NC", "permit license, émit license"),
        f"{random_text(1, 90_000)} GNU General\nPublic License; Apache License",
        *(row.text for row in Dataset(spark, small_tables)["documents"].collect()),
    ]
    rows = [*enumerate(texts), *[(None, "mit license")] * 2]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    report = license_scan(spark, folder.path).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        (doc_id, *reference_result(text)) for doc_id, text in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.labels) == (row.score > 0)


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT", RestrictionLevel.PERMISSIVE),
        ("MIT OR GPL-3.0-or-later AND CC-BY-NC-4.0", RestrictionLevel.PERMISSIVE),
        ("(MIT or GPL-2.0+) and CC-BY-NC-SA-4.0", RestrictionLevel.RESTRICTED),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0 */",
            RestrictionLevel.WEAK_COPYLEFT,
        ),
        ("GPL-2.0 WITH Unheard-of-exception", RestrictionLevel.COPYLEFT),
        ("LicenseRef-own AND MIT", RestrictionLevel.UNKNOWN),
        ("CC0-1.0) applies and GPL does not", RestrictionLevel.PUBLIC_DOMAIN),
        ("LGPL-2.1\nAND GPL-3.0", RestrictionLevel.WEAK_COPYLEFT),
        pytest.param(
            "(" * 5000 + "MIT" + ")" * 5000, RestrictionLevel.PERMISSIVE, id="deep"
        ),
        *(
            (invalid, None)
            for invalid in (
                "",
                "MIT OR",
                "(MIT",
                "AND MIT",
                "()",
                "(MIT OR ISC) WITH x",
            )
        ),
    ],
)
def test_expressions_follow_operator_precedence(expression, terms):
    result = evaluate_expression(expression.encode())
    assert (result and result.terms) == terms


def test_spdx_tags_override_phrases_in_scan_and_filter(spark):
    tagged_text = (
        "// SPDX-License-Identifier: ISC OR GPL-3.0\nSee the GNU General Public License"
    )
    mit_grant_text = "All rights reserved. Permission is hereby granted, free of charge"
    expected_by_text = {
        tagged_text: ("gpl,isc", "permissive", 1.0),
        mit_grant_text: ("mit,proprietary", "permissive", 0.7),
        "SPDX-License-Identifier: (MIT": ("", None, 0.3),
        "CC BY-NC 4.0": ("cc-by,cc-by-nc", "restricted", 0.7),
        "All rights reserved.": ("proprietary", "restricted", 0.7),
    }
    docs_df = documents(spark, enumerate(expected_by_text))
    scanned_rows = sorted(scan_licenses(docs_df).collect())
    actual = [(",".join(row.labels), row.terms, row.score) for row in scanned_rows]
    assert actual == list(expected_by_text.values())
    assert to_multiset(drop_restricted(docs_df).select("doc_id")) == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert_columns_preserved(drop_restricted(docs_df), docs_df)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_drop_restricted_recognizes_legacy_names_urls_and_custom_phrases(spark):
    is_allowed = {
        "Creative Commons Attribution 3.0": True,
        "Creative Commons Attribution-NoDerivs 3.0": False,
        "Creative Commons Attribution-No Derivative Works 3.0": False,
        "Creative Commons Attribution Non-Commercial": False,
        "Creative Commons Attribution-Share Alike 3.0": False,
        "https://creativecommons.org/licenses/by/4.0/": True,
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": False,
        "https://creativecommons.org/publicdomain/zero/1.0/": True,
        "For members only.": True,
        None: True,
    }
    docs_df = documents(spark, enumerate(is_allowed))
    assert to_multiset(drop_restricted(docs_df).select("text")) == to_multiset(
        (t,) for t in is_allowed if is_allowed[t]
    )
    filtered_df = drop_restricted(docs_df, notices={"members only": "house"})
    assert to_multiset(filtered_df.select("text")) == to_multiset(
        (t,) for t in is_allowed if t != "For members only."
    )
