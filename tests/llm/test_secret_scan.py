"""Tests for secret scanning. All credentials are fake; most come from a seeded random generator."""

import hashlib
import random
import re
from itertools import groupby
from string import ascii_letters, ascii_lowercase, digits

from enrichflow.llm import secret_scan
from enrichflow.llm.queries import secret_scan as secret_report
from enrichflow.llm.randomness import ENCODINGS, judge_token
from enrichflow.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_preserved, documents
from tests.support import to_multiset, evaluate_expression, physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
WORDS = (
    "connection manager internal request handler factory abstract service settings stream reader "
    "default context resource temporary directory listener container transaction interest"
).split()


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        '🌱é Password = \'madeUp+value/12\' and API_KEY":"0123456789abcdef0123"',
        "token=secret: abcdefghijklmnop passwd:elevenchars ſecret=abcdefghijklmnop",
        "AKIA" + "MADEUP0" * 2 + " AKIA" + "X" * 13 + " AKIAAKIA" + "1" * 16,
        "f" * 15 + " " + "f" * 16,
        "".join(f"é {number:016x}" for number in range(3000)),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    report = secret_report(spark, folder.path).collect()

    def summarize(spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        )
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), *spans

    actual = [
        (*row[:5], *re.findall(r"(?:assign|access|hex):[\d:]+", row.spans))
        for row in report
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *summarize(reference_spans(text))) for doc_id, text in rows
    )


def test_detects_random_tokens_with_high_recall_and_precision(spark):
    rng = random.Random(0)
    alphabets = [e.alphabet for e in ENCODINGS if e.name not in ("decimal", "letters")]
    secrets = [
        "".join(rng.choices(alphabet, k=rng.choice([32, 40, 64])))
        for alphabet in alphabets * 30
    ]
    naming_styles = [
        ("", str.lower),
        ("", str.title),
        ("_", str.upper),
        ("/", str.lower),
    ]
    readable_tokens = [
        separator.join(
            convert_case(word) for word in rng.sample(WORDS, rng.randint(3, 6))
        )
        for separator, convert_case in naming_styles * 200
    ]
    docs = documents(
        spark, enumerate(f"see {token}." for token in secrets + readable_tokens)
    )
    detected_spans = {
        row.doc_id: span
        for row in find_secrets(docs).collect()
        for span in row.spans
        if span.kind == "random"
    }
    true_positives = [doc_id for doc_id in detected_spans if doc_id < len(secrets)]
    assert len(true_positives) >= 0.97 * len(secrets) and len(
        true_positives
    ) >= 0.95 * len(detected_spans)
    assert all(
        detected_spans[doc_id][1:] == (4, 4 + len(secrets[doc_id]))
        for doc_id in true_positives
    )


def test_masks_cover_exactly_the_detected_spans(spark):
    token = "".join(random.Random(3).choices(ascii_letters + digits, k=48))
    texts = [
        *EDGE_CASE_TEXTS,
        f"\ufeff🌱 see {token}\ufeff and token=aa{'0' * 16}zz{'1' * 16}zz, é",
        "f" * 16 + "AKIA" + "X" * 14,
        "".join(f"é {number:016x}" for number in range(500)),
    ]
    rows = [*enumerate(texts), *[(None, texts[-2])] * 2]
    docs = documents(
        spark, [(*row, len(row[1] or "")) for row in rows], ", n_chars bigint"
    )
    spans_by_doc = dict(find_secrets(docs).collect())
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == set(
        secret_scan.SECRET_KINDS
    )

    def build_expected_row(doc_id, text):
        masked_offsets = {
            offset
            for span in spans_by_doc[doc_id]
            for offset in range(span.start, span.end)
        }
        runs = groupby(enumerate(text or ""), lambda item: item[0] in masked_offsets)
        masked_text = "".join(
            "***" if is_secret else "".join(char for _, char in run)
            for is_secret, run in runs
        )
        return doc_id, text and masked_text, len(masked_text)

    result = mask_secrets(docs, mask="***")
    assert to_multiset(result.select("doc_id", "text", "n_chars")) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert_columns_preserved(result, docs)
    assert not re.search("EvalPython|InArrow|InPandas", physical_plan(result))
    assert mask_secrets(docs.limit(0)).isEmpty()


def test_each_randomness_check_rejects_its_target_pattern(spark):
    symbols = random.Random(1).choices(digits + "abcdef", k=96)
    low, high = (
        [symbol for symbol in symbols if (symbol < "8") == is_low]
        for is_low in (True, False)
    )
    expected_by_token = {
        "".join(symbols): ("hex", True),
        "".join(sorted(symbols)): ("hex", False),
        "".join(a + b for a, b in zip(low, high)): ("hex", False),
        "deadbeef" * 8: ("hex", False),
        "".join(random.Random(2).sample(ascii_letters + digits, 62)): ("base62", False),
        ascii_lowercase: ("letters", False),
        "-" * 100_000: ("base64", False),
    }
    results = evaluate_expression(spark, judge_token, list(expected_by_token))
    assert [(result.encoding, result.evidence > 0) for result in results] == list(
        expected_by_token.values()
    )


def test_scan_uses_no_python_udfs_and_handles_empty_table(spark, monkeypatch):
    plans, run_step = [], secret_scan.run_step

    def run_step_spy(df, label):
        plans.append(physical_plan(df))
        return run_step(df, label)

    monkeypatch.setattr(secret_scan, "run_step", run_step_spy)
    assert find_secrets(
        spark.range(0).selectExpr("id AS doc_id", "id || '' AS text")
    ).isEmpty()
    assert plans and not re.search("Python|Arrow|Pandas", "".join(plans))
