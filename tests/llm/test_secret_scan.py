"""The secret scan against plain Python. Every credential here is made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    physical_plan,
    prose,
    read_sample_rows,
)
from tradestream.llm import queries
from tradestream.llm.__main__ import main
from tradestream.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tradestream.session import temporary_settings

HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKc4RtY8bNw3HsD"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def known_shapes(text, whole_matches=False):
    rules = (
        (SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    )
    spans = sorted(
        (match.start(0 if whole_matches else group), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in spans
    ]


def spans(docs, **options):
    findings = collect_by_doc_id(find_secrets(docs, **options), "secrets")
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in findings]


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, width = random.Random(0), chars.window
    texts = [
        "".join(rng.choices(chars.alphabet[: n + 1], k=width + n % 40))
        for n in range(90)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), chars)
    )
    expected = [
        max(entropy(t[i : i + width]) for i in range(len(t) - width + 1)) for t in texts
    ]
    assert collect_by_doc_id(entropy_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_detects_known_patterns_in_random_fragments(spark):
    rng = random.Random(0)
    fragments = "Token api_key APIKEY to\N{KELVIN SIGN}en AKIA ABCDEFG8 abcde 0a1b2c3d4e5f".split()
    fragments += "==: \"'\n😀é"
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    expected = list(map(known_shapes, texts))
    assert {kind for doc_spans in expected for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert spans(documents(spark, texts), classes=()) == expected


def test_detects_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    benign_text = (
        "AbstractSingletonProxyFactoryBeanImpl 3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3c4b5a "
        "usr/local/share/python3/dist-packages 4929175038461273 thequickbrownfoxjumpsoverlazydogs "
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE abcdefghijklmnopqrstuvwxyz0123456789 a1a1a1a1a1a1a1a1a1a1Z"
    )
    texts = [
        f"😀 {HIGH_ENTROPY_TOKEN}.",
        "9F3C7A1E5B2D8046",
        f"token={HIGH_ENTROPY_TOKEN}",
        "token=changeme",
        benign_text,
    ]
    docs = documents(spark, texts)
    assert spans(docs) == [
        [("entropy_base64", 2, 26)],
        [("entropy_hex", 0, 16)],
        [("assign", 6, 30)],
        [("assign", 6, 14)],
        [],
    ]
    assert spans(docs, allowed=["^q7Z"])[0] == []


def test_overlapping_spans_are_redacted_once(spark):
    texts = [f"a token={'3f9c' * 6} b {HIGH_ENTROPY_TOKEN}", "nothing", None]
    findings_df = find_secrets(documents(spark, texts))
    redacted_df = findings_df.withColumn(
        "text", redact_secrets(F.col("text"), F.col("secrets"))
    )
    assert collect_by_doc_id(redacted_df, "text") == [
        "a token=[SECRET] b [SECRET]",
        "nothing",
        None,
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100_000) + " token=abcdef" * 20_000
    texts = [
        None,
        "",
        HIGH_ENTROPY_TOKEN,
        HIGH_ENTROPY_TOKEN,
        long_text,
        "x1" * 50_000 + HIGH_ENTROPY_TOKEN,
    ]
    docs = documents(spark, texts, [0, 1, 2, 2, 3, None]).withColumn(
        "secrets", F.lit(1)
    )
    token_spans = [("entropy_base64", 0, 24)]
    assert spans(docs) == [
        [],
        [],
        token_spans,
        token_spans,
        known_shapes(long_text),
        [("entropy_base64", 0, 100_024)],
    ]
    assert spans(documents(spark, [])) == []


def test_sample_report_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    report = queries.secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report))
    for row, (id_, text) in zip(
        to_sorted_tuples(report),
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in known_shapes(text, whole_matches=True)
        ]
        counts = (
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[:5] == (
            id_,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row[5].split(",") if span and "entropy" not in span
        ] == expected_spans


def test_report_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        '😀 Password = "abcdef"': (1, 0, 0, "assign:2:20"),
        "password = short": (0, 0, 0, ""),
        f"token={'3f9c' * 6}": (1, 0, 1, "assign:0:30,hex:6:30"),
        f"api_key': AKIA{'Q7' * 8}": (1, 1, 0, "assign:0:30,access:10:30"),
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (
            id_,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for id_, (*counts, serialized_spans) in enumerate(expected.values())
    ]


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["secret_findings", "--data", sample_dir, "--save", f"{tmp_path}/found"])
    output_df = spark.read.parquet(f"{tmp_path}/found")
    assert to_sorted_tuples(output_df, "doc_id") == read_sample_rows(
        sample_dir, "documents", "doc_id"
    )
