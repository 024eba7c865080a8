"""Pseudonyms are valid, linked and reversible. All personal data is made up for the test."""

import ipaddress
import re
from datetime import datetime
from itertools import product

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
from tradestream.llm.feistel import FeistelCipher
from tradestream.llm.pseudonyms import pseudonymise, restore
from tradestream.llm.resources import PSEUDONYM_KEY_CONF
from tradestream.session import temporary_settings

KEY = "made up for the test"
PII_VALUES = {
    "email": [
        "jo.doe-77@mail3.example.com",
        "JO.DOE-77@MAIL3.EXAMPLE.COM",
        "éa.1@example.org",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.15", "255.255.100.10"],
    "date": [
        "2020-02-29",
        "02/29/2020",
        "29.02.2020",
        "February 29, 2020",
        "29 February 2020",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
}
INVALID_PII_TEXT = (
    "4111111111111112 666-01-0001 123-00-4567 256.1.1.1 1.02.3.4 1.2.3.4.5 2021-02-29 13/13/2020 "
    "GB83WEST12345698765432 x4111111111111111 0.4111111111111111 Version 2.0. @home a@b 555-0143"
)


def passes_luhn(number):
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = sum(PII_VALUES.values(), [])
    rows = sorted(
        pseudonymise(documents(spark, [f"see {v}." for v in values]), KEY).collect()
    )
    assert [row.pii_kinds for row in rows] == [
        [kind] for kind in PII_VALUES for _ in PII_VALUES[kind]
    ]
    pseudonym_by_value = {value: row.text[4:-1] for value, row in zip(values, rows)}
    return {
        kind: [pseudonym_by_value[value] for value in PII_VALUES[kind]]
        for kind in PII_VALUES
    }


def test_pseudonyms_change_values_and_preserve_format(pseudonyms):
    for kind in PII_VALUES:
        for value, pseudonym in zip(PII_VALUES[kind], pseudonyms[kind]):
            assert pseudonym != value
            assert shape(pseudonym) == shape(value) or "February" in value


def test_pseudonyms_are_valid(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    assert [card[0] for card in pseudonyms["card"]] == list("4453")
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip"]))
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", ssn) for ssn in pseudonyms["ssn"]
    )
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = "%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    for kind in "email", "card", "phone", "iban":
        first, second = (
            re.sub(r"\W", "", value).lower() for value in pseudonyms[kind][:2]
        )
        assert first.endswith(second)


def test_feistel_cipher_is_key_dependent_permutation(spark):
    domain = [list(digits) for digits in product(range(7), range(10), range(3))]
    df = spark.createDataFrame([(digits,) for digits in domain], "digits array<int>")

    def permute_domain(key):
        permuted = FeistelCipher(key).permute(
            F.col("digits"), F.lit([7, 10, 3]), F.lit("kind")
        )
        return [row[0] for row in df.select(permuted).collect()]

    first = permute_domain("a")
    second = permute_domain("b")
    assert sorted(first) == sorted(second) == domain
    assert (
        sum(a == b or a == original for a, b, original in zip(first, second, domain))
        < 10
    )


def test_adjacent_values_are_detected_separately_and_restored(spark):
    values = sum(PII_VALUES.values(), [])
    texts = [f"{a} {b}" for a, b in product(values, repeat=2)] + [
        "at 2020-02-29T10:00:00Z"
    ]
    rows = sorted(pseudonymise(documents(spark, texts), KEY).collect())
    assert [text for text, row in zip(texts, rows) if len(row.pii_kinds) != 2] == texts[
        -1:
    ]
    assert (
        collect_by_doc_id(
            restore(documents(spark, [row.text for row in rows]), KEY), "text"
        )
        == texts
    )


def test_handles_edge_case_rows(spark, pseudonyms):
    long_text = f"{prose(0, 100_000)} {'1' * 50_000} {'a.' * 20_000}@ "
    texts = [
        None,
        "",
        INVALID_PII_TEXT,
        "192.0.2.15",
        "192.0.2.15",
        long_text + "192.0.2.15 " * 2000,
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, None]).withColumn(
        "pii_kinds", F.lit(1)
    )
    result_df = pseudonymise(docs.withColumn("value", F.lit(1)), KEY)
    address = pseudonyms["ip"][0]
    assert collect_by_doc_id(result_df, "text") == [
        *texts[:3],
        address,
        address,
        long_text + f"{address} " * 2000,
    ]
    assert collect_by_doc_id(result_df.where("doc_id < 3"), "pii_kinds") == [[], [], []]
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_pseudonymises_sample_without_python_udfs_or_shuffle(spark, sample_dir):
    with temporary_settings(spark, {PSEUDONYM_KEY_CONF: KEY}):
        result_df = queries.pseudonymised_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    before = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    after = collect_by_doc_id(result_df, "text")
    pii_pattern = r"\w+\.\d+@\w+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    for (_, old), new in zip(before, after):
        values = [
            v for v in re.findall(pii_pattern, old) if not v.isdigit() or passes_luhn(v)
        ]
        assert not any(value in new for value in values) if values else new == old
    restored_df = restore(documents(spark, after, [id_ for id_, _ in before]), KEY)
    assert to_sorted_tuples(restored_df, "doc_id", "text") == before
