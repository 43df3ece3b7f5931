"""Pseudonymisation tests. All numbers, addresses and secrets are synthetic or published examples of their format."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from hireledger.llm.pseudonyms import Cipher, pseudonymise, pseudonymise_text
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    passes_luhn,
)
from tests.support import sorted_rows

FORWARD = Cipher(b"made-up key", 1)
BACK = Cipher(b"made-up key", -1)


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_mod_97(value):
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def pseudonymize_value(value, cipher=FORWARD):
    return pseudonymise_text(value, cipher)[0]


@pytest.mark.parametrize(
    "kind, value, valid",
    [
        ("card", "4111111111111111", passes_luhn),
        ("card", "5555-5555-5555-4444", passes_luhn),
        ("card", "3782 822463 10005", passes_luhn),
        ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
        ("iban", "DE89370400440532013000", passes_mod_97),
        ("ssn", "123-45-6789", lambda pseudonym: "000" < pseudonym[:3] < "900"),
        (
            "phone",
            "+1 (555) 555-0142",
            lambda pseudonym: pseudonym.startswith("+1 (") and pseudonym[4] > "1",
        ),
        ("phone", "+44 20 7946 0958", lambda pseudonym: pseudonym.startswith("+44")),
        ("ipv4", "192.0.2.44", ipaddress.ip_address),
        ("date", "2020-02-29", date.fromisoformat),
        (
            "date",
            "31.12.1999",
            lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y"),
        ),
        (
            "email",
            "Kim.Lee7@mail.example.com",
            lambda pseudonym: pseudonym.endswith("@mail.example.com"),
        ),
    ],
)
def test_pseudonym_is_valid_format_preserving_and_reversible(kind, value, valid):
    text, spans = pseudonymise_text(f"Voilà: {value}.", FORWARD)
    pseudonym = text[7:-1]
    assert spans == [(kind, 7, len(value))]
    assert pseudonym != value and shape(pseudonym) == shape(value) and valid(pseudonym)
    assert pseudonymize_value(pseudonym, BACK) == value
    assert pseudonymize_value(value, Cipher(b"another made-up key", 1)) != pseudonym


def test_values_that_only_resemble_pii_are_unchanged():
    text = (
        "4111111111111112 GB83WEST12345698765432 000-12-3456 256.1.1.1 1.2.3.4.5 2021-02-29 13/13/2021 "
        "version 3.0, 12345, 0.4111111111111111, x4111111111111111, 123-456-7890, a@b, 1999"
    )
    assert pseudonymise_text(text, FORWARD) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(
        pseudonymize_value("4111 1111 1111 1111")
    ) == pseudonymize_value("4111111111111111")
    assert extract_digits(pseudonymize_value("+1 (555) 555-0142")) == extract_digits(
        pseudonymize_value("+15555550142")
    )
    assert extract_digits(
        pseudonymize_value("+1 (555) 555-0142")
    ) == "1" + extract_digits(pseudonymize_value("555.555.0142"))
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%Y-%m-%dT00",
    ]
    assert (
        len(
            {
                datetime.strptime(pseudonymize_value(f"{date(1984, 3, 14):{fmt}}"), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_detects_adjacent_pii_values():
    text = "2024 4111 1111 1111 1111 +1 (555) 555-0142 4111111111111111 192.0.2.1%%% 1 May 2020 a1@example.com"
    new_text, spans = pseudonymise_text(text, FORWARD)
    assert [kind for kind, *_ in spans] == [
        "card",
        "phone",
        "card",
        "ipv4",
        "date",
        "email",
    ]
    assert new_text[spans[-1][1] :] == pseudonymize_value("a1@example.com")


def test_date_pseudonyms_are_unique_and_differ_from_input():
    dates = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(2000)]
    pseudonyms = [pseudonymize_value(day) for day in dates]
    assert len(set(pseudonyms)) == len(dates) and all(
        original != pseudonym for original, pseudonym in zip(dates, pseudonyms)
    )


def test_pseudonyms_are_consistent_across_partitions_and_reversible(spark):
    docs = make_documents(
        spark, [f"Card 4111111111111111, order {i}" for i in range(20)]
    ).repartition(4)
    pseudonymised = pseudonymise(docs, "made-up secret")
    assert (
        len({row.text[5:21] for row in pseudonymised.collect()} - {"4111111111111111"})
        == 1
    )
    assert sorted_rows(
        pseudonymise(pseudonymised, "made-up secret", reverse=True), *docs.columns
    ) == sorted_rows(docs)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    pseudonymised = pseudonymise(docs, "made-up secret")
    expected = [(*row, []) for row in sorted_rows(docs, "doc_id", "text")]
    assert sorted_rows(pseudonymised, "doc_id", "text", "pseudonyms") == expected
    assert_conflicting_columns_preserved(pseudonymised.collect())
    assert pseudonymise(make_documents(spark, []), "made-up secret").count() == 0
