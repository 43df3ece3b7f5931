"""Format-preserving pseudonymisation of personally identifiable information (PII) in text.

Each value that passes its format's validation is replaced with another valid value of that format, chosen by a keyed
Feistel permutation. Equal values therefore get equal pseudonyms across documents and runs, regardless of punctuation.
Distinct values never collide, no value maps to itself, and there is no lookup table to shuffle or leak. Anyone with the
key can reverse the mapping, so the result is pseudonymous, not anonymous.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hireledger.llm.feistel import encrypt_index
from hireledger.llm.frames import pack_columns, unpack_columns
from hireledger.llm.words import map_texts, struct_array

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(_MONTHS)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
)


class Cipher(NamedTuple):
    """Format-preserving cipher that orders a format's values in a keyed cycle and shifts each by `step` positions."""

    key: bytes
    step: int

    def shift(
        self,
        kind: str,
        parts: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable = bool,
    ) -> list:
        """Return the next valid value after `parts` in the cycle, where part `i` comes from `alphabets[i]`."""
        key = self.key + kind.encode()
        domain_size = math.prod(map(len, alphabets))
        rank = 0
        for part, alphabet in zip(reversed(parts), reversed(alphabets), strict=True):
            rank = rank * len(alphabet) + alphabet.index(part)
        position = encrypt_index(rank, domain_size, key)
        while True:
            position = (position + self.step) % domain_size
            rank = encrypt_index(position, domain_size, key, inverse=True)
            shifted = []
            for alphabet in alphabets:
                rank, index = divmod(rank, len(alphabet))
                shifted.append(alphabet[index])
            if is_valid(shifted):
                return shifted

    def shift_code(self, kind: str, code: str, pattern: str = ".+") -> str:
        """Return the next code matching `pattern`, preserving each character's class (digit or uppercase letter)."""
        alphabets = [
            string.digits if char.isdigit() else string.ascii_uppercase for char in code
        ]
        return "".join(
            self.shift(
                kind,
                code,
                alphabets,
                lambda parts: re.fullmatch(pattern, "".join(parts)),
            )
        )


def pseudonymise(docs: DataFrame, secret: str, *, reverse: bool = False) -> DataFrame:
    """Replace the PII in `text`, and record each replacement's `kind`, `start` and `length` in `pseudonyms`.

    Supports payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers, IPv4 addresses,
    dates from 1900 to 2099, and the local part of email addresses. Matches that fail validation are left unchanged.
    Positions are zero-based code point offsets into the new text. A null text stays null, with no pseudonyms. Rows
    are processed independently, without a shuffle. An existing `pseudonyms` column is replaced.

    `reverse` restores the original values. A restored date may have different zero padding, and a slash-separated
    date that was unambiguously day-first may be parsed as month-first when reversing.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cipher = Cipher(hashlib.sha256(secret.encode()).digest(), -1 if reverse else 1)

    def pseudonymise_batch(texts: list[bytes]) -> pa.Array:
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for index, text in enumerate(texts):
            if len(text.translate(None, b"0123456789@")) < len(text):
                new_text, spans[index] = pseudonymise_text(
                    text.decode(errors="replace"), cipher
                )
                new_texts[index] = new_text if spans[index] else None
        return struct_array(
            text=pa.array(new_texts, pa.string()), spans=pa.array(spans, _SPANS_TYPE)
        )

    schema = "text string, spans array<struct<kind: string, start: int, length: int>>"
    pseudonymised = pack_columns(
        docs, new=map_texts(pseudonymise_batch, "text", schema)
    )
    merged = pseudonymised.selectExpr(
        "row", "coalesce(new.text, row.text) AS text", "new.spans AS pseudonyms"
    )
    return unpack_columns(merged, "text", "pseudonyms")


def pseudonymise_text(
    text: str, cipher: Cipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and a (kind, start, length) span for each replacement."""
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_from = 0
    while candidate := _PII_PATTERN.search(text, search_from):
        start = candidate.start()
        search_from = start + 1
        for kind, pattern, handler in _PII_FORMATS:
            if (match := pattern.match(text, start)) and (
                pseudonym := handler(match, cipher)
            ):
                parts += [text[input_pos:start], pseudonym]
                spans.append((kind, output_pos + start - input_pos, len(pseudonym)))
                output_pos += start - input_pos + len(pseudonym)
                input_pos = search_from = match.end()
                break
    return "".join([*parts, text[input_pos:]]), spans


def _normalise_code(value: str) -> str:
    return re.sub("[^A-Za-z0-9]", "", value).upper()


def _format_like(template: str, code: str) -> str:
    """Format `code` with the punctuation and case of `template`."""
    chars = iter(code)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: next(chars).lower() if match[0].islower() else next(chars),
        template,
    )


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _pseudonymise_card(match: re.Match, cipher: Cipher) -> str | None:
    digits = _normalise_code(match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.shift_code("card", digits[1:-1])
    return _format_like(match[0], payload + _luhn_check_digit(payload))


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def _pseudonymise_iban(match: re.Match, cipher: Cipher) -> str | None:
    code = _normalise_code(match[0])
    if _build_iban(code[:2], code[4:]) != code:
        return None
    return _format_like(
        match[0], _build_iban(code[:2], cipher.shift_code("iban", code[4:]))
    )


def _pseudonymise_ssn(match: re.Match, cipher: Cipher) -> str | None:
    digits = _normalise_code(match[0])
    pattern = r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}"
    return (
        _format_like(match[0], cipher.shift_code("ssn", digits, pattern))
        if re.fullmatch(pattern, digits)
        else None
    )


def _pseudonymise_us_phone(match: re.Match, cipher: Cipher) -> str:
    digits = _normalise_code(match[0])
    return _format_like(
        match[0],
        digits[:-10] + cipher.shift_code("phone", digits[-10:], r"[2-9]\d\d[2-9]\d{6}"),
    )


def _pseudonymise_international_phone(match: re.Match, cipher: Cipher) -> str:
    digits = _normalise_code(match[0])
    us_pattern = r"1[2-9]\d\d[2-9]\d{6}$"
    if re.match(us_pattern, digits):
        return _pseudonymise_us_phone(match, cipher)
    alphabets = [*digits[:2], *[string.digits] * (len(digits) - 2)]
    shifted = cipher.shift(
        "phone",
        digits,
        alphabets,
        lambda parts: not re.match(us_pattern, "".join(parts)),
    )
    return _format_like(match[0], "".join(shifted))


def _pseudonymise_ipv4(match: re.Match, cipher: Cipher) -> str | None:
    octets = match[0].split(".")
    values = [int(octet) for octet in octets]
    ranges = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(
        value in valid_range for value, valid_range in zip(values, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.shift("ipv4", values, ranges)))


def _pseudonymise_email(match: re.Match, cipher: Cipher) -> str | None:
    local_part, domain = match[0].split("@")
    code = _normalise_code(local_part)
    return (
        f"{_format_like(local_part, cipher.shift_code('email', code))}@{domain}"
        if code
        else None
    )


def _pseudonymise_date(match: re.Match, cipher: Cipher) -> str | None:
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        days = (date(int(match["year"]), month, int(match["day"])) - FIRST_DATE).days
    except ValueError:
        return None
    new_date = FIRST_DATE + timedelta(
        *cipher.shift("date", [days], [range((LAST_DATE - FIRST_DATE).days + 1)])
    )
    width = 1 if has_month_name else min(len(match["month"]), len(match["day"]))
    month = (
        _MONTHS[new_date.month - 1] if has_month_name else f"{new_date.month:0{width}}"
    )
    fields = {
        "year": str(new_date.year),
        "month": month,
        "day": f"{new_date.day:0{width}}",
    }
    ordered_fields = (fields[name] for name in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_fields), match[0])


# A number must not be part of a word, a decimal or a longer dotted number.
_START = r"(?<![A-Za-z0-9])(?<!\d\.)"
_END = r"(?![A-Za-z0-9]|\.\d)"
_Y = r"(?P<year>(?:19|20)\d\d)"
_M = r"(?P<month>\d\d?)"
_D = r"(?P<day>\d\d?)"
# If several formats match at the same position, the first one that passes validation is used.
_NUMERIC_PII_FORMATS = (
    (
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: [A-Z\d]{{1,3}})?){_END}",
        _pseudonymise_iban,
    ),
    (
        "card",
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END}",
        _pseudonymise_card,
    ),
    ("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END}", _pseudonymise_ssn),
    ("ipv4", rf"\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END}", _pseudonymise_ipv4),
    (
        "phone",
        rf"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{{4}}{_END}",
        _pseudonymise_us_phone,
    ),
    (
        "phone",
        rf"\+[1-9](?:[ ().-]{{0,2}}\d){{7,14}}{_END}",
        _pseudonymise_international_phone,
    ),
    ("date", rf"{_Y}[-/]{_M}[-/]{_D}(?:(?=T\d)|{_END})", _pseudonymise_date),
    ("date", rf"{_M}/{_D}/{_Y}{_END}", _pseudonymise_date),
    ("date", rf"{_D}[./-]{_M}[./-]{_Y}{_END}", _pseudonymise_date),
    ("date", rf"{_D} (?P<month>{_MONTH_PATTERN}) {_Y}{_END}", _pseudonymise_date),
    ("date", rf"(?P<month>{_MONTH_PATTERN}) {_D},? {_Y}{_END}", _pseudonymise_date),
)
_EMAIL_PATTERN = r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+"
_PII_FORMATS = (
    ("email", re.compile(_EMAIL_PATTERN), _pseudonymise_email),
    *(
        (kind, re.compile(_START + pattern, re.ASCII), handler)
        for kind, pattern, handler in _NUMERIC_PII_FORMATS
    ),
)
_NUMERIC_PII_PATTERN = re.sub(
    r"\?P<\w+>", "?:", "|".join(pattern for _, pattern, _ in _NUMERIC_PII_FORMATS)
)
_PII_PATTERN = re.compile(
    rf"{_EMAIL_PATTERN}|(?a:(?=[A-Z\d(+]){_START}(?:{_NUMERIC_PII_PATTERN}))"
)
