"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each PII type has a regex, a validity check and an integer encoding for values of the same format. A
keyed Feistel network permutes those integers. Equal values therefore get equal pseudonyms in every
document and on every executor, without a lookup table or a shuffle, and distinct values never collide.

This is pseudonymisation, not anonymisation: lengths and frequencies stay visible, and anyone with
the key can reverse it.
"""

from __future__ import annotations

import hmac
import math
import re
import unicodedata
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import lru_cache
from hashlib import shake_256
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, make_valid_utf8

from cohortflow.session import add_library_to_worker_path

_FEISTEL_ROUNDS = 10
_MIN_KEY_BYTES = 16
_SECRET_BLOCK = 512
_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTHS, start=1)
    for spelling in (name, name[:3])
}
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of ``range(size)`` for any size and tweak. Set ``undo`` for the inverse permutation."""

    key: bytes = field(repr=False)
    undo: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < _MIN_KEY_BYTES:
            raise ValueError(f"The key needs at least {_MIN_KEY_BYTES} bytes.")

    def permute(self, number: int, size: int, tweak: str) -> int:
        """Return the adjacent number in a keyed cycle. Unlike plain encryption, this avoids fixed points."""
        position = self._encipher(number, size, tweak, range(_FEISTEL_ROUNDS))
        return self._encipher(
            (position + (-1 if self.undo else 1)) % size,
            size,
            tweak,
            range(_FEISTEL_ROUNDS)[::-1],
        )

    def _encipher(self, number: int, size: int, tweak: str, rounds: range) -> int:
        """Apply a balanced Feistel network, cycle-walking into ``range(size)``. Reverse the rounds to invert it."""
        half_bits = (size.bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8
        subkey = hmac.digest(self.key, f"{tweak}/{size:x}".encode(), "sha256")
        while True:
            left, right = number >> half_bits, number & mask
            for round_index in rounds:
                round_output = shake_256(
                    subkey + bytes([round_index]) + right.to_bytes(half_bytes)
                ).digest(half_bytes)
                left, right = right, left ^ (int.from_bytes(round_output) & mask)
            number = right << half_bits | left
            if number < size:
                return number

    def permute_symbols(self, symbols: Iterable, alphabets: list, tweak: str) -> list:
        """Permute a sequence as a mixed-radix integer, keeping each symbol within its own alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _permute_characters(
    cipher: FeistelCipher,
    value: str,
    tweak: str,
    char_classes: Collection[str] = (digits,),
) -> str:
    """Permute characters within their class in ``char_classes``, leaving all other characters unchanged."""
    alphabets_by_index = {
        i: alphabet
        for i, char in enumerate(value)
        for alphabet in char_classes
        if char in alphabet
    }
    replacements = dict(
        zip(
            alphabets_by_index,
            cipher.permute_symbols(
                [value[i] for i in alphabets_by_index],
                list(alphabets_by_index.values()),
                tweak,
            ),
        )
    )
    return "".join(replacements.get(i, char) for i, char in enumerate(value))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _pseudonymize_card(cipher: FeistelCipher, value: str) -> str | None:
    number = _extract_digits(value)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_characters(cipher, number[1:-1], f"card {number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(cipher: FeistelCipher, value: str) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(number) * 100 % 97:02}"

    if value[2:4] != compute_check_digits(value[4:]):
        return None
    account = _permute_characters(
        cipher, value[4:], f"iban {value[:2]}", (digits, ascii_uppercase)
    )
    return value[:2] + compute_check_digits(account) + account


def _pseudonymize_ssn(cipher: FeistelCipher, value: str) -> str | None:
    is_invalid_ssn = re.compile(r"(000|666|9..)-|...-00-|.*-0000").match
    if is_invalid_ssn(value):
        return None
    value = _permute_characters(cipher, value, "ssn")
    while is_invalid_ssn(value):
        value = _permute_characters(cipher, value, "ssn")
    return value


def _pseudonymize_phone(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymise a phone number, preserving its country prefix. Dialable North American numbers stay dialable."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    if value.startswith("+") and not (number[0] == "1" and len(number) == 11):
        return _replace_digits(
            value,
            number[:2] + _permute_characters(cipher, number[2:], f"phone {number[:2]}"),
        )
    national_number = number[-10:]
    alphabets = [digits] * 10
    for group_start in (0, 3):
        alphabets[group_start] = (
            digits[2:] if national_number[group_start] in digits[2:] else digits[:2]
        )
    return _replace_digits(
        value,
        [*number[:-10], *cipher.permute_symbols(national_number, alphabets, "phone 1")],
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    octets = value.split(".")
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if any(int(octet) not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(map(int, octets), alphabets, "ip")))


def _pseudonymize_ipv6(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymise an IPv6 address except for its first group, which identifies a registry rather than a network."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _permute_characters(
        cipher, value[4:], "ipv6", (digits, ascii_lowercase[:6], ascii_uppercase[:6])
    )


def _infer_date_order(value: str, parts: list[str]) -> str:
    """Infer the order of year, month and day: 03/01/2017 is in March, and 03.01.2017 is in January."""
    if parts[0] in _MONTH_NUMBERS:
        return "mdy"
    if len(parts[0]) == 4:
        return "ymd"
    return (
        "dmy"
        if parts[1] in _MONTH_NUMBERS or "." in value or int(parts[0]) > 12
        else "mdy"
    )


def _permute_date(cipher: FeistelCipher, original_date: date) -> date:
    """Permute a date independently of its format, preserving field widths and any day/month ambiguity."""

    def get_format_flags(value: date) -> tuple[bool, ...]:
        return value.day < 10, value.day > 12, value.month < 10

    candidate = original_date
    while True:
        candidate = date.fromordinal(
            _DATE_ORDINAL_RANGE[
                cipher.permute(
                    _DATE_ORDINAL_RANGE.index(candidate.toordinal()),
                    len(_DATE_ORDINAL_RANGE),
                    "date",
                )
            ]
        )
        if get_format_flags(candidate) == get_format_flags(original_date):
            return candidate


def _pseudonymize_date(cipher: FeistelCipher, value: str) -> str | None:
    parts = re.findall(r"\w+", value)
    original_parts = dict(zip(_infer_date_order(value, parts), parts))
    try:
        new_date = _permute_date(
            cipher,
            date(
                *(
                    _MONTH_NUMBERS.get(original_parts[part])
                    or int(original_parts[part])
                    for part in "ymd"
                )
            ),
        )
    except ValueError:
        return None
    new_parts = {
        part: str(number).zfill(len(original_parts[part]))
        for part, number in zip("ymd", new_date.timetuple())
    }
    if original_parts["m"] in _MONTH_NUMBERS:
        new_parts["m"] = _MONTHS[new_date.month - 1][
            : None if original_parts["m"] in _MONTHS else 3
        ]
    ordered_parts = map(new_parts.get, original_parts)
    return re.sub(r"\w+", lambda _: next(ordered_parts), value)


@lru_cache(maxsize=4096)
def _get_same_category_chars(char: str) -> str:
    """Return the characters in the same Unicode category (e.g. lowercase letters) and 128-code-point block."""
    block = (chr(ord(char) // 128 * 128 + offset) for offset in range(128))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(char)
    )


def _pseudonymise_email(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymise the local part, preserving domain and casing. Case variants still match case-insensitively."""
    local_part, domain = value.split("@")
    lowercased = "".join(
        char.lower() if char.isascii() else char for char in local_part
    )
    permuted = _permute_characters(
        cipher,
        lowercased,
        f"email {domain.lower()}",
        {_get_same_category_chars(char) for char in lowercased if char.isalnum()},
    )
    recased = "".join(
        char.upper() if original_char in ascii_uppercase else char
        for original_char, char in zip(local_part, permuted)
    )
    return f"{recased}@{domain}" if permuted != lowercased else None


def _pseudonymise_secret(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymise a secret, keeping hex letters hexadecimal. Values without digits are skipped as ordinary words."""
    char_classes = (
        digits,
        ascii_lowercase[:6],
        ascii_lowercase[6:],
        ascii_uppercase[:6],
        ascii_uppercase[6:],
    )
    blocks = (
        value[offset : offset + _SECRET_BLOCK]
        for offset in range(0, len(value), _SECRET_BLOCK)
    )
    return (
        "".join(
            _permute_characters(cipher, block, "secret", char_classes)
            for block in blocks
        )
        if _extract_digits(value)
        else None
    )


class _PiiType(NamedTuple):
    """A PII detector: ``pattern`` captures the value in group 1, and ``rewrite`` returns None if it is invalid."""

    name: str
    pattern: re.Pattern
    rewrite: Callable[[FeistelCipher, str], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern so it cannot match inside a longer word, decimal or dotted number. A time suffix is allowed."""
    return re.compile(
        rf"(?=[\d(+A-Z])(?<![\w+])(?<!\d\.)({pattern})(?:(?!\w|\.\d)|(?=T\d\d:))",
        re.ASCII,
    )


# In order of precedence. Backtracking is bounded in every pattern, so search time is linear in the text length.
_PII_TYPES = (
    _PiiType(
        "secret",
        re.compile(
            r"(?ai)(?:token|secret|password|key)[\"']? ?[=:] ?[\"']?([\w+/-]{16,})"
        ),
        _pseudonymise_secret,
    ),
    _PiiType(
        "secret",
        re.compile(r"(?a)\b(?:AKIA|gh[pousr]_|sk_live_|xox[abp]-)([\w-]{16,})"),
        _pseudonymise_secret,
    ),
    _PiiType(
        "email",
        re.compile(
            r"(?<![\w.+-])([\w.+-]{1,254}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
        ),
        _pseudonymise_email,
    ),
    _PiiType(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    _PiiType(
        "card",
        _compile_number_pattern(
            r"[1-9]\d{12,18}|[1-9]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    _PiiType("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    _PiiType(
        "ip", _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    _PiiType(
        "ip",
        _compile_number_pattern(r"(?i:2[\da-f]{3}(?:::?[\da-f]{1,4}){2,7})"),
        _pseudonymize_ipv6,
    ),
    _PiiType(
        "date",
        _compile_number_pattern(r"\d{4}([-/])\d\d?\2\d\d?|\d\d?([-./])\d\d?\3\d{4}"),
        _pseudonymize_date,
    ),
    _PiiType(
        "date",
        _compile_number_pattern(
            rf"(?:\d\d?[ -]{_MONTH_PATTERN}\.?[ -]|{_MONTH_PATTERN}\.? \d\d?,? )\d{{4}}"
        ),
        _pseudonymize_date,
    ),
    _PiiType(
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        ),
        _pseudonymize_phone,
    ),
    _PiiType(
        "phone",
        _compile_number_pattern(
            r"\+[1-9]\d{0,14}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,10}){0,5}"
        ),
        _pseudonymize_phone,
    ),
    _PiiType(
        "phone",
        _compile_number_pattern(r"[2-9]\d\d [2-9]\d\d \d{4}"),
        _pseudonymize_phone,
    ),
)
# Every PII type contains a digit or an at sign, so text with neither is skipped.
_PII_PREFILTER_PATTERN = "[0-9@]"


def _iter_match_candidates(
    pii_type: _PiiType, text: str, match: re.Match
) -> Iterator[str]:
    """Yield the matched value, then each shorter matching prefix that ends at a separator."""
    yield match[1]
    start, end = match.span(1)
    for prefix_end in range(end - 1, start, -1):
        if (
            text[prefix_end] in " -/"
            and pii_type.name != "secret"
            and pii_type.pattern.fullmatch(text, start, prefix_end)
        ):
            yield text[start:prefix_end]


def _find_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for each valid value, including those nested in an invalid match."""
    replaced_mask = bytearray(len(text))
    for line in re.finditer(f"^.*?{_PII_PREFILTER_PATTERN}.*", text, re.MULTILINE):
        for pii_type in _PII_TYPES:
            position = line.start()
            while match := pii_type.pattern.search(text, position, line.end()):
                start = match.start(1)
                position = match.end() if pii_type.name == "secret" else start + 1
                for value in _iter_match_candidates(pii_type, text, match):
                    end = start + len(value)
                    if not any(replaced_mask[start:end]) and (
                        pseudonym := pii_type.rewrite(cipher, value)
                    ):
                        replaced_mask[start:end], position = b"\1" * len(value), end
                        yield start, end, pii_type.name, pseudonym
                        break


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII replaced, and each pseudonym's (kind, start, end) span in output code points."""
    segments = []
    spans = []
    cursor = 0
    length_delta = 0
    for start, end, kind, pseudonym in sorted(_find_replacements(text, cipher)):
        segments += [text[cursor:start], pseudonym]
        spans.append(
            (kind, start + length_delta, start + length_delta + len(pseudonym))
        )
        cursor = end
        length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join(segments) + text[cursor:], spans


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    spans_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms. Other characters are preserved, and only month names change length.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4 and
    public IPv6 addresses, dates from 1900 to 2099, email local parts and access tokens. Matches that
    fail validation are left unchanged. All formats of a date, such as 2017-03-01, 3/1/2017 and
    1 March 2017, map to the same replacement date.

    Rows are processed independently, with no length limit, so duplicates are preserved. Null text stays null and
    has no spans. Other columns pass through, except that ``spans_column`` is set to the spans and ``length_column``,
    if present and integer-typed, is adjusted by the change in text length. Empty input produces empty output.
    """
    return _rewrite_documents(
        documents, FeistelCipher(key), spans_column, length_column
    )


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    An abbreviated month that was mapped to May is restored as its full name. A pseudonym that happens to
    form another valid number with adjacent digits is indistinguishable from that number.
    """
    return _rewrite_documents(documents, FeistelCipher(key, undo=True), None, None)


def _rewrite_documents(
    documents: DataFrame,
    cipher: FeistelCipher,
    spans_column: str | None,
    length_column: str | None,
) -> DataFrame:
    @arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def rewrite_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            candidate_mask = pc.match_substring_regex(
                texts, _PII_PREFILTER_PATTERN
            ).to_pylist()
            results = (
                rewrite_text(text.as_py(), cipher) if is_candidate else None
                for text, is_candidate in zip(texts, candidate_mask)
            )
            # Return null for unchanged text to avoid sending it back to the JVM.
            yield pa.array(
                [result if result and result[1] else (None, []) for result in results],
                _RESULT_TYPE,
            )

    add_library_to_worker_path(documents.sparkSession)
    result = rewrite_batches(make_valid_utf8("text"))
    updated_columns = {"text": coalesce(result["text"], "text")}
    if spans_column:
        updated_columns[spans_column] = result["spans"]
    if dict(documents.dtypes).get(length_column) in ("int", "bigint"):
        length_delta = coalesce(length(result["text"]) - length("text"), lit(0))
        updated_columns[length_column] = col(length_column) + length_delta
    return documents.withColumns(updated_columns)
