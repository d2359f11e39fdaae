"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds anchors: at-signs, URL schemes, digit pairs and keywords. Each anchor maps
to a parser that expands it into a candidate span and validates the result. Text far from any anchor is never parsed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewise.llm.frames import make_text_udf

Span = tuple[str, int, int]
# A candidate span as (start, end, is_valid), or None if nothing matches at the anchor.
ParseResult = tuple[int, int, bool] | None

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+",
    re.ASCII | re.IGNORECASE,
)
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f:]*")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/?#@]+(?=@)")
_KEYWORD_SEPARATOR = re.compile(
    r"(?: (?:number|no|id)\b)?[ .:#=]{0,4}(?:is )?", re.IGNORECASE
)
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]{0,20}|[0-9]{1,3}(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 96


def _scan_left(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    digits = re.sub("[ -]", "", value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_part_end = start - (start > floor and text[start - 1] == " ")
    span_start = _scan_left(text, local_part_end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (span_start, domain.end(), True)
        if domain and span_start < local_part_end
        else (start, end, False)
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_QUAD.match(text, _scan_left(text, start, floor, _DIGITS))
    if not match:
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return *match.span(), all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    left = _scan_left(text, start, floor, _IPV6_CHARS)
    right = _HEX_RUN.match(text, end).end()
    if text.endswith(":", left, right) and not text.endswith("::", left, right):
        right -= 1
    address = text[left:right]
    adjacent = text[max(left - 1, 0) : left] + text[right : right + 1]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return left, right, False
    # Avoid false positives in source code: scope operators and slices such as a::b and [1::2] also parse as IPv6.
    return (
        left,
        right,
        len(address) >= 7
        and bool(_extract_digits(address))
        and not any(map(str.isalnum, adjacent)),
    )


def _parse_card_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])
    return *match.span(), 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_international_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return (*match.span(), 9 <= len(_extract_digits(match[0])) <= 15) if match else None


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _USER_INFO.match(text, end)
    return (*match.span(), True) if match else None


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    prefix = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return (
        (prefix.start(), end, True)
        if prefix and not text[end : end + 1].isalnum()
        else None
    )


def _make_keyword_parser(
    value_regex: str, is_valid: Callable[[str], bool]
) -> Callable[[str, int, int, int], ParseResult]:
    """Build a parser for values that can only be identified by a preceding keyword."""
    pattern = re.compile(rf"(?:{value_regex})(?!\w)")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if start and text[start - 1].isalnum():
            return None
        match = pattern.match(text, _KEYWORD_SEPARATOR.match(text, end).end())
        return (*match.span(), is_valid(match[0])) if match else None

    return parse


def _concat_combinations(*choices: Sequence[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _case_variants(*words: str) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.upper(), word.title(), word.capitalize())
        }
    )


@dataclass(frozen=True)
class Detector:
    """Detector for one PII type. ``parse(text, start, end, floor)`` expands an anchor, never to the left of ``floor``."""

    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], ParseResult]


DETECTORS = (
    Detector("email", ["@"], _parse_email),
    Detector(
        "ip", _concat_combinations(string.digits, ".", string.digits), _parse_ipv4
    ),
    Detector(
        "card",
        _concat_combinations(string.digits, ["", " ", "-"], string.digits),
        _parse_card_number,
    ),
    Detector(
        "phone", _concat_combinations("+", string.digits), _parse_international_phone
    ),
    Detector(
        "masked_email",
        ["%40", *_case_variants("[at]", "(at)")],
        _parse_obfuscated_email,
    ),
    Detector(
        "ipv6",
        ["::", *_concat_combinations(string.hexdigits, ":", string.hexdigits)],
        _parse_ipv6,
    ),
    Detector("login", ["://"], _parse_url_credentials),
    Detector(
        "street",
        _concat_combinations(
            " ", ["Street", "St", "Avenue", "Ave", "Road", "Rd", "Lane", "Boulevard"]
        ),
        _parse_street_address,
    ),
    Detector(
        "local_phone",
        _case_variants("tel", "sms", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]+[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    Detector(
        "iban",
        _case_variants("iban"),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _is_iban
        ),
    ),
    Detector(
        "national_id",
        _case_variants("ssn", "social security"),
        _make_keyword_parser(
            r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_social_security_number
        ),
    ),
    Detector(
        "account",
        _case_variants("account", "acct"),
        _make_keyword_parser(
            _DIGIT_GROUPS.pattern, lambda value: 6 <= len(_extract_digits(value)) <= 20
        ),
    ),
)


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton over the detectors' anchors."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = detectors
        detectors_by_anchor = defaultdict(list)
        for index, detector in enumerate(detectors):
            for anchor in detector.anchors:
                detectors_by_anchor[anchor].append(index)
        self._anchors = ahocorasick.Automaton()
        for anchor, detector_indices in detectors_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), detector_indices))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return spans sorted by start, then detector order. A detector never rescans a candidate, valid or not."""
        matches, cursors = [], [0] * len(self._detectors)
        for last_index, (length, detector_indices) in self._anchors.iter(text):
            start = last_index + 1 - length
            for index in detector_indices:
                if start >= cursors[index]:
                    if candidate := self._detectors[index].parse(
                        text, start, last_index + 1, cursors[index]
                    ):
                        span_start, cursors[index], is_valid = candidate
                        if is_valid:
                            matches.append((span_start, index, cursors[index]))
        return [
            (self._detectors[index].kind, start, end)
            for start, index, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        """Replace each span with a placeholder such as ``[EMAIL]``. Overlaps are merged under the first span's kind."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, exclusive end) in code points. Null or empty text yields no spans.

    Spans of the same kind never overlap, but spans of different kinds may. Ties on start follow ``detectors`` order.
    """
    scanner = Scanner(detectors)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text or "") for text in texts.to_pylist()], _SPANS_ARROW_TYPE
        )

    return docs.withColumn(
        "spans", make_text_udf(docs.sparkSession, scan, SPANS_SCHEMA)("text")
    )


def redact_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace PII in ``text`` with placeholders. Null texts, texts without PII and other columns are unchanged."""
    scanner = Scanner(detectors)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and scanner.redact(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text", make_text_udf(docs.sparkSession, redact, "string")("text")
    )
