"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

Each text passes through three transducers, which normalize homoglyphs, obfuscated ``@`` and ``.``, and spelled-out
digits. Detection runs on the original text and again after each transducer that changes it. The spans are then
mapped back through the transducers to offsets in the original text. No shuffle is required, and the running time is
linear in the text length.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from plyscope.llm.rewriting import RewrittenText, Transducer, mask_spans
from plyscope.llm.tasks import text_udf_column, with_text

PII_KINDS = ("email", "ip", "card", "phone")

# Maps Cyrillic letters, Greek letters and punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "аеіјорсѕухԁһАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。·−",
        "aeijopcsyxdhABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "..-",
        strict=True,
    )
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", "+ ().-")


class PiiSpan(NamedTuple):
    """A PII match at code points ``[start, end)`` of the original text. ``value`` is the deobfuscated match."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``spans`` as :class:`PiiSpan` structs, sorted by start and then ``PII_KINDS`` order.

    Null or empty text has no spans. Spans of different kinds may overlap.
    """
    spans = text_udf_column(
        lambda texts: [find_pii_spans(text) for text in texts.to_pylist()],
        "array<struct<kind: string, start: int, end: int, value: string, disguised: boolean>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. All rows are kept; null text stays null."""
    return with_text(
        docs,
        text_udf_column(
            lambda texts: [mask_spans(t, find_pii_spans(t)) for t in texts.to_pylist()],
            "string",
        ),
    )


def find_pii_spans(text: str) -> list[PiiSpan]:
    """Return all plain PII spans, plus obfuscated spans not covered by an earlier match of the same kind."""
    spans = [
        PiiSpan(kind, start, end, text[start:end], False)
        for kind, start, end in _detect_plain_pii(text)
    ]
    applied_rewrites = []
    for transducer in _DEOBFUSCATORS:
        rewritten = transducer(text)
        if rewritten.text == text:
            continue
        applied_rewrites.insert(0, rewritten)
        text, known_spans = rewritten.text, sorted(spans)
        for kind, start, end in _detect_plain_pii(text):
            value = text[start:end]
            for rewrite in applied_rewrites:
                start, end = rewrite.source_span(start, end)
            index = bisect_right(known_spans, (kind, start), key=lambda span: span[:2])
            if not (
                index
                and known_spans[index - 1].kind == kind
                and known_spans[index - 1].end >= end
            ):
                spans.append(PiiSpan(kind, start, end, value, True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _detect_plain_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    # Scan backwards from the domain to find the local part. A forward search is quadratic on long words.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else start
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, *numeric_run.span())
                if is_valid(match[0])
            )


def _is_valid_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(candidate: str) -> bool:
    digits = candidate.translate(_STRIP_SEPARATORS_TABLE)
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_phone(candidate: str) -> bool:
    return 10 <= len(candidate.translate(_STRIP_SEPARATORS_TABLE)) <= 15


def _normalize_characters(text: str) -> RewrittenText:
    """Normalize non-Latin characters. One-to-one replacements preserve offsets, so only the rest are tracked as edits."""
    non_latin_chars = (
        _NON_LATIN_PATTERN.findall("".join(sorted(set(text))))
        if _NON_LATIN_PATTERN.search(text)
        else ()
    )
    replacements = {char: _normalize_character(char) for char in non_latin_chars}
    if translation_table := {
        ord(char): replacement
        for char, replacement in replacements.items()
        if len(replacement) == 1
    }:
        text = text.translate(translation_table)
    remaining_chars = "".join(
        char for char, replacement in replacements.items() if len(replacement) != 1
    )
    return (
        Transducer(
            re.compile(f"[{remaining_chars}]"), lambda match: replacements[match[0]]
        )(text)
        if remaining_chars
        else RewrittenText(text, [])
    )


def _normalize_character(char: str) -> str:
    category = unicodedata.category(char)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.decimal(char))
    normalized = unicodedata.normalize("NFKC", char)
    return normalized if normalized.isascii() else _HOMOGLYPHS.get(normalized, char)


def _normalize_digits(match: re.Match) -> str:
    if not match["name"]:
        return "+"
    return _DIGITS_BY_NAME.get(
        match["name"].lower(), match["name"]
    ) * _REPEAT_COUNTS.get((match["repeat"] or "").lower(), 1)


def _bracketed_pattern(alternatives: str) -> str:
    return r" {0,3}[\[({<] ?(?:" + alternatives + r") ?[\])}>] {0,3}"


_OBFUSCATED_DOT_PATTERN = (
    _bracketed_pattern(r"dot|punkt|point|punto|\.") + r"| dot |[_-]dot[_-]"
)
# A bare "at" is a common word, so treat it as "@" only if it is uppercase or the following domain is also obfuscated.
_OBFUSCATED_AT_PATTERN = (
    _bracketed_pattern("at|arobase|arroba|@")
    + r"|_at_| @ |(?-i: AT (?=[a-z0-9-]++\.[a-z]))"
    + rf"| at (?!(?:a|the|this|that) )(?=[a-z0-9.-]{{1,253}}?(?:{_OBFUSCATED_DOT_PATTERN}))"
)
_DIGIT_NAME_PATTERN = "|".join(_DIGITS_BY_NAME)
_SPELLED_DIGIT_PATTERN = rf"(?:(?:double|triple) )?(?:{_DIGIT_NAME_PATTERN})\b"

_DEOBFUSCATORS = (
    _normalize_characters,
    Transducer(
        re.compile(
            rf"(?=[ \[({{<_-])(?:(?P<at>{_OBFUSCATED_AT_PATTERN})|{_OBFUSCATED_DOT_PATTERN})",
            re.I,
        ),
        lambda match: "@" if match["at"] else ".",
    ),
    Transducer(
        re.compile(
            rf"\b(?=\w{{2,6}}\b)(?:plus (?=[0-9]|{_SPELLED_DIGIT_PATTERN})"
            rf"|(?:(?P<repeat>double|triple) )?(?P<name>{_DIGIT_NAME_PATTERN})\b(?:[ ,-]{{1,3}}(?={_SPELLED_DIGIT_PATTERN}))?)",
            re.I,
        ),
        _normalize_digits,
    ),
)
