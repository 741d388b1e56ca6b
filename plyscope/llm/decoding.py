"""Decoders that each remove one layer of encoding from parts of a text.

Binary data is represented as a Latin-1 string (one character per byte), so text and binary data can share the same
patterns and offsets.
"""

import binascii
import bz2
import html
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

from plyscope.llm.rewriting import RewrittenText, Transducer

# Maps the magic bytes of a compressed stream to its format name and decompressor factory.
_DECOMPRESSORS_BY_MAGIC = {
    "\x1f\x8b\x08": ("gzip", partial(zlib.decompressobj, 31)),
    **{"\x78" + level: ("zlib", zlib.decompressobj) for level in "\x01\x5e\x9c\xda"},
    "BZh": ("bzip2", bz2.BZ2Decompressor),
    "\xfd7zXZ\x00": ("xz", partial(lzma.LZMADecompressor, memlimit=1 << 27)),
    "\x28\xb5\x2f\xfd": ("zstd", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
COMPRESSION_FORMATS = {name for name, _ in _DECOMPRESSORS_BY_MAGIC.values()}
_MAGIC_PATTERN = re.compile("|".join(map(re.escape, _DECOMPRESSORS_BY_MAGIC)))
# The zstd decompressor has no output size limit, but a chunk this small expands to a few MB at most.
_DECOMPRESS_CHUNK_BYTES = 128

_BASE64_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]++)*+={0,2}"
)
_BASE64_NORMALIZATION_TABLE = str.maketrans("-_", "+/", "=")
_UNWRAP_LINES = Transducer(re.compile(r"\r?\n"), lambda match: "")
_PRINTABLE_PATTERN = r"[\t\n\r -~]"
# ASCII text encoded as UTF-16 has a zero byte between adjacent characters, regardless of byte order.
_UTF16_CHAR_PATTERN = rf"(?:{_PRINTABLE_PATTERN}\x00)"
_UTF16_PADDING_PATTERN = re.compile(
    rf"\x00(?<={_UTF16_CHAR_PATTERN})(?:(?={_UTF16_CHAR_PATTERN}{{3}})|(?<={_UTF16_CHAR_PATTERN}{{4}})(?={_PRINTABLE_PATTERN}))"
)
_DECODED_CONTENT_PATTERN = re.compile(
    rf"{_PRINTABLE_PATTERN}{{12}}|{_UTF16_CHAR_PATTERN}{{11}}|{_MAGIC_PATTERN.pattern}"
)

# A boundary that no secret or encoded value can span, however the surrounding text decodes: either a character that
# none of them uses, or the whitespace between two plain words. Escaped binary data can contain any character, but it
# has escapes within every context window, so it is not split.
_DELIMITER_PATTERN = re.compile(
    r"""[^\w\s+/.=:"'%\\&#;{}\x00-]|\s[^\W_]{1,59}+\s(?=[^\W_])""", re.ASCII
)
_CONTEXT_CHARS = 64


class DecodedLayer(NamedTuple):
    """The ``text`` decoded from one layer of ``encoding``, with a function mapping its spans to the encoded text."""

    encoding: str
    text: str
    source_span: Callable[[int, int], tuple[int, int]]


def decode_one_layer(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield every single-layer decoding of any part of the text. Decompression stops soon after ``max_bytes`` bytes.

    Decoded escapes are yielded with only the context a secret could span, so the rest of the text is not passed on.
    """
    for encoding, markers, transducer in _ESCAPE_DECODERS:
        if (
            any(marker in text for marker in markers)
            and (rewritten := transducer(text)).edits
        ):
            offsets = RewrittenText("", rewritten.edits)
            for start, end in _find_edited_regions(rewritten):
                yield DecodedLayer(
                    encoding,
                    rewritten.text[start:end],
                    partial(_map_shifted_span, offsets, start),
                )
    for base64_match in _BASE64_PATTERN.finditer(text):
        yield from _decode_base64_alignments(base64_match)
    for magic_match in _MAGIC_PATTERN.finditer(text):
        yield from _decompress_stream(text, magic_match, max_bytes)


def _find_edited_regions(rewritten: RewrittenText) -> Iterator[tuple[int, int]]:
    """Yield delimiter-bounded spans that cover all edits and their surrounding context."""
    text, start, end = rewritten.text, 0, 0
    for edit_start, edit_end, *_ in rewritten.edits:
        if delimiter := _find_previous_delimiter(
            text, edit_start - _CONTEXT_CHARS, end
        ):
            if end:
                yield start, end
            start = delimiter.end()
        if end < min(edit_end + _CONTEXT_CHARS, len(text)):
            end = (
                delimiter.end()
                if (
                    delimiter := _DELIMITER_PATTERN.search(
                        text, edit_end + _CONTEXT_CHARS
                    )
                )
                else len(text)
            )
    yield start, end


def _find_previous_delimiter(
    text: str, position: int, lower_bound: int
) -> re.Match | None:
    lookback = _CONTEXT_CHARS
    while position - lookback > lower_bound:
        if delimiter := _DELIMITER_PATTERN.search(text, position - lookback, position):
            return delimiter
        lookback *= 2
    return None


def _map_shifted_span(
    offsets: RewrittenText, shift: int, start: int, end: int
) -> tuple[int, int]:
    return offsets.source_span(start + shift, end + shift)


def _decode_base64_alignments(match: re.Match) -> Iterator[DecodedLayer]:
    """Decode a base64 match at all four alignments, since it may start with a path or word that is not base64."""
    unwrapped = _UNWRAP_LINES(match[0])
    digits = unwrapped.text.translate(_BASE64_NORMALIZATION_TABLE)

    def source_span(alignment: int, start: int, end: int) -> tuple[int, int]:
        digit_end = alignment + (4 * end + 2) // 3
        source_start, source_end = unwrapped.source_span(
            alignment + 4 * start // 3,
            digit_end if digit_end < len(digits) else len(unwrapped.text),
        )
        return match.start() + source_start, match.start() + source_end

    for alignment in range(4):
        decodable_end = len(digits) - ((len(digits) - alignment) % 4 == 1)
        decoded = binascii.a2b_base64(digits[alignment:decodable_end] + "==").decode(
            "latin-1"
        )
        if _DECODED_CONTENT_PATTERN.search(decoded):
            yield DecodedLayer("base64", decoded, partial(source_span, alignment))


def _decompress_stream(
    text: str, magic_match: re.Match, max_bytes: int
) -> Iterator[DecodedLayer]:
    """Decompress the readable part of a possibly corrupt stream. Every output span maps to the whole stream."""
    encoding, decompressor_factory = _DECOMPRESSORS_BY_MAGIC[magic_match[0]]
    decompressor = decompressor_factory()
    output = bytearray()
    end = magic_match.start()
    while end < len(text) and len(output) <= max_bytes and not decompressor.eof:
        chunk = text[end : end + _DECOMPRESS_CHUNK_BYTES].encode("latin-1", "replace")
        end += len(chunk)
        max_length_args = () if encoding == "zstd" else (max_bytes + 1 - len(output),)
        try:
            output += decompressor.decompress(chunk, *max_length_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            break
    if output:
        stream_span = magic_match.start(), end - len(decompressor.unused_data)
        yield DecodedLayer(
            encoding, output.decode("latin-1"), lambda *span: stream_span
        )


def _decode_url_escape(match: re.Match) -> str:
    return (
        " " * len(match[0]) if match[0].startswith("+") else chr(int(match[0][-2:], 16))
    )


def _decode_unicode_escape(match: re.Match) -> str:
    if match[0].startswith("&"):
        return html.unescape(match[0][: match[0].index(";") + 1])
    code_point = int(match[0][2:].strip("{}"), 16)
    return chr(code_point) if code_point <= 0x10FFFF else match[0]


_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
# An upstream loop can re-escape "%" or "&" thousands of times. Such a run is decoded as a single layer.
_DEEP_NESTING_QUANTIFIER = "{500,}+"
_UNICODE_ESCAPE_PATTERN = re.compile(
    rf"[\\%]u{_HEX_DIGIT_PATTERN}{{4}}|\\U{_HEX_DIGIT_PATTERN}{{8}}|\\x{_HEX_DIGIT_PATTERN}{{2}}|\\u\{{{_HEX_DIGIT_PATTERN}{{1,6}}\}}"
    rf"|&(?:amp;){_DEEP_NESTING_QUANTIFIER}|&(?:#[0-9]{{1,7}}|#[xX]{_HEX_DIGIT_PATTERN}{{1,6}}|[a-z]{{2,8}});"
)
# Form encoding uses "+" for a space. Since "+" is also a base64 digit, it is only decoded next to an escaped ":" or "=".
_URL_ESCAPE_PATTERN = re.compile(
    rf"%(?:25){_DEEP_NESTING_QUANTIFIER}|%{_HEX_DIGIT_PATTERN}{{2}}|\+(?<!\+\+)\+*+(?=%3[ADad])|\+(?<=%3[ADad]\+)\+*"
)
# Nested strings, such as JSON in logs, have backslash-escaped quotes and often backslash-escaped slashes.
_BACKSLASH_ESCAPE_PATTERN = re.compile(r"""\\(?<!\\\\)\\*+["'/]""")
_ESCAPE_DECODERS = (
    ("url", "%", Transducer(_URL_ESCAPE_PATTERN, _decode_url_escape)),
    ("unicode", "\\%&", Transducer(_UNICODE_ESCAPE_PATTERN, _decode_unicode_escape)),
    (
        "backslash",
        "\\",
        Transducer(_BACKSLASH_ESCAPE_PATTERN, lambda match: match[0][-1]),
    ),
    ("utf-16", "\0", Transducer(_UTF16_PADDING_PATTERN, lambda match: "")),
)
