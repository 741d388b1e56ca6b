"""Credential detection, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings.

Each text seeds a worklist of layers. Every layer is scanned, and any decodable content is queued as a new layer until
the worklist is empty. Layers are deduplicated by content and source span, which breaks cycles and merges decodings
that commute. Matches are mapped back through their layers to source offsets. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import DataFrame

from plyscope.llm.decoding import COMPRESSION_FORMATS, DecodedLayer, decode_one_layer
from plyscope.llm.rewriting import mask_spans
from plyscope.llm.tasks import text_udf_column, with_text

# Maps each secret kind to its regex and the minimum length of the capture group.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{23,})"), 24),
}
SECRET_KINDS = tuple(_PATTERNS)
UNSCANNED = "unscanned"

# Limit on the total decompressed characters per text: a fixed budget plus a multiple of the text's length.
DECODING_BUDGET = 1 << 25
_BUDGET_PER_CHARACTER = 64


class SecretSpan(NamedTuple):
    """A secret's code point range ``[start, end)`` in the source, and its encodings from outermost to innermost."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(docs: DataFrame, budget: int = DECODING_BUDGET) -> DataFrame:
    """Return each document's ``spans`` as :class:`SecretSpan` structs, sorted by start and then ``SECRET_KINDS`` order.

    A null or empty text has no spans. Nesting depth is unlimited, and detection does not depend on the amount of
    surrounding text. To guard against decompression bombs, a compressed payload that expands beyond the text's
    remaining ``budget`` is reported with the kind ``unscanned``; it is never treated as clean.
    """
    spans = text_udf_column(
        lambda texts: [find_secret_spans(text, budget) for text in texts.to_pylist()],
        "array<struct<kind: string, start: int, end: int, encodings: array<string>>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, budget: int = DECODING_BUDGET) -> DataFrame:
    """Replace each :func:`find_secrets` span with its kind, e.g. ``[ASSIGN]``. All rows are kept; null stays null."""
    return with_text(
        docs,
        text_udf_column(
            lambda texts: [
                mask_spans(t, find_secret_spans(t, budget)) for t in texts.to_pylist()
            ],
            "string",
        ),
    )


def find_secret_spans(source: str, budget: int = DECODING_BUDGET) -> list[SecretSpan]:
    """Find the secrets in one text. A secret detected in several layers is reported only for the outermost."""
    budget += _BUDGET_PER_CHARACTER * len(source)
    encodings_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    worklist: deque[tuple[str, tuple[DecodedLayer, ...]]] = deque([(source, ())])
    seen = set()

    def record_span(
        kind: str, start: int, end: int, layers: tuple[DecodedLayer, ...]
    ) -> None:
        encodings_by_span.setdefault(
            (kind, *_map_to_source_span(layers, start, end)),
            tuple(layer.encoding for layer in layers),
        )

    while worklist:
        text, layers = worklist.popleft()
        for match in _detect_plain_secrets(text):
            record_span(*match, layers)
        for layer in decode_one_layer(text, budget):
            if not layer.text:
                continue
            nested_layers = (*layers, layer._replace(text=""))
            digest = blake2b(
                layer.text.encode("utf-8", "surrogatepass"), digest_size=16
            ).digest()
            dedup_key = digest, _map_to_source_span(nested_layers, 0, len(layer.text))
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            decompressed_size = (
                len(layer.text) if layer.encoding in COMPRESSION_FORMATS else 0
            )
            if decompressed_size > budget:
                record_span(UNSCANNED, 0, len(layer.text), nested_layers)
            else:
                budget -= decompressed_size
                worklist.append((layer.text, nested_layers))
    kind_order = (*SECRET_KINDS, UNSCANNED)
    spans = (
        SecretSpan(*span, encodings) for span, encodings in encodings_by_span.items()
    )
    return sorted(
        spans, key=lambda span: (span.start, kind_order.index(span.kind), span.end)
    )


def _detect_plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _map_to_source_span(
    layers: tuple[DecodedLayer, ...], start: int, end: int
) -> tuple[int, int]:
    for layer in reversed(layers):
        start, end = layer.source_span(start, end)
    return start, end
