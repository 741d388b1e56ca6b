"""Text rewriting that maps output offsets back to source offsets."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from operator import itemgetter


@dataclass(frozen=True)
class RewrittenText:
    """A transducer's output. Each edit is (start, end) in ``text`` followed by (start, end) in the source."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``, which must not be empty."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        num_prior_edits = bisect_right(self.edits, position, key=itemgetter(0))
        if num_prior_edits:
            _, end, source_start, source_end = self.edits[num_prior_edits - 1]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``output(match)`` and records the edits."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, source: str) -> RewrittenText:
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(source):
            replacement = self.output(match)
            if replacement != match[0]:
                start, end = match.span()
                parts += source[cursor:start], replacement
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return RewrittenText("".join([*parts, source[cursor:]]), edits)


def mask_spans(text: str, spans: Iterable) -> str | None:
    """Replace each span with ``[KIND]``, merging overlaps; return None if there are none. Spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
