"""Detect licence names and licence texts, including texts that were reflowed, edited or truncated.

All names and templates are indexed in one suffix automaton, and each document is scanned once. Long maximal matches
are located in the templates, and matches that occur in the same order in both document and template are chained.
A chain that covers enough of its template is reported as a licence span. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from plyscope.llm.automaton import SuffixAutomaton
from plyscope.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from plyscope.llm.tasks import text_udf_column, shared
from plyscope.llm.words import ALPHANUMERIC, split_words

# The catalogue is sent to every executor. Larger catalogues must be split across multiple scans.
MAX_CATALOGUE_WORDS = 2_000_000

# Templates up to this many words are notices: they must match exactly and are too short to count towards the score.
NOTICE_WORDS = 20

_REPORT_SCHEMA = """struct<n_words: long, mentions: array<struct<label: string, word: long>>,
    spans: array<struct<label: string, start: int, end: int, coverage: double>>, score: double>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
    min_match: int = 3,
    max_gap: int = 30,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Report the licences found in each document. ``templates`` and ``names`` are (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The output columns are:

    - ``n_words``.
    - ``mentions``: every occurrence of a licence name, with the zero-based index of its first word.
    - ``spans``: chains that cover at least ``min_coverage`` of a template, and exact notice matches, as code point
      offsets. Matches have at least ``min_match`` words and are at most ``max_gap`` words apart. Overlapping chains
      are resolved by most matched words, then highest coverage, then template order.
    - ``score``: the highest coverage of any template longer than a notice, from 0 to 1.

    Null or empty text has no words, mentions or spans, and scores 0.
    """
    get_scanner = shared(
        docs.sparkSession,
        LicenseScanner(templates, names, min_match, max_gap, min_coverage),
    )
    report = text_udf_column(lambda texts: get_scanner().scan(texts), _REPORT_SCHEMA)
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


class _MatchChain(NamedTuple):
    """A chain of matches over document words ``[start, end)``, ending at ``template_end`` in the template."""

    matched: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """A suffix automaton over a licence catalogue, with an index from each state to its template end positions."""

    def __init__(
        self, templates, names, min_match: int, max_gap: int, min_coverage: float
    ):
        catalogue = [*templates, *names]
        words = split_words(
            pa.array([text for _, text in catalogue], pa.string()), ALPHANUMERIC
        )
        if (
            min_match < 1
            or not words.counts.all()
            or len(words.hashes) > MAX_CATALOGUE_WORDS
        ):
            raise ValueError(
                f"Matches and wordings need a word, and a catalogue {MAX_CATALOGUE_WORDS} words at most."
            )
        self._labels = [label for label, _ in catalogue]
        self._lengths = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._automaton = automaton = SuffixAutomaton(
            words, min([min_match, *self._lengths[len(templates) :]])
        )
        self._places = defaultdict(list)
        self._names = defaultdict(list)
        for template_id, prefixes in enumerate(automaton.prefixes[: len(templates)]):
            for end, prefix in enumerate(prefixes, 1):
                for state in automaton.suffix_states(prefix, min_match):
                    self._places[state].append((template_id, end))
        for (label, _), prefixes in zip(names, automaton.prefixes[len(templates) :]):
            self._names[prefixes[-1]].append(label)
        self._nearest_name = automaton.nearest(self._names)

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return one report per text, as described in :func:`scan_licenses`."""
        words = split_words(texts, ALPHANUMERIC)
        reports = [(n_words, [], [], 0.0) for n_words in words.counts.tolist()]
        for text_index, statistics in self._automaton.matching_statistics(
            words
        ).items():
            n_words = reports[text_index][0]
            chains = [
                (chain, template_id, chain.matched / self._lengths[template_id])
                for template_id, matches in self._matches(statistics).items()
                for chain in self._chains(matches, self._lengths[template_id])
            ]
            selected = self._choose(chains, n_words)
            char_spans = words.character_spans(
                text_index, [(chain.start, chain.end) for chain, _, _ in selected]
            )
            spans = [
                (self._labels[template_id], *span, coverage)
                for (_, template_id, coverage), span in zip(selected, char_spans)
            ]
            score = max(
                (
                    coverage
                    for _, template_id, coverage in chains
                    if self._lengths[template_id] > NOTICE_WORDS
                ),
                default=0.0,
            )
            reports[text_index] = (
                n_words,
                list(self._mentions(statistics)),
                spans,
                score,
            )
        return reports

    def _mentions(
        self, statistics: list[tuple[int, int, int]]
    ) -> Iterator[tuple[str, int]]:
        for end, length, state in statistics:
            while state := self._nearest_name[state]:
                if length >= (name_length := self._automaton.longest[state]):
                    yield from (
                        (label, end - name_length) for label in self._names[state]
                    )
                state = self._automaton.link[state]

    def _matches(
        self, statistics: list[tuple[int, int, int]]
    ) -> dict[int, list[_MatchChain]]:
        """Return each template's maximal matches of at least ``min_match`` words, in document order."""
        match_lengths = {}
        for end, length, state in statistics:
            if length < self._min_match:
                continue
            # The end positions of the shortest qualifying suffix include those of every longer suffix.
            *_, shortest_state = self._automaton.suffix_states(state, self._min_match)
            for template_id, position in self._places[shortest_state]:
                match_lengths[end, template_id, position] = (
                    match_lengths.pop(
                        (end - 1, template_id, position - 1), self._min_match - 1
                    )
                    + 1
                )
        matches = defaultdict(list)
        for (end, template_id, position), length in match_lengths.items():
            matches[template_id].append(
                _MatchChain(length, end - length, end, position)
            )
        return matches

    def _chains(
        self, matches: list[_MatchChain], template_length: int
    ) -> list[_MatchChain]:
        """Return the best chain ending at each match. Words shared by overlapping matches are counted once."""
        if template_length <= NOTICE_WORDS:
            return [match for match in matches if match.matched == template_length]
        chains = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > self._max_gap:
                    break
                advance = match.template_end - previous.template_end
                gain = min(match.matched, match.end - previous.end, advance)
                if (
                    gain > 0
                    and advance - match.matched <= self._max_gap
                    and previous.matched + gain > best.matched
                ):
                    best = _MatchChain(
                        previous.matched + gain,
                        previous.start,
                        match.end,
                        match.template_end,
                    )
            chains.append(best)
        return chains

    def _choose(
        self, chains: list[tuple[_MatchChain, int, float]], n_words: int
    ) -> list[tuple[_MatchChain, int, float]]:
        selected, covered_mask = [], bytearray(n_words)
        for chain, template_id, coverage in sorted(
            chains, key=lambda item: (-item[0].matched, -item[2], item[1])
        ):
            if (
                coverage >= self._min_coverage
                and 1 not in covered_mask[chain.start : chain.end]
            ):
                covered_mask[chain.start : chain.end] = b"\1" * (
                    chain.end - chain.start
                )
                selected.append((chain, template_id, coverage))
        return sorted(selected, key=lambda item: item[0].start)
