"""Detect licence names and notices in documents, including partially reworded notices.

All templates share one suffix automaton. A single pass over a document's words finds the longest
template match ending at each word. Matches that are long enough are then chained, in both document
and template order, into spans that cover a template. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from heatledger.functions.columns import with_columns
from heatledger.llm.frames import with_struct_fields
from heatledger.llm.license_templates import TEMPLATES, LicenseTemplate
from heatledger.llm.suffix_automaton import SuffixAutomaton
from heatledger.llm.tasks import apply_row_udf
from heatledger.llm.words import TEXT_BYTES, split_normalised_words


class Match(NamedTuple):
    """An exact match between document words ``[start, end)`` and the template words ending at ``template_end``."""

    end: int
    start: int
    template_end: int


class Span(NamedTuple):
    """A range of document words that matches ``covered`` words of the template at index ``template``."""

    start: int
    end: int
    template: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Add ``n_words``, ``license_spans``, the distinct ``licenses`` and ``license_score``, the highest span coverage.

    Matching uses normalised words. Each span has ``start`` and ``end`` (zero-based word offsets, end exclusive),
    a ``template`` index, a ``label`` and a ``coverage``. Every occurrence of a licence name is reported, including
    overlaps. Notices are chained from matches of at least ``min_match`` words, at most ``max_gap`` words apart.
    When notices mostly overlap, the one with more matched words is reported; ties go to the first.

    Null and empty texts have no spans and score 0. Rows are scanned independently, so duplicates get the same result.
    """
    spans_type = "array<struct<start: long, end: long, template: int, label: string, coverage: double>>"
    result_col = apply_row_udf(
        LicenseScanner(templates, min_match, max_gap).scan,
        f"n_words long, license_spans {spans_type}",
        TEXT_BYTES,
    )
    return with_columns(
        with_struct_fields(docs, result_col),
        licenses="sort_array(array_distinct(license_spans.label))",
        license_score="coalesce(array_max(license_spans.coverage), 0D)",
    )


class LicenseScanner:
    """Licence template matcher backed by a suffix automaton, with candidate matches precomputed per state."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_match: int, max_gap: int
    ):
        template_words = [
            split_normalised_words(template.text.encode()) for template in templates
        ]
        self._templates = templates
        self._sizes = [len(words) for words in template_words]
        self._min_match = min_match
        self._max_gap = max_gap
        self._automaton = automaton = SuffixAutomaton(template_words)
        is_name = [
            template.min_coverage >= 1 or size <= min_match
            for template, size in zip(templates, self._sizes)
        ]

        # For each state, record the licence names that are suffixes of its longest word sequence,
        # and the positions in notices where its last ``min_match`` words occur.
        self._names, self._seeds = [], []
        for state in range(len(automaton.moves)):
            suffixes = [
                (automaton.lengths[suffix_state], automaton.places[suffix_state])
                for suffix_state in automaton.suffix_states(state)
            ]
            self._names.append(
                [
                    template_idx
                    for length, positions in suffixes
                    for template_idx, end in positions
                    if is_name[template_idx]
                    and length == end == self._sizes[template_idx]
                ]
            )
            seed_positions = next(
                (
                    positions
                    for length, positions in reversed(suffixes)
                    if length >= min_match
                ),
                [],
            )
            self._seeds.append(
                [
                    (template_idx, end)
                    for template_idx, end in seed_positions
                    if not is_name[template_idx]
                ]
            )

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and licence spans of one document."""
        words = split_normalised_words(text)
        name_spans, matches_by_template = self._matches(words)
        notice_spans = [
            span
            for template_idx, matches in matches_by_template.items()
            for span in self._chains(template_idx, matches)
            if span.covered
            >= self._templates[template_idx].min_coverage * self._sizes[template_idx]
        ]
        return len(words), [
            (
                start,
                end,
                template_idx,
                self._templates[template_idx].label,
                covered / self._sizes[template_idx],
            )
            for start, end, template_idx, covered in sorted(
                [*name_spans, *_suppress_overlapping_spans(notice_spans)]
            )
        ]

    def _matches(
        self, words: Sequence[bytes]
    ) -> tuple[list[Span], dict[int, list[Match]]]:
        """Return the licence name spans, and each notice's maximal matches ordered by end position."""
        name_spans, match_starts = [], {}
        for end, length, state in self._automaton.matching_statistics(
            words, min([self._min_match, *self._sizes])
        ):
            for template_idx in self._names[state]:
                if (size := self._sizes[template_idx]) <= length:
                    name_spans.append(Span(end - size, end, template_idx, size))
            if length >= self._min_match:
                for template_idx, template_end in self._seeds[state]:
                    match_starts[template_idx, end, template_end] = match_starts.pop(
                        (template_idx, end - 1, template_end - 1), end - self._min_match
                    )
        matches_by_template = defaultdict(list)
        for (template_idx, end, template_end), start in match_starts.items():
            matches_by_template[template_idx].append(Match(end, start, template_end))
        return name_spans, matches_by_template

    def _chains(self, template_idx: int, matches: Sequence[Match]) -> list[Span]:
        """Return the highest-coverage chain ending at each match, counting overlapping words once."""
        chains = []
        for match_idx, match in enumerate(matches):
            best_chain = Span(
                match.start, match.end, template_idx, match.end - match.start
            )
            for prev_idx in range(match_idx - 1, -1, -1):
                prev_match = matches[prev_idx]
                prev_chain = chains[prev_idx]
                if match.start - prev_match.end > self._max_gap:
                    break
                gain = min(
                    match.end - max(match.start, prev_match.end),
                    match.template_end - prev_match.template_end,
                )
                if gain > 0 and prev_chain.covered + gain > best_chain.covered:
                    best_chain = Span(
                        prev_chain.start,
                        match.end,
                        template_idx,
                        prev_chain.covered + gain,
                    )
            chains.append(best_chain)
        return chains


def _suppress_overlapping_spans(spans: Sequence[Span]) -> Iterator[Span]:
    """Yield spans by descending matched word count, skipping any that overlap those already yielded by more than half."""
    covered_positions = set()
    for span in sorted(spans, key=lambda span: (-span.covered, span)):
        positions = range(span.start, span.end)
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            covered_positions.update(positions)
            yield span
