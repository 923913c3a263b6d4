"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

A text-to-tag ratio is computed for each line, excluding link text and flagged boilerplate. The
ratios are smoothed across lines with a Gaussian kernel and split into dense and sparse clusters.
The dense lines locate the article. The selected region is then expanded to their enclosing
element, so headings and short paragraphs are retained despite their low text density.
"""

from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from holdfast.llm.frames import map_texts
from holdfast.llm.html_furniture import flag_boilerplate_lines
from holdfast.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    LANDMARKS,
    PROSE,
    Element,
    Line,
    parse_lines,
)

# Score multiplier for dense text, applied once inside an <article> or <main> and once just after a page title.
_PROMINENCE = 4
_MAX_TITLE_DISTANCE = 3


def extract_main_text(
    pages: DataFrame, column: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with the main content of each page.

    Menus, headers, footers, sidebars, ads, forms and comments are removed. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined with a single space
    in document order. ``sigma`` is the smoothing width, in lines. Null pages and pages without
    content produce an empty string. Malformed HTML is parsed on a best-effort basis.

    Rows are processed independently without a shuffle, so duplicate rows get the same result.
    An existing ``text`` column is overwritten, and other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    return pages.withColumn(
        "text", map_texts(lambda html: main_text(html, sigma), "string", column)
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    lines, elements = parse_lines(html)
    candidate_mask = [
        not is_boilerplate for is_boilerplate in flag_boilerplate_lines(lines, elements)
    ]
    char_counts = np.where(
        candidate_mask, [len(line.text) - line.link_chars for line in lines], 0
    )
    if not char_counts.any():
        return ""
    ratios = smooth(
        char_counts / np.array([max(line.tags, 1) for line in lines]), sigma
    )
    log_ratios = np.log1p(np.where(char_counts > 0, ratios, 0))
    dense_chars = np.where(log_ratios >= split_threshold(log_ratios), char_counts, 0)
    return " ".join(
        lines[i].text
        for i in _Layout(lines, elements, candidate_mask, dense_chars).article()
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def split_threshold(values: np.ndarray) -> float:
    """Return the 2-means threshold with one centroid fixed at 0, so content-only pages are not split."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


class _Layout:
    """Locates the dense text on a page. A line's ``holder`` is its nearest multi-line container or landmark."""

    def __init__(
        self,
        lines: list[Line],
        elements: list[Element],
        candidate_mask: list[bool],
        dense_chars: np.ndarray,
    ) -> None:
        self.lines = lines
        self.elements = elements
        self.may_stay = candidate_mask
        self.dense_chars = dense_chars
        self.titles = [
            i
            for i, line in enumerate(lines)
            if line.element.tag == "h1" and candidate_mask[i]
        ]
        root = elements[0]
        self.holder = {root: root}
        self.landmark = {root: None}
        for element in elements[1:]:
            is_landmark = element.tag in LANDMARKS
            is_multiline_container = (
                element.tag in CONTAINERS and element.stop - element.start > 1
            )
            self.holder[element] = (
                element
                if is_landmark or is_multiline_container
                else self.holder[element.parent]
            )
            self.landmark[element] = (
                element if is_landmark else self.landmark[element.parent]
            )

    def article(self) -> list[int]:
        """Return the article's line numbers: the top-scoring element, related siblings, title and lead-in."""
        top_element = self._core()
        title_idx = self._title(top_element)
        sections = self._parts(top_element, title_idx)
        region = [
            i
            for section in sections
            for i in range(section.start, section.stop)
            if self.may_stay[i]
        ]
        if top_element.tag != "article":
            region = self._trimmed(region, top_element)
        title_idx = self._title(sections[0])
        if title_idx is None or title_idx >= region[0]:
            return region
        lead_in = [
            i
            for i in range(title_idx, region[0])
            if self.dense_chars[i] or self._is_prose(i)
        ]
        container = self._holder_of(title_idx)
        remaining = (
            () if self._is_whole_page(container) else range(region[0], container.stop)
        )
        return sorted(
            {
                *lead_in,
                *region,
                *(
                    i
                    for i in remaining
                    if self._holder_of(i) is container and self._is_prose(i)
                ),
            }
        )

    def _core(self) -> Element:
        scores = Counter()
        for i in np.flatnonzero(self.dense_chars).tolist():
            scores[self._holder_of(i)] += int(self.dense_chars[i])
        for element in scores:
            title_idx = self._title(element)
            has_nearby_title = (
                title_idx is not None
                and title_idx >= element.start - _MAX_TITLE_DISTANCE
            )
            scores[element] *= _PROMINENCE ** (
                bool(self.landmark[element]) + has_nearby_title
            )
        top_element = max(scores, key=scores.get)
        landmark = self.landmark[top_element]
        return landmark if landmark and landmark.tag == "article" else top_element

    def _title(self, element: Element) -> int | None:
        """Return the line number of the title near the start of ``element``, falling back to its parent."""
        for candidate in (element, element.parent):
            if candidate is element or (
                candidate and not self._is_whole_page(candidate)
            ):
                num_preceding = bisect_left(
                    self.titles,
                    min(candidate.start + _MAX_TITLE_DISTANCE, candidate.stop),
                )
                if (
                    num_preceding
                    and self.titles[num_preceding - 1]
                    >= candidate.start - _MAX_TITLE_DISTANCE
                ):
                    return self.titles[num_preceding - 1]
        return None

    def _parts(self, top_element: Element, title_idx: int | None) -> list[Element]:
        """Return ``top_element`` and its siblings with the same tag and classes.

        Generic siblings without classes are included only if they share a parent with the title.
        """
        has_title = title_idx is not None and top_element.holds(title_idx)
        has_sibling_title = (
            title_idx is not None
            and not has_title
            and self._holder_of(title_idx) is top_element.parent
        )
        is_section_like = top_element.tag == "section" or (
            top_element.classes and not has_title
        )
        if not is_section_like and (
            not has_sibling_title or self._is_whole_page(top_element.parent)
        ):
            return [top_element]
        start = min(title_idx or 0, top_element.start)
        return [
            e
            for e in self.elements
            if e.parent is top_element.parent
            and e.kind == top_element.kind
            and e.stop > start
        ]

    def _trimmed(self, region: list[int], top_element: Element) -> list[int]:
        """Trim leading and trailing lines that are neither prose nor marked up like the densest line.

        Link-heavy paragraphs at either end are also trimmed. If the article has no wrapper element
        of its own, the containers and copyright line before and after it are trimmed as well.
        """
        is_whole_page = self._is_whole_page(top_element)
        candidate_indices = (
            [i for i in region if self._holder_of(i) is top_element]
            if is_whole_page
            else region
        )
        densest_line = self.lines[
            max(candidate_indices, key=self.dense_chars.__getitem__)
        ]

        def is_content(line: Line) -> bool:
            if line is densest_line or line.element.tag in HEADINGS:
                return True
            is_boilerplate = line.is_mostly_links or (
                is_whole_page and line.text.startswith("©")
            )
            return not is_boilerplate and (
                line.element.tag in PROSE
                or line.element.kind == densest_line.element.kind
            )

        content_indices = [i for i in candidate_indices if is_content(self.lines[i])]
        return [i for i in region if content_indices[0] <= i <= content_indices[-1]]

    def _holder_of(self, line_no: int) -> Element:
        return self.holder[self.lines[line_no].element]

    def _is_prose(self, line_no: int) -> bool:
        return self.may_stay[line_no] and self.lines[line_no].element.tag in PROSE

    def _is_whole_page(self, element: Element) -> bool:
        return element.stop - element.start == len(self.lines)
