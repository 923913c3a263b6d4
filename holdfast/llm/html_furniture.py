"""Detect boilerplate lines in a web page: the menus, notices, ads and reader comments around the article."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from holdfast.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    LANDMARKS,
    PROSE,
    Element,
    Line,
)

_MAX_LABEL_CHARS = 60
_MAX_PROMPT_LINES = 3

# Matches labels above comments, related articles and ads, in English, German, French and Spanish.
_IS_BOILERPLATE_LABEL = re.compile(
    r"""(?:
        (?:\d+\s|reader\s|user\s)?(?:comments|kommentare|commentaires|comentarios)
      | \d+\s(?:comment|responses?|reply|replies) | (?:leave|add|post)\sa\s(?:comment|reply)
      | related\s(?:articles|posts|stories) | you\s(?:may|might)\salso\slike
      | advertisement | sponsored(?:\scontent|\slinks)? | anzeige | publicité | publicidad
    )(?:\s\(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
).fullmatch
_PROMPT_WORDS = re.compile(
    r"\b(?:cookies|newsletter|subscribe)\b", re.IGNORECASE
).search


def flag_boilerplate_lines(lines: list[Line], elements: list[Element]) -> list[bool]:
    """Return whether each line is boilerplate, based on markup, labels and structure.

    Marks that would cover the article itself are ignored: those on ancestors of ``<main>``, and on ancestors
    of an ``<h1>`` that contain most of the page's text. If the remaining marks leave no article content, those
    on ``<article>`` elements and page wrappers, such as a form around the whole page, are ignored too.
    """
    char_offsets = [0, *accumulate(len(line.text) for line in lines)]

    def contains_most_text(element: Element) -> bool:
        return (
            2 * (char_offsets[element.stop] - char_offsets[element.start])
            > char_offsets[-1]
        )

    main_ancestors, title_ancestors = (
        _find_ancestors(element for element in elements if element.tag == tag)
        for tag in ("main", "h1")
    )
    marked = {element for element in elements if element.is_furniture}
    marked |= {
        *_find_comment_entries(lines, elements),
        *_find_prompts(lines, elements),
    } - title_ancestors
    marked -= main_ancestors | {
        element
        for element in title_ancestors
        if contains_most_text(element) and element.tag != "header"
    }
    boilerplate, landmark_elements = _propagate_marks(marked, elements)
    if not any(
        line.element not in boilerplate and _suggests_article(line, landmark_elements)
        for line in lines
    ):
        articles = {element for element in elements if element.tag == "article"}
        wrappers = {
            ancestor
            for ancestor in _find_ancestors(marked | articles)
            if ancestor.tag in CONTAINERS and contains_most_text(ancestor)
        }
        boilerplate, _ = _propagate_marks(marked - articles - wrappers, elements)

    labelled_indices = set(_find_labelled_lines(lines))
    return [
        i in labelled_indices or line.element in boilerplate or _is_link_list(line)
        for i, line in enumerate(lines)
    ]


def _find_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return all ancestors of the given elements."""
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _propagate_marks(
    marked: set[Element], elements: list[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the elements in marked subtrees (excluding article titles) and those in unmarked landmark subtrees."""
    boilerplate, landmark_elements = set(), set()
    for element in elements:
        is_article_title = element.tag == "h1" and element.parent in landmark_elements
        if element in marked or (
            element.parent in boilerplate and not is_article_title
        ):
            boilerplate.add(element)
        if element.parent in landmark_elements or (
            element.tag in LANDMARKS and element not in boilerplate
        ):
            landmark_elements.add(element)
    return boilerplate, landmark_elements


def _suggests_article(line: Line, landmark_elements: set[Element]) -> bool:
    return (
        line.element in landmark_elements
        or line.element.tag == "h1"
        or len(line.text) - line.link_chars > _MAX_LABEL_CHARS
    )


def _is_link_list(line: Line) -> bool:
    return (
        line.is_mostly_links
        and line.element.tag != "p"
        and line.element.tag not in HEADINGS
    )


def _find_comment_entries(
    lines: list[Line], elements: list[Element]
) -> Iterator[Element]:
    """Find unmarked reader comments: same-kind siblings that are nested articles or each start with a short label.

    List items qualify only if their list has no sibling paragraphs.
    """
    paragraph_parents = {element.parent for element in elements if element.tag == "p"}
    sibling_groups = defaultdict(list)
    article_descendants = set()
    for element in elements[1:]:
        if element.parent.tag == "article" or element.parent in article_descendants:
            article_descendants.add(element)
        is_container = element.tag in CONTAINERS and element.tag != "td"
        is_candidate_item = (
            element.tag == "li" and element.parent.parent not in paragraph_parents
        )
        if element.tag == "article" or (
            (is_container or is_candidate_item) and element.stop - element.start > 1
        ):
            sibling_groups[element.parent, element.kind].append(element)

    def is_comment_entry(element: Element) -> bool:
        if element in article_descendants and element.tag in ("article", "li"):
            return element.tag == "article"
        if element.stop - element.start < 2:
            return False
        label_line = lines[element.start]
        body_line = lines[element.start + 1]
        has_distinct_label = (
            label_line.element.tag not in HEADINGS
            and label_line.element.kind != body_line.element.kind
        )
        return has_distinct_label and len(label_line.text) <= _MAX_LABEL_CHARS

    return (
        entry
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_comment_entry, group))
        for entry in group
    )


def _find_prompts(lines: list[Line], elements: list[Element]) -> Iterator[Element]:
    """Find unmarked cookie banners and subscription prompts: short notices with a button or input field."""
    for element in elements[1:]:
        if (
            element.has_control
            and element.tag == "div"
            and element.stop - element.start <= _MAX_PROMPT_LINES
        ):
            if any(
                _PROMPT_WORDS(line.text) for line in lines[element.start : element.stop]
            ):
                yield element


def _find_labelled_lines(lines: list[Line]) -> Iterator[int]:
    """Yield the line indices of labels such as "3 comments" and of the section or element each one introduces."""
    stop = 0
    for i, line in enumerate(lines):
        element = line.element
        is_subheading = element.tag in HEADINGS and element.tag != "h1"
        if (
            i < stop
            or (element.tag in PROSE and not is_subheading)
            or not _IS_BOILERPLATE_LABEL(line.text)
        ):
            continue
        if is_subheading:
            section_end_tags = {tag for tag in HEADINGS if tag <= element.tag}
            while element.parent and element.stop - element.start == 1:
                element = element.parent
            following_indices = range(i + 1, element.stop)
            stop = next(
                (
                    j
                    for j in following_indices
                    if lines[j].element.tag in section_end_tags
                ),
                element.stop,
            )
        else:
            starts_short_div = (
                element.start == i
                and element.stop - i <= _MAX_PROMPT_LINES
                and element.tag == "div"
            )
            stop = element.stop if starts_short_div else i + 1
        yield from range(i, stop)
