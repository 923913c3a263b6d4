"""Pattern matching for spans that are PII by format alone, and for ambiguous candidates.

Every search runs in time linear in the text length, regardless of its content.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from holdfast.llm.pii_lists import CUES, GIVEN_NAMES, KEY_PREFIXES
from holdfast.llm.words import STOP_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "address", "birth_date", "national_id", "iban", "secret")


class Candidate(NamedTuple):
    """A span in code point offsets, end exclusive. A *base* span passed its kind's validation and is always PII."""

    kind: str
    start: int
    end: int
    is_base: bool = False


_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# The number patterns are only searched for within these runs of digits and separators.
_NUMBER_RUN = re.compile(r"[+(0-9][0-9 ().+/-]*+")
_MIN_NUMBER_LENGTH = len("1.1.1.1")
_BASE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OTHER_NUMBERS = {
    "phone": re.compile(
        r"(?<![\w.-])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,4})\b"
    ),
    "birth_date": re.compile(
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
}

_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_TITLE_DOT = r"(?:(?<=Mr|Ms|Dr|Sr)\.|(?<=Mrs|Sra)\.|(?<=Prof)\.)"
_CAPITALIZED_RUN = re.compile(f"{_CAPITALIZED}(?:{_TITLE_DOT}?[ -]{_CAPITALIZED})++")
_MAX_NAME_WORDS = 3

# Only applied to text that contains a number run. The span is the first capture group.
_DIGIT_PATTERNS = (
    ("address", re.compile(rf"([0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALIZED}){{2,4}})")),
    (
        "iban",
        re.compile(
            r"([A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
    ),
)
_AT, _DOT = (rf" ?[\[(]{word}[\])] ?" for word in ("at", "dot"))
# Each pattern is only applied to text that contains one of its marker substrings.
_MARKER_PATTERNS = (
    (
        "email",
        ("[at]", "(at)"),
        re.compile(rf"(?<![\w.+-])([\w.+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++)"),
    ),
    (
        "ip",
        (":",),
        re.compile(
            r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"
        ),
    ),
    ("secret", ("=", ":"), re.compile(r"""[=:] ?["']?(?!//)([^\s"',;]{8,}+)""")),
    (
        "secret",
        KEY_PREFIXES,
        re.compile(rf"(?<![\w-])((?:{'|'.join(KEY_PREFIXES)})[\w-]{{16,}}+)"),
    ),
)


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans and any other candidates not contained in one, sorted by start, then ``KINDS`` order."""
    candidates = {*_find_emails(text), *_numbers(text), *_find_names(text)}
    for kind, markers, pattern in _MARKER_PATTERNS:
        if any(marker in text for marker in markers):
            candidates.update(
                Candidate(kind, *match.span(1)) for match in pattern.finditer(text)
            )
    selected, max_base_end = [], 0
    for candidate in sorted(
        candidates, key=lambda span: (span.start, not span.is_base)
    ):
        if candidate.is_base:
            max_base_end = max(max_base_end, candidate.end)
        if candidate.is_base or candidate.end > max_base_end:
            selected.append(candidate)
    return sorted(
        selected, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def passes_validation(kind: str, value: str) -> bool | None:
    """Validate a value's range, length or checksum. Return None if its kind has no validation rule."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip" and "." in value:
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "ip":
        return value.count("::") == 1 or value.count(":") == 7
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        return (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (value[4:] + value[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )
    return None


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[Candidate]:
    """Yield email spans, matching the domain first to avoid trying a local-part match at every letter."""
    offset = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = offset + len(
            text[offset : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Candidate("email", start, domain.end(), True)
        offset = domain.end() if has_local_part else domain.start()


def _numbers(text: str) -> Iterator[Candidate]:
    run = None
    for run in _NUMBER_RUN.finditer(text):
        if run.end() - run.start() < _MIN_NUMBER_LENGTH:
            continue
        for kind, pattern in _BASE_NUMBERS.items():
            for match in pattern.finditer(text, *run.span()):
                if kind != "card" or len(match[0]) >= 12:
                    yield Candidate(
                        kind, *match.span(), passes_validation(kind, match[0])
                    )
        for kind, pattern in _OTHER_NUMBERS.items():
            yield from (
                Candidate(kind, *match.span())
                for match in pattern.finditer(text, run.start(), run.end() + 1)
            )
    for kind, pattern in _DIGIT_PATTERNS if run else ():
        yield from (Candidate(kind, *match.span(1)) for match in pattern.finditer(text))


def _find_names(text: str) -> Iterator[Candidate]:
    """Yield names from runs of capitalized words, starting at a known given name or else after cues and stop words."""
    for run in _CAPITALIZED_RUN.finditer(text):
        words = run[0].split(" ")
        normalized = [word.rstrip(".").lower() for word in words]
        given_name_indices = (
            i for i, word in enumerate(normalized) if word in GIVEN_NAMES
        )
        fallback_indices = (
            i
            for i, word in enumerate(normalized)
            if word not in CUES["name"] and word not in STOP_WORDS
        )
        if (
            first := next(given_name_indices, next(fallback_indices, None))
        ) is not None:
            start = run.start() + sum(len(word) + 1 for word in words[:first])
            yield Candidate(
                "name",
                start,
                start + len(" ".join(words[first : first + _MAX_NAME_WORDS])),
            )
