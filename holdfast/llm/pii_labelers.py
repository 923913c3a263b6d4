"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, and 0 to abstain."""

import re
from typing import NamedTuple

from holdfast.llm.pii_lists import (
    CARD_PREFIXES,
    NEGATIVE_CUES,
    CUES,
    GIVEN_NAMES,
    NON_PERSON_WORDS,
    KEY_PREFIXES,
    EMAIL_TLDS,
    PLACEHOLDERS,
    STREET_WORDS,
    SURNAMES,
)
from holdfast.llm.pii_patterns import Candidate, passes_validation
from holdfast.llm.words import STOP_WORDS

_FIND_WORDS = re.compile(r"[^\W\d_]+").findall
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3
_MAX_FEATURE_LENGTH = 24

# Distinctive formats that rarely match anything else.
_TYPICAL_FORMS = {
    "email": re.compile(r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}"),
    "card": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}"),
    "phone": re.compile(r"\+.+|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
}
# Kinds whose pattern matches are mostly false positives.
_AMBIGUOUS_KINDS = frozenset({"phone", "name", "address", "birth_date", "secret"})
_SHAPES = (
    (re.compile(r"[^\W\d_A-Z]+"), "a"),
    (re.compile("[A-Z]+"), "A"),
    (re.compile(r"\d"), "9"),
)


class Mention(NamedTuple):
    """A candidate span with its lowercased words and surrounding context words."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def build_mention(text: str, candidate: Candidate) -> Mention:
    kind, start, end, _ = candidate
    before = _FIND_WORDS(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())[
        -_CONTEXT_WORDS:
    ]
    after = _FIND_WORDS(text[end : end + _CONTEXT_CHARACTERS].lower())[:1]
    return Mention(
        kind, text[start:end], _FIND_WORDS(text[start:end].lower()), before, after
    )


def regex_form(mention: Mention) -> int:
    pattern = _TYPICAL_FORMS.get(mention.kind)
    return int(bool(pattern and pattern.fullmatch(mention.value)))


def regex_check(mention: Mention) -> int:
    return {True: 1, False: -1, None: 0}[passes_validation(mention.kind, mention.value)]


def regex_placeholder(mention: Mention) -> int:
    distinct_chars = set(re.findall(r"\w", mention.value))
    has_repeats = mention.kind == "name" and len(set(mention.words)) < len(
        mention.words
    )
    return -int(
        len(distinct_chars) < 2
        or has_repeats
        or any(marker in mention.value.lower() for marker in PLACEHOLDERS)
    )


def gazetteer_start(mention: Mention) -> int:
    if mention.kind == "name":
        return int(mention.words[0] in GIVEN_NAMES)
    return int(
        mention.value.startswith(
            {"card": CARD_PREFIXES, "secret": KEY_PREFIXES}.get(mention.kind, ())
        )
    )


def gazetteer_end(mention: Mention) -> int:
    suffixes = {"name": SURNAMES, "address": STREET_WORDS, "email": EMAIL_TLDS}.get(
        mention.kind, frozenset()
    )
    return int(not suffixes.isdisjoint(mention.words[-1:]))


def gazetteer_impersonal(mention: Mention) -> int:
    has_common_word = not (
        NON_PERSON_WORDS.isdisjoint(mention.words)
        and STOP_WORDS.isdisjoint(mention.words)
    )
    return -int(mention.kind == "name" and has_common_word)


def context_cue(mention: Mention) -> int:
    """Vote for spans preceded by a cue word. Abstain on placeholders, which follow the same cues in documentation."""
    return int(
        not CUES[mention.kind].isdisjoint(mention.before)
        and not regex_placeholder(mention)
    )


def context_counter_cue(mention: Mention) -> int:
    return -int(not NEGATIVE_CUES.isdisjoint(mention.before[-2:]))


def context_unannounced(mention: Mention) -> int:
    positive_labelers = (context_cue, gazetteer_start, gazetteer_end, regex_form)
    return -int(
        mention.kind in _AMBIGUOUS_KINDS
        and not any(labeler(mention) for labeler in positive_labelers)
    )


LABELERS = (
    regex_form,
    regex_check,
    regex_placeholder,
    gazetteer_start,
    gazetteer_end,
    gazetteer_impersonal,
    context_cue,
    context_counter_cue,
    context_unannounced,
)


def describe(text: str, candidate: Candidate) -> tuple[list[int], list[str]]:
    """Return the labeler votes and classifier features for a candidate.

    Besides the votes, features include the span's shape and adjacent words, which generalize beyond the word lists.
    """
    mention = build_mention(text, candidate)
    votes = [labeler(mention) for labeler in LABELERS]
    shape = mention.value[: 4 * _MAX_FEATURE_LENGTH]
    for pattern, replacement in _SHAPES:
        shape = pattern.sub(replacement, shape)
    span_features = [
        "any",
        f"shape={shape[:_MAX_FEATURE_LENGTH]}",
        *(f"before={word}" for word in mention.before[-1:]),
        *(f"after={word}" for word in mention.after),
    ]
    vote_features = [
        f"{labeler.__name__}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    return votes, [
        *(f"{mention.kind}:{feature}" for feature in span_features),
        *vote_features,
    ]
