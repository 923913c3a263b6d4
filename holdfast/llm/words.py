"""Split text into words and hash them to 64 bits, ignoring case and punctuation."""

import re

import numpy as np
from xxhash import xxh3_64_intdigest

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by can did do does for from had has have in is it of on or said that the there this to
    was were will with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Whitespace, punctuation and symbols from the Latin-1, General Punctuation and CJK Unicode blocks.
_NON_ASCII_SEPARATORS = "\x80-\xbf\u2000-\u206f\u3000-\u303f"
_NON_ASCII_SEPARATOR = re.compile(f"[{_NON_ASCII_SEPARATORS}]")
_ASCII_SEPARATORS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_WORD = re.compile(rf"[^\x00-/:-@\[-`{{-\x7f{_NON_ASCII_SEPARATORS}]+")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """Return one hash for each run of letters and digits."""
    words = (
        _NON_ASCII_SEPARATOR.sub(" ", text.lower())
        .encode()
        .translate(_ASCII_SEPARATORS_TO_SPACES)
        .split()
    )
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets, in code points, of each word that :func:`word_hashes` finds."""
    return np.fromiter(
        (word.span() for word in _WORD.finditer(text)), np.dtype((np.int64, 2))
    )


def chain_hashes(hashes_by_position: list[np.ndarray]) -> np.ndarray:
    """Return one hash per word chain, where ``hashes_by_position[i]`` holds the i-th word hash of every chain."""
    combined = np.zeros(len(hashes_by_position[0]), np.uint64)
    for hashes in hashes_by_position:
        combined = (combined + hashes) * _ODD_MULTIPLIER
    return combined


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each shingle of ``width`` consecutive words."""
    num_shingles = max(len(words) - width + 1, 0)
    return chain_hashes(
        [words[offset : offset + num_shingles] for offset in range(width)]
    )
