"""Detect license notices with MinHash LSH and verify them by shingle containment (Broder, 1997).

A notice is a small fraction of a document, so templates are matched against sliding windows.
Templates of similar length share a window size. Windows overlap by 50%, so any passage of up to
half a window fits entirely in one. This gives a lower bound on the Jaccard similarity between that
window and its template, which determines the LSH band parameters. Scanning requires no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from holdfast.llm.frames import map_texts
from holdfast.llm.license_templates import TEMPLATES, Template
from holdfast.llm.words import shingle_hashes, word_hashes, word_spans

_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)

# A passage may be longer than its template by this factor, to allow for inserted names, years, etc.
_WINDOW_LENGTH_FACTOR = 1.25
# More rows per band reduce false positives, and are preferred as long as the hash count fits this budget.
_HASH_BUDGET = 72
_PREFILTER_SLOTS = 2**18
_WINDOW_BATCH_SIZE = 1024


class LshBands(NamedTuple):
    count: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count


def plan_lsh_bands(similarity: float, recall: float) -> LshBands:
    """Choose LSH bands so that sets with this Jaccard similarity collide with probability at least ``recall``."""
    if similarity == 1:
        return LshBands(1, 1)
    plans = [
        LshBands(math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows)
        for rows in (3, 2, 1)
    ]
    return next(
        (plan for plan in plans if plan.count * plan.rows <= _HASH_BUDGET), plans[-1]
    )


class _PassageMatch(NamedTuple):
    """A verified match with inclusive word offsets. Better matches compare greater."""

    containment: float
    template_words: int
    license: str
    first: int
    last: int


class _WindowIndex:
    """An LSH index of templates with the same shingle width and similar lengths."""

    def __init__(
        self,
        width: int,
        templates: list[tuple[str, np.ndarray]],
        containment: float,
        recall: float,
    ) -> None:
        self.width = width
        self.containment = containment
        self.templates = [
            (license_id, frozenset(shingles.tolist()))
            for license_id, shingles in templates
        ]
        self.stride = int(
            _WINDOW_LENGTH_FACTOR * max(len(shingles) for _, shingles in templates)
        )
        # A single-shingle template cannot span two windows, so its windows do not need to overlap.
        self.overlaps = int(self.stride > 1)
        self.window = (1 + self.overlaps) * self.stride
        self.least_similarity = min(
            self._least_similarity(len(shingles)) for _, shingles in self.templates
        )
        self.bands = plan_lsh_bands(self.least_similarity, recall)
        rng = np.random.default_rng(42)
        self.multipliers = (
            rng.integers(
                2**32, size=self.bands.count * self.bands.rows, dtype=np.uint32
            )
            | 1
        )

        self.buckets = defaultdict(list)
        for template_idx, (_, shingles) in enumerate(templates):
            for band, key in enumerate(
                self._band_keys(self._permuted(shingles).min(axis=0)).tolist()
            ):
                self.buckets[band, key].append(template_idx)
        # Almost no band keys in a document match a bucket, so prefilter them with a vectorized lookup.
        self.sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self.sieve[[key % _PREFILTER_SLOTS for _, key in self.buckets]] = True

    def _least_similarity(self, num_shingles: int) -> float:
        min_shared = math.ceil(self.containment * num_shingles - 1e-9)
        return min_shared / (self.window + num_shingles - min_shared)

    def _permuted(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 32 | 1).astype(np.uint32)[..., None] * self.multipliers

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = signatures[..., : self.bands.count]
        for row in range(1, self.bands.rows):
            keys = (
                keys * np.uint32(31)
                + signatures[..., row * self.bands.count : (row + 1) * self.bands.count]
            )
        return keys

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Return (first shingle offset, template index) for each window that collides with a template in any band."""
        num_windows = max(-(-len(shingles) // self.stride) - self.overlaps, 1)
        candidate_pairs = set()
        for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            # Hash each half-window once. Pad the final half by repeating the last shingle.
            starts = (
                np.arange(
                    batch_start,
                    min(batch_start + _WINDOW_BATCH_SIZE, num_windows) + self.overlaps,
                )
                * self.stride
            )
            half_sigs = self._permuted(
                shingles.take(np.arange(self.stride)[:, None] + starts, mode="clip")
            ).min(axis=0)
            keys = self._band_keys(
                np.minimum(half_sigs[:-1], half_sigs[1:])
                if self.overlaps
                else half_sigs
            ).ravel()
            hits = self.sieve.take(keys & np.uint32(_PREFILTER_SLOTS - 1)).nonzero()[0]
            for hit, key in zip(hits.tolist(), keys[hits].tolist()):
                window_idx, band = divmod(hit, self.bands.count)
                for template_idx in self.buckets.get((band, key), ()):
                    candidate_pairs.add(
                        ((batch_start + window_idx) * self.stride, template_idx)
                    )
        return candidate_pairs

    def passages(self, shingles: np.ndarray) -> Iterator[_PassageMatch]:
        for start, template_idx in self.candidates(shingles):
            license_id, template = self.templates[template_idx]
            window = shingles[start : start + self.window].tolist()
            shared_shingles = template.intersection(window)
            if (
                containment := len(shared_shingles) / len(template)
            ) >= self.containment:
                offsets = [start + window.index(shingle) for shingle in shared_shingles]
                num_words = len(template) + self.width - 1
                yield _PassageMatch(
                    containment,
                    num_words,
                    license_id,
                    min(offsets),
                    max(offsets) + self.width - 1,
                )


class LicenseScanner:
    """Finds passages containing at least a ``containment`` fraction of a template's shingles.

    Each passage is retrieved with probability at least ``recall``, and every reported match is
    verified. A template shorter than ``shingle_words`` words forms a single shingle and must match
    word for word. Case, punctuation and line breaks are ignored.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        shingle_words: int = 5,
        containment: float = 0.8,
        recall: float = 0.9999,
    ) -> None:
        template_groups = defaultdict(list)
        for license_id, text in templates:
            words = word_hashes(text)
            if not len(words):
                raise ValueError(f"The template of {license_id} has no words")
            width = min(shingle_words, len(words))
            shingles = shingle_hashes(words, width)
            template_groups[width, len(shingles).bit_length()].append(
                (license_id, shingles)
            )
        self.indexes = [
            _WindowIndex(width, group, containment, recall)
            for (width, _), group in template_groups.items()
        ]

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (license, containment, start, end) for each notice, sorted by start offset."""
        words = word_hashes(text)
        indexes = [index for index in self.indexes if index.width <= len(words)]
        shingles_by_width = {
            width: shingle_hashes(words, width)
            for width in {index.width for index in indexes}
        }
        matches = {
            match
            for index in indexes
            for match in index.passages(shingles_by_width[index.width])
        }
        if not matches:
            return []
        spans = word_spans(text)
        matched_mask = np.zeros(len(words), bool)
        notices = []
        for containment, _, license_id, first_word, last_word in sorted(
            matches, reverse=True
        ):
            if not matched_mask[first_word : last_word + 1].any():
                matched_mask[first_word : last_word + 1] = True
                notices.append(
                    (
                        license_id,
                        containment,
                        int(spans[first_word, 0]),
                        int(spans[last_word, 1]),
                    )
                )
        return sorted(notices, key=lambda notice: notice[2])


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add a ``notices`` column with the ``license``, ``containment``, ``start`` and ``end`` of each notice.

    The full text is scanned. Offsets are in code points, and ``end`` is exclusive. Overlapping
    matches are resolved by highest containment, then longest template, then the license identifier
    that sorts last. Null or empty text has no notices. Rows are processed independently, so
    duplicate rows get the same result. An existing ``notices`` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn(
        "notices",
        map_texts((scanner or LicenseScanner()).scan, _MATCHES_SCHEMA, "text"),
    )
