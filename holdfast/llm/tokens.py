"""Encode text as little-endian unsigned 32-bit token ids, using a Hugging Face ``tokenizers`` file."""

import codecs
import json
import re
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_BYTES = 4

_IS_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# These limits cap the cache at about 100 MB per Python worker.
_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHED_SEGMENT_LENGTH = 32


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Texts are split into segments whose ids are cached, so the tokenizer runs only on cache misses.
    Segmentation is exact for plain byte-level tokenizers; all other tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content.encode() for token in added_tokens]
        pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
        self.is_byte_level = (
            self.tokenizer.normalizer is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t.lstrip or t.rstrip or t.single_word or _IS_LATIN_WORD(t.content)
                for t in added_tokens
            )
        )

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self.definition,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value. Null text is treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = _get_offsets(texts)
        data = texts.buffers()[2]
        is_boundary = np.zeros(offsets[-1] - offsets[0] + 1, bool)
        if self.is_byte_level:
            is_boundary[:-1] = _find_safe_boundaries(
                data[offsets[0] : offsets[-1]].to_pybytes(), self.added_tokens
            )
        is_boundary[offsets - offsets[0]] = True
        segment_offsets = np.flatnonzero(is_boundary) + offsets[0]

        segments = _array_from_offsets(
            data, segment_offsets, pa.large_string()
        ).dictionary_encode()
        dictionary_ids = pa.array(
            list(map(self.__getitem__, segments.dictionary.to_numpy(False))),
            pa.large_binary(),
        )
        ids = dictionary_ids.take(segments.indices)
        return _array_from_offsets(
            ids.buffers()[2],
            _get_offsets(ids)[np.searchsorted(segment_offsets, offsets)],
            pa.large_binary(),
        )

    def __missing__(self, segment: str) -> bytes:
        if self.is_byte_level and _IS_LATIN_WORD(segment):
            byte_level_text, _ = codecs.charmap_decode(
                segment.encode(), "strict", _BYTE_TO_UNICODE
            )
            ids = pack_ids([token.id for token in self.model.tokenize(byte_level_text)])
        else:
            ids = pack_ids(self.tokenizer.encode(segment, add_special_tokens=False).ids)
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[segment] = ids
        return ids


def _find_safe_boundaries(text: bytes, added_tokens: Sequence[bytes]) -> np.ndarray:
    """Return a mask of the byte positions where the text can be split without changing its token ids.

    A byte-level tokenizer never merges across the end of a word, the start of a word's leading
    space, or the end of a single line break. Added tokens are never split or separated from the
    preceding whitespace.
    """
    data = np.frombuffer(text, np.uint8)
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - ord("a") < 26
    is_non_space = (data > 0x20) & np.logical_and.reduce(
        [data != lead_byte for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES]
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[2:] |= (
        (is_ascii & is_non_space)[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    for token in added_tokens:
        pos = -1
        while (pos := text.find(token, pos + 1)) >= 0:
            is_boundary[max(pos - 1, 0) : pos + len(token)] = False
    return is_boundary


def _get_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in the data buffer, followed by the end offset of the last value."""
    return np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]


def _array_from_offsets(
    data: pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
