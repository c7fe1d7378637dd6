"""Detect Unicode scripts by code point range and tokenize text into runs of letters from a single script."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import sizes_to_offsets

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}

# Script IDs start at 1 and follow the order above. The IDs on either side are reserved for other character classes.
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
MARK = len(SCRIPT_RANGES) + 2


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID. Non-letters map to ``MARK`` or ``NO_LETTER``."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    # Beyond the first two planes, the only marks are variation selectors.
    table[
        [cp for cp in range(0x20000) if unicodedata.category(chr(cp)).startswith("M")]
    ] = MARK
    return table


@dataclass(frozen=True)
class Letters:
    """A batch of texts as lowercase ``code_points``, with 0 replacing non-word characters and terminating each text.

    Text ``i`` starts at ``text_starts[i]`` and contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    code_points: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    word_scripts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, script_lookup: np.ndarray) -> "Letters":
        texts = pc.utf8_lower(texts.fill_null(""))
        code_points = np.frombuffer(
            "\0".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        scripts = script_lookup.take(code_points)
        if (scripts == MARK).any():
            # A combining mark, such as an accent or vowel sign, inherits the script of the preceding character.
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(scripts == MARK, 0, np.arange(len(scripts)))
                )
            ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_indices = np.flatnonzero(scripts[boundaries] != NO_LETTER)
        starts = boundaries[word_indices]
        text_starts = 1 + sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        letters = code_points * (scripts != NO_LETTER)
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            letters,
            text_starts,
            offsets,
            starts,
            boundaries[word_indices + 1],
            scripts[starts],
        )
