"""Unicode script lookup by code point, and tokenization of text into single-script words."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradegrid.llm import arrays

# Unicode blocks of widely used scripts. Letters outside these ranges are assigned to "Other".
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
SCRIPTS = ("None", *SCRIPT_RANGES, "Other")

# Unicode has no letters beyond its first four planes.
_NUM_CODE_POINTS = 0x40000


class ScriptWords(NamedTuple):
    """The words in a batch of texts. Positions are code point offsets from the start of the batch."""

    numbers: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray


class Vocabulary(NamedTuple):
    """The distinct words in a batch, as lowercase code points, with each word's script and letter count."""

    characters: np.ndarray
    offsets: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: ``SCRIPTS`` index (0 unless a letter or mark), lowercase form and letter flag."""

    script: np.ndarray
    lower: np.ndarray
    is_letter: np.ndarray

    @classmethod
    def build(cls) -> "Alphabet":
        characters = list(map(chr, range(_NUM_CODE_POINTS)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        script = np.full(_NUM_CODE_POINTS, SCRIPTS.index("Other"), np.uint8)
        for name, blocks in SCRIPT_RANGES.items():
            for first, last in blocks:
                script[first : last + 1] = SCRIPTS.index(name)
        script[~np.isin(categories, ["L", "M"])] = 0
        lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        return cls(script, lower, categories == "L")

    def split(self, texts: pa.Array) -> tuple[ScriptWords, Vocabulary]:
        """Split non-null texts into words, defined as runs of letters and marks in the same script."""
        code_points = np.frombuffer(
            str(arrays.to_byte_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        text_offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        scripts = self.script[np.minimum(code_points, _NUM_CODE_POINTS - 1)]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = scripts[1:] != scripts[:-1]
        is_boundary[text_offsets] = True
        in_word = scripts > 0
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        code_points = code_points[in_word]
        word_ids, distinct_words = arrays.factorize(
            arrays.binary_array(code_points, arrays.lengths_to_offsets(ends - starts))
        )

        data, byte_offsets = arrays.to_byte_buffers(distinct_words)
        vocab_chars = data.view("<u4")
        offsets = byte_offsets // 4
        letter_counts = arrays.list_sums(self.is_letter[vocab_chars], offsets)
        vocabulary = Vocabulary(
            self.lower[vocab_chars],
            offsets,
            self.script[vocab_chars[offsets[:-1]]],
            letter_counts,
        )
        has_letters = (letter_counts > 0)[word_ids]
        word_ids = word_ids[has_letters]
        starts = starts[has_letters]
        return (
            ScriptWords(
                word_ids,
                starts,
                np.searchsorted(starts, text_offsets),
                text_offsets[:-1],
            ),
            vocabulary,
        )
