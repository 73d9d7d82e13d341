"""Words and runs of words as 64-bit hashes, computed with NumPy inside tasks."""

import sys
from typing import NamedTuple

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Start and end of the scripts that put no space between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [(0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100)]
    + [(0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000)]
)


class HashedWords(NamedTuple):
    """The hash of every word of a text, and where it starts and ends."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled one to one, as signed integers."""
    bits = values.view(np.uint64) * _MIX_1
    bits ^= bits >> 29
    bits *= _MIX_2
    bits ^= bits >> 32
    return bits.view(np.int64)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    ends = lengths.cumsum()
    return (starts - (ends - lengths)).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def segment_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each of the consecutive, non-empty segments of ``values``. Order within a segment matters."""
    terms = ranges(1, lengths)
    terms <<= 21
    terms += values
    return np.add.reduceat(mixed(terms), lengths.cumsum() - lengths)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for every window of ``width`` adjacent 64-bit values."""
    count = max(len(values) - width + 1, 0)
    bits = values.view(np.uint64)
    folded = bits[:count].copy()
    for shift in range(1, width):
        folded *= _GOLDEN
        folded += bits[shift : shift + count]
    return mixed(folded)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as integers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def extract_words(symbols: np.ndarray, in_word: np.ndarray) -> HashedWords:
    """The maximal runs of the symbols for which ``in_word`` is true."""
    padded = np.zeros(len(symbols) + 2, bool)
    padded[1:-1] = in_word
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    return HashedWords(segment_hashes(symbols[in_word], ends - starts), starts, ends)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``width`` words, or of the whole text if it has fewer.

    Words are separated by ASCII white space, and A-Z are lower-cased.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    words = extract_words(data, _NOT_SPACE.take(data)).hashes
    hashes = window_hashes(words, max(min(width, len(words)), 1))
    hashes.sort()
    return hashes[run_starts(hashes)]


class NormalizingWordTokenizer:
    """Finds the words of texts regardless of case, spacing and punctuation.

    In a script without spaces, every character is a word.
    """

    def __init__(self) -> None:
        # Per code point, its lower case, or 0 if it is no letter or digit. Filled as characters turn up.
        self._folded = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, text: str | None) -> HashedWords:
        points = code_points(text or "")
        symbols = self._folded.take(points)
        if symbols.min(initial=0) < 0:
            for character in map(chr, np.unique(points[symbols < 0])):
                self._folded[ord(character)] = (
                    ord(character.lower()[0]) if character.isalnum() else 0
                )
            symbols = self._folded.take(points)
        in_word = symbols > 0
        if symbols.max(initial=0) < _UNSPACED_SCRIPT_RANGES[0]:
            return extract_words(symbols, in_word)
        spaced = in_word & (
            _UNSPACED_SCRIPT_RANGES.searchsorted(symbols, "right") % 2 == 0
        )
        joined = spaced[:-1] & spaced[1:]
        starts, lasts = (
            (in_word & ~np.insert(joined, at, False)).nonzero()[0]
            for at in (0, len(joined))
        )
        return HashedWords(
            segment_hashes(symbols[in_word], lasts + 1 - starts), starts, lasts + 1
        )
