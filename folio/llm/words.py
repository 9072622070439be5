"""Words of many texts at once, as 64-bit hashes.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab to carriage return), with A-Z lowered.  All texts of
an Arrow batch are hashed together with a few array operations, so cost per
byte is a few nanoseconds whatever the number of texts.  Two different words
share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLOCK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


FOLDED, EXACT = _byte_codes(True), _byte_codes(False)
POWERS = np.full(BLOCK + 1, BASE, dtype=np.uint64)
POWERS[0] = 1
np.multiply.accumulate(POWERS, out=POWERS)
INVERSES = np.full(BLOCK + 1, INVERSE, dtype=np.uint64)
INVERSES[0] = 1
np.multiply.accumulate(INVERSES, out=INVERSES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more entry: the end).

    NULL counts as an empty text.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes outside ``gaps``; no run crosses from one text to the next."""
    inside = ~gaps[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    inner = bounds[1:-1]
    inner = inner[inner < len(raw)]
    first[inner] = inside[inner]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[inner[inner > 0] - 1] = inside[inner[inner > 0] - 1]
    return starts, np.flatnonzero(last) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes of each span; spans are sorted and do not overlap."""
    codes = FOLDED if fold else EXACT
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(int(np.searchsorted(ends, low + BLOCK, side="right")), done + 1)
        high = ends[upto - 1]
        if high - low > BLOCK:  # one very long word: hash its pieces, then their hashes
            cuts = np.arange(low, high, BLOCK)
            pieces = hash_spans(raw, cuts, np.minimum(cuts + BLOCK, high), fold)
            total = np.uint64(len(pieces))
            for piece in pieces:
                total = mix(np.array([total * BASE + piece]))[0]
            out[done] = total
            done += 1
            continue
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[raw[low:high]] * POWERS[:high - low], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((sums[b] - sums[a]) * INVERSES[a])
        done = upto
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry: the end)."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds)
    with np.errstate(over="ignore"):
        return hash_spans(raw, starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's bounds among them.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    counts = np.diff(bounds)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], kept)
    length = np.repeat(np.minimum(counts, size), kept)
    total = length.astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else total
            total = np.where(k < length, total * BASE + word, total)
        return mix(total), out_bounds


def positions(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each feature in the sorted ``known``, or ``len(known)``."""
    if not len(known):
        return np.zeros(features.shape, dtype=np.int64)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[known >> np.uint64(44)] = True
    out = np.full(features.shape, len(known), dtype=np.int64)
    hit = maybe[features >> np.uint64(44)]
    values = features[hit]
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    out[hit] = np.where(known[at] == values, at, len(known))
    return out
