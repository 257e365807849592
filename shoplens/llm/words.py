"""Words of many texts at once: spans, hashes and shingles as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes of text worked on at once, each of which takes about 50 bytes meanwhile; a longer text is worked on alone.
CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5
STEM_BYTES = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(max(0, n - 1), _STEP, np.uint64)]).cumprod(dtype=np.uint64)


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: which text each is of (ascending), its 64-bit hash and that of its first ``STEM_BYTES`` bytes."""

    texts: int
    of: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 (null: empty), in lists of about ``CHUNK_BYTES``."""
    part, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(data) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


def words(texts: list[bytes], cut_punctuation: bool = False) -> Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of each text, A-Z lower-cased.

    With ``cut_punctuation``, any ASCII character but letters and digits parts words too.
    """
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inner = ~(_PUNCTUATION if cut_punctuation else _SPACE)[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inner]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(len(texts), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[data[inner]] * _powers(int(lengths.max()))[place]
    hashes, stems = (scatter(np.add.reduceat(part, firsts)) for part in (codes, np.where(place < STEM_BYTES, codes, 0)))
    bounds = np.cumsum([len(text) + 1 for text in texts])
    return Words(len(texts), np.searchsorted(bounds, starts, "right"), hashes, stems)


def window_codes(found: Words, n: int) -> np.ndarray:
    """A hash of the n words from each word on; right only where the text still has n words."""
    codes = np.zeros(len(found.hashes), np.uint64)
    for k, factor in enumerate(_powers(n + 1)[1:]):
        codes[: max(0, len(codes) - k)] += found.hashes[k:] * factor
    return scatter(codes)


def shingles(found: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles: which text each is of and its hash, ascending by both.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.bincount(found.of, minlength=found.texts)
    firsts = np.cumsum(counts) - counts
    size = len(found.hashes)
    whole = np.arange(size) + n <= (firsts + counts)[found.of]
    of, hashes = found.of[whole], window_codes(found, n)[whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        factors = _powers(n + 1)[1:]
        sums = [scatter((found.hashes[firsts[t] : firsts[t] + counts[t]] * factors[: counts[t]]).sum(keepdims=True) + np.uint64(counts[t])) for t in short]
        of, hashes = np.concatenate([of, short]), np.concatenate([hashes, *sums])
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]
