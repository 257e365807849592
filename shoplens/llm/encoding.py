"""Token ids of texts, as the ``tokenizers`` library encodes them."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before they merge bytes within each piece. The classes
#: are letters, numbers and white space.
PIECES = r"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
ANY_PIECES = regex.compile(PIECES.format(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}")).findall
#: The same for texts of the first 256 characters, which Python's own engine splits faster.
LATIN_PIECES = re.compile(PIECES.format(L="A-Za-zªµºÀ-ÖØ-öø-ÿ", N="0-9²³¹¼-¾", S=r"\t-\r \x85\xa0")).findall
#: How byte-level vocabularies write a space.
SPACE = "Ġ"
#: Pieces whose ids one Python worker remembers (about 200 bytes each).
REMEMBERED_PIECES = 600_000
#: Characters of text whose pieces are looked up together.
TOGETHER = 1 << 20
#: New pieces that go through the library as one text.
JOINED_PIECES = 512


def _pieces(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return ANY_PIECES(text)
    return LATIN_PIECES(text)


class TextEncoder:
    """Encodes texts to packed little-endian ids, without adding special tokens.

    A byte-level tokenizer encodes each piece of a text on its own, so the ids of
    pieces seen before are remembered. Any other tokenizer, and texts that contain the
    string of a special token, go through the library whole.
    """

    def __init__(self, definition: str, ordinary: bool = False):
        """With ``ordinary``, a special token's string in a text is text like any other."""
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = ordinary
        parts = json.loads(definition)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        split = parts.get("pre_tokenizer") or {}
        by_piece = not parts.get("normalizer") and {k: split.get(k, True) for k in plain} == plain
        self._by_piece = by_piece
        added = [token["content"] for token in parts.get("added_tokens") or [] if not (ordinary and token["special"])]
        self._special = regex.compile("|".join(map(regex.escape, added))).search if added else lambda text: None
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self._tokenizer.get_vocab()
        self._opening = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._opening[[number for token, number in vocabulary.items() if token.startswith(SPACE)]] = True
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory that remembered pieces take, which a Python worker would keep for whatever it does next."""
        self._known = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. New pieces of many texts go through the library together."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > TOGETHER:
                yield from self._encoded(some)
                some, size = [], 0
        yield from self._encoded(some)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        by_piece = [self._by_piece and not self._special(text) for text in texts]
        pieces = [_pieces(text) if pieced else [] for text, pieced in zip(texts, by_piece)]
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        self._learn(set().union(*pieces).difference(self._known))
        return [b"".join(map(self._known.__getitem__, own)) if pieced else self._whole(text) for text, own, pieced in zip(texts, pieces, by_piece)]

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of new pieces.

        Most pieces are a space and a word. Many of those go through the library as one text, which it splits into the same
        pieces. Only the first id of each stands for a space, so those ids part them again. Where they do not, and for all
        other pieces, each goes through on its own.
        """
        spaced, alone = [], []
        for piece in pieces:
            (spaced if piece[0] == " " and not piece[1:].isspace() and len(piece) > 1 else alone).append(piece)
        width = self.dtype.itemsize
        for k in range(0, len(spaced), JOINED_PIECES):
            group = spaced[k : k + JOINED_PIECES]
            text = "".join(group)
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
            starts = np.flatnonzero(self._opening[ids])
            if len(starts) != len(group) or self._special(text):
                alone += group
                continue
            packed, bounds = ids.astype(self.dtype).tobytes(), [*(starts * width).tolist(), len(ids) * width]
            self._known.update(zip(group, map(packed.__getitem__, map(slice, bounds, bounds[1:]))))
        for piece, found in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self._known[piece] = np.array(found.ids, self.dtype).tobytes()


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str, ordinary: bool = False) -> TextEncoder:
    """One encoder per Python worker and tokenizer definition (the JSON text of its file)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its own core
    return TextEncoder(definition, ordinary)
