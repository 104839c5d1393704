"""Token ids of whole texts, computed inside Spark tasks with the ``tokenizers`` library.

Byte-pair encoding never merges across the places where the tokenizer splits a
text, so a word's ids do not depend on its neighbours.  Texts are cut at such places: around
words of Latin letters, marks and white space.  Each Python worker keeps the ids of the pieces that it
has met and asks the library only for new ones.  When the cache is full, only the latest
pieces stay, which changes speed, never ids.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np

CACHED_WORDS = 300_000  # at about 150 bytes; as many older ones stay, in every worker, busy or idle
LONGEST_CACHED = 64  # characters; text without white space can be of any length
ID_TYPE = np.dtype("<u4")

_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", "!-&(-/:-@[-`{-~"  # marks without the apostrophe, which can start "'s"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # as tokenizers see it; \s has more
_WORD = re.compile(f" ?[{_LETTERS}]+")


def _pieces(blank: str) -> str:
    """Pattern of what any tokenizer here splits off: words, marks, and else all up to the next white space.

    A word or marks count only before characters that surely end them.  ``blank`` matches one before a piece.
    """
    return (
        rf"{blank}[{_LETTERS}]++(?![^\t\n\r -&(-~])|{blank}[{_MARKS}]++(?![^\t\n\r 0-9{_LETTERS}])|{blank}[^{_SPACE}]++"
    )


# Where white space has ids, the last of several blanks belongs to the next word.
_SPACED = re.compile(rf"{_pieces(' ?')}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_UNSPACED = re.compile(_pieces(""))
_id_bytes = struct.Struct("<I").pack
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible."""
    letters = {byte: chr(byte) for byte in _SHOWN}
    for byte in range(256):
        letters.setdefault(byte, chr(256 + len(letters) - len(_SHOWN)))
    return [letters[byte] for byte in range(256)]


class _Words(dict):
    """Piece of a text -> bytes of its ids; asks the tokenizer for those it has not met."""

    def __init__(self, encode, piece):
        super().__init__()
        self.encode, self.piece = encode, piece
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_CACHED:
            return self.encode(word)
        ids = self.older.get(word)
        if ids is None:
            ids = self.piece(word) if _WORD.fullmatch(word) else self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, special tokens as plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.split = self.tokenizer.model.tokenize
        # A tokenizer with a normalizer here drops white space; the other keeps a blank with its word.
        self.drops_space = self.tokenizer.normalizer is not None
        self.letters = _byte_letters()
        self.cut = (_UNSPACED if self.drops_space else _SPACED).findall
        self.later = _Words(self._whole, self._piece)  # kept for later texts

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=ID_TYPE).tobytes()

    def _piece(self, word: str) -> bytes:
        """Ids of letters that the tokenizer would not split; skips its splitting step."""
        lettered = word.lower() if self.drops_space else word
        if lettered.isascii():  # letters stand for themselves
            lettered = lettered.replace(" ", self.letters[32])
        else:
            lettered = lettered.encode().decode("latin-1").translate(self.letters)
        return b"".join([_id_bytes(token.id) for token in self.split(lettered)])

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as bytes; a missing text has none."""
        if not text:
            return b""
        return b"".join(map(self.later.__getitem__, self.cut(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
