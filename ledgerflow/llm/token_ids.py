"""Token ids of whole texts from a tokenizer file, encoded piece by piece.

A tokenizer splits a text into pieces (about a word each) and encodes every
piece on its own.  Most pieces recur, so their ids are kept and each distinct
piece is encoded once per worker.  Texts with characters beyond Latin-1, or
with control characters or marks that the normalizer might change, go through
the tokenizer as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u4")

# Pieces of a Latin-1 text as the two supported kinds of files split them.
LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
NUMBER = "0-9²³¹¼-¾"
ENDINGS = "'(?:[stmd]|re|ve|ll)"
SPACED_PIECES = rf" ?[{LETTER}]+| ?[{NUMBER}]+|{ENDINGS}| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+"
BARE_PIECES = rf"[{LETTER}]+|[{NUMBER}]|{ENDINGS}|[^\s{LETTER}{NUMBER}]+"
UNUSUAL = re.compile("[^\n\t\r\x20-\x7e¡-¬®-ÿ]")

# Memory for the ids of known pieces, and what a dictionary entry takes beside its contents.
KEPT_BYTES = 40 << 20
ENTRY_BYTES = 170


def default_folder() -> str:
    """The folder named by the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is printable, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(free)) for byte in range(256)}


class PieceIds(dict):
    """Ids of a piece as little-endian 32-bit bytes; encoded when first asked for."""

    def __init__(self, model):
        super().__init__()
        self._tokenize = model.tokenize
        self._visible = _visible_bytes()
        self._room = KEPT_BYTES

    def __missing__(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isalnum()  # such bytes stand for themselves
        visible = piece if plain else "".join(map(self._visible.__getitem__, piece.encode()))
        tokens = self._tokenize(visible)
        ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if self._room > 0:  # common pieces come early; the rest is encoded again
            self[piece] = ids
            self._room -= ENTRY_BYTES + len(piece) + len(ids)
        return ids


class TextEncoder:
    """Encodes texts to the ids that the tokenizer itself gives, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, kind = spec["pre_tokenizer"], spec["model"]["type"]
        self._pieces = None
        self._lower = bool(spec["normalizer"])
        if kind == "BPE" and split["type"] == "ByteLevel" and not spec["normalizer"]:
            self._pieces = re.compile(SPACED_PIECES).findall
        elif kind == "BPE" and split["type"] == "Sequence" and "Lowercase" in str(spec["normalizer"]):
            self._pieces = re.compile(BARE_PIECES).findall
        self._ids = PieceIds(self._tokenizer.model)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit bytes; none for NULL."""
        if not text:
            return b""
        if self._pieces is None or "<|" in text or UNUSUAL.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=ID_TYPE).tobytes()
        return b"".join(map(self._ids.__getitem__, self._pieces(text.lower() if self._lower else text)))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once per worker."""
    return TextEncoder(path)
