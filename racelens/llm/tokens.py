"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces, and parts of them, whose ids one Python worker remembers; then it starts anew.
REMEMBERED_PIECES = 1_500_000
REMEMBERED_PARTS = 1_200_000
#: Longer pieces are not remembered.
LONGEST_REMEMBERED = 100

_WHITE_THEN_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: Where a byte-level tokenizer always splits: between a letter or digit and a mark or
#: line end, before a line end, and after a single line end.
_ONE_WORD = re.compile(r" ?\S+")
_PARTS = re.compile(r"(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])(?=[.,;:!?#$%&*\n])|(?<=[.,;:!?#$%&*])(?=\n)|(?<=\S\n)(?=\S)")


class TextEncoder:
    """Encodes texts to ids, adding no special tokens.

    The string of a special token in a text gives that token's id, as in a plain call of the
    tokenizer; with ``special_as_text`` it counts as ordinary text.

    A byte-level tokenizer never joins a space to the text before it, so a text can
    be cut in front of every space that follows a visible character and the pieces
    encoded on their own. Repeated pieces are looked up instead of encoded again.
    Other tokenizers get each text whole.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings.get("pre_tokenizer") or {}
        self._by_piece = (settings.get("normalizer") is None and splitter.get("type") == "ByteLevel"
                          and splitter.get("use_regex", True) and not splitter.get("add_prefix_space"))
        self._line_end = self._tokenizer.encode("\n", add_special_tokens=False).ids[0] if self._by_piece else None
        added = [x["content"] for x in settings.get("added_tokens") or [] if not (special_as_text and x.get("special"))]
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self._code, x.ids).tobytes() for x in found]

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one text; none for an empty text or null."""
        if not text:
            return np.empty(0, self.dtype)
        if not self._by_piece or self._added and self._added.search(text):
            return np.frombuffer(self._encoded([text])[0], self.dtype)
        if _WHITE_THEN_SPACE.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        known = self._known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        missing = [x for x in set(rest) if x not in known]
        start, *found = self._by_part([first, *(" " + x for x in missing)])
        known.update(zip(missing, found, strict=True))
        out = b"".join([start, *map(known.__getitem__, rest)])
        for piece in missing:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return np.frombuffer(out, self.dtype)

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """All words in one call, each on a line: a line end is always an id of its own."""
        if not words:
            return []
        found = self._tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids
        ids = array(self._code, found).tobytes()
        width = self.dtype.itemsize
        ends = (np.flatnonzero(np.frombuffer(ids, self.dtype) == self._line_end) * width).tolist()
        return [ids[a:b] for a, b in zip([0, *(x + width for x in ends)], [*ends, len(ids)], strict=True)]

    def _by_part(self, pieces: list[str]) -> list[bytes]:
        split, known = [_PARTS.split(x) for x in pieces], self._parts
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        missing = list({x for parts in split for x in parts if x not in known})
        words = [x for x in missing if _ONE_WORD.fullmatch(x)]
        known.update(zip(words, self._encoded_words(words), strict=True))
        others = [x for x in missing if x not in known]
        known.update(zip(others, self._encoded(others), strict=True))
        found = [b"".join([known[x] for x in parts]) for parts in split]
        for part in missing:
            if len(part) > LONGEST_REMEMBERED:
                del known[part]
        return found


@lru_cache(maxsize=4)
def encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
    return TextEncoder(path, special_as_text)
