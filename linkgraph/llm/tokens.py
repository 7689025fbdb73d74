"""Token IDs of whole texts, for use inside Spark tasks.

Byte-level BPE never merges across a single space before a word, nor across a
single line break, so a text's IDs are the IDs of its words in order.  Words
recur, so each worker keeps the IDs of words it has seen and calls the tokenizer
only for new ones.  Texts with longer runs of white space are encoded whole,
as such a run can be one token.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array

#: White space of three characters, or of two at the end: such a run may be one token.
_LONG_SPACE = re.compile(r"\s\s(?:\s|$)")
#: A text without any of these has no two white-space characters in a row.
_SPACE_SIGNS = ["  ", "\n\n", " \n", "\n "] + [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
#: Words whose IDs a worker keeps, about 150 MB at most; then it starts anew.
WORDS_KEPT = 800_000
_MARKS = string.punctuation
#: The character that stands for each byte in the vocabulary: printable ones for
#: themselves, the others in order from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(0x100, 0x200), strict=False))


class _WordIds(dict):
    """IDs of words as little-endian uint32 bytes, filled on demand.

    A word of Latin letters is one unit of the vocabulary's merges and goes
    straight to the model; marks after it are a unit of their own.
    """

    def __init__(self, tokenizer, before: str, marks: _WordIds | None = None) -> None:
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.before_ascii = before.translate(_BYTE_NAMES)
        self.marks = self if marks is None else marks

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters != word and letters.isalpha():
            ids = self[letters] + self.marks[word[len(letters) :]]
        elif word.isalpha() and word.isascii():
            ids = ids_as_bytes([token.id for token in self.model.tokenize(self.before_ascii + word)])
        elif word.isalpha() and max(word) < "\u0250":
            unit = (self.before + word).encode().decode("latin-1").translate(_BYTE_NAMES)
            ids = ids_as_bytes([token.id for token in self.model.tokenize(unit)])
        else:
            ids = ids_as_bytes(self.tokenizer.encode(self.before + word, add_special_tokens=False).ids)
        if len(word) <= 24:
            self[word] = ids
        return ids


def ids_as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file of the byte-level BPE kind.

    The IDs are those of ``Tokenizer.encode`` without added special tokens: where the
    name of a special token stands in a text, it becomes that token.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.at_start = _WordIds(self.tokenizer, "")
        self.after_space = _WordIds(self.tokenizer, " ", self.at_start)
        self.line_break = self.at_start["\n"]

    def encode(self, text: str | None) -> bytes:
        """The IDs of ``text`` as little-endian uint32 bytes; none for NULL."""
        if not text:
            return b""
        long_space = any(map(text.__contains__, _SPACE_SIGNS)) and _LONG_SPACE.search(text)
        if long_space or any(map(text.__contains__, self.special)):
            return ids_as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.after_space) + len(self.at_start) > WORDS_KEPT:
            self.after_space.clear()
            self.at_start.clear()
        parts = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            parts.append(self.line_break)
            if first:
                parts.append(self.at_start[first])
            parts.extend(map(self.after_space.__getitem__, rest))
        return b"".join(parts[1:])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
