"""Token ids of whole texts.

A byte-level BPE never merges across the blank before a word, so a text can be cut there and each
distinct word encoded once.  Words repeat, so most of a text is read from a dictionary instead of
being merged again; the ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: A blank followed by more white space (or the end) belongs to the token before it.
_LONG_GAP = re.compile(r" (?=\s|$)")
_WORD_GAP = re.compile(r" (?=\S)")
#: A single line end between two words is a token of its own.
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
#: Longer words, such as whole lines of a script without blanks, seldom come again.
_LONGEST_KEPT = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (by default the folder TOKENIZER_DIR names).

    Read where the job is planned and sent along with it, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others take the letters from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Ids (as little-endian bytes) of words after a ``blank`` or at the start of a line, filled on demand."""

    LETTERS = _byte_letters()

    def __init__(self, tokenizer: Tokenizer, blank: str, code: str, limit: int, line_start: _Words | None = None):
        super().__init__()
        self.tokenizer, self.blank, self.code, self.limit = tokenizer, blank, code, limit
        self.line_start = self if line_start is None else line_start
        self.marks = {mark: self.whole(mark) for mark in ".,"}
        self.line_end = self.whole("\n")

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        stem, mark = word[:-1], word[-1:]
        if mark in self.marks and stem.isalpha() and max(stem) < "ɐ":
            ids = self[stem] + self.marks[mark]
        elif word.isalpha() and max(word) < "ɐ":
            letters = f"{self.blank}{word}".encode().decode("latin-1").translate(self.LETTERS)
            ids = self.pack([token.id for token in self.tokenizer.model.tokenize(letters)])
        else:
            lines = _LINE_END.split(word) if "\n" in word else [word]
            if len(lines) > 1:
                # Such runs of words seldom come again.
                return self.line_end.join([self[lines[0]], *map(self.line_start.__getitem__, lines[1:])])
            ids = self.whole(f"{self.blank}{word}")
        if len(word) > _LONGEST_KEPT:
            return ids
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer whose file text is ``spec``.

    Control strings such as an end-of-text mark are ordinary text when a document spells them, or, with
    ``control_strings``, the ids they stand for.  ``limit`` bounds the words remembered, and so the memory.
    """

    def __init__(self, spec: str, limit: int = 800_000, control_strings: bool = False):
        parts = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = not control_strings
        controls = [re.escape(token["content"]) for token in parts.get("added_tokens") or [] if control_strings or not token["special"]]
        #: Strings that are a token of their own wherever they stand, also within a word or across blanks.
        self.control = re.compile("|".join(controls)) if controls else None
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not parts.get("normalizer")
        )
        code = "H" if self.dtype.itemsize == 2 else "I"
        self.line_start = _Words(self.tokenizer, "", code, limit // 4)
        self.words = _Words(self.tokenizer, " ", code, limit, self.line_start)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text; none for a null text."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.by_word or self.control and self.control.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        words = _WORD_GAP.split(text) if _LONG_GAP.search(text) else text.split(" ")
        first = self.line_start[words[0]] if words[0] else b""
        return np.frombuffer(first + b"".join(map(self.words.__getitem__, islice(words, 1, None))), self.dtype)


@lru_cache(maxsize=2)
def text_encoder(spec: str, control_strings: bool = False) -> TextEncoder:
    """The encoder of this worker process: its words serve all tasks that the process runs."""
    return TextEncoder(spec, control_strings=control_strings)
