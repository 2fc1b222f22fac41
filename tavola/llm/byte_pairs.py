"""Byte-level BPE by prefixes: encoding, decoding and re-encoding after edits.

Two neighbouring tokens are valid if merging their joined bytes gives the same two tokens again, and a
token sequence is the encoding of its bytes exactly if all neighbours are valid.  Hence every prefix of
a piece of text has one valid last token, and it depends only on the last tokens of shorter prefixes.
A table of them gives the encoding from the end backwards, grows with the text without changing, and
after an edit differs only near it.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.work import text_batches

#: The split pattern that belongs to the vocabulary: each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match always starts at a blank before anything but white space, whatever stands around it.
_WORD_GAP = re.compile(r" (?=\S)")
_LONG_GAP = re.compile(r" (?=\s|$)")
#: Longer words seldom come again.
_LONGEST_KEPT = 100


class _Words(dict):
    """What is known of words; ``find`` works out the others."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        return self.find(word)


class BytePairs:
    """A vocabulary of byte strings by rank, read from the text of a rank file.

    A lower rank merges first.  ``limit`` bounds the words and the token pairs remembered.
    """

    def __init__(self, file: str, pattern: str = SPLIT, limit: int = 400_000):
        entries = [line.split() for line in file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(word): int(rank) for word, rank in entries}
        self.tokens = {rank: word for word, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split, self.limit = regex.compile(pattern), limit
        self._keeps_words = pattern == SPLIT
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._bytes = np.empty(max(self.tokens) + 1, object)
        self._bytes[list(self.tokens)] = list(self.tokens.values())
        self._valid: dict[tuple[int, int], bool] = {}
        self._words = _Words(self._word)

    @cached_property
    def _usable(self) -> dict[bytes, int]:
        """The tokens that merging can give.  Only encoding needs them."""
        return {word: rank for word, rank in self.ranks.items() if self.parts(rank)}

    @cached_property
    def endings(self) -> Automaton:
        found = Automaton()
        for word, rank in self._usable.items():
            found.add_word(word.decode("latin-1"), (len(word), rank))
        found.make_automaton()
        return found

    @cached_property
    def _shorter(self) -> dict[int, int | None]:
        """For each token the longest one that it begins with."""
        usable = self._usable
        return {
            rank: next((usable[word[:end]] for end in range(len(word) - 1, 0, -1) if word[:end] in usable), None)
            for word, rank in usable.items()
        }

    def _made_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``: itself twice for a single byte, and None
        if merging the token's bytes never gives the token."""
        word = self.tokens[token]
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            if joined[at] == np.inf:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[-1]]

    def parts(self, token: int) -> tuple[int, int] | None:
        if token not in self._parts:
            self._parts[token] = self._made_of(token)
        return self._parts[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges beside the gap, latest first: no token across it may have come earlier."""
        ranks, tokens, earlier_than = self.ranks, self.tokens, np.inf
        while True:
            if ranks.get(tokens[left] + tokens[right], np.inf) < earlier_than:
                return False
            single_left, single_right = len(tokens[left]) == 1, len(tokens[right]) == 1
            if single_left and single_right:
                return True
            if single_left or not single_right and right >= left:
                # Of equal ranks the leftmost merges first, so a tie goes to the token across the gap.
                earlier_than, right = right + 1, self.parts(right)[0]
            else:
                earlier_than, left = left, self.parts(left)[1]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``.  ``known`` holds those of its beginning."""
        last = list(known or [])
        valid, done = self._valid, len(last)
        # A token that ends past the known part starts here at the earliest.
        begin = max(0, done + 1 - self.longest)
        for end, (length, token) in self.endings.iter(piece.decode("latin-1"), begin):
            if end < done:
                continue
            if length <= end:
                pair = last[end - length], token
                fits = valid.get(pair)
                if not (self._apart(pair) if fits is None else fits):
                    continue
            last.append(token)
            done += 1
        if done < len(piece):
            raise ValueError(f"no token of the vocabulary ends {piece[: done + 1]!r}")
        return last

    def edited_last_tokens(self, piece: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``piece`` and its table after ``new`` has replaced the bytes from ``start`` to ``stop``.

        Past the edit, the old table holds again once as many entries in a row agree as the longest
        token has bytes, since an entry depends on no others.
        """
        edited, table = piece[:start] + new + piece[stop:], last[:start]
        shift, end = len(piece) - len(edited), start + len(new)
        while len(table) < len(edited):
            end = min(end + self.longest, len(edited))
            table = self.last_tokens(edited[:end], table)
            if end - self.longest >= start + len(new) and table[end - self.longest :] == last[end - self.longest + shift : end + shift]:
                table += last[end + shift :]
        return edited, table

    def _apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the two tokens side by side; remembered, since few pairs make up most texts."""
        if len(self._valid) >= self.limit:
            self._valid.clear()
        fits = self._valid[pair] = self._stay_apart(*pair)
        return fits

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; one that is a token itself stays whole.

        Long pieces are encoded by their table, since their search would copy them for each token.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids = self._searched_ids(piece) if len(piece) <= _LONGEST_KEPT else None
        if ids is None:
            last, end, ids = self.last_tokens(piece), len(piece), []
            while end:
                ids.append(last[end - 1])
                end -= len(self.tokens[ids[-1]])
            ids.reverse()
        return ids

    def _searched_ids(self, piece: bytes) -> list[int] | None:
        """The encoding of a short piece without its table; None if the search ends before the piece.

        The longest token is taken each time, and a shorter one where it may not follow the one before.
        Where none may, the one before gives way: no other way leads through that place, since the last
        token of a prefix is unique.  Neighbours that are all valid are the encoding.
        """
        text, valid, size = piece.decode("latin-1"), self._valid, len(piece)
        ids, start, dead = [], 0, set()
        ahead = self.endings.iter_long(text)
        while start < size:
            at, (length, token) = next(ahead, (-1, (1, None)))
            if at + 1 != start + length:
                return None
            changed = False
            while token is not None:
                if start + length not in dead:
                    if not ids:
                        break
                    pair = ids[-1], token
                    fits = valid.get(pair)
                    if self._apart(pair) if fits is None else fits:
                        break
                changed, token = True, self._shorter.get(token)
                while token is None and ids:
                    dead.add(start)
                    token = ids.pop()
                    start -= len(self.tokens[token])
                    token = self._shorter.get(token)
                length = len(self.tokens[token]) if token is not None else 0
            if token is None:
                return None
            ids.append(token)
            start += length
            if changed and start < size:
                ahead = self.endings.iter_long(text, start)
        return ids

    def _word(self, word: str) -> bytes:
        words, found = self._words, []
        # The pattern keeps a run of letters and the blank before it together.
        whole = self._keeps_words and word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha())
        for piece in [word] if whole else self.split.findall(word):
            # A piece is often a known word: the same one without the comma behind it.
            known = words.get(piece)
            found.append(array("i", self.piece_ids(piece.encode())).tobytes() if known is None else known)
        ids = b"".join(found)
        if len(word) <= _LONGEST_KEPT:
            if len(words) >= self.limit:
                words.clear()
            words[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text; none for a null text."""
        if not text:
            return np.empty(0, "<i4")
        # Every word but the first keeps the blank before it.
        words = _WORD_GAP.split(text) if _LONG_GAP.search(text) else text.split(" ")
        words[1:] = map(" ".__add__, words[1:])
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._bytes[ids].tolist())

    def reencode(self, ids: np.ndarray, text: str | None) -> np.ndarray:
        """Ids of ``text``, which is an edited version of the text of ``ids``.

        Only the words between the common beginning and the common end are encoded again.
        """
        old, new = (np.frombuffer(x, np.uint8) for x in (self.decode(ids), (text or "").encode()))
        shared = min(len(old), len(new))
        differ = np.flatnonzero(old[:shared] != new[:shared])
        head = int(differ[0]) if len(differ) else shared
        differ = np.flatnonzero(old[::-1][: shared - head] != new[::-1][: shared - head])
        tail = int(differ[0]) if len(differ) else shared - head
        raw = new.tobytes()
        # Bytes above 127 may belong to white space, so only a blank before other letters is a cut.
        cuts = np.array([m.start() for m in re.finditer(rb" (?=[!-~])", raw)], np.int64)
        before, after = cuts[cuts + 1 < head], cuts[cuts >= len(new) - tail]
        if not len(before) and not len(after):
            return self.encode(text)
        start, stop = int(before[-1]) if len(before) else 0, int(after[0]) if len(after) else len(new)
        ends = np.cumsum([0, *(len(self.tokens[i]) for i in ids.tolist())])
        kept = np.searchsorted(ends, start), np.searchsorted(ends, stop + len(old) - len(new))
        return np.concatenate([ids[: kept[0]], self.encode(raw[start:stop].decode()), ids[kept[1] :]]).astype("<i4")


@lru_cache(maxsize=2)
def byte_pairs(file: str) -> BytePairs:
    """The vocabulary of this worker process: its words serve all tasks that the process runs."""
    return BytePairs(file)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<i4"), *rows]), pa.int32()))


def _arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; none for a null."""
    for row in lists:
        yield np.empty(0, "<i4") if row.values is None else row.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)


def _added(rows: DataFrame, column: str, kind: str, made: Callable[..., pa.Array]) -> DataFrame:
    """``rows`` with one more column that ``made`` computes from the others, batch by batch."""
    text_batches(rows.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            yield pa.record_batch([keys, made(*batch.columns[1:])], names=["doc_id", column])

    return rows.mapInArrow(add, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {column} {kind}")


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole ``text``.

    ``ranks`` is the text of a rank file.  A null or empty text has no ids.  Every row is encoded by
    itself: repeated rows and null ids stay, and an empty table gives an empty one.
    """
    return _added(documents.select("doc_id", "text"), "ids", "array<int>",
                  lambda texts: _lists([byte_pairs(ranks).encode(text) for text in texts.to_pylist()]))


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``bytes``, the bytes that each row's ``ids`` stand for; none for null ids."""
    return _added(tokens.select("doc_id", "ids"), "bytes", "binary",
                  lambda ids: pa.array([byte_pairs(ranks).decode(row) for row in _arrays(ids)], pa.binary()))


def reencode_texts(tokens: DataFrame, documents: DataFrame, ranks: str) -> DataFrame:
    """``encode_texts`` of changed documents whose earlier ids are in ``tokens``.

    Words away from an edit keep their ids without being encoded again.  A document without earlier
    ids is encoded whole; one that is in ``tokens`` alone has gone.  ``doc_id`` is unique in ``tokens``.
    """
    both = documents.select("doc_id", "text").join(tokens.select("doc_id", "ids"), "doc_id", "left")
    return _added(both, "ids", "array<int>", lambda texts, ids: _lists(
        [byte_pairs(ranks).reencode(row, text) for text, row in zip(texts.to_pylist(), _arrays(ids))]))


def round_trip_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document the number and a digest of its ids, and a digest of the bytes they decode to."""
    tokens = encode_texts(documents, ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [byte_pairs(ranks).decode(row) for row in _arrays(batch.column("ids"))]
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    both = tokens.mapInArrow(decoded, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, bytes binary")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
