"""Licence notices in documents, found by their rarest words.

Licence texts share most of their words, but each has a few that hardly occur in the others.  A
positional index lists where those rare words stand in each template.  A document's words are looked
up in it; the difference of both positions says where the template would begin.  Only where all rare
words of a template agree is there a candidate, which counts if the template's key phrases stand
there word for word.  SPDX declarations are found the same way and name their licences themselves.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tavola.llm.work import text_batches

#: Bytes as they count in words: A-Z in lower case; other ASCII than letters and digits parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

#: Phrases whose every occurrence is reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by SPDX identifier; key phrases, which must stand in place, are in brackets.
NOTICES = {
    "AGPL-3.0": [
        "under the [gnu affero general public license version 3]",
        "terms of the [gnu affero general public license as published by] the free software foundation either [version 3]",
    ],
    "Apache-2.0": [
        "under the [apache license version 2 0]",
        "licensed under the [apache license version 2 0] the license you may not use this file except in compliance with the license",
    ],
    "BSD-3-Clause": [
        "[redistribution and use in source and binary forms] with or without modification are permitted provided that the following conditions are met",
        "[neither the name of] the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "BSL-1.0": ["distributed under the [boost software license version 1 0]"],
    "CC-BY-4.0": ["licensed under [cc by 4 0]", "licensed under a [creative commons attribution 4 0] international license"],
    "CC-BY-NC-4.0": ["licensed under [cc by nc 4 0]", "licensed under a [creative commons attribution noncommercial 4 0] international license"],
    "CC-BY-SA-4.0": ["licensed under [cc by sa 4 0]", "licensed under a [creative commons attribution sharealike 4 0] international license"],
    "CC0-1.0": ["under the [creative commons cc0 1 0 universal]", "licensed under [cc0 1 0]"],
    "EPL-2.0": ["under the terms of the [eclipse public license 2 0]", "under the terms of the [eclipse public license v 2 0]"],
    "GPL-2.0": ["under the gnu [general public license version 2]", "terms of the gnu [general public license as published by] the free software foundation either [version 2]"],
    "GPL-3.0": ["under the gnu [general public license version 3]", "terms of the gnu [general public license as published by] the free software foundation either [version 3]"],
    "ISC": ["[permission to use copy modify and or distribute] this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": [
        "under the [gnu lesser general public license version 2 1]",
        "terms of the [gnu lesser general public license as published by] the free software foundation either [version 2 1]",
    ],
    "LGPL-3.0": [
        "under the [gnu lesser general public license version 3]",
        "terms of the [gnu lesser general public license as published by] the free software foundation either [version 3]",
    ],
    "MIT": ["[permission is hereby granted free of charge] to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["subject to the terms of the [mozilla public license v 2 0]", "under the [mozilla public license version 2 0]"],
    "Unlicense": ["[this is free and unencumbered software released into the public domain]"],
    "Zlib": ["[this software is provided as is without any express or implied warranty in no event will the authors be held liable]"],
}
#: Words that make a general notice one of another licence when they stand before its key phrase.
OTHER_LICENCE = {"GPL-2.0": ("lesser", "library", "affero"), "GPL-3.0": ("lesser", "library", "affero")}

#: What stands before an expression of SPDX identifiers, and identifiers known beside those of the notices.
DECLARATION = "spdx license identifier"
IDENTIFIERS = ("0BSD", "Artistic-2.0", "BSD-2-Clause", "EUPL-1.2", "LGPL-2.0", "MIT-0", "MS-PL", "OFL-1.1", "PostgreSQL", "Python-2.0", "WTFPL")


def words(text: str | None) -> list[bytes]:
    """A document's words: letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclass
class Template:
    label: str
    words: list[bytes]
    #: Places and words of the phrases that must match.
    keys: list[tuple[int, list[bytes]]] = field(default_factory=list)
    base: bool = False
    #: Words that must not stand before the first key phrase.
    unless_after: tuple[bytes, ...] = ()

    @classmethod
    def parse(cls, label: str, notice: str, base: bool = False) -> Template:
        template = cls(label, words(notice), base=base)
        at = 0
        for i, part in enumerate(notice.replace("]", "[").split("[")):
            phrase = words(part)
            if i % 2:
                template.keys.append((at, phrase))
            at += len(phrase)
        return template

    def stands(self, found: list[bytes], start: int) -> bool:
        """Whether all key phrases are in place if the template begins at word ``start``."""
        first = start + self.keys[0][0]
        return first >= 0 and found[max(0, first - 1) : first] not in [[word] for word in self.unless_after] and all(
            found[start + at : start + at + len(phrase)] == phrase for at, phrase in self.keys
        )


class RareWordIndex:
    """Positions of each template's ``rare`` rarest words."""

    def __init__(self, templates: list[Template], rare: int = 3):
        self.templates = templates
        texts_with = Counter(word for template in templates for word in set(template.words))
        self.words: set[bytes] = set()
        #: For each template its rare words, rarest first, with their places.
        self.postings: list[list[tuple[bytes, int]]] = []
        for template in templates:
            # Rare words of key phrases only: any true match must hold them.
            places = [at + i for at, phrase in template.keys for i in range(len(phrase))]
            idf = {at: math.log(len(templates) / texts_with[template.words[at]]) for at in places}
            rarest = sorted(places, key=lambda at: (-idf[at], at))[:rare]
            self.postings.append([(template.words[at], at) for at in rarest])
            self.words.update(template.words[at] for at in rarest)

    def matches(self, found: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Every verified template with the word where it begins and the share of its words in place."""
        places: dict[bytes, list[int]] = defaultdict(list)
        if not self.words.isdisjoint(found):
            for place, word in enumerate(found):
                if word in self.words:
                    places[word].append(place)
        for template, postings in zip(self.templates, self.postings):
            if not all(word in places for word, _ in postings):
                continue
            # All rare words must agree on where the template begins.
            for start in sorted(set.intersection(*({place - at for place in places[word]} for word, at in postings))):
                # A notice may be cut at either end, never within its key phrases.
                if template.stands(found, start):
                    inside = range(max(0, -start), min(len(template.words), len(found) - start))
                    yield template, start, sum(found[start + i] == template.words[i] for i in inside) / len(template.words)


class Identifiers:
    """SPDX identifiers by their words."""

    def __init__(self, names: Iterable[str]):
        self.names = {tuple(words(name)): name for name in names}
        self.longest = max(map(len, self.names))

    def declared(self, found: list[bytes], at: int) -> Iterator[str]:
        """The identifiers of an expression at word ``at``, such as ``(MIT OR GPL-2.0-or-later)``."""
        while True:
            length = next((n for n in range(self.longest, 0, -1) if tuple(found[at : at + n]) in self.names), 0)
            if not length:
                return
            yield self.names[tuple(found[at : at + length])]
            at += length
            for suffix in ([b"only"], [b"or", b"later"]):
                if found[at : at + len(suffix)] == suffix:
                    at += len(suffix)
            if found[at : at + 1] not in ([b"or"], [b"and"]):
                return
            at += 1


def licence_index() -> RareWordIndex:
    base = [Template.parse(label, f"[{phrase}]", base=True) for phrase, label in BASE_PHRASES.items()]
    notices = [Template.parse(label, notice) for label, notices in NOTICES.items() for notice in notices]
    for notice in notices:
        notice.unless_after = tuple(word.encode() for word in OTHER_LICENCE.get(notice.label, ()))
    return RareWordIndex([*base, *notices, Template.parse(DECLARATION, f"[{DECLARATION}]")])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``; a null text has no words.  Returns, for each row, ``n_words``,
    ``n_base`` (occurrences of the base phrases), ``first_word`` and ``last_word`` (where the first and
    last of them begin, from 0; null without any), ``base_labels``, ``labels`` (with the SPDX
    identifiers of notices and SPDX declarations; both sorted and joined by commas, empty without any), ``score`` (the best
    share of a template's words in place, 0 to 1) and ``places`` (label and first word of every match).
    Repeated rows are scanned each; an empty table gives no rows.
    """
    text_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, identifiers = licence_index(), Identifiers([*NOTICES, *IDENTIFIERS])
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                matches = []
                for template, start, share in index.matches(found):
                    declared = template.label == DECLARATION
                    labels = identifiers.declared(found, start + len(template.words)) if declared else [template.label]
                    matches += [(label, start, share, template.base) for label in labels]
                base = [start for _, start, _, is_base in matches if is_base]
                rows.append({
                    "doc_id": doc, "n_words": len(found), "n_base": len(base), "first_word": min(base, default=None),
                    "last_word": max(base, default=None),
                    "base_labels": ",".join(sorted({label for label, _, _, is_base in matches if is_base})),
                    "labels": ",".join(sorted({label for label, *_ in matches})),
                    "score": max((share for _, _, share, _ in matches), default=0.0),
                    "places": [{"label": label, "word": start} for label, start, *_ in matches],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    kind = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, places array<struct<label: string, word: long>>",
    )
