"""Language identification with a string kernel.

Two texts are alike when the same letter sequences occur in both: the kernel counts the distinct
n-grams of one to three characters that they share (the blended spectrum, presence only), divided by
the geometric mean of how many each has.  A ridge regression per language separates it from the
rest.  The Nyström method expresses every text by its kernel values to a few landmark texts, so a
batch of texts is scored with two matrix products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.work import text_batches

UNDETERMINED = "und"
LONGEST_GRAM = 3
LETTER_BITS, SLOT_BITS = 12, 17
#: An odd multiplier that spreads n-gram codes over the slots (2^64 divided by the golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)
CHARS_AT_ONCE = 1 << 20


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * SPREAD) >> np.uint64(64 - SLOT_BITS)


class Grams:
    """The n-grams that texts are described by: those found in most of the given texts."""

    def __init__(self, texts: list[str], most: int):
        letters = Counter(c for text in texts for c in set(text.lower()) if c.isalpha())
        self.letters = np.zeros(0x110000, np.uint16)
        for i, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[: (1 << LETTER_BITS) - 1]):
            self.letters[ord(letter)] = i + 1
        found, texts_with = np.unique(np.concatenate([np.unique(np.concatenate(list(self.codes(t)))) for t in texts]), return_counts=True)
        found = found[np.lexsort((found, -texts_with))][:most]
        # Of n-grams that fall into one slot, the commonest stays.
        _, first = np.unique(_slots(found), return_index=True)
        found = found[np.sort(first)]
        self.size = len(found)
        self.code_at, self.gram_at = np.full(1 << SLOT_BITS, ~np.uint64(0)), np.zeros(1 << SLOT_BITS, np.int32)
        self.code_at[_slots(found)], self.gram_at[_slots(found)] = found, np.arange(self.size)

    def codes(self, text: str) -> Iterator[np.ndarray]:
        """Codes of all n-grams of the whole text, piece by piece.  All but letters count as blanks."""
        text = f" {text.lower()} "
        for at in range(0, len(text), CHARS_AT_ONCE):
            # Pieces overlap, so that no n-gram is cut.
            points = np.frombuffer(text[at : at + CHARS_AT_ONCE + LONGEST_GRAM - 1].encode("utf-32-le", "replace"), np.uint32)
            code = symbols = self.letters[points].astype(np.uint64)
            yield code
            for n in range(1, LONGEST_GRAM):
                code = code[:-1] << np.uint64(LETTER_BITS) | symbols[n:]
                yield code | np.uint64(n << LETTER_BITS * LONGEST_GRAM)

    def presence(self, texts: list[str]) -> np.ndarray:
        """A row per text: 1 for each n-gram that it holds."""
        rows = np.zeros((len(texts), self.size), np.float32)
        for row, text in zip(rows, texts):
            for codes in self.codes(text):
                slots = _slots(codes)
                row[self.gram_at[slots[self.code_at[slots] == codes]]] = 1
        return rows


@dataclass
class LanguageModel:
    """One ridge regression per language over kernel values to the landmarks."""

    grams: Grams | None
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and a score from 0 to 1 (over 0.5: more it than the rest)."""
        best, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        # Without a letter there is nothing to judge.
        judged = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if self.languages else []
        for at in range(0, len(judged), 64):
            rows = judged[at : at + 64]
            claims = kernel(self.grams.presence([texts[i] for i in rows]), self.landmarks) @ self.weights
            for i, top, claim in zip(rows, claims.argmax(1), claims.max(1)):
                best[i], scores[i] = self.languages[top], float(np.clip((claim + 1) / 2, 0, 1))
        return best, scores


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' n-grams."""
    norms = np.sqrt(np.outer(left.sum(1), right.sum(1)))
    return left @ right.T / np.maximum(norms, 1)


def fit(texts: list[str], languages: list[str], landmarks: int = 128, grams: int = 6000, ridge: float = 1e-3) -> LanguageModel:
    """Fit on labelled texts; the first ones, in turn over the languages, become landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel(None, np.empty((0, 0)), np.empty((0, 0)), [])
    by_language = {name: [i for i, x in enumerate(languages) if x == name] for name in names}
    turns = sorted((place, name, i) for name, rows in by_language.items() for place, i in enumerate(rows))
    chosen = [i for _, _, i in turns[: max(landmarks, len(names))]]
    described = Grams([texts[i] for i in chosen], grams)
    rows = described.presence(texts)
    between = kernel(rows[chosen], rows[chosen]).astype(float)
    values, vectors = np.linalg.eigh(between)
    solid = values > 1e-6 * values.max()
    half = vectors[:, solid] / np.sqrt(values[solid])
    features = kernel(rows, rows[chosen]) @ half
    # Languages weigh the same however many examples they have.
    weight = np.array([1 / len(by_language[x]) for x in languages])[:, None]
    goal = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    inner = features.T @ (weight * features) + ridge * np.eye(features.shape[1])
    weights = half @ np.linalg.solve(inner, features.T @ (weight * goal))
    return LanguageModel(described, rows[chosen], weights.astype(np.float32), names)


def labelled_sample(docs: DataFrame, per_language: int, most_languages: int = 200, longest: int = 20_000) -> DataFrame:
    """At most ``per_language`` documents of each labelled language, chosen by a hash of id and text.

    Only the ``most_languages`` languages with most documents are learned, and only from texts of up to
    ``longest`` characters: this bounds the sample whatever the table holds.
    """
    size = F.length(F.btrim("text"))
    labelled = docs.filter(F.col("lang").isNotNull() & (size > 0) & (F.length("text") <= longest)).select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    chance = F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5
    # Twice the rows wanted pass this filter; only those are ranked.
    likely = labelled.withColumn("chance", chance).join(F.broadcast(sizes), "lang").filter(F.col("chance") * F.col("count") <= 2 * per_language)
    ranked = likely.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id")))
    return ranked.filter(F.col("place") <= per_language).select("lang", "text", "chance")


def train(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample: ``per_language`` documents of each language
    (see ``labelled_sample`` for the other bounds).

    Without a labelled text the model calls every text undetermined.
    """
    rows = sorted(labelled_sample(docs, per_language).collect(), key=lambda r: (r.chance, r.lang, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, judged by the whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Repeated rows are judged each; an empty
    table gives no rows.
    """
    text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(best), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_with_own_labels(docs: DataFrame) -> DataFrame:
    """Languages of all documents by a model trained on those not held out."""
    model = train(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose text has a letter; a missing ``lang`` is filled with the predicted one.

    Without a labelled text to learn from, a missing ``lang`` stays null.
    """
    text_batches(docs.sparkSession)
    model = train(docs.filter(~held_out()))
    kept = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return kept
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def predicted(texts):
        return texts.__class__(shared.value.predict(texts.tolist())[0])

    return kept.withColumn("lang", F.coalesce("lang", predicted("text")))
