"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent
first.  A document gets the language from whose profile its own list is out of
place the least: each of its n-grams adds the difference between its two
ranks, or the longest possible difference if the profile lacks it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import slices, unused_names, without
from lodestone.sources.landed import read_landed

UNDETERMINED = "und"
LONGEST_GRAM = 3
PROFILE_SIZE = 400
#: Text counted together while learning; bounds the memory of a task.
BYTES_AT_ONCE = 500_000

#: Letters are told apart by 10 bits, so an n-gram fits in 32: Latin and Greek
#: letters keep their own number, those of later blocks share one.
BITS, BLANK = 10, 1

_letters: list[np.ndarray] = []


def _letter_numbers() -> np.ndarray:
    """The number of each code point's letter, 2 or more; ``BLANK`` for all else."""
    if not _letters:
        points = np.arange(0x110000)
        letters = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
        _letters.append(np.where(letters, 2 + points % (2 ** BITS - 2), BLANK).astype(np.uint32))
    return _letters[0]


def letter_codes(text: str) -> np.ndarray:
    """Numbers of the lower-cased letters; each run of other characters, and
    both ends, become one blank.  Empty if the text has no letter."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_numbers()[chars]
    keep = codes != BLANK
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    codes = codes[keep]
    return codes if len(codes) > 1 else codes[:0]


def gram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters, in ascending order, and their counts."""
    pairs = codes[:-1] | codes[1:] << np.uint32(BITS)
    triples = pairs[:-1] | codes[2:] << np.uint32(2 * BITS)
    grams = np.sort(np.concatenate([codes, pairs, triples]))
    first = np.flatnonzero(grams[1:] != grams[:-1]) + 1  # the blank alone comes first and is left out
    return grams[first], np.diff(np.append(first, len(grams)))


def add_counts(*tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One table of n-grams and counts from several, given as n-grams, counts, n-grams, counts ..."""
    grams, counts = np.concatenate(tables[::2]), np.concatenate(tables[1::2])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts[order], first)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent of the ascending n-grams, ties in their order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profile of each non-null ``lang``, from all texts labelled with it.

    Each task adds up the n-grams of its documents and passes on one row per
    language and n-gram; only the finished profiles, ``size`` numbers per
    language, come to the driver.  Labels without any letter in their texts
    get no profile.
    """
    def count(batches):
        tables: dict[str, tuple[np.ndarray, ...]] = {}
        for rows in slices(batches, "text", BYTES_AT_ONCE):
            by: dict[str, list[np.ndarray]] = {}
            for label, value in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                by.setdefault(label, []).append(letter_codes(value))
            for label, codes in by.items():
                if len(joined := np.concatenate(codes)):
                    tables[label] = add_counts(*tables.get(label, ()), *gram_counts(joined))
        for label, (grams, counts) in tables.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([label] * len(grams), pa.string()), "gram": pa.array(grams.astype(np.int64)),
                "n": pa.array(counts.astype(np.int64))})

    grams = (labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
             .where("text is not null and lang is not null")
             .mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
              .orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in ranked:
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class ProfileTable:
    """All profiles as one sorted list of n-grams with their rank in each language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size = size
        self.langs = sorted(profiles)
        self.grams = np.unique(np.concatenate(
            [np.array(profiles[x], np.uint32) for x in self.langs] or [np.empty(0, np.uint32)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            at = np.searchsorted(self.grams, np.array(profiles[lang], np.uint32))
            self.ranks[at, k] = np.arange(len(at))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language least out of place, and its closeness from 0 (no common
        n-gram) to 1 (the same ranks)."""
        codes = letter_codes(text) if text else ()
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        own = most_frequent(*gram_counts(codes), self.size)
        at = np.searchsorted(self.grams, own)
        at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        total = apart.sum(axis=0)
        best = int(total.argmin())
        return self.langs[best], 1 - float(total[best]) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
             size: int = PROFILE_SIZE, pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its closeness as two more columns.

    A null text, one without any letter, and every text when there are no
    profiles give ``und`` and 0.  Ties go to the first language by name.  Each
    text is read whole; columns named like the new ones are replaced.
    """
    table = ProfileTable(profiles, size)

    @F.arrow_udf(returnType="struct<pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [table.nearest(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([x for _, x in found], pa.float64())], ["pred", "score"])

    kept = without(docs, pred, score)
    found, = unused_names(docs, "found")
    return (kept.withColumn(found, predict.asNondeterministic()(text))
            .withColumns({pred: F.col(found)["pred"], score: F.col(found)["score"]}).drop(found))


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of their ids, kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every landed document, learnt from those not held out."""
    docs = read_landed(spark, base_dir, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~is_held_out()))
    predicted = identify(docs.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
