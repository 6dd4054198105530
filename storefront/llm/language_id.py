"""Language identification: the language family first, then its closely related languages.

A text is a vector of hashed letter trigrams. One linear support vector machine for
each pair of families votes on the family; one for each pair of languages in that
family votes on the language. The machines are trained on a bounded sample of
labelled rows and are a few small arrays that every task holds while it reads texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.arrays import slices, texts_as_bytes
from storefront.llm.staging import saved

#: Languages by family. One that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
#: Length of a feature vector, and labelled rows of each language used in training.
FEATURES = 2048
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"

#: ``A``-``Z`` in lower case, other ASCII characters but letters as spaces.
_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalpha() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))

#: Where three spaces fall in a feature vector; they say nothing about the language.
_BLANK = (0x202020 * 0x9E3779B1 % 2**32) >> 21


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def features(text: bytes) -> np.ndarray:
    """Frequencies of hashed letter trigrams of the whole text, as a vector of length one."""
    letters = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for k in range(0, len(letters), 1 << 20):
        part = letters[k : k + (1 << 20) + 2].astype(np.uint32)
        grams = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        counts += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(21), minlength=FEATURES)
    counts[_BLANK] = 0
    return counts / max(1.0, np.sqrt(counts @ counts))


@dataclass
class Vote:
    """One-versus-one machines over some labels: a positive value speaks for the first of a pair."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """The label with the most votes, and its least certain one on a scale from 0 to 1."""
        value = self.weights @ vector + self.offsets if self.pairs else []
        votes = np.zeros(len(self.labels))
        for (a, b), x in zip(self.pairs, value, strict=True):
            votes[a if x > 0 else b] += 1 + min(abs(x), 1) / 1000
        best = int(votes.argmax())
        sides = [x if a == best else -x for (a, b), x in zip(self.pairs, value, strict=True) if best in (a, b)]
        return self.labels[best], 1 / (1 + np.exp(-2 * float(np.clip(min(sides, default=4), -50, 50))))


@dataclass
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and score of a text; ``und`` and 0 if it has no letter or nothing was learned."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        vector = features(text)
        family, sure = self.families.winner(vector)
        language, surer = self.languages[family].winner(vector)
        return language, min(sure, surer)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = texts_as_bytes(batch)
        keep = pa.array([has_letter(text) for text in texts], pa.bool_())
        vectors = pa.array([features(text) for text in texts if has_letter(text)], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("lang").filter(keep), vectors], ["lang", "vector"])


def _train(samples: DataFrame, groups: dict[str, list[str]]) -> Vote:
    """A machine for each pair of groups of languages."""
    labels, pairs = sorted(groups), list(combinations(range(len(groups)), 2))
    weights, offsets = [], []
    for a, b in pairs:
        first, second = groups[labels[a]], groups[labels[b]]
        rows = samples.where(F.col("lang").isin(first + second)).select("vector", F.col("lang").isin(first).cast("double").alias("side"))
        machine = LinearSVC(featuresCol="vector", labelCol="side", maxIter=25, regParam=1e-4, standardization=False).fit(rows)
        weights.append(machine.coefficients.toArray())
        offsets.append(machine.intercept)
    return Vote(labels, pairs, np.array(weights), np.array(offsets))


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null or without letters are left out.

    About ``sample_per_language`` rows of each language are drawn, spread over all rows.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = {lang: min(1.0, sample_per_language / n) for lang, n in counts.items()}
    sample = known.sampleBy("lang", share, seed=1).mapInArrow(_vectors, "lang string, vector array<double>")
    samples = saved(sample).select("lang", array_to_vector("vector").alias("vector"))
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = {}
    for row in samples.select("lang").distinct().collect():
        families.setdefault(family_of.get(row["lang"], row["lang"]), []).append(row["lang"])
    return LanguageModel(_train(samples, families),
                         {family: _train(samples, {lang: [lang] for lang in langs}) for family, langs in families.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole ``text``.

    A text that is null or has no letter is ``und`` with score 0. Equal texts get equal answers.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text) for text in texts_as_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns.

    Where ``lang`` is null, it gets the predicted language. A model that has learned nothing, for want of labels, keeps
    every text with a letter and fills in nothing.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, known = texts_as_bytes(batch), batch.column("lang")
            if model.languages:
                found = [model.predict(text)[0] for text in texts]
                filled = pc.coalesce(known, pa.array(found, known.type))
                batch = batch.set_column(batch.schema.get_field_index("lang"), "lang", filled)
                yield batch.filter(pa.array([lang != UNKNOWN for lang in found], pa.bool_()))
            else:
                yield batch.filter(pa.array(list(map(has_letter, texts)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``held_out`` that marks a fixed third, by id, kept from training."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return docs.withColumn("held_out", F.coalesce(remainder == 1, F.lit(False)))


def identify_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train(held_out(docs).where("not held_out"))
    return held_out(identify(docs, model)).select("doc_id", "held_out", "lang_pred", "score")
