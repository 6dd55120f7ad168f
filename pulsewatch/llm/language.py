"""Identify a text's language with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit separates
the languages whose bit is set from the others by their character trigrams.
Decoding picks the codeword with the smallest total loss, so a few wrong bits
do not change the answer; a close second codeword marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHUNK = 1 << 20
#: Bytes as features see them: letters stay, ASCII digits, signs and spaces become one space.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed trigrams of a whole text's lower-case letters, in pieces of bounded size."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(raw) - 2, CHUNK):
        b = FOLD[raw[at : at + CHUNK + 2]]
        keep = (b[1:] != 32) | (b[:-1] != 32)  # one space between words
        b = np.append(b[:1], b[1:][keep])
        yield (b[:-2] * np.uint32(40503) + b[1:-1] * np.uint32(2699) + b[2:] * np.uint32(181)) % np.uint32(BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: all distinct splits for up to six, else seeded random ones."""
    if languages <= 6:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(11).integers(0, 2, (languages, 12 * int(np.ceil(np.log2(languages)))))
        bits = bits[:, (bits.min(0) == 0) & (bits.max(0) == 1)]
    return (bits * 2 - 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram weights per bit (``BUCKETS x bits``) and the languages' codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None, sharpness: float = 8.0) -> tuple[str, float, float]:
        """Language, score (0 to 1) and lead over the next language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0, 1.0
        total, seen = np.zeros(self.weights.shape[1]), 0
        for grams in trigrams(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            seen += len(grams)
        margins = total / max(seen, 1) * sharpness
        loss = np.logaddexp(0, -self.codes * margins).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best, second = np.argsort(-share, kind="stable")[:2]
        return self.languages[best], float(share[best]), float(share[best] - share[second])


def fit_language_model(labelled: DataFrame, smoothing: float = 1.0) -> LanguageModel:
    """Fit on every row of ``text, lang``; rows with a null in either are skipped.

    Executors count trigrams per language; the driver gets one count per
    language and hash bucket, however many rows there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                mine = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for grams in trigrams(text):
                    seen, times = np.unique(grams, return_counts=True)
                    mine[seen] += times
        for lang, mine in totals.items():
            used = np.flatnonzero(mine)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": mine[used]})

    counted = (
        labelled.select("text", "lang")
        .dropna()
        .mapInPandas(count, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts"))
        .orderBy("lang")
        .collect()
    )
    table = np.zeros((len(counted), BUCKETS))
    for row, mine in zip(counted, table, strict=True):
        mine[row["grams"]] = row["counts"]
    codes = codewords(len(counted))
    shares = (table + smoothing) / (table + smoothing).sum(1, keepdims=True) if len(counted) else table
    weights = np.zeros((BUCKETS, codes.shape[1]), dtype=np.float32)
    for bit in range(codes.shape[1]):
        on = codes[:, bit] > 0
        weights[:, bit] = np.log(shares[on].mean(0)) - np.log(shares[~on].mean(0))
    return LanguageModel([row["lang"] for row in counted], codes, weights)


def identify_language(docs: DataFrame, model: LanguageModel, min_lead: float = 0.05) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, from ``text`` alone.

    Null text and text without a letter get ``und`` and score 0.  A text whose
    best language leads by less than ``min_lead`` is ambiguous but keeps that
    language.  Existing columns of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(text) for text in texts]
            yield pd.DataFrame(
                [(lang, score, lang != UNDETERMINED and lead < min_lead) for lang, score, lead in found],
                columns=["lang_pred", "score", "ambiguous"],
            )

    kept = docs.drop("lang_pred", "score", "ambiguous")
    return kept.select("*", predict("text").alias("_found")).select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*")


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2):
    """True for documents that are kept for measuring, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def learn_and_identify(docs: DataFrame) -> DataFrame:
    """Fit on the documents that are not held out and predict every document."""
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs.withColumn("held_out", held_out()), model)
