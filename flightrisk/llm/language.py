"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams, trained by follow-the-regularised-leader with an elastic-net penalty and
calibrated with a temperature on rows held back from training. Document
frequencies cover every training document; the weights are fitted on a bounded
number of documents of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 14
LONGEST = 3
_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of 1 to LONGEST lower-case letters, other characters read as
    one space. None for a text without a letter."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[code]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code = np.where(letter, code, 32)[keep]
    total = np.zeros(FEATURES, np.int64)
    gram = np.zeros(len(code), np.uint32)
    for n in range(1, LONGEST + 1):
        gram = (gram[: len(code) - n + 1] * np.uint32(0x01000193)) ^ code[n - 1:]
        mixed = gram * np.uint32(0x9E3779B1)
        total += np.bincount(mixed >> np.uint32(32 - 14), minlength=FEATURES)
        if len(code) <= n:
            break
    return total


def _weights(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    w = np.log1p(counts[at]) * idf[at]
    return at, w / max(np.sqrt((w * w).sum()), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); ``und`` and 0 for a text without a letter."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0
        at, w = _weights(counts, self.idf)
        p = _softmax(w @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
    epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.002, seed: int = 7,
) -> np.ndarray:
    """Follow-the-regularised-leader (proximal) over sparse rows ``(features, values, class)``."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def current(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value, label = rows[i]
            w = current(at)
            error = _softmax(value @ w)
            error[label] -= 1
            g = value[:, None] * error
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return current(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the lowest log loss, from 1/64 to 4."""
    grid = np.geomspace(1 / 64, 4, 97)
    if not len(labels):
        return 1.0
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, docs = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = gram_counts(text)
            if counts is not None:
                seen += counts > 0
                docs += 1
    yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "docs": np.concatenate(([docs], seen))})


def train(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``docs``; rows with a null text or lang are left out.

    Document frequencies come from every row. The weights are fitted on ``per_language``
    documents of each language, chosen by a hash of their id, a fifth of which only
    set the temperature. Every language that occurs is learned.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    table = {r["feature"]: r["docs"] for r in known.select("text").mapInPandas(
        _frequencies, "feature int, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs")).collect()}
    total = table.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([table.get(i, 0) for i in range(FEATURES)]))) + 1
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    # Documents with a low hash, about four times as many as needed, so that no task ranks a whole language.
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (4 * per_language + 100) / n)))) if sizes else None
    spot = F.xxhash64("doc_id")
    low = spot / F.lit(2.0**64) + 0.5 <= share[F.col("lang")] if sizes else F.lit(False)
    chosen = known.where(low).select("doc_id", "lang", spot.alias("spot")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("spot", "doc_id"))).where(F.col("rank") <= per_language)
    chosen = F.broadcast(chosen.select("doc_id", F.col("lang").alias("label"), "rank"))  # per_language rows for each language at most

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label, rank in zip(batch["text"], batch["label"], batch["rank"]):
                counts = gram_counts(text)
                if counts is not None:
                    at, w = _weights(counts, idf)
                    rows.append((label, rank, at.astype(np.int32).tobytes(), w.astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["label", "rank", "at", "value"])

    picked = known.join(chosen, "doc_id").select("text", "label", "rank").mapInPandas(
        sparse, "label string, rank int, at binary, value binary").collect()
    number = {lang: i for i, lang in enumerate(languages)}
    picked.sort(key=lambda r: (r["label"], r["rank"]))
    rows = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32), number[r["label"]]) for r in picked]
    held = [i for i, r in enumerate(picked) if r["rank"] % 5 == 0]
    weights = fit_ftrl([r for r, p in zip(rows, picked) if p["rank"] % 5], len(languages))
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, np.array([rows[i][2] for i in held], int)))


def identify(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text; ``und`` and 0 without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
