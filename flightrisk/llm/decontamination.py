"""Benchmark passages in documents, found by shared q-grams and verified by alignment.

Texts are compared as lower-case letters and digits alone, so spacing and
punctuation don't matter. An item of length m that occurs with at most k edits
shares at least m - q + 1 - kq of its q-grams with the document, and these lie on
neighbouring diagonals (document position minus item position). Shared q-grams
are counted in overlapping diagonal bands; a band with enough of them is
verified by an alignment restricted to it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
_BITMAP_BITS = 20
_USED = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def letters(text: str) -> np.ndarray:
    """Bytes of the lower-case text without ASCII space and punctuation."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    return raw[_USED[raw]]


def whole_words(text: str) -> list[bytes]:
    """Runs of letters and digits of the lower-case text."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    return np.where(_USED[raw], raw, 32).astype(np.uint8).tobytes().split()


def grams(body: np.ndarray) -> np.ndarray:
    """A 64-bit code for each run of Q bytes."""
    n = len(body) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(body, 8)).view(np.uint64).ravel()
    code = eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return code ^ (code >> np.uint64(31))


@dataclass
class Benchmark:
    """Items as letters, and where each of their q-grams occurs."""

    ids: list[int]
    bodies: list[np.ndarray]
    edits: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    bitmap: np.ndarray
    short: dict[int, dict[bytes, list[int]]]

    @classmethod
    def of(cls, items: list[tuple[int, str]], edit_share: float) -> Benchmark:
        """Items shorter than Q letters have no q-gram; they are kept by their number of words, to be found word for word."""
        short: dict[int, dict[bytes, list[int]]] = {}
        for i, text in items:
            if i is not None and text and 0 < len(letters(text)) < Q:
                found = whole_words(text)
                short.setdefault(len(found), {}).setdefault(b" ".join(found), []).append(i)
        known = [(i, b) for i, t in items if i is not None and t and len(b := letters(t)) >= Q]
        bodies = [b for _, b in known]
        codes = [grams(b) for b in bodies]
        sizes = [len(c) for c in codes]
        code = np.concatenate([np.empty(0, np.uint64), *codes])
        item = np.repeat(np.arange(len(known)), sizes)
        at = np.concatenate([np.empty(0, np.int64), *map(np.arange, sizes)])
        order = np.argsort(code, kind="stable")
        bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        bitmap[code >> np.uint64(64 - _BITMAP_BITS)] = True
        # More edits than this and the lemma no longer asks for a single shared q-gram.
        edits = np.array([min(int(len(b) * edit_share), (len(b) - Q) // Q) for b in bodies], np.int64)
        return cls([i for i, _ in known], bodies, edits, code[order], item[order], at[order], bitmap, short)

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of each item that the text contains, by item."""
        if not text:
            return []
        return sorted({*self._short_matches(text), *self._long_matches(text)})

    def _short_matches(self, text: str) -> list[tuple[int, int]]:
        found = whole_words(text) if self.short else []
        return [(i, 0) for size, items in self.short.items() for at in range(len(found) - size + 1)
                for i in items.get(b" ".join(found[at:at + size]), ())]

    def _long_matches(self, text: str) -> list[tuple[int, int]]:
        if not self.ids:
            return []
        body = letters(text)
        code = grams(body)
        spot = np.flatnonzero(self.bitmap[code >> np.uint64(64 - _BITMAP_BITS)])
        low = np.searchsorted(self.codes, code[spot], "left")
        times = np.searchsorted(self.codes, code[spot], "right") - low
        if not times.any():
            return []
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(spot, times) - self.at[entry]
        found: dict[int, int] = {}
        width = 2 * (self.edits[item] + 1)
        for shift in (0, 1):  # two rows of bands, half a band apart: every k + 1 neighbouring diagonals lie within one
            band = (diagonal + shift * width // 2) // width
            keys, counts = np.unique(np.stack([item, band]), axis=1, return_counts=True)
            need = np.array([len(self.bodies[i]) - Q + 1 - Q * self.edits[i] for i in keys[0]])
            for i, b in keys[:, counts >= need].T.tolist():
                first = b * 2 * (int(self.edits[i]) + 1) - shift * (int(self.edits[i]) + 1)
                cost = banded_edits(self.bodies[i], body, first, 2 * (int(self.edits[i]) + 1))
                if cost <= self.edits[i]:
                    found[i] = min(cost, found.get(i, cost))
        return [(self.ids[i], cost) for i, cost in found.items()]


def banded_edits(item: np.ndarray, body: np.ndarray, first: int, width: int) -> int:
    """Fewest edits that turn the item into a part of the body, on diagonals ``first`` to ``first + width - 1``.

    Row by row over the item; column j of a row stands for body position row + first + j.
    """
    far = len(item) + 1
    steps = np.arange(width)
    padded = np.zeros(len(item) + width, np.int16) - 1
    low, high = max(first, 0), min(first + len(padded), len(body))
    if low < high:
        padded[low - first:high - first] = body[low:high]
    cost = np.where((first + steps >= 0) & (first + steps <= len(body)), 0, far)
    for row, letter in enumerate(item.tolist()):
        take = cost + (padded[row:row + width] != letter)
        drop = np.append(cost[1:], far) + 1  # the item's letter has no partner
        cost = np.minimum(take, drop)
        cost = np.minimum.accumulate(cost - steps) + steps  # letters of the body without a partner
    return int(cost.min())


def benchmark_matches(text: Column, items: DataFrame, edit_share: float = 0.05, items_at_once: int = 200_000) -> Column:
    """Array of ``item_id, edits`` for each benchmark item that a whole text contains.

    ``edit_share`` is the allowed edits as a share of an item's letters. Items of fewer than
    12 letters must occur word for word. Items are sent to all tasks in parts of about
    ``items_at_once``. A null or empty text contains none; repeated items are reported once each.
    """
    different = items.select("item_id", "text").distinct()
    parts = math.ceil(different.count() / items_at_once)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    return F.concat(*(_matches_of(text, different.where(part == i), edit_share) for i in range(max(parts, 1))))


def _matches_of(text: Column, items: DataFrame, edit_share: float) -> Column:
    rows = items.collect()
    known = items.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])
    made: list[Benchmark] = []

    @F.pandas_udf("array<struct<item_id: bigint, edits: int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Benchmark.of(known.value, edit_share))
        return pd.Series([[{"item_id": i, "edits": e} for i, e in made[0].matches(t)] for t in texts], dtype=object)

    return search(text)


def find_benchmark(docs: DataFrame, items: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item found in a document."""
    found = docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), items, edit_share)).alias("m"))
    return found.select("doc_id", "m.item_id", "m.edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return docs.where(F.size(benchmark_matches(F.col("text"), items, edit_share)) == 0)
