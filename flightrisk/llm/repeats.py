"""Removal of passages that occurred earlier in the corpus.

A passage of ``window`` words can only repeat if each half-length window inside it
does. Half-length windows are therefore checked first, and only those that repeat
are extended to twice their length. Of the half-length windows inside a full
window just the one with the smallest hash is checked: equal passages choose the
same one, so nothing is missed while most windows never leave their task.

Windows are compared by 64-bit hashes of their words. Rows without a doc_id are
never earlier than others and are kept whole. Rows sharing a doc_id are deliveries of
one document: windows are ordered by their place alone, and each text loses its own repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows from their hashes."""
    h = (left * _MIX) ^ (right + (left >> np.uint64(29)))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, built from runs of half that length."""
    import xxhash

    if len(words) < length:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    def runs(n: int) -> np.ndarray:
        if n == 1:
            return single
        half, even = runs(n // 2), n // 2 * 2
        out = _join(half[: len(words) - even + 1], half[n // 2:])
        return _join(out[: len(words) - n + 1], single[n - 1:]) if n % 2 else out

    return runs(length)


def anchors(half: np.ndarray, window: int) -> np.ndarray:
    """For every full window, the start of the half-length window inside it with the smallest hash."""
    inside = np.lib.stride_tricks.sliding_window_view(half, window - window // 2 + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


#: What neighbouring rows share comes first and what differs last, so that shuffled rows compress well.
#: The lowest bit of ``flags`` marks windows already known to repeat. The upper half tells texts that share a
#: doc_id apart; it is zero for all others, because tags would make the shuffled windows a fifth larger.
_WINDOWS = "doc_id bigint, flags bigint, hash bigint, start int"
#: Windows found to repeat have the place in the lower half of ``starts`` and the tag in the upper one.
_PLACE = (1 << 32) - 1


def _text_tag(text: str | None) -> int:
    import xxhash

    return (xxhash.xxh32_intdigest((text or "").encode()) >> 1 | 1) << 32


def _spread(hashes: list[np.ndarray], ids: list[np.ndarray], starts: list[np.ndarray], earlier_only: bool) -> pd.DataFrame:
    """Windows of one batch, those already known to repeat marked in ``flags``.

    Only the first of equal windows keeps the hash by which windows of all batches meet.
    The others, whose verdict is known, get one by their place, so a passage in very many documents
    sends few rows to one task.
    """
    h, doc, start = np.concatenate(hashes).view(np.int64), np.concatenate(ids), np.concatenate(starts)
    order = np.lexsort((start, doc, h))
    same = np.append(False, h[order][1:] == h[order][:-1])[: len(h)]
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(h))))]
    later = np.zeros(len(h), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    sure = later.copy()
    if not earlier_only:
        sure[first[later[order]]] = True
    own = _join(doc.astype(np.uint64), start.astype(np.uint64) >> np.uint64(10)).view(np.int64)
    # Rows stay in document order, which compresses well.
    return pd.DataFrame({"doc_id": doc, "flags": sure.astype(np.int64), "hash": np.where(later, own, h), "start": start})


def _anchor_rows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts, hashes = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").encode().split()
                if len(words) >= window:
                    half = window_hashes(words, window // 2)
                    at = np.unique(anchors(half, window))
                    ids.append(np.full(len(at), doc_id, np.int64))
                    starts.append(at)
                    hashes.append(half[at])
            if ids:
                yield _spread(hashes, ids, starts, earlier_only=False)

    return rows


def _window_rows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts, hashes, tags = [], [], [], []
            for doc_id, text, repeated, shared in zip(batch["doc_id"], batch["text"], batch["starts"], batch["shared"].eq(True)):
                if repeated is None:
                    continue
                half = window_hashes((text or "").encode().split(), window // 2)
                at = np.flatnonzero(np.isin(anchors(half, window), repeated)) if len(half) > window // 2 else np.empty(0, np.int64)
                ids.append(np.full(len(at), doc_id, np.int64))
                starts.append(at)
                hashes.append(_join(half[at], half[at + window // 2]))
                tags.append(np.full(len(at), _text_tag(text) if shared else 0, np.int64))
            if ids:
                found = _spread(hashes, ids, starts, earlier_only=True)
                yield found.assign(flags=found["flags"] + np.concatenate(tags))

    return rows


def _repeated(windows: DataFrame, earlier_only: bool) -> DataFrame:
    """Starts, by document, of windows that also occur elsewhere, or only of those that also occur earlier."""
    equal, place = Window.partitionBy("hash"), F.struct("doc_id", "start")
    if earlier_only:
        repeats = F.rank().over(equal.orderBy("doc_id", "start")) > 1
    else:
        repeats = F.min(place).over(equal) != F.max(place).over(equal)
    start = F.col("start") + F.col("flags").bitwiseAND(~_PLACE)
    return windows.select("doc_id", "flags", "start", repeats.alias("repeats")).where("repeats or flags & 1 = 1").groupBy("doc_id").agg(
        F.collect_list(start).alias("starts"))


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, starts``: where windows start that also start earlier.

    The lower 32 bits of a start are a word position, the upper ones the text's tag.
    ``window`` must be even. Documents without such a window have no row.
    """
    texts = docs.select("doc_id", "text")
    half = _repeated(texts.where("doc_id is not null").mapInPandas(_anchor_rows(window), _WINDOWS), earlier_only=False)
    # A left join reads texts just as remove_repeats does, so both share one shuffle of them.
    shared = texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared"))
    full = texts.join(half.join(shared, "doc_id", "full"), "doc_id", "left").mapInPandas(_window_rows(window), _WINDOWS)
    return _repeated(full, earlier_only=True)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without the words of repeated windows.

    ``kept`` holds the remaining words joined by single spaces; a null or empty text
    gives an empty one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                if starts is not None:
                    starts = np.asarray(starts)
                    if (starts > _PLACE).any():
                        starts = starts[starts & ~_PLACE == _text_tag(text)] & _PLACE
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + window, -1)
                    keep = edge.cumsum()[:-1] == 0
                rows.append((len(words), int((~keep).sum()), b" ".join(compress(words, keep)).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_words", "n_removed", "kept"]]

    found = repeated_passages(docs, window)
    return docs.select("doc_id", "text").join(found, "doc_id", "left").mapInPandas(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
