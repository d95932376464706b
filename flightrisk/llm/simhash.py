"""SimHash fingerprints and exact search for those within a few bits.

Two fingerprints of 64 bits that differ in at most r bits agree on at least two of
r + 2 blocks. Fingerprints are therefore gathered by each pair of blocks and
compared only inside these tiles, with exclusive-or and bit counts over whole
NumPy arrays. Inside a tile they are sorted by population count, so pairs whose
counts differ by more than r are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flightrisk.llm.components import connected_components
from flightrisk.sources.store import TableStore

BITS = 64


def text_fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as a signed integer."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # 64 counters for each hash, so a slice at a time
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    value = np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0]
    return int(value)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a whole text as a bigint; 0 for a null text or one without words."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def link_tiles(tile: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of equal ``tile`` within ``radius`` bits of each other.

    Each value is compared with the next one, the one after it and so on, for as long as
    the tile is the same and the population counts allow a match. Only links
    that join two groups are kept, at most one for each value, so thousands
    of near copies don't give millions of pairs. Returns positions into the input.
    """
    count = np.bitwise_count(value).astype(np.int16)
    order = np.lexsort((count, tile))
    tile, value, count = tile[order], value[order], count[order]
    n = len(value)
    root, left, right = np.arange(n), [], []
    active, step = np.arange(n), 1
    while True:
        active = active[active + step < n]
        other = active + step
        near = (tile[active] == tile[other]) & (count[other] - count[active] <= radius)
        active, other = active[near], other[near]
        if not len(active):
            break
        hit = np.bitwise_count(value[active] ^ value[other]) <= radius
        a, b = active[hit], other[hit]
        new = root[a] != root[b]
        if new.any():
            parent: dict[int, int] = {}

            def top(x: int) -> int:
                while x in parent:
                    x = parent[x]
                return x

            for x, y in zip(a[new].tolist(), b[new].tolist()):
                p, q = top(int(root[x])), top(int(root[y]))
                if p != q:
                    parent[max(p, q)] = min(p, q)
                    left.append(x)
                    right.append(y)
            joined = np.fromiter(parent, np.int64, len(parent))
            to = np.arange(n)
            to[joined] = [top(int(x)) for x in joined]
            root = to[root]
        step += 1
    return order[np.array(left, np.int64)], order[np.array(right, np.int64)]


def _blocks(value: Column, radius: int) -> Column:
    """A tile key for each pair of blocks."""
    n = radius + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    parts = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    width = max(b - a for a, b in zip(cuts, cuts[1:]))
    return F.array(*(
        F.shiftleft(F.shiftleft(F.lit(k).cast("long"), width).bitwiseOR(parts[i]), width).bitwiseOR(parts[j])
        for k, (i, j) in enumerate(combinations(range(n), 2))))


def link_fingerprints(values: DataFrame, radius: int = 3, tile_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) between ``node`` ids that connect fingerprints ``fp`` within ``radius`` bits.

    ``values`` has one row per distinct fingerprint. A tile of more than ``tile_rows``
    values is cut into parts, and each pair of parts is compared by itself, so no
    task holds a large tile whole.
    """
    keyed = values.select("node", "fp", F.explode(_blocks(F.col("fp"), radius)).alias("tile"))
    shared = keyed.groupBy("tile").count().where("count > 1").select(
        "tile", F.ceil(F.col("count") / tile_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = keyed.join(shared, "tile").withColumn("part", part).select(
        "node", "fp", "tile", "part", F.explode(others).alias("other")
    ).select("node", "fp", F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            node, fp, tile = columns
            a, b = link_tiles(tile, fp.view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            columns = [np.concatenate(x) for x in zip(kept, new)]
            if not len(columns[2]):
                continue
            whole = np.searchsorted(columns[2], columns[2][-1])  # the last tile may go on in the next batch
            kept = [c[whole:] for c in columns]
            yield links([c[:whole] for c in columns])
        yield links(kept)

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for every document.

    The component id is the smallest doc_id reachable over links of at most
    ``radius`` differing bits. Documents without words share fingerprint 0. Rows without
    a doc_id keep a null component unless a document with an id links to them.
    """
    store = TableStore(docs.sparkSession)
    prints = store.write_and_read(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "llm/fingerprints")
    values = store.write_and_read(
        prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "llm/fingerprint_values")
    groups = connected_components(link_fingerprints(values, radius))
    joined = values.join(groups, "node", "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(joined, prints["fp"] == joined["_fp"], "left").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near copies of one with a smaller doc_id, with all their columns.

    Rows sharing a doc_id stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
