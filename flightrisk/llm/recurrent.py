"""A gated recurrent language model that scores whole documents.

Word counts of the entire training corpus and a small recurrent network share the work.
The network reads a document word by word, keeps its state from the first word to the
last, and gives the chance of the next word's bucket: first of its class, then within
that class. Frequent words have a bucket of their own, all others
share one with words of the same ending. Within a bucket the counts decide.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.text import words
from flightrisk.sources.store import TableStore

CLASSES, MEMBERS = 32, 128
BUCKETS = CLASSES * MEMBERS
#: Buckets of single words; number 0 is the end of a document.
SINGLE = BUCKETS // 2
UNITS = 24
#: Words with at least this share of all occurrences are sent to every task; there cannot be more than 2^18.
FREQUENT = 2.0**-18
#: Each round trains on its own part of the training documents, and all rounds together on every one.
ROUNDS = 4

SHAPES = {
    "inputs": (BUCKETS, 3 * UNITS), "state": (UNITS, 3 * UNITS), "gates": (3 * UNITS,), "classes": (UNITS, CLASSES),
    "class_bias": (CLASSES,), "members": (CLASSES, UNITS, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}
Weights = dict[str, np.ndarray]


def unpack(flat: np.ndarray) -> Weights:
    """Views of one flat array as the weights by name."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


def first_weights(bucket_counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Small random weights with biases that give every bucket its share in the corpus."""
    flat = np.random.default_rng(seed).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)
    w, counts = unpack(flat), bucket_counts.reshape(CLASSES, MEMBERS) + 1.0
    w["gates"][:] = 0
    w["class_bias"][:] = np.log(counts.sum(1) / counts.sum())
    w["member_bias"][:] = np.log(counts / counts.sum(1, keepdims=True))
    return flat


def step(w: Weights, own: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state of each lane after its inputs ``own``, then both gates, the new part and what the past adds to it."""
    past = h @ w["state"]
    gate = own[:, :2 * UNITS] + past[:, :2 * UNITS]
    gate *= 0.5
    np.tanh(gate, out=gate)
    gate += 1
    gate *= 0.5
    new = gate[:, :UNITS] * past[:, 2 * UNITS:]
    new += own[:, 2 * UNITS:]
    np.tanh(new, out=new)
    after = h - new
    after *= gate[:, UNITS:]
    after += new
    return after, gate, new, past[:, 2 * UNITS:]


def _less_row_max(z: np.ndarray) -> None:
    """Subtract each row's largest value; halving the width, a power of two, is faster than one pass by row."""
    top = z
    while top.shape[1] > 4:
        half = top.shape[1] // 2
        top = np.maximum(top[:, :half], top[:, half:])
    z -= top.max(axis=1, keepdims=True)


def _softmax(z: np.ndarray) -> np.ndarray:
    _less_row_max(z)
    np.exp(z, out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def _log_chance(z: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log softmax of each row at its ``column``."""
    _less_row_max(z)
    at = z[np.arange(len(z)), column]
    np.exp(z, out=z)
    return at - np.log(z @ np.ones(z.shape[1], z.dtype))


def _by_class(kind: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Order of the rows by class, and where each class lies in it."""
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(kind, minlength=CLASSES))).tolist()
    return order, [(c, slice(ends[c], ends[c + 1])) for c in range(CLASSES) if ends[c] < ends[c + 1]]


def log_chances(w: Weights, h: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each ``bucket`` in state ``h``."""
    kind, member = np.divmod(bucket, MEMBERS)
    order, classes = _by_class(kind)
    h, kind, member = h[order], kind[order], member[order]
    found, out = _log_chance(h @ w["classes"] + w["class_bias"], kind), np.empty(len(h), h.dtype)
    for c, rows in classes:
        found[rows] += _log_chance(h[rows] @ w["members"][c] + w["member_bias"][c], member[rows])
    out[order] = found
    return out


def lay_in_lanes(sizes: list[int], lanes: int) -> list[list[int]]:
    """Deal documents to lanes of about equal length, longest lane first."""
    heap = [(0, i, []) for i in range(min(lanes, len(sizes)))]
    for doc in sorted(range(len(sizes)), key=lambda d: -sizes[d]):
        length, i, docs = heapq.heappop(heap)
        docs.append(doc)
        heapq.heappush(heap, (length + sizes[doc], i, docs))
    return [docs for _, _, docs in sorted(heap, key=lambda lane: (-lane[0], lane[1]))]


def windows(docs: list[np.ndarray], lanes: int, steps: int, stretch: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """``(target, seen, goes_on, doc)`` arrays of ``steps`` by the lanes still in use.

    With ``stretch``, windows get longer when only the lanes of long documents are left, so that each holds as many words.
    A document begins after an end of document and with an empty state; a window goes on where
    the one before it stopped. ``doc`` is -1 beyond a lane's last word.
    """
    laid = []
    for lane in lay_in_lanes([len(d) for d in docs], lanes):
        target, doc = np.concatenate([docs[d] for d in lane]), np.repeat(lane, [len(docs[d]) for d in lane])
        goes_on = np.append(0, doc[1:] == doc[:-1])
        laid.append((target, np.append(0, target[:-1]) * goes_on, goes_on, doc))
    at, longest = 0, len(laid[0][0]) if laid else 0
    while at < longest:
        used = [lane for lane in laid if len(lane[0]) > at]
        shape = min(steps * len(laid) // len(used) if stretch else steps, longest - at), len(used)
        out = np.zeros(shape, np.int32), np.zeros(shape, np.int32), np.ones(shape, np.float32), np.full(shape, -1, np.int32)
        for i, lane in enumerate(used):
            for to, values in zip(out, lane):
                part = values[at:at + shape[0]]
                to[:len(part), i] = part
        yield out
        at += shape[0]


def score(flat: np.ndarray, docs: list[np.ndarray], lanes: int = 512, steps: int = 64) -> np.ndarray:
    """Natural log of the chance of each document's buckets."""
    w, total, h = unpack(flat), np.zeros(len(docs)), np.zeros((lanes, UNITS), np.float32)
    for target, seen, goes_on, doc in windows(docs, lanes, steps, stretch=True):
        h, states = h[:target.shape[1]], []
        own = w["inputs"][seen]
        own += w["gates"]
        for x, g in zip(own, goes_on):
            h = step(w, x, h * g[:, None])[0]
            states.append(h)
        real = doc >= 0
        total += np.bincount(doc[real], log_chances(w, np.stack(states)[real], target[real]), len(docs))
    return total


class _Adagrad:
    def __init__(self, flat: np.ndarray, rate: float):
        self.w, self.sums, self.rate = unpack(flat), unpack(np.full_like(flat, 1e-2)), rate

    def __call__(self, name: str, gradient: np.ndarray, at=slice(None)) -> None:
        np.maximum(gradient, -1, out=gradient)
        np.minimum(gradient, 1, out=gradient)
        sums = self.sums[name][at] + gradient * gradient
        self.sums[name][at] = sums
        gradient *= self.rate
        gradient /= np.sqrt(sums, out=sums)
        self.w[name][at] -= gradient


def _output_gradient(w: Weights, learn: _Adagrad, h: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Update both softmax layers and return the gradient of the states."""
    kind, member = np.divmod(bucket, MEMBERS)
    order, classes = _by_class(kind)
    h, kind, member, each = h[order], kind[order], member[order], np.arange(len(h))
    error = _softmax(h @ w["classes"] + w["class_bias"])
    error[each, kind] -= 1
    back = error @ w["classes"].T

    wrong = np.empty((len(h), MEMBERS), h.dtype)
    for c, rows in classes:
        np.matmul(h[rows], w["members"][c], out=wrong[rows])
        wrong[rows] += w["member_bias"][c]
    _softmax(wrong)[each, member] -= 1
    used = [c for c, _ in classes]
    members, bias = np.empty((len(used), UNITS, MEMBERS), h.dtype), np.empty((len(used), MEMBERS), h.dtype)
    for i, (c, rows) in enumerate(classes):
        back[rows] += wrong[rows] @ w["members"][c].T
        np.matmul(h[rows].T, wrong[rows], out=members[i])
        wrong[rows].sum(0, out=bias[i])
    learn("members", members, used)
    learn("member_bias", bias, used)
    learn("classes", h.T @ error)
    learn("class_bias", error.sum(0))
    out = np.empty_like(back)
    out[order] = back
    return out


def fit(flat: np.ndarray, docs: list[np.ndarray], lanes: int = 64, steps: int = 16, rate: float = 0.1) -> np.ndarray:
    """Weights after one pass over ``docs`` by backpropagation through windows of ``steps`` words."""
    flat = flat.copy()
    w, learn, h = unpack(flat), _Adagrad(flat, rate), np.zeros((lanes, UNITS), np.float32)
    for target, seen, goes_on, doc in windows(docs, lanes, steps):
        h, shape = h[:target.shape[1]], target.shape
        own = w["inputs"][seen]
        own += w["gates"]
        before, states, new, past = (np.empty((*shape, UNITS), flat.dtype) for _ in range(4))
        gate = np.empty((*shape, 2 * UNITS), flat.dtype)
        for i, g in enumerate(goes_on):
            before[i] = h * g[:, None]
            h, gate[i], new[i], past[i] = step(w, own[i], before[i])
            states[i] = h
        real = doc >= 0
        back = np.zeros(states.shape, flat.dtype)
        back[real] = _output_gradient(w, learn, states[real], target[real])

        # How much each input of a step moves its state; only the sum over later steps has to go step by step.
        reset, keep = gate[..., :UNITS], gate[..., UNITS:]
        moves = np.empty((*shape, 3, UNITS), flat.dtype)
        of_new = (1 - keep) * (1 - new * new)
        moves[..., 0, :] = of_new * past * reset * (1 - reset)
        moves[..., 1, :] = (before - new) * keep * (1 - keep)
        moves[..., 2, :] = of_new * reset
        later, to_past = np.zeros_like(h), np.ascontiguousarray(w["state"].T)
        for i in range(len(target) - 1, -1, -1):
            d = back[i]
            d += later
            moves[i] *= d[:, None]
            later = moves[i].reshape(-1, 3 * UNITS) @ to_past
            later += d * keep[i]
            later *= goes_on[i][:, None]
        of_past = moves.reshape(-1, 3 * UNITS)
        of_state = before.reshape(-1, UNITS).T @ of_past
        moves[..., 2, :] = back * of_new

        order = np.argsort(seen.ravel(), kind="stable")
        used, starts = np.unique(seen.ravel()[order], return_index=True)
        learn("inputs", np.add.reduceat(of_past[order], starts), used)
        learn("gates", of_past.sum(0))
        learn("state", of_state)
    return flat


def ending_bucket(word: bytes) -> int:
    """Bucket that a word shares with others of the same last three bytes."""
    return SINGLE + zlib.crc32(word[-3:]) % SINGLE


@dataclass
class Vocabulary:
    """Counts of the training corpus: totals, the frequent words, and the sizes of the buckets."""

    tokens: int
    different: int
    ends: int
    index: dict[bytes, int]
    counts: np.ndarray
    buckets: np.ndarray
    bucket_tokens: np.ndarray
    bucket_words: np.ndarray

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, Counter]:
        """Buckets of the words and the end, numbers of the frequent words, and the other words with their numbers."""
        found = (text or "").encode("utf-8", "replace").lower().split()
        numbers = np.fromiter((self.index.get(word, -1) for word in found), np.int64, len(found))
        buckets, other = np.zeros(len(found) + 1, np.int32), numbers < 0
        buckets[:-1] = self.buckets[numbers]
        rare = [found[i] for i in np.flatnonzero(other)]
        buckets[:-1][other] = [ending_bucket(word) for word in rare]
        return buckets, numbers[~other], Counter(rare)


def lower_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case."""
    return words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """``word, learned, seen``: occurrences in the training documents and in all of them."""
    each = docs.select(is_training.alias("_training"), F.explode(lower_words(F.col("text"))).alias("word"))
    return each.groupBy("word").agg(F.count_if("_training").alias("learned"), F.count("*").alias("seen"))


def learn_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """The part of ``counts`` that every task needs; its size has a fixed bound."""
    total = counts.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("seen")).first()
    tokens, different, seen = (int(x or 0) for x in total)
    often = counts.where(F.col("seen") >= seen * FREQUENT).collect()
    often.sort(key=lambda r: (-r["learned"], r["word"]))
    index = {r["word"].encode(): i for i, r in enumerate(often)}
    buckets = np.array([i + 1 if i + 1 < SINGLE else ending_bucket(word) for word, i in index.items()] + [0], np.int32)

    single = [r["word"] for r in often[:SINGLE - 1]]
    ending = F.crc32(F.substring(F.encode("word", "UTF-8"), -3, 3)) % SINGLE + SINGLE
    shared = counts.where(~F.col("word").isin(single)) if single else counts
    bucket_tokens, bucket_words = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in shared.groupBy(ending.alias("bucket")).agg(
            F.sum("learned").alias("tokens"), F.count_if(F.col("learned") > 0).alias("words")).collect():
        bucket_tokens[r["bucket"]], bucket_words[r["bucket"]] = r["tokens"], r["words"]
    learned = np.array([r["learned"] for r in often] + [0], float)
    bucket_tokens[1:len(single) + 1], bucket_words[1:len(single) + 1] = learned[:len(single)], learned[:len(single)] > 0
    bucket_tokens[0], bucket_words[0] = ends, ends > 0
    return Vocabulary(tokens + ends, different + (ends > 0), ends, index, learned, buckets, bucket_tokens, bucket_words)


def _groups(batches: Iterator[pd.DataFrame], most: int = 1 << 23) -> Iterator[pd.DataFrame]:
    """The rows in groups of about 8 million characters, so that the memory needed stays the same."""
    for batch in batches:
        if len(batch):
            size = batch["text"].str.len().fillna(0).cumsum()
            yield from (rows for _, rows in batch.groupby(size // most, sort=False))


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Fit the network to ``text`` of all ``docs``, each document in one of the rounds.

    In a round every task trains on its own documents, and the results are averaged by their
    number of words.
    """
    context = docs.sparkSession.sparkContext
    flat, known = first_weights(vocabulary.bucket_tokens), context.broadcast(vocabulary)
    for turn in range(ROUNDS):
        now = context.broadcast(flat)

        def learn(batches: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            weights, size = now.value, 0
            for rows in _groups(batches):
                read = [known.value.read(text)[0] for text in rows["text"]]
                weights, size = fit(weights, read), size + sum(map(len, read))
            if size:
                yield pd.DataFrame({"weights": [weights.tobytes()], "size": [size]})

        part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn
        fitted = docs.where(part).select("text").mapInPandas(learn, "weights binary, size bigint").rdd
        total, size = fitted.map(lambda r: (np.frombuffer(r["weights"], np.float32) * np.float64(r["size"]), r["size"])).treeAggregate(
            (0.0, 0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        flat = (total / size).astype(np.float32) if size else flat
    return flat


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    Tokens are the words, with A-Z in lower case, and one end of document. Counts and network
    learn from the rows where ``is_training`` holds; a null text is an empty one. ``base_score``
    is the log10 chance by word counts alone (each plus one), ``score`` that of the model. Both
    cover the whole text. ``n_known`` counts tokens that occur in the training documents.
    """
    store, spark = TableStore(docs.sparkSession), docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(is_training, F.lit(False)).alias("_training"))
    counts = store.write_and_read(count_words(docs, F.col("_training")), "llm/word_counts")
    vocabulary = learn_vocabulary(counts, docs.where("_training").count())
    known, weights = (spark.sparkContext.broadcast(x) for x in (vocabulary, train(docs.where("_training"), vocabulary)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = known.value
        log_count, room = np.log10(v.counts + 1), np.log10(v.bucket_tokens + v.bucket_words + 1)
        for rows in _groups(batches):
            texts = [v.read(text) for text in rows["text"]]
            chance = score(weights.value, [buckets for buckets, _, _ in texts]) / np.log(10)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(),
                "n_tokens": [len(buckets) for buckets, _, _ in texts],
                "n_known": [int((v.counts[often] > 0).sum()) + (v.ends > 0) for _, often, _ in texts],
                "counted": [log_count[often].sum() + np.log10(v.ends + 1) for _, often, _ in texts],
                "chance": [c - room[buckets].sum() for c, (buckets, _, _) in zip(chance, texts)],
                "rare": [[{"word": word.decode("utf-8", "replace"), "times": n} for word, n in rare.items()] for _, _, rare in texts],
            })

    read_schema = "doc_id bigint, n_tokens bigint, n_known bigint, counted double, chance double, rare array<struct<word string, times int>>"
    parts = store.write_and_read(
        docs.select("doc_id", "text").mapInPandas(read, read_schema).withColumn("row", F.monotonically_increasing_id()), "llm/read_documents")
    rare = parts.select("row", F.inline("rare")).join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("learned") + 1)).alias("rare_counted"),
        F.sum(F.when(F.col("learned") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    base = F.log10(F.lit(float(vocabulary.tokens + vocabulary.different + 1)))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * base).alias("base_score"),
        (counted + F.col("chance")).alias("score"))
