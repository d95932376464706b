"""The recurrent language model: exact gradients, exact word counts, and skill on unseen documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightrisk.llm import recurrent as R


@pytest.fixture(scope="module")
def sequences():
    rng = np.random.default_rng(0)
    return [rng.integers(0, R.BUCKETS, n).astype(np.int32) for n in (5, 9, 1, 3, 40)]


def test_gradients_equal_small_differences(sequences, monkeypatch):
    flat = R.first_weights(np.ones(R.BUCKETS)).astype(np.float64)
    w, found = R.unpack(flat), {}

    class Collect(R._Adagrad):
        def __call__(self, name, gradient, at=slice(None)):
            found.setdefault(name, np.zeros(R.SHAPES[name]))[at] += gradient

    monkeypatch.setattr(R, "_Adagrad", Collect)
    R.fit(flat, sequences, lanes=2, steps=64)
    for name, gradient in found.items():
        for at in map(tuple, np.argwhere(np.abs(gradient) > 1e-3)[:300:100]):
            was, loss = w[name][at], []
            for shift in (1e-4, -1e-4):
                w[name][at] = was + shift
                loss.append(-R.score(flat, sequences, lanes=2).sum())
            w[name][at] = was
            assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 2e-4, rel=1e-2, abs=1e-4), name


def test_scores_do_not_depend_on_lanes_or_windows(sequences):
    flat = R.first_weights(np.ones(R.BUCKETS))
    alone = [R.score(flat, [s], lanes=1, steps=1000)[0] for s in sequences]
    assert R.score(flat, sequences, lanes=3, steps=7) == pytest.approx(alone, rel=1e-4)


def test_a_long_document_left_alone_is_read_in_longer_windows():
    docs = [np.arange(n, dtype=np.int32) for n in (640, 16, 16, 16)]
    made = list(R.windows(docs, lanes=4, steps=16, stretch=True))
    assert [target.shape for target, *_ in made] == [(16, 4)] + [(64, 1)] * 9 + [(48, 1)]
    assert np.concatenate([target[:, 0] for target, *_ in made]).tolist() == docs[0].tolist()


def test_chances_of_all_buckets_add_up_to_one():
    w = R.unpack(R.first_weights(np.arange(R.BUCKETS)))
    h = np.full((R.BUCKETS, R.UNITS), 0.3, np.float32)
    assert np.exp(R.log_chances(w, h, np.arange(R.BUCKETS))).sum() == pytest.approx(1, rel=1e-4)


def test_counts_equal_plain_python(spark, docs, texts):
    got = {r.doc_id: r for r in R.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    split = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    learned = Counter(w for i, ws in split.items() if i % 5 for w in ws)
    total = sum(learned.values())
    assert got.keys() == split.keys()
    for i, ws in split.items():
        base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(learned[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and -math.inf < got[i].score < 0


def test_word_order_is_learned(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(f"a{(k := rng.randrange(8))} b{k}" for _ in range(60))) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    unseen = R.score_documents(table, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.8 * unseen[1]


def test_every_training_document_teaches_the_network(spark):
    for text in ("one two three", "four five six", "seven eight nine"):
        table = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        vocabulary = R.learn_vocabulary(R.count_words(table, F.lit(True)), 1)
        assert (R.train(table, vocabulary) != R.first_weights(vocabulary.bucket_tokens)).any(), text


def test_empty_table_and_no_training_documents(spark, no_docs, docs):
    assert R.score_documents(no_docs, F.lit(True)).count() == 0
    r = R.score_documents(docs.where("doc_id in (87, 89)"), F.lit(False)).orderBy("doc_id").collect()
    assert [(x.n_tokens, x.n_known, x.train_tokens) for x in r] == [(1, 0, 0), (2, 0, 0)]
