"""Text operators against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from flightrisk.llm import (
    components, decontamination, jobs, language, licenses, lines, mixing, quality, repeats, sharding, simhash, tokens,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, texts):
    for r in quality.measure(docs).collect():
        t, w = texts[r["doc_id"]] or "", words(texts[r["doc_id"]])
        triples = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


@pytest.mark.parametrize("k,n,rate", [(0, 1, 0.1), (0, 1000, 0.005), (3, 2000, 0.005), (9, 2000, 0.005), (30, 900, 0.05), (30, 40, 0.5)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
    p = Fraction(rate)
    exact = float(sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))) if k < n * rate else 1.0
    assert got == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_few_good_documents(spark):
    """Made-up measures: poor documents have many symbols, and one good one in 500 has."""
    rng = random.Random(3)
    rows = []
    for i in range(12_000):
        poor = i % 6 == 0
        rows.append((i, "en" if i % 40 else None, 100, 500, 100 if poor or rng.random() < 0.002 else 0, 0, 0, 5, 3, False, int(not poor)))
    names = "doc_id stratum n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals base_failed quality".split()
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in names[2:9]) + ", base_failed boolean, quality int")
    cutoffs = quality.choose_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    assert [r["stratum"] for r in cutoffs.collect()] == ["en"]  # too few labels without a language
    kept = quality.apply_cutoffs(measured, cutoffs).where("stratum = 'en'").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept))[0] == 0 and dict(map(tuple, kept))[1] > 0.99
    nothing = quality.choose_cutoffs(measured.drop("quality").limit(0), measured.select("doc_id", "quality"))
    assert quality.apply_cutoffs(measured, nothing).where("not kept").count() == 0


def test_three_hundred_good_labels_certify_a_cutoff(spark):
    """Made-up measures in four languages: only poor documents have symbols."""
    rows = [(i, f"l{i % 4}", 100, 500, 100 * (i >= 1200), 0, 0, 5, 3, False, int(i < 1200)) for i in range(1400)]
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
    measured = spark.createDataFrame(
        rows, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in names) + ", base_failed boolean, quality int")
    cutoffs = quality.choose_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    kept = quality.apply_cutoffs(measured, cutoffs).where("kept")
    assert (kept.count(), kept.agg(F.min("quality")).first()[0]) == (1200, 1)


def test_keep_good_returns_whole_rows(docs):
    cutoffs = quality.choose_cutoffs(quality.measure(docs), docs.selectExpr("doc_id", "1 as quality"))
    good = quality.keep_good(docs, cutoffs)
    assert good.columns == docs.columns
    assert good.count() == quality.measure(docs).where("not base_failed").count()


def test_repeated_lines(spark):
    rng = random.Random(11)
    pool = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 25))] for _ in range(60)]
    made = {}
    for i in range(80):
        text = []
        for _ in range(rng.randrange(0, 7)):
            line = list(rng.choice(pool))
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = f"w{rng.randrange(60)}"
            text.append(" ".join(line))
        made[i] = "\n".join(text)
    made |= {80: None, 81: " \n\n ", 82: made[5], 83: "\t" + made[6]}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    places = [(i, k, line, set(words(line))) for i, t in made.items() for k, line in enumerate((t or "").split("\n")) if words(line)]
    alike = lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    gone, links = defaultdict(list), Counter()
    for at, (i, k, line, w) in enumerate(places):
        if any(alike(w, v) for *_, v in places[:at]):
            gone[i].append(k)
        links[i] += len({other for *_, other, v in places if other != line and alike(w, v)})
    result = lines.count_repeated_lines(docs)
    got = {r["doc_id"]: (r["n_removed"], r["removed_lines"], r["n_links"]) for r in result.collect()}
    assert got == {i: (len(gone[i]), gone[i], links[i]) for i in made}
    for r in lines.remove_lines(docs, result).collect():
        text = made[r["doc_id"]]
        assert r["text"] == (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[r["doc_id"]]))


def test_lines_of_an_empty_table(no_docs):
    assert lines.count_repeated_lines(no_docs).count() == 0


def removed_by_hand(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        gone = set()
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out[i] = (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window", [20, 6])
def test_repeated_passages_are_removed(docs, texts, window):
    got = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs, window).collect()}
    assert got == removed_by_hand(texts, window)


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, texts):
    """Made-up deliveries: one id with a short and a long text, both with passages seen earlier."""
    passage, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "pq")
    rows = [(1, passage), (2, other), (7, f"x y z {passage} end"), (7, other), (7, "short"), (7, None), (9, f"a {passage}")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["kept"]) for r in got) == sorted([
        (1, 0, passage), (2, 0, other), (7, 25, "x y z end"), (7, 25, ""), (7, 0, "short"), (7, 0, ""), (9, 25, "a")])


def test_window_hashes_tell_sequences_apart():
    w = [str(i % 7).encode() for i in range(50)]
    for length in (1, 2, 5, 10, 20):
        h = repeats.window_hashes(w, length)
        keys = [tuple(w[i:i + length]) for i in range(len(w) - length + 1)]
        assert len(h) == len(keys) and len(set(zip(keys, h.tolist()))) == len(set(keys)) == len(set(h.tolist()))


def test_mix_meets_targets(docs, texts):
    size = {i: len(words(t)) for i, t in texts.items()}
    sizes = docs.sparkSession.createDataFrame(list(size.items()), "doc_id long, size long").join(
        docs.select("doc_id", "source", F.lit(0).alias("tie")), "doc_id")
    rows = mixing.mix(sizes, mixing.source_targets(sizes)).collect()
    assert len(rows) == len(texts)
    of = defaultdict(list)
    for r in rows:
        of[r["source"]].append(r)
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        assert (r["position"] is not None) + (r["repeat_position"] is not None) == (r["taken"] // r["size"] if r["size"] else 0)
        assert all(0 <= p <= 1 for p in (r["position"], r["repeat_position"]) if p is not None)
    names = sorted((s for s in of if s), key=lambda s: s) + [None]
    whole = {s: sum(r["size"] for r in of[s]) for s in names}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:  # share by weight, again and again without the sources that are full
        level = (1.5 * sum(whole.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * whole[s]}
        target |= {s: 2 * whole[s] if s in full else level * weight[s] for s in full or free}
        free = free - full if full else set()
    for s in names:
        assert of[s][0]["target"] == pytest.approx(target[s]) and of[s][0]["source_size"] == whole[s]
        assert abs(sum(r["taken"] for r in of[s]) - target[s]) <= max(r["size"] for r in of[s]) / 2 + 1


def test_training_order_follows_the_schedule(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "concat('s', id % 3) as source", "id as at")
    order = [r["source"] for r in mixing.in_training_order(docs).collect()]
    first, last = Counter(order[:1000]), Counter(order[-1000:])
    assert first["s0"] > 1.3 * last["s0"] and last["s2"] > 1.3 * first["s2"]
    assert len(order) == pytest.approx(6000, abs=5)


def test_shards_are_even_and_gapless(docs):
    for shards in (1, 7, 40):
        rows = sharding.assign_shards(docs, shards, ties=("text",)).collect()
        assert len(rows) == docs.count() and rows[0]["row"] == "r"
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(len(slots[s]) for s in range(shards)) <= 1


def test_places_follow_the_training_time(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('w ', 10) as text", "concat('s', id % 3) as source")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").localCheckpoint()
    rows = corpus_pipeline.assign_shards(spark, mixed.repartition(3), "").collect()
    assert len(rows) == mixed.count() > 1300
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append((r["slot"], r["training_time"]))
    for places in map(sorted, shards.values()):
        assert [slot for slot, _ in places] == list(range(len(places)))
        assert [time for _, time in places] == sorted(time for _, time in places)


def test_few_rows_move_to_a_new_shard(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(rows, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) / len(before) < 0.45  # dealing anew would move ten elevenths


def test_licences(spark):
    grant, notice = licenses.SENTENCES["mit_grant"], licenses.SENTENCES["mit_notice"]
    texts = {
        1: "Some words.\nReleased under the MIT License.\nMore words.", 2: f"{grant.capitalize()}:\n\n{notice}.", 3: f"{notice}. {grant}.",
        4: "licensed under the\nApache License, Version 2.0.", 5: "We licensed nothing.", 6: None, 7: "",
        8: "Licensed under CC BY-NC 4.0.\nthe end", 9: "no stop here\nAll rights reserved",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: ["Apache-2.0"], 8: ["CC-BY-NC-4.0"], 9: ["Proprietary"]}


def test_any_holder_may_be_named_in_the_endorsement_clause():
    """The usual third clause under made-up and well-known holders."""
    find = licenses.SentenceFinder(licenses.SENTENCES).find
    clause = licenses.SENTENCES["bsd_endorse"]
    for holder in ("the copyright holder", "the University", "Some Company, Inc", "the <organization>"):
        assert find(f"3. {clause.replace('the copyright holder', holder)}.".replace("3. ", "")) == ["bsd_endorse"]
    assert find("neither the name of the game nor its rules matter. nothing else") == []


def test_mix_does_not_depend_on_row_order(spark, tmp_path):
    """Repeated ids with texts of different sizes."""
    rows = [(i % 5, "w " * (i + 1), f"s{i % 2}") for i in range(40)]
    results = []
    for name, order in (("a", rows), ("b", rows[::-1]), ("c", rows[7:] + rows[:7])):
        spark.createDataFrame(order, "doc_id long, text string, source string").write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(sorted(map(tuple, jobs.mix_sources(spark, str(tmp_path / name)).select("doc_id", "size", "target", "taken").collect())))
    assert results[0] == results[1] == results[2]


def test_notices_between_open_lines_are_found():
    """Made-up files whose notices follow lines without a full stop."""
    find = licenses.SentenceFinder(licenses.SENTENCES).find
    assert find("no stop here\nReleased under the MIT License.") == ["mit_released"]
    assert find("no stop here\nAll rights reserved;\nmore") == ["reserved"]
    assert find("A tool. Released under\nthe MIT License\nimport x") == ["mit_released"]
    assert find("Released under the MIT License.") == ["mit_released"]  # once, though a line and a sentence
    assert find("it is not released under the MIT License.") == []
    assert find("released under the MIT License of old") == []
    assert find(
        "# Copyright 2020 Some One\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
        "# you may not use this file except in compliance with the License.\n") == ["apache_2_the", "apache_use"]
    assert find(
        "# Copyright (C) 2020 Some One\n#\n# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either "
        "version 3 of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope "
        "that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or "
        "FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details.\n") == ["gpl_3_free", "gpl_hope"]


def test_common_licences_are_known(spark):
    """Usual notices of common licences, under made-up copyright lines."""
    gnu = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}\nas published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", "General Public License", "2"), "GPL-3.0": gnu.format("program", "General Public License", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "SPDX-License-Identifier: CC0-1.0", "Unlicense": "This is free and unencumbered software released into the public domain.",
        "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "MIT": "This project is licensed under the MIT License - see the LICENSE.md file for details",
        "CC-BY-NC-SA-3.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
    }
    docs = spark.createDataFrame([(i, f"Copyright 2020 Some One\n{t}\n") for i, t in enumerate(notices.values())], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(docs).collect()} == {i: [x] for i, x in enumerate(notices)}


def fingerprint_by_hand(text: str | None) -> int:
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint_by_hand(t) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = groups_by_hand(links, texts)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], groups[i]) for i in texts}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(groups.values())


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_links_connect_all_close_fingerprints(spark, tile_rows):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(30):  # chains of close values, far apart at their ends
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            values.add(v)
    values = sorted(values)
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 3]
    df = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "node long, fp long")
    found = [(r["a"], r["b"]) for r in simhash.link_fingerprints(df, 3, tile_rows).collect()]
    assert set(found) <= set(links) | {(b, a) for a, b in links}
    assert groups_by_hand(found, range(len(values))) == groups_by_hand(links, range(len(values)))


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 480)] + [(7, 7)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = groups_by_hand(links, {n for x in links for n in x})
    assert got == {n: expected[n] for n in linked}
    assert components.connected_components(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_token_counts(docs, texts, model):
    pieces = tokens.prefix_counts(model).pieces
    for r in docs.select("doc_id", tokens.count_tokens(F.col("text"), model, 50).alias("t")).collect():
        text = texts[r["doc_id"]] or ""
        assert r["t"]["n_tokens"] == len(pieces.encode(text))
        cut = text[: r["t"]["fitting_chars"]]
        assert len(pieces.encode(cut)) <= 50 and (cut == text or len(pieces.encode(text)) > 50)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" ▁a\n\tthe<s>é0"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_every_prefix_count_is_exact(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counter = tokens.prefix_counts(f.read())
    for at, total in zip(*counter.ends(text)):
        assert total == len(counter.pieces.encode(text[:at]))
    if text:
        assert counter.ends(text)[0][-1] == len(text)
    for limit in (0, 1, 5, 12):
        # The empty text has no tokens, and every other one is counted by the model itself.
        fits = max(k for k in range(len(text) + 1) if len(counter.pieces.encode(text[:k])) <= limit)
        assert counter.fitting(text, limit) == (len(counter.pieces.encode(text)), fits)


def test_long_runs_without_a_space_are_cut_inside(model):
    counter, rng = tokens.prefix_counts(model), random.Random(4)
    for alphabet in ("漢字かな交じり文です。", "abcdefghijklmnopqrstuvwxyz0123456789+/", "aaaab", "thequickbrownfoxing"):
        run = "".join(rng.choice(alphabet) for _ in range(3000))
        n, fits = counter.fitting(f"start {run}", 500)
        assert n == len(counter.pieces.encode(f"start {run}")) and fits > 100
        near = range(fits - 20, fits + 60)
        assert fits == max(k for k in near if len(counter.pieces.encode(f"start {run}"[:k])) <= 500)


def test_benchmark_items_are_found(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = {i: text(30) for i in range(20)} | {20: None, 21: "short", 22: ""}
    edited = list(items[5])
    for at in rng.sample(range(len(edited)), 5):
        edited[at] = "z"
    planted = {
        1: f"{text(80)} {items[3]} {text(10)}", 2: items[4].upper().replace(" ", "\n  "), 3: f"{text(300)}. {''.join(edited)}!",
        4: text(2000), 5: None, 6: "", 7: items[6][: len(items[6]) // 2], 8: f"{items[1]} {items[2]}", 9: items[7][1:-1],
    }
    docs = spark.createDataFrame(list(planted.items()), "doc_id long, text string")
    table = spark.createDataFrame([*items.items(), (3, items[3])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark(docs, table).collect()}
    assert found == {(1, 3), (2, 4), (3, 5), (8, 1), (8, 2), (9, 7)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, table).collect()} == {4, 5, 6, 7}
    assert decontamination.find_benchmark(docs, table.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "So, what is IT?"), (2, "somewhat is it"), (3, "yes"), (4, "what  is\nit yes"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is it"), (2, "yes!"), (3, "?"), (4, "")], "item_id long, text string")
    found = decontamination.find_benchmark(docs, items)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0), (4, 1, 0), (3, 2, 0), (4, 2, 0)}


def test_items_searched_in_parts_are_all_found(spark):
    rng = random.Random(3)
    texts = {i: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    found = docs.select("doc_id", decontamination.benchmark_matches(F.col("text"), items, items_at_once=7).alias("m")).collect()
    assert all([x["item_id"] for x in r["m"]] == [r["doc_id"]] for r in found) and len(found) == 30


def test_banded_edits_match_full_alignment():
    rng = np.random.default_rng(4)
    for _ in range(60):
        item, body = rng.integers(0, 4, 15).astype(np.uint8), rng.integers(0, 4, 40).astype(np.uint8)
        at = int(rng.integers(0, 25))
        body[at:at + 15] = np.where(rng.random(15) < 0.9, item, 9)
        full = np.zeros(41, int)
        for row, letter in enumerate(item, 1):
            new = np.full(41, row)
            for j in range(1, 41):
                new[j] = min(full[j - 1] + (body[j - 1] != letter), full[j] + 1, new[j - 1] + 1)
            full = new
        assert decontamination.banded_edits(item, body, -15, 60) == full.min()


def test_languages_are_told_apart(spark):
    """Made-up languages: words from different letters, some shared."""
    rng = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "бвгдежзи"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(rng.randrange(8, 60)))
    rows = [(i, make(lang := ("aa", "bb", "cc")[i % 3]), lang) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "abc", None), (902, "123 !", "bb"), (903, "", "cc")], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 <> 1 or doc_id % 2 = 0"), per_language=60)
    assert model.languages == ["aa", "bb", "cc"]
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.identify(F.col("text"), model, docs).alias("p")).collect()}
    assert sum(got[i]["lang"] == lang for i, _, lang in rows) >= 595
    assert all(got[i]["lang"] == "und" and got[i]["score"] == 0 for i in (900, 902, 903))
    assert all(0 <= p["score"] <= 1 for p in got.values())
    untrained = language.train(docs.limit(0))
    assert docs.select(language.identify(F.col("text"), untrained, docs)["lang"]).distinct().count() == 1


def test_every_language_is_learned(spark):
    """230 made-up languages, each written with letters of its own."""
    rng = random.Random(6)
    rows = [(i, "".join(chr(0x4E00 + 40 * (i % 230) + rng.randrange(12)) for _ in range(60)), f"l{i % 230}") for i in range(230 * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    right = docs.where(language.identify(F.col("text"), model, docs)["lang"] == F.col("lang")).count()
    assert len(model.languages) == 230 and right > 0.9 * len(rows)


def test_empty_tables(no_docs, model):
    assert quality.measure(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert licenses.find_licenses(no_docs).count() == 0
    assert sharding.assign_shards(no_docs, 4).count() == 0
    assert mixing.in_training_order(no_docs).count() == 0
    assert no_docs.select(tokens.count_tokens(F.col("text"), model, 10)).count() == 0


def test_rows_without_id_and_repeated_rows(docs):
    """A document delivered twice and rows without an id break nothing and lose no row."""
    twice = docs.union(docs.where("doc_id < 20")).union(docs.where("doc_id in (3, 60)").selectExpr(
        "cast(null as bigint) as doc_id", *docs.columns[1:]))
    n = twice.count()
    assert repeats.remove_repeats(twice).count() == n
    assert simhash.near_duplicates(twice).count() == n
    assert sharding.assign_shards(twice, 5, ties=("text",)).count() == n
    assert quality.measure(twice).count() == n
    digest = hashlib.sha256(repr(sorted(map(str, sharding.assign_shards(twice, 5, ties=("text",)).collect()))).encode()).hexdigest()
    again = sharding.assign_shards(twice.repartition(3), 5, ties=("text",)).collect()
    assert digest == hashlib.sha256(repr(sorted(map(str, again))).encode()).hexdigest()
