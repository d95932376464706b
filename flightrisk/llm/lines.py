"""Removal of lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join on the words of each line. Words are ordered from rare
to frequent, and two lines of n and m different words with a Jaccard similarity of t
or more must share one of the first n - ceil(t n) + 1 words of one and the same of
the other. Only lines that meet there are compared, and most of these are ruled out
by their lengths, by the position of the shared word, and by a 64-bit parity of
their words before any text is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.text import NOT_SPACE, let, words
from flightrisk.sources.store import TableStore

_BUCKETS = 1 << 16
_SLOTS = 1 << 18
#: Parities that differ in so few of 64 bits hint at near copies; the hint saves disk and decides nothing.
_CLOSE = 16


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` for every line with a word; line numbers count all lines from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(NOT_SPACE)).withColumn("line_key", F.xxhash64("line"))


def rarity_ranks(docs: DataFrame) -> Column:
    """Rank of each of 65,536 word buckets by the number of words in it, as an array constant."""
    word = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = dict(map(tuple, word.groupBy(F.xxhash64("word").bitwiseAND(_BUCKETS - 1)).count().collect()))
    ranks = [0] * _BUCKETS
    for rank, bucket in enumerate(sorted(range(_BUCKETS), key=lambda b: (counts.get(b, 0), b))):
        ranks[bucket] = rank
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<int>")


def _word_hashes(line: str) -> Column:
    """Hashes of the different words of a line."""
    return F.array_distinct(F.transform(words(F.col(line)), lambda w: F.xxhash64(w)))


def _least_overlap(n: Column, similarity: float) -> Column:
    """Shared words that two lines with ``n`` different words in all must have."""
    return F.ceil(n * (similarity / (1 + similarity)) - 1e-9)


def line_prefixes(lines: DataFrame, ranks: Column, similarity: float) -> DataFrame:
    """Each different line at its first place, with its rarest words, their number and its parity."""

    def rare(hashes: Column) -> Column:
        # Half of the hash is enough to meet by; a chance meeting is ruled out later.
        order = F.sort_array(F.transform(hashes, lambda h: F.shiftleft(
            F.get(ranks, h.bitwiseAND(_BUCKETS - 1).cast("int")).cast("long"), 47).bitwiseOR(F.shiftrightunsigned(h, 17))))
        n = F.size(hashes)
        parity = F.aggregate(hashes, F.lit(0).cast("long"), lambda p, h: p.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))))
        return F.struct(
            n.alias("n"), parity.alias("parity"),
            F.transform(
                F.slice(order, F.lit(1), (n - F.ceil(n * similarity - 1e-9) + 1).cast("int")),
                lambda w: (F.shiftright(w, 31) - (1 << 31)).cast("int")).alias("rare"))

    first = Window.partitionBy("line_key").orderBy("doc_id", "line_no")
    made = lines.select("line_key", "doc_id", "line_no", let(_word_hashes("line"), rare).alias("w"))
    return made.withColumn("nth", F.row_number().over(first)).where("nth = 1").select(
        F.monotonically_increasing_id().alias("id"), "line_key", "doc_id", "line_no", "w.*")


def _words_of_met_lines(lines: DataFrame, different: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, pivot, line_key, place, line`` of every line in a pair; ``pivot`` is its first close partner, or itself.

    Most lines are in no pair. A bit table of fixed size, at most 2^18 rows of 64 bits, keeps
    nearly all of these out of the shuffle; the join after it is exact.
    """
    partner = F.struct(F.col("b").alias("id"), F.when(F.col("close"), F.col("a")).otherwise(F.col("b")).alias("pivot"))
    pivots = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("a").alias("pivot")), partner))).groupBy(
        "id").agg(F.min("pivot").alias("pivot"))
    wanted = TableStore(lines.sparkSession).write_and_read(pivots.join(different.select(
        "id", F.col("line_key").alias("key"), F.struct("doc_id", "line_no").alias("place")), "id"), "llm/met_lines")

    def slot(key: str) -> Column:
        return F.col(key).bitwiseAND(_SLOTS - 1)

    def bit(key: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 40).bitwiseAND(63).cast("int"))

    bits = wanted.groupBy(slot("key").alias("slot")).agg(F.bit_or(bit("key")).alias("bits"))
    likely = lines.join(F.broadcast(bits), (slot("line_key") == F.col("slot")) & (F.col("bits").bitwiseAND(bit("line_key")) != 0))
    return likely.select("doc_id", "line_no", "line_key", "line").join(
        wanted, (F.col("line_key") == F.col("key")) & F.struct("doc_id", "line_no").eqNullSafe(F.col("place"))
    ).select("id", "pivot", "line_key", "place", "line")


def _compare(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Every pair with its keys, places and whether it is ``similar``, null if that takes the whole lines.

    Near copies differ from their common pivot in few words, and the words in which two lines
    differ follow exactly from those. So pairs carry differences instead of whole lines. Lines with
    different pivots are mostly unlike, which a 512-bit parity of their words shows.
    """

    def parity(part: Column) -> Column:
        return F.aggregate(F.col("words"), F.lit(0).cast("long"), lambda p, h: F.when(
            F.shiftright(h, 6).bitwiseAND(7) == part,
            p.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int")))).otherwise(p))

    pivot = texts.select(F.col("id").alias("pivot_id"), F.col("line").alias("pivot_line"))
    apart = F.concat(F.array_except("words", "pivot_words"), F.array_except("pivot_words", "words"))
    near = TableStore(pairs.sparkSession).write_and_read(texts.join(pivot, F.col("pivot") == F.col("pivot_id")).withColumns(
        {"words": _word_hashes("line"), "pivot_words": _word_hashes("pivot_line")}).select(
        "id", "pivot", "line_key", "place", F.size("words").alias("n"), apart.alias("apart"),
        F.array(*(parity(F.lit(k)) for k in range(8))).alias("parity")), "llm/line_differences")
    one, two = (near.select(*(F.col(c).alias(f"{k}_{c}") for c in near.columns)) for k in "ab")
    n = F.col("a_n") + F.col("b_n")
    differing = F.size("a_apart") + F.size("b_apart") - 2 * F.size(F.array_intersect("a_apart", "b_apart"))
    odd = sum((F.bit_count(F.col("a_parity")[k].bitwiseXOR(F.col("b_parity")[k])) for k in range(8)), F.lit(0))
    need = _least_overlap(n, similarity)
    return pairs.join(one, F.col("a") == F.col("a_id")).join(two, F.col("b") == F.col("b_id")).select(
        "a", "b", "a_line_key", "a_place", "b_line_key", "b_place",
        F.when(F.col("a_pivot") == F.col("b_pivot"), (n - differing) / 2 >= need).when(odd > n - 2 * need, False).alias("similar"))


def similar_lines(docs: DataFrame, similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Different lines, and the pairs of them that are similar.

    The first table has ``line_key, doc_id, line_no`` of each line's first place. The
    second has ``earlier`` and ``later`` line keys, ordered by those places.
    """
    store = TableStore(docs.sparkSession)
    lines = split_lines(docs)
    different = store.write_and_read(line_prefixes(lines, rarity_ranks(docs), similarity), "llm/line_prefixes")
    met = different.select("id", "n", "parity", F.posexplode("rare").alias("at", "word"))
    a, b = met.alias("a"), met.alias("b")
    both = F.col("a.n") + F.col("b.n")
    need = _least_overlap(both, similarity)
    odd = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    possible = (
        (F.col("a.word") == F.col("b.word")) & (F.col("a.id") < F.col("b.id"))
        & (F.least("a.n", "b.n") >= need)
        & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= need)
        & (odd <= both - 2 * need))
    pairs = store.write_and_read(
        a.join(b, possible).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), (odd <= _CLOSE).alias("close")).distinct(),
        "llm/line_pairs")
    texts = store.write_and_read(_words_of_met_lines(lines, different, pairs), "llm/line_words")
    verdicts = store.write_and_read(_compare(pairs, texts, similarity), "llm/line_verdicts")
    far = verdicts.where("similar is null").select("a", "b")
    one, two = (texts.select(*(F.col(c).alias(f"{k}_{c}") for c in ("id", "line_key", "place", "line"))) for k in "ab")
    places = ["a_line_key", "a_place", "b_line_key", "b_place"]
    similar = verdicts.where("similar").select(*places).unionByName(
        far.join(one, F.col("a") == F.col("a_id")).join(two, F.col("b") == F.col("b_id")).withColumns(
            {"a_words": _word_hashes("a_line"), "b_words": _word_hashes("b_line")}).where(
            F.size(F.array_intersect("a_words", "b_words")) >= _least_overlap(F.size("a_words") + F.size("b_words"), similarity)).select(*places))
    swap = F.col("b_place") < F.col("a_place")
    first, second = F.col("a_line_key"), F.col("b_line_key")
    return different.select("line_key", "doc_id", "line_no"), similar.select(
        F.when(swap, second).otherwise(first).alias("earlier"), F.when(swap, first).otherwise(second).alias("later"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For every line with a word: ``doc_id, line_no, removed, n_links``.

    A line is removed if the same or a similar line stands earlier (smaller doc_id, or
    further up), judged on the input. ``n_links`` counts the different lines similar to it.
    """
    different, similar = similar_lines(docs, similarity)
    similar = TableStore(docs.sparkSession).write_and_read(similar, "llm/similar_lines")
    links = similar.select(F.explode(F.array(
        F.struct(F.col("earlier").alias("line_key"), F.lit(False).alias("follows")),
        F.struct(F.col("later").alias("line_key"), F.lit(True).alias("follows")))).alias("l")).groupBy("l.line_key").agg(
        F.count("*").alias("n_links"), F.max("l.follows").alias("follows"))
    first = different.join(links, "line_key", "left").select(
        "line_key", F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_line"), "n_links", "follows")
    again = ~(F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("line_no") == F.col("first_line")))
    return split_lines(docs).drop("line").join(first, "line_key").select(
        "doc_id", "line_no", (again | F.coalesce("follows", F.lit(False))).alias("removed"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def count_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: ``doc_id, n_lines, n_removed, removed_lines, n_links``.

    ``n_lines`` counts lines with a word, and ``removed_lines`` has the removed ones' numbers.
    Rows sharing a doc_id are read as one document.
    """
    per_doc = repeated_lines(docs, similarity).groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if("removed").alias("n_removed"),
        F.array_sort(F.collect_list(F.when(F.col("removed"), F.col("line_no")))).alias("removed_lines"), F.sum("n_links").alias("n_links"))
    ids = docs.select(F.col("doc_id").alias("id")).distinct()
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return ids.join(per_doc, ids["id"].eqNullSafe(per_doc["doc_id"]), "left").select(
        F.col("id").alias("doc_id"), zero("n_lines"), zero("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"), zero("n_links"))


def remove_lines(docs: DataFrame, per_doc: DataFrame) -> DataFrame:
    """The documents with the lines in ``removed_lines`` taken out of their texts."""
    gone = per_doc.select(F.col("doc_id").alias("_id"), "removed_lines")
    kept = F.array_join(F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.when(~F.array_contains(F.col("removed_lines"), i), line)),
        lambda line: line.isNotNull()), "\n")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_key"), "text")
    joined = packed.join(gone, F.col("_key").eqNullSafe(F.col("_id")), "left")
    text = F.when(F.col("removed_lines").isNull() | F.col("text").isNull(), F.col("text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
