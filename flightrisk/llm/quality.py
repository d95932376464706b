"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when a share measured on its text is above a
cutoff. Labelled good documents show how many good ones a cutoff would lose, and
an exact binomial bound turns that count into a guarantee for documents without
labels. Cutoffs are chosen for each stratum (language) alone.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.text import NOT_SPACE, let, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Cutoffs tried for each measured share, strict to lenient.
CUTOFFS = (0.01, 0.02, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _paths() -> tuple[tuple[tuple[int, ...], ...], ...]:
    """Fixed sequences of joint cutoffs, lenient to strict, as a position in CUTOFFS for each rule.

    In one sequence for each rule, this rule is tightened first and then the others
    together; in the last all are tightened together. Past the end means no cutoff.
    """
    off, places = len(CUTOFFS), range(len(RULES))
    down = range(off - 1, -1, -1)
    led = [tuple(tuple(at if r == first else off for r in places) for at in down)
           + tuple(tuple(0 if r == first else at for r in places) for at in down) for first in places]
    return (*led, tuple(tuple(at for _ in places) for at in down))


PATHS = _paths()


def _repeat_words(ws: Column, width: int = 3) -> Column:
    """Words lying in a window of ``width`` words that occurs at least twice in ``ws``.

    Window hashes are sorted with their position packed into the low part, so
    equal windows become neighbours in n log n time however repetitive the text is.
    """
    n = F.size(ws)

    def covered(h: Column) -> Column:
        m = F.size(h).cast("long")
        packed = F.sort_array(F.transform(h, lambda x, i: x - F.pmod(x, m) + i))

        def starts(s: Column) -> Column:
            place = lambda x: F.pmod(x, m)
            equal = lambda a, b: F.get(h, place(a).cast("int")) == F.get(h, place(b).cast("int"))
            pairs = F.filter(
                F.transform(s, lambda x, k: F.when(F.get(s, k + 1) - x < m, k)), lambda k: k.isNotNull())
            twice = F.filter(pairs, lambda k: equal(F.get(s, k), F.get(s, k + 1)))
            return F.sort_array(F.array_distinct(F.flatten(
                F.transform(twice, lambda k: F.array(place(F.get(s, k)), place(F.get(s, k + 1)))))))

        def union(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        return let(let(packed, starts), union)

    hashes = F.transform(
        F.sequence(F.lit(0), n - width),
        lambda i: F.shiftright(F.xxhash64(*(F.get(ws, i + j) for j in range(width))), 1),
    )
    return F.when(n <= width, F.lit(0).cast("long")).otherwise(let(hashes, covered))


def text_measures(text: Column) -> list[Column]:
    """Counts on one whole text; all zero for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("long")
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    lines = let(with_words, lambda a: F.struct(
        F.size(a).cast("long").alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("dup")))
    by_word = let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n"), F.char_length(F.array_join(ws, "")).cast("long").alias("chars"),
        _repeat_words(ws).alias("repeat")))
    return [
        by_word.alias("_w"), lines.alias("_l"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[^\p{Lu}]+").alias("n_capitals"),
    ]


def measure(docs: DataFrame, carry: Column | None = None) -> DataFrame:
    """One row per document: doc_id, stratum (its language) and the counts the rules use.

    ``carry`` is passed on as column ``carried``.
    ``base_failed`` marks documents too short or too repetitive for any rule:
    under 50 words, or more than half of the words in repeated three-word windows.
    """
    kept = [] if carry is None else [carry.alias("carried")]
    # Inlining an array of one keeps later filters from measuring each text several times.
    measures = F.inline(F.array(F.struct(*text_measures(F.col("text")))))
    out = docs.select(*kept, "doc_id", F.col("lang").alias("stratum"), measures)
    out = out.select(
        *(["carried"] if kept else []), "doc_id", "stratum", F.col("_w.n").alias("n_words"), F.col("_w.chars").alias("word_chars"), "n_symbols",
        F.col("_l.dup").alias("n_dup_lines"), F.col("_w.repeat").alias("n_repeat_words"),
        F.col("_l.n").alias("n_lines"), "n_capitals",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by nine so that small n are exact to 1e-12."""
    x = n + 10.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    for i in range(1, 10):
        series = series - F.log(n + float(i))
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate): the exact p-value of "the true rate is above ``rate``".

    Terms are summed from k downwards. They fall at least geometrically below the
    mean, so terms past ten standard deviations no longer change the sum.
    At or above the mean the value is at least about one half; 1 is returned.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    steps = F.least(k, 40 + 10 * F.sqrt(n * rate)).cast("long")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        j = k - i.cast("double") + 1
        term = s["term"] * j * (1 - rate) / ((n - j + 1) * rate)
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    below = F.aggregate(F.slice(F.sequence(F.lit(0).cast("long"), steps), F.lit(2), steps.cast("int")), start, add)["sum"]
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.least(top * below, F.lit(1.0)))


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per stratum with a cutoff for each rule, null where none is certified.

    With probability 1 - ``error``, for all strata together, the rules reject at
    most the share ``false_rejection`` of a stratum's good documents. Joint cutoffs
    are tested, counting the good documents that any rule rejects, along the fixed
    sequences of PATHS. Each is followed from lenient to strict up to the first
    failure, which needs no correction along it; sequences and strata are corrected for by
    Bonferroni's bound. Among certified joint cutoffs the one that best separates
    poor from good labelled documents is taken, the more lenient on ties. With four
    strata, 297 good labels without a loss are enough. Strata with too few labels
    certify nothing and so reject nothing. Labels with a null quality are left
    out, and a document labelled twice counts as good if any label says so.
    """
    label = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("_good"))
    grid = F.array(*map(F.lit, CUTOFFS))
    passed = lambda r: F.size(F.filter(grid, lambda c: share(r) > c))
    known = measured.where(~F.col("base_failed")).select(
        "doc_id", "stratum", F.array(*map(passed, RULES)).alias("_passed")).join(label, "doc_id")
    steps = F.from_json(F.lit(json.dumps(PATHS)), "array<array<array<int>>>")
    rejects = lambda step: F.exists(F.arrays_zip(F.col("_passed").alias("a"), step.alias("b")), lambda x: x["a"] > x["b"])
    # A path only gets stricter, so the steps that let a document pass come first.
    counts = known.select("stratum", "_good", "_passed", F.posexplode(steps).alias("path", "steps")).select(
        "stratum", "_good", "path", F.size(F.filter("steps", lambda step: ~rejects(step))).alias("lets"),
    ).groupBy("stratum", "path", "lets").agg(
        F.sum((F.col("_good") > 0).cast("long")).alias("good"), F.sum((F.col("_good") <= 0).cast("long")).alias("poor"))
    paths = counts.groupBy("stratum", "path").agg(
        F.collect_list(F.struct("lets", "good", "poor")).alias("h"),
        F.sum("good").alias("all_good"), F.sum("poor").alias("all_poor"))
    lost = lambda part: F.aggregate(
        F.filter("h", lambda x: x["lets"] <= F.col("at")), F.lit(0).cast("long"), lambda s, x: s + x[part])
    tests = paths.select("*", F.posexplode(F.get(steps, F.col("path"))).alias("at", "step")).select(
        "stratum", "path", "at", "step", "all_good", "all_poor", lost("good").alias("good"), lost("poor").alias("poor"))
    # One row per stratum at each step: few rows, so one window over all of them is small.
    strata = F.size(F.collect_set(F.coalesce(F.concat(F.lit("="), "stratum"), F.lit("null"))).over(Window.partitionBy("path", "at")))
    lenient_first = Window.partitionBy("stratum", "path").orderBy("at")
    gain = F.coalesce(F.try_divide(F.col("poor"), F.col("all_poor")), F.lit(0.0)) - F.try_divide(F.col("good"), F.col("all_good"))
    certified = tests.withColumn("p", binomial_tail(F.col("good"), F.col("all_good"), false_rejection)).withColumn(
        "limit", F.lit(error / len(PATHS)) / strata
    ).withColumn("worst", F.max("p").over(lenient_first)).where("worst <= limit").withColumn("gain", gain)
    best = certified.where("gain > 0").groupBy("stratum").agg(
        F.max_by("step", F.struct("gain", -F.col("at"), -F.col("path"))).alias("step"))
    return best.select("stratum", *(F.get(grid, F.get("step", F.lit(i))).alias(f"max_{r}") for i, r in enumerate(RULES)))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for base failures and for shares above the stratum's cutoffs."""
    known = cutoffs.withColumnRenamed("stratum", "_stratum")
    over = F.lit(False)
    for r in RULES:
        over = over | F.coalesce(share(r) > F.col(f"max_{r}"), F.lit(False))
    return measured.join(known, measured["stratum"].eqNullSafe(known["_stratum"]), "left").withColumn(
        "kept", ~F.col("base_failed") & ~over
    ).drop("_stratum", *(f"max_{r}" for r in RULES))


def keep_good(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. Texts are measured again instead of joined."""
    judged = apply_cutoffs(measure(docs, F.struct(*docs.columns)), cutoffs)
    return judged.where("kept").select("carried.*")
