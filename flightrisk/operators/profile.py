"""Exploratory aggregates behind the delay figures.

Rates are ``100 * mean(label)``. Null group keys are removed first, as the
figures ignore them. Every aggregate is partial-then-final, so a hub airport
or a dominant carrier costs one row per task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CLEANING
from ..functions.columns import col, nan_to_null, pct
from ..functions.draws import clip
from .joins import checked_broadcast


def carrier_counts(
    df: DataFrame, code_col: str = "airline_code", carriers: tuple[str, ...] = DEFAULT_CLEANING.carriers
) -> DataFrame:
    """Rows per kept carrier (every row counted), each carrier's share of the
    kept rows and the share of all rows kept, in one pass without a shuffle."""
    code = F.col(code_col)
    totals = df.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(code == c).alias(f"_n{i}") for i, c in enumerate(carriers)],
    )
    kept = sum((F.col(f"_n{i}") for i in range(len(carriers))), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("airline_code"),
                F.col(f"_n{i}").alias("n_flights"),
                F.coalesce(pct(F.col(f"_n{i}"), kept), F.lit(0.0)).alias("share_pct"),
                F.coalesce(pct(kept, F.col("_all")), F.lit(0.0)).alias("retained_pct"),
            )
            for i, c in enumerate(carriers)
        ]
    )
    return totals.select(F.inline(rows))


def delay_summary(df: DataFrame, delay_col: str = "delay_minutes") -> DataFrame:
    """Count, mean and exactly interpolated median, p95 and p99 of non-missing delays.

    ``percentile`` keeps one counter per distinct value, which is small for
    whole-minute delays.
    """
    d = nan_to_null(delay_col)
    return (
        df.select(d.alias("_d"))
        .filter(F.col("_d").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("_d").alias("mean_delay"),
            F.percentile("_d", [0.5, 0.95, 0.99]).alias("_q"),
        )
        .select(
            "n_flights",
            "mean_delay",
            F.col("_q")[0].alias("median_delay"),
            F.col("_q")[1].alias("p95_delay"),
            F.col("_q")[2].alias("p99_delay"),
        )
    )


def rate_by(df: DataFrame, key: str | Column, label: str = "is_eu261_eligible", name: str | None = None) -> DataFrame:
    """Flights and eligible-rate per value of ``key``; NULL keys left out."""
    k = col(key).alias(name) if name else col(key)
    out_name = name or (key if isinstance(key, str) else None)
    grouped = df.select(k, F.col(label).alias("_y"))
    key_name = grouped.columns[0] if out_name is None else out_name
    return (
        grouped.filter(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias("n_flights"), (F.avg("_y") * 100.0).alias("rate_pct"))
    )


def rate_by_airline(clean: DataFrame) -> DataFrame:
    """Eligible-rate per carrier, lowest first (ties by code)."""
    return rate_by(clean, "airline_code").orderBy("rate_pct", "airline_code")


def top_by_rate(
    clean: DataFrame, key: str, out_name: str, min_flights: int = 50, k: int = 20
) -> DataFrame:
    """The ``k`` groups with the highest rate among those with at least
    ``min_flights``, ranked 1..k (ties by code). The final ordering runs on
    at most ``k`` rows per task (a top-k, not a full sort)."""
    rates = rate_by(clean, key, name=out_name).filter(F.col("n_flights") >= min_flights)
    top = rates.orderBy(F.desc("rate_pct"), F.asc(out_name)).limit(k)
    w = Window.orderBy(F.desc("rate_pct"), F.asc(out_name))
    return top.select(F.row_number().over(w).alias("rank"), out_name, "n_flights", "rate_pct")


def rate_by_age(clean: DataFrame, age_col: str = "aircraft_age", min_flights: int = 20) -> DataFrame:
    """Eligible-rate per whole-year aircraft age (half-even), ages with >= ``min_flights``."""
    age = F.rint(F.col(age_col)).cast("int")
    return (
        rate_by(clean.withColumn("age", age), "age")
        .filter(F.col("n_flights") >= min_flights)
        .select("age", "n_flights", "rate_pct")
    )


def age_trend(age_rates: DataFrame) -> DataFrame:
    """Unweighted least-squares line of rate on age through the age groups;
    NULL slope and intercept with fewer than two points."""
    return age_rates.agg(
        F.regr_slope("rate_pct", "age").alias("slope"),
        F.regr_intercept("rate_pct", "age").alias("intercept"),
        F.count(F.lit(1)).alias("n_points"),
    )


def weekday_hour_pivot(
    clean: DataFrame, label: str = "is_eu261_eligible", hours: range = range(25)
) -> DataFrame:
    """Rate by weekday (rows, Monday 0) and scheduled hour (columns h0..h24);
    a cell without flights is NULL. The pivot values are fixed, so this is a
    single aggregate."""
    base = clean.filter(F.col("day_of_week").isNotNull()).select(
        "day_of_week", "hour", (F.col(label) * 100.0).alias("_y")
    )
    piv = base.groupBy("day_of_week").pivot("hour", list(hours)).agg(F.avg("_y"))
    return piv.select("day_of_week", *[F.col(str(h)).alias(f"h{h}") for h in hours])


def _pair_moments(k: int):
    """Per-task pairwise-complete moments of ``k`` columns, in long form.

    Values are shifted by the task's first non-missing value of each column
    for numerical stability; each pair gets its count, means and centred
    second moments over the rows where both are present.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        ii, jj = np.triu_indices(k, 1)
        shift = None
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            if shift is None:
                shift = np.nan_to_num(np.array([x[~np.isnan(x[:, c]), c][0] if (~np.isnan(x[:, c])).any()
                                                else 0.0 for c in range(k)]))
            x = x - shift
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            part = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        n_p = n[ii, jj]
        safe = np.where(n_p > 0, n_p, 1.0)
        sa, sb = sx[ii, jj], sx[jj, ii]
        yield pd.DataFrame(
            {
                "i": ii.astype("int32"),
                "j": jj.astype("int32"),
                "n": n_p,
                "ma": sa / safe + shift[ii],
                "mb": sb / safe + shift[jj],
                "m2a": sxx[ii, jj] - sa * sa / safe,
                "m2b": sxx[jj, ii] - sb * sb / safe,
                "cab": sxy[ii, jj] - sa * sb / safe,
            }
        )

    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every unordered pair of ``columns`` on
    pairwise-complete rows (NaN counts as missing).

    One pass: each task reduces its rows to per-pair counts, means and
    centred moments with matrix products; the task summaries of a pair are
    merged exactly with the parallel-variance formula. ``r`` is NULL when
    fewer than two rows pair up or either column is constant on them.
    """
    k = len(columns)
    if k < 2:
        raise ValueError("correlation_matrix needs at least two columns")
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"_c{i}") for i, c in enumerate(columns)])
    schema = "i int, j int, n double, ma double, mb double, m2a double, m2b double, cab double"
    parts = vals.mapInPandas(_pair_moments(k), schema).filter(F.col("n") > 0)
    w = F.col("n")
    tot = parts.groupBy("i", "j").agg(
        F.sum(w).alias("N"),
        (F.sum(w * F.col("ma")) / F.sum(w)).alias("MA"),
        (F.sum(w * F.col("mb")) / F.sum(w)).alias("MB"),
        F.collect_list(F.struct("n", "ma", "mb", "m2a", "m2b", "cab")).alias("_parts"),
    )
    merged = tot.select(
        "i", "j", "N",
        F.aggregate("_parts", F.lit(0.0), lambda acc, p: acc + p["m2a"] + p["n"] * (p["ma"] - F.col("MA")) ** 2).alias("va"),
        F.aggregate("_parts", F.lit(0.0), lambda acc, p: acc + p["m2b"] + p["n"] * (p["mb"] - F.col("MB")) ** 2).alias("vb"),
        F.aggregate(
            "_parts", F.lit(0.0),
            lambda acc, p: acc + p["cab"] + p["n"] * (p["ma"] - F.col("MA")) * (p["mb"] - F.col("MB")),
        ).alias("cov"),
    )
    n, va, vb = F.col("N"), F.col("va"), F.col("vb")
    r = F.when((n >= 2) & (va > 0) & (vb > 0), F.col("cov") / F.sqrt(va * vb))
    names = F.array(*[F.lit(c) for c in columns])
    pairs = df.sparkSession.createDataFrame(
        [(i, j) for i in range(k) for j in range(i + 1, k)], "i int, j int"
    )
    return (
        pairs.join(merged, ["i", "j"], "left")
        .select(
            names[F.col("i")].alias("col_a"),
            names[F.col("j")].alias("col_b"),
            F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n_pairs"),
            clip(r, -1.0, 1.0).alias("r"),
            "i",
            "j",
        )
        .orderBy("i", "j")
        .drop("i", "j")
    )


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> list[str]:
    """DOUBLE and BIGINT columns in schema order, minus ``exclude``."""
    keep = (T.DoubleType, T.LongType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, keep) and f.name not in exclude]


def class_balance(clean: DataFrame, label: str = "is_eu261_eligible") -> DataFrame:
    """Count and share of label 0 and label 1; an absent class counts 0."""
    t = clean.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 0).alias("_n0"),
        F.count_if(F.col(label) == 1).alias("_n1"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("label"),
                F.col(f"_n{v}").alias("n_flights"),
                pct(F.col(f"_n{v}"), F.col("_n")).alias("share_pct"),
            )
            for v in (0, 1)
        ]
    )
    return t.select(F.inline(rows))


def histogram(
    df: DataFrame,
    value: str | Column,
    bins: int,
    clip_to: tuple[float, float] | None = None,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Equal-width density histogram from the data min to max, per group.

    Bin i covers [lo + i w, lo + (i+1) w) and the last bin also holds the
    maximum. Empty bins are included; density is n / (N w) and NULL when all
    values are equal (a single bin of width 0). Group statistics come from
    one aggregate and are joined back by group key (size-checked broadcast);
    the bin grid is generated per group, so nothing is cross-joined.
    """
    x = nan_to_null(col(value))
    if clip_to is not None:
        x = clip(x, *clip_to)
    gcols = list(group_cols)
    vals = df.select(*gcols, x.alias("_x")).filter(F.col("_x").isNotNull())
    stats = vals.groupBy(*gcols).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if len(gcols) == 1:
        with_stats = vals.join(checked_broadcast(stats), gcols[0])
    elif gcols:
        raise ValueError("histogram supports at most one group column")
    else:
        s = stats.first()
        if s is None:
            schema = "bin int, lower double, upper double, n_flights bigint, density double"
            return df.sparkSession.createDataFrame([], schema)
        stats = df.sparkSession.createDataFrame([tuple(s)], stats.schema)
        with_stats = vals.withColumns({c: F.lit(s[c]) for c in ("_lo", "_hi", "_n", "_w")})
    binned = (
        with_stats.withColumn(
            "bin",
            F.when(F.col("_w") == 0, F.lit(0))
            .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)))
            .cast("int"),
        )
        .groupBy(*gcols, "bin")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    grid = stats.withColumn(
        "bin",
        F.explode(F.when(F.col("_w") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))),
    ).withColumn("bin", F.col("bin").cast("int"))
    n = F.coalesce(F.col("n_flights"), F.lit(0)).cast("bigint")
    return grid.join(binned, [*gcols, "bin"], "left").select(
        *[F.col(g) for g in gcols],
        F.col("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
        .alias("upper"),
        n.alias("n_flights"),
        F.try_divide(n.cast("double"), F.col("_n") * F.col("_w")).alias("density"),
    )


def kernel_density(
    df: DataFrame, value: str | Column, points: int = 500, clip_to: tuple[float, float] | None = None
) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points from min to max.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``. Values are first
    counted per distinct value; each distinct value then adds its weighted
    kernel to the fixed grid and a partial aggregate sums the grid per task.
    """
    x = nan_to_null(col(value))
    if clip_to is not None:
        x = clip(x, *clip_to)
    vals = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    s = vals.agg(
        F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.stddev_samp("_x").alias("sd"), F.count(F.lit(1)).alias("n")
    ).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if s is None or s["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(s["lo"]), float(s["hi"]), int(s["n"])
    sd = float(s["sd"]) if s["sd"] is not None else float("nan")
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    if not h > 0:  # one value, or all equal: no bandwidth and so no density
        return spark.range(points).select(
            F.col("id").cast("int").alias("point"), (F.lit(lo) + F.col("id") * F.lit(step)).alias("x"),
            F.lit(None).cast("double").alias("density"))
    grid_x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    counts = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    norm = n * h * math.sqrt(2 * math.pi)
    contrib = counts.select(
        F.col("_x"), F.col("_c"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", grid_x)
    dens = contrib.groupBy("point", "x").agg(
        (F.sum(F.col("_c") * F.exp(-F.pow((F.col("x") - F.col("_x")) / F.lit(h), 2) / 2)) / F.lit(norm)).alias(
            "density"
        )
    )
    return dens.select(F.col("point").cast("int"), "x", "density")


def route_delay_trend(clean: DataFrame, min_flights: int = 30, label: str = "is_eu261_eligible") -> DataFrame:
    """``route, month, n_flights, rate_pct, slope`` for each route and month with flights.

    ``slope`` is the rate's change per calendar month along the least-squares line
    through the route's months, each weighted by its flights; null for one month.
    Flights are summed by month first, so a busy route sends few rows to its window.
    """
    route = F.concat(F.upper("origin"), F.lit("-"), F.upper("destination"))
    months = clean.where(F.col("flight_date").isNotNull()).groupBy(
        route.alias("route"), F.trunc("flight_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_flights"), (100 * F.avg(F.col(label).cast("double"))).alias("rate_pct"))
    whole = Window.partitionBy("route")
    total = F.sum("n_flights").over(whole)
    at = (12 * F.year("month") + F.month("month")).cast("double")
    mean = lambda x: F.sum(F.col("n_flights") * x).over(whole) / total
    centred = months.withColumn("_n", total).withColumn("_x", at - mean(at)).withColumn("_y", F.col("rate_pct") - mean(F.col("rate_pct")))
    weighted = lambda x: F.sum(F.col("n_flights") * F.col("_x") * F.col(x)).over(whole)
    slope = F.when(F.count(F.lit(1)).over(whole) > 1, F.try_divide(weighted("_y"), weighted("_x")))
    return centred.withColumn("slope", slope).where(F.col("_n") >= min_flights).select("route", "month", "n_flights", "rate_pct", "slope")


def table_profile(clean: DataFrame, label: str = "is_eu261_eligible") -> DataFrame:
    """One-row profile: size, eligible count and rate, distance range and
    coverage, and the number of distinct routes."""
    route = F.concat(F.upper("origin"), F.lit("-"), F.upper("destination"))
    return clean.agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col(label) == 1).alias("n_eligible"),
        F.min("distance_km").alias("min_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        F.count("distance_km").alias("_nd"),
        F.count_distinct(route).alias("n_routes"),
    ).select(
        "n_flights",
        "n_eligible",
        pct(F.col("n_eligible"), F.col("n_flights")).alias("rate_pct"),
        "min_distance_km",
        "max_distance_km",
        pct(F.col("_nd"), F.col("n_flights")).alias("distance_coverage_pct"),
        "n_routes",
    )


def approx_delay_percentiles(
    clean: DataFrame, accuracy: int = 10_000, delay_col: str = "delay_minutes"
) -> DataFrame:
    """Exact count and approximate p50, p95, p99 of delay per carrier and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so a carrier with a third of all rows does not need its
    values in memory.
    """
    q = F.percentile_approx(delay_col, [0.5, 0.95, 0.99], accuracy)
    return (
        clean.groupBy("airline_code", "year")
        .agg(F.count(F.lit(1)).alias("n_flights"), q.alias("_q"))
        .select(
            "airline_code",
            "year",
            "n_flights",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_routes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact count and HyperLogLog++ distinct-route estimate per carrier and year."""
    route = F.concat(F.upper("origin"), F.lit("-"), F.upper("destination"))
    return clean.groupBy("airline_code", "year").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.approx_count_distinct(route, rsd).alias("n_routes"),
    )


DELAY_CAUSES = ("delay_carrier", "delay_weather", "delay_nas", "delay_security", "delay_late_aircraft")


def delay_cause_breakdown(clean: DataFrame, causes: tuple[str, ...] = DELAY_CAUSES) -> DataFrame:
    """Minutes of arrival delay by cause per carrier, with each cause's share
    of all attributed minutes. NaN counts as missing; flights without any
    attributed cause still count in ``n_flights``."""
    present = [c for c in causes if c in clean.columns]
    vals = {c: nan_to_null(c) for c in present}
    any_cause = F.lit(False)
    for v in vals.values():
        any_cause = any_cause | v.isNotNull()
    g = clean.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(any_cause).alias("n_with_causes"),
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{c}_minutes") for c, v in vals.items()],
    )
    total = sum((F.col(f"{c}_minutes") for c in present), F.lit(0.0))
    return g.select(
        "airline_code",
        "n_flights",
        "n_with_causes",
        *[F.col(f"{c}_minutes") for c in present],
        *[pct(F.col(f"{c}_minutes"), total).alias(f"{c}_share_pct") for c in present],
    )


def cancellation_summary(
    df: DataFrame,
    code_col: str = "AIRLINE_CODE",
    carriers: tuple[str, ...] = DEFAULT_CLEANING.carriers,
    codes: tuple[str, ...] = ("A", "B", "C", "D"),
) -> DataFrame:
    """Per kept carrier: delivered flights (copies of a record counted once),
    cancelled and diverted flights, the cancelled share and cancellations per
    reason code. These are the flights the delay label leaves out."""
    once = (
        df.filter(F.col(code_col).isin(*carriers))
        .select("row_id", code_col, "CANCELLED", "DIVERTED", "CANCELLATION_CODE")
        .distinct()
    )
    cancelled = F.coalesce(F.col("CANCELLED"), F.lit(0.0)) == 1
    return once.groupBy(F.col(code_col).alias("airline_code")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.count_if(F.coalesce(F.col("DIVERTED"), F.lit(0.0)) == 1).alias("n_diverted"),
        *[F.count_if(cancelled & (F.col("CANCELLATION_CODE") == c)).alias(f"n_code_{c.lower()}") for c in codes],
    ).withColumn("cancelled_pct", pct(F.col("n_cancelled"), F.col("n_flights")))
