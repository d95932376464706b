"""Expected value of buying a ticket to claim delay compensation.

    income    = p_delay * payout * (1 - p_denied)
    cost      = ticket + transport + wage * hours
    ev        = income - cost
    breakeven = cost / (payout * (1 - p_denied))

Scores of the stored models are not calibrated (predicted rates run far above
observed ones), so values computed from them overstate the claim value; the
carrier scorecard and the break-even gap report that next to the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_COMPENSATION,
    DEFAULT_COSTS,
    DEFAULT_SENSITIVITY,
    DEFAULT_SIMULATION,
    KM_PER_MILE,
    ClaimCosts,
    CompensationRules,
    SensitivityGrid,
    SimulationConfig,
)
from ..functions.columns import exact_mean, nan_to_null, pct, round_decimal, round_half_even
from ..functions.draws import (
    STREAM_DENIED,
    STREAM_HOURS_WAGE,
    STREAM_P_TRANSPORT,
    clip,
    normal_pair,
    uniform_pair,
)
from ..functions.rules import (
    breakeven_probability,
    compensation_band,
    expected_income,
    hour_bin,
    departure_hour,
    money,
    payout_or_default,
    ticket_price,
    total_cost,
    with_cost_defaults,
)
from ..operators.features import route_key
from .joins import spread


def valid_scenarios(scenarios: DataFrame, need_probability: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split what-if scenarios into (valid, quarantine).

    Valid rows have ``distance_km`` >= 0 and, when ``need_probability``, a
    ``p_delay`` in [0, 1] (NULL or NaN fail both). Copies of a scenario id are
    identical, so one row per id is kept. The quarantine carries the first
    failed rule in ``failed_rule``.
    """
    # Copies of a scenario id are identical rows, so a distinct removes them.
    p = nan_to_null("p_delay")
    km = nan_to_null("distance_km")
    rule = F.when(km.isNull(), F.lit("distance_km missing")).when(km < 0, F.lit("distance_km negative"))
    if need_probability:
        rule = rule.when(p.isNull(), F.lit("p_delay missing")).when(
            (p < 0) | (p > 1), F.lit("p_delay outside [0, 1]")
        )
    tagged = scenarios.distinct().withColumn("failed_rule", rule)
    return tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule"), tagged.filter(
        F.col("failed_rule").isNotNull()
    )


def scenario_inputs(
    df: DataFrame,
    rules: CompensationRules = DEFAULT_COMPENSATION,
    costs: ClaimCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Resolve payout, ticket and cost inputs of valid scenarios (defaults for NULLs)."""
    transport, wage, hours, denied = with_cost_defaults(
        F.col("transport_cost_eur"), F.col("hourly_wage_eur"), F.col("hours_invested"), F.col("p_claim_denied"),
        costs,
    )
    payout = compensation_band(nan_to_null("distance_km"), rules, fail_on_negative=False)
    return df.withColumns(
        {
            "_payout": payout,
            "_ticket": F.coalesce(nan_to_null("ticket_price_eur"), ticket_price(payout, rules)),
            "_transport": transport,
            "_wage": wage,
            "_hours": hours,
            "_denied": denied,
            "_p": nan_to_null("p_delay"),
        }
    )


def expected_value(valid: DataFrame) -> DataFrame:
    """Per scenario: payout, expected income, total cost and EV to cents;
    ``profitable`` from the unrounded EV."""
    x = scenario_inputs(valid)
    income = expected_income(F.col("_p"), F.col("_payout"), F.col("_denied"))
    cost = total_cost(F.col("_ticket"), F.col("_transport"), F.col("_wage"), F.col("_hours"))
    ev = income - cost
    return x.select(
        "scenario_id",
        F.col("_payout").alias("payout_eur"),
        money(income).alias("expected_income"),
        money(cost).alias("total_cost"),
        money(ev).alias("ev"),
        (ev > 0).alias("profitable"),
    )


def breakeven(valid: DataFrame) -> DataFrame:
    """Per scenario: payout and the break-even delay probability (4 places,
    +inf when the effective payout is <= 0)."""
    x = scenario_inputs(valid)
    cost = total_cost(F.col("_ticket"), F.col("_transport"), F.col("_wage"), F.col("_hours"))
    be = breakeven_probability(cost, F.col("_payout"), F.col("_denied"))
    return x.select("scenario_id", F.col("_payout").alias("payout_eur"), round_half_even(be, 4).alias("breakeven"))


def breakeven_curve(valid: DataFrame, low: float = 5.0, high: float = 120.0, points: int = 100) -> DataFrame:
    """Break-even probability over an even grid of ticket prices per scenario,
    rounded to 4 places and clipped to [0, 1] (infinite gives 1)."""
    x = spread(scenario_inputs(valid), "scenario_id")
    x = x.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    step = (high - low) / (points - 1)
    price = F.when(F.col("point") == points - 1, F.lit(high)).otherwise(F.lit(low) + F.col("point") * F.lit(step))
    x = x.withColumn("ticket_price_eur", price)
    cost = total_cost(F.col("ticket_price_eur"), F.col("_transport"), F.col("_wage"), F.col("_hours"))
    be = round_half_even(breakeven_probability(cost, F.col("_payout"), F.col("_denied")), 4)
    return x.select(
        "scenario_id",
        F.col("point").cast("int").alias("point"),
        "ticket_price_eur",
        clip(be, 0.0, 1.0).alias("breakeven"),
    )


def _sweep_points(grid: SensitivityGrid) -> list[tuple[str, int, float, int]]:
    pts = []
    for name, start, stop, n, digits in grid.sweeps:
        step = (stop - start) / (n - 1)
        for i in range(n):
            pts.append((name, i, stop if i == n - 1 else start + i * step, digits))
    return pts


def ev_sensitivity(valid: DataFrame, grid: SensitivityGrid = DEFAULT_SENSITIVITY) -> DataFrame:
    """One-at-a-time sweeps of ticket price, delay probability and denial
    probability for every scenario. The displayed value is rounded; the EV
    uses the unrounded value and is rounded to cents."""
    pts = F.array(
        *[
            F.struct(F.lit(n).alias("parameter"), F.lit(i).alias("point"), F.lit(v).alias("_v"), F.lit(d).alias("_d"))
            for n, i, v, d in _sweep_points(grid)
        ]
    )
    x = spread(scenario_inputs(valid), "scenario_id").select("*", F.inline(pts))
    par, v = F.col("parameter"), F.col("_v")
    p = F.when(par == "p_delay", v).otherwise(F.col("_p"))
    ticket = F.when(par == "ticket_price_eur", v).otherwise(F.col("_ticket"))
    denied = F.when(par == "p_claim_denied", v).otherwise(F.col("_denied"))
    ev = expected_income(p, F.col("_payout"), denied) - total_cost(ticket, F.col("_transport"), F.col("_wage"), F.col("_hours"))
    shown = F.rint(v * F.pow(F.lit(10.0), F.col("_d"))) / F.pow(F.lit(10.0), F.col("_d"))
    return x.select(
        "scenario_id", "parameter", F.col("point").cast("int").alias("point"), shown.alias("value"), money(ev).alias("ev")
    )


def _drawn_inputs(draw: Column, sim: SimulationConfig) -> dict[str, Column]:
    """Drawn inputs for draw index ``draw``, with ``p_noise`` to be added to a
    scenario's delay probability. Three hashes feed the five inputs."""
    s = sim.seed
    z_p, z_transport = normal_pair(s, STREAM_P_TRANSPORT, draw)
    z_hours, z_wage = normal_pair(s, STREAM_HOURS_WAGE, draw)
    u_denied, _ = uniform_pair(s, STREAM_DENIED, draw)
    return {
        "p_noise": F.lit(sim.p_delay_sd) * z_p,
        "p_claim_denied": F.lit(sim.p_denied_low) + F.lit(sim.p_denied_high - sim.p_denied_low) * u_denied,
        "transport_cost": clip(F.lit(sim.transport_mean) + F.lit(sim.transport_sd) * z_transport, *sim.transport_bounds),
        "hours_invested": clip(F.lit(sim.hours_mean) + F.lit(sim.hours_sd) * z_hours, *sim.hours_bounds),
        "hourly_wage": clip(F.lit(sim.wage_mean) + F.lit(sim.wage_sd) * z_wage, *sim.wage_bounds),
    }


def _draw_columns(draw: Column, p_delay: Column, sim: SimulationConfig) -> dict[str, Column]:
    """Inputs of one draw of one scenario; the same index gives the same draws
    for every scenario (common random numbers), so scenarios are compared on
    equal terms."""
    drawn = _drawn_inputs(draw, sim)
    return {"p_delay": clip(p_delay + drawn.pop("p_noise"), 0.0, 1.0), **drawn}


def simulation_draws(spark: SparkSession, sim: SimulationConfig) -> dict:
    """The ``n_draws`` drawn inputs as NumPy vectors, made once by the same
    expressions that draw per scenario. Their number is a setting and does not
    grow with the data."""
    drawn = _drawn_inputs(F.col("id").cast("int"), sim)
    table = spark.range(0, sim.n_draws, 1, 1).select("id", *(c.alias(k) for k, c in drawn.items())).toPandas()
    table = table.sort_values("id")
    return {k: table[k].to_numpy() for k in drawn}


def _draw_ev(d: dict[str, Column], payout: Column, ticket: Column) -> Column:
    income = expected_income(d["p_delay"], payout, d["p_claim_denied"])
    return income - total_cost(ticket, d["transport_cost"], d["hourly_wage"], d["hours_invested"])


def ev_uncertainty(valid: DataFrame, sim: SimulationConfig = DEFAULT_SIMULATION) -> DataFrame:
    """``n_draws`` Monte Carlo draws per scenario with the unrounded EV of each.

    Draws are generated per scenario row (no join) from hashes of the seed,
    stream and draw index, so they do not depend on partitioning.
    """
    x = spread(scenario_inputs(valid), "scenario_id")
    x = x.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(sim.n_draws - 1))))
    d = _draw_columns(F.col("draw"), F.col("_p"), sim)
    x = x.withColumns(d)
    ev = _draw_ev({k: F.col(k) for k in d}, F.col("_payout"), F.col("_ticket"))
    return x.select(
        "scenario_id", F.col("draw").cast("int").alias("draw"), "p_delay", "p_claim_denied", "transport_cost",
        "hours_invested", "hourly_wage", ev.alias("ev"),
    )


RISK_QUANTILES = (("p2_5", 2.5), ("p5", 5.0), ("p95", 95.0), ("p97_5", 97.5))


def _risk_kernel(d: dict, prefix: str, chunk: int = 256):
    """Per-partition summary of the simulated EV of each input row.

    The draw vectors ``d`` are built once and shipped with the task; each chunk of
    rows becomes a (rows x draws) EV matrix reduced to mean, share positive
    and exact linear-interpolated percentiles.
    """
    cost_draw = d["transport_cost"] + d["hourly_wage"] * d["hours_invested"]
    keep = 1.0 - d["p_claim_denied"]
    p_noise = d["p_noise"]
    quantiles = [q for _, q in RISK_QUANTILES]
    names = [n for n, _ in RISK_QUANTILES]

    def run(batches):
        import numpy as np

        for pdf in batches:
            n = len(pdf)
            means = np.empty(n)
            pos = np.empty(n)
            qs = np.empty((n, len(quantiles)))
            p = pdf["_pp"].to_numpy(dtype="float64")
            pay = pdf["_pay"].to_numpy(dtype="float64")
            tk = pdf["_tk"].to_numpy(dtype="float64")
            for a in range(0, n, chunk):
                b = min(n, a + chunk)
                pp = np.clip(p[a:b, None] + p_noise[None, :], 0.0, 1.0)
                ev = pp * pay[a:b, None] * keep[None, :] - (tk[a:b, None] + cost_draw[None, :])
                means[a:b] = ev.mean(axis=1)
                pos[a:b] = (ev > 0).mean(axis=1) * 100.0
                qs[a:b] = np.percentile(ev, quantiles, axis=1).T
            out = pdf.drop(columns=["_pp", "_pay", "_tk"])
            out[f"{prefix}mean_ev"] = means
            out[f"{prefix}pct_positive"] = pos
            for i, name in enumerate(names):
                out[f"{prefix}{name}"] = qs[:, i]
            yield out

    return run


def risk_summary(
    df: DataFrame,
    keys: list[str],
    p_col: Column,
    payout_col: Column,
    ticket_col: Column,
    sim: SimulationConfig = DEFAULT_SIMULATION,
    prefix: str = "",
) -> DataFrame:
    """Mean EV, chance of profit and EV percentiles of ``n_draws`` draws per row.

    The draws of a row never leave its task: a vectorised kernel reduces
    them in place, so the summary is a narrow map over the input rows (no
    shuffle of draws) with exact percentiles. The draws are the same as
    those of :func:`ev_uncertainty`.
    """
    from pyspark.sql import types as T

    x = spread(df, *keys).select(
        *keys, p_col.cast("double").alias("_pp"), payout_col.cast("double").alias("_pay"),
        ticket_col.cast("double").alias("_tk"),
    )
    fields = [f for f in x.schema.fields if f.name in keys]
    names = ["mean_ev", "pct_positive", *[n for n, _ in RISK_QUANTILES]]
    schema = T.StructType(fields + [T.StructField(f"{prefix}{n}", T.DoubleType()) for n in names])
    return x.mapInPandas(_risk_kernel(simulation_draws(df.sparkSession, sim), prefix), schema)


def ev_risk_summary(valid: DataFrame, sim: SimulationConfig = DEFAULT_SIMULATION) -> DataFrame:
    """Per scenario: simulated mean EV, % of draws with EV > 0 and the
    2.5/5/95/97.5 percentiles."""
    x = scenario_inputs(valid)
    out = risk_summary(x, ["scenario_id"], F.col("_p"), F.col("_payout"), F.col("_ticket"), sim)
    return out.select("scenario_id", "mean_ev", "pct_positive", "p2_5", "p5", "p95", "p97_5")


def flight_values(
    scored: DataFrame,
    rules: CompensationRules = DEFAULT_COMPENSATION,
    costs: ClaimCosts = DEFAULT_COSTS,
    distance_col: str = "DISTANCE",
) -> DataFrame:
    """Per scored flight: payout (NULL distance pays the default band),
    ticket, expected income, total cost and EV. ``_ev`` keeps the unrounded EV."""
    km = nan_to_null(distance_col) * F.lit(KM_PER_MILE)
    payout = payout_or_default(km, rules)
    ticket = ticket_price(payout, rules)
    income = expected_income(F.col("score"), payout, F.lit(costs.p_claim_denied))
    cost = total_cost(ticket, F.lit(costs.transport_cost_eur), F.lit(costs.hourly_wage_eur), F.lit(costs.hours_invested))
    return scored.withColumns(
        {
            "p_delay": F.col("score"),
            "eu261_compensation": payout,
            "ticket_price_eur": ticket,
            "_income": income,
            "_cost": cost,
        }
    ).withColumn("_ev", F.col("_income") - F.col("_cost"))


def flight_ev(values: DataFrame) -> DataFrame:
    """Rounded per-flight claim values."""
    return values.select(
        "model",
        "row_id",
        "p_delay",
        "eu261_compensation",
        "ticket_price_eur",
        money(F.col("_income")).alias("expected_income"),
        money(F.col("_cost")).alias("total_cost"),
        money(F.col("_ev")).alias("ev"),
        (F.col("_ev") > 0).alias("ev_profitable"),
    )


def profitable_share(values: DataFrame) -> DataFrame:
    """Per model: scored flights, flights with EV > 0 and their share."""
    return values.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("_ev") > 0).alias("n_profitable")
    ).withColumn("profitable_pct", pct(F.col("n_profitable"), F.col("n_flights")))


def best_flight(values: DataFrame) -> DataFrame:
    """Per model, the flight with the highest cent-rounded EV (ties to the
    lowest row_id); a partial aggregate keeps one candidate per task."""
    ev = money(F.col("_ev"))
    cand = values.withColumn("_evr", ev).select(
        "model",
        F.struct(
            F.col("row_id"),
            route_key("ORIGIN", "DEST").alias("route"),
            F.col("AIRLINE_CODE").alias("airline_code"),
            hour_bin(departure_hour("CRS_DEP_TIME")).alias("departure_hour_bin"),
            round_half_even(F.col("p_delay"), 4).alias("p_delay"),
            F.col("eu261_compensation"),
            F.col("ticket_price_eur"),
            F.col("_evr").alias("ev"),
        ).alias("_row"),
        F.struct(F.col("_evr"), -F.col("row_id")).alias("_key"),
    ).filter(F.col("_evr").isNotNull())
    return cand.groupBy("model").agg(F.max_by("_row", "_key").alias("_b")).select("model", "_b.*")


def route_values(values: DataFrame, min_flights: int = 10) -> DataFrame:
    """Per model and route with at least ``min_flights`` scored flights."""
    cents = F.rint(F.col("_ev") * 100).cast("bigint")
    return (
        values.withColumn("route", route_key("ORIGIN", "DEST"))
        .filter(F.col("route").isNotNull())
        .groupBy("model", "route")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            exact_mean("p_delay").alias("_mp"),
            F.sum(cents).alias("_cents"),
            F.max("_ev").alias("_max"),
            F.count_if(F.col("_ev") > 0).alias("_npos"),
            F.min_by("eu261_compensation", "row_id").alias("compensation_eur"),
        )
        .filter(F.col("n_flights") >= min_flights)
        .select(
            "model",
            "route",
            "n_flights",
            round_decimal(F.col("_mp"), 4).alias("mean_p_delay"),
            (F.rint(F.col("_cents") / F.col("n_flights")) / 100.0).alias("mean_ev"),
            money(F.col("_max")).alias("max_ev"),
            round_half_even(pct(F.col("_npos"), F.col("n_flights")), 1).alias("profitable_pct"),
            "compensation_eur",
        )
    )


def top_routes(values: DataFrame, n: int = 10, min_flights: int = 10) -> DataFrame:
    """Top ``n`` routes per model by mean EV (ties by route), ranked 1..n.

    The rank filter lets Spark keep only the top ``n`` per model in each task
    before the shuffle, so no task receives every route of a model.
    """
    routes = route_values(values, min_flights)
    w = Window.partitionBy("model").orderBy(F.desc("mean_ev"), F.asc("route"))
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("model", F.col("rank").cast("int").alias("rank"), "route", "n_flights", "mean_p_delay", "mean_ev",
                "max_ev", "profitable_pct", "compensation_eur")
    )


def carrier_scorecard(values: DataFrame, group_col: str = "AIRLINE_CODE") -> DataFrame:
    """Per model and carrier: observed rate, mean score, % profitable and mean EV."""
    return values.groupBy("model", F.col(group_col).alias("airline_code")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        (F.avg("label") * 100.0).alias("observed_pct"),
        (F.avg("score") * 100.0).alias("predicted_pct"),
        (F.avg((F.col("_ev") > 0).cast("double")) * 100.0).alias("profitable_pct"),
        F.avg("_ev").alias("mean_ev"),
    )


def route_breakeven_gap(
    values: DataFrame, min_flights: int = 10, costs: ClaimCosts = DEFAULT_COSTS
) -> DataFrame:
    """Per model and route: mean score and observed rate beside the route's
    break-even probability (payout of its lowest-row_id flight)."""
    denied = F.lit(costs.p_claim_denied)
    g = (
        values.withColumn("route", route_key("ORIGIN", "DEST"))
        .filter(F.col("route").isNotNull())
        .groupBy("model", "route")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("observed_rate"),
            F.min_by(F.struct("eu261_compensation", "ticket_price_eur"), "row_id").alias("_pay"),
        )
        .filter(F.col("n_flights") >= min_flights)
    )
    cost = total_cost(
        F.col("_pay.ticket_price_eur"), F.lit(costs.transport_cost_eur), F.lit(costs.hourly_wage_eur),
        F.lit(costs.hours_invested),
    )
    be = breakeven_probability(cost, F.col("_pay.eu261_compensation"), denied)
    return g.select(
        "model", "route", "n_flights", "mean_score", "observed_rate", be.alias("breakeven"),
        (F.col("mean_score") - be).alias("score_gap"), (F.col("observed_rate") - be).alias("observed_gap"),
    )


def route_risk_ranking(values: DataFrame, n: int = 10, sim: SimulationConfig = DEFAULT_SIMULATION) -> DataFrame:
    """Top routes by mean EV with the simulated uncertainty of a claim on each:
    the route's mean score as delay probability and its payout band."""
    top = top_routes(values, n)
    payout = F.col("compensation_eur")
    ticket = ticket_price(payout)
    keys = ["model", "rank", "route", "n_flights", "mean_p_delay", "compensation_eur", "mean_ev", "max_ev",
            "profitable_pct"]
    out = risk_summary(top, keys, F.col("mean_p_delay"), payout, ticket, sim, prefix="sim_")
    return out.select(
        "model", "rank", "route", "n_flights", "mean_p_delay", "compensation_eur", "mean_ev", "max_ev",
        "profitable_pct", "sim_mean_ev", "sim_pct_positive", "sim_p2_5", "sim_p5", "sim_p95", "sim_p97_5",
    )
