"""How flight data and delay rates change over time, and what hides behind averages.

Each function takes clean flights (internal column names) unless it says otherwise and
first reduces them to counts, so that only small tables are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CLEANING, DEFAULT_COSTS, FLIGHT_KEY, UNKNOWN_AIRCRAFT_TYPE
from ..functions.columns import nan_to_null, pct
from ..functions.dates import parse_flight_date
from ..functions.rules import breakeven_probability, eligible, payout_or_default, ticket_price, total_cost
from .features import route_key, year_split_map
from .metrics import accumulate

#: Numeric features watched for drift, with a bound on their values.
DRIFT_RANGES = {"hour": 25.0, "distance_km": 25_000.0}
DRIFT_CATEGORIES = ("airline_code", "aircraft_type", "origin", "destination")


def carrier_route_gaps(clean: DataFrame) -> DataFrame:
    """Every pair of carriers with a common route: difference of their delay rates, over all
    flights (``crude_gap``) and route by route (``adjusted_gap``).

    A pair whose gaps point in opposite directions is ``is_reversed``: the carrier that looks
    worse is the better one where both fly.
    """
    rates = clean.groupBy("airline_code", route_key().alias("route")).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_eu261_eligible") == 1).alias("late"))
    total = rates.groupBy("airline_code").agg((F.sum("late") / F.sum("n")).alias("overall"))
    rated = rates.join(F.broadcast(total), "airline_code")  # one row per carrier
    a, b = rated.alias("a"), rated.alias("b")
    weight = F.col("a.n") * F.col("b.n") / (F.col("a.n") + F.col("b.n"))
    gap = F.col("a.late") / F.col("a.n") - F.col("b.late") / F.col("b.n")
    pairs = a.join(b, (F.col("a.route") == F.col("b.route")) & (F.col("a.airline_code") < F.col("b.airline_code")))
    out = pairs.groupBy(F.col("a.airline_code").alias("carrier_a"), F.col("b.airline_code").alias("carrier_b")).agg(
        F.count("*").alias("n_routes"), (F.max("a.overall") - F.max("b.overall")).alias("crude_gap"),
        (F.sum(weight * gap) / F.sum(weight)).alias("adjusted_gap"))
    crude, adjusted = F.col("crude_gap"), F.col("adjusted_gap")
    return out.withColumn(
        "is_reversed", (F.least(F.abs(crude), F.abs(adjusted)) > 1e-9) & (F.signum(crude) != F.signum(adjusted)))


def rate_revisions(clean: DataFrame) -> DataFrame:
    """Each flight month's delay rate as it stood after every month in which records of it landed."""
    month = lambda c: F.trunc(c, "month").cast("date")
    landed = clean.where("flight_date is not null").groupBy(
        month("flight_date").alias("flight_month"), month("load_ts").alias("landing_month")).agg(
        F.count("*").alias("n_landed"), F.count_if(F.col("is_eu261_eligible") == 1).alias("late"))
    whole = Window.partitionBy("flight_month")
    so_far = whole.orderBy("landing_month").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n_landed").over(so_far)
    return landed.select(
        "flight_month", "landing_month", "n_landed", n.alias("n_so_far"), pct(F.sum("late").over(so_far), n).alias("rate_pct"),
        pct(n, F.sum("n_landed").over(whole)).alias("complete_pct"))


def denial_estimate(clean: DataFrame) -> DataFrame:
    """Share of compensable delays with mostly extraordinary causes, per carrier and payout, and
    the break-even probability if those claims are refused."""
    causes = {c: nan_to_null(f"delay_{c}") for c in ("carrier", "late_aircraft", "weather", "nas", "security")}
    known = F.lit(True)
    for minutes in causes.values():
        known = known & minutes.isNotNull()
    outside = causes["weather"] + causes["nas"] + causes["security"] > causes["carrier"] + causes["late_aircraft"]
    late = clean.where((F.col("is_eu261_eligible") == 1) & known)
    rates = late.groupBy("airline_code", payout_or_default("distance_km").alias("payout_eur")).agg(
        F.count("*").alias("n_delayed"), F.count_if(outside).alias("n_extraordinary"))
    denied = F.col("n_extraordinary") / F.col("n_delayed")
    cost = total_cost(ticket_price("payout_eur"), *(F.lit(x) for x in (
        DEFAULT_COSTS.transport_cost_eur, DEFAULT_COSTS.hourly_wage_eur, DEFAULT_COSTS.hours_invested)))
    return rates.withColumns({
        "denial_rate": denied, "breakeven": F.when(denied < 1, breakeven_probability(cost, F.col("payout_eur"), denied))})


def feature_drift(clean: DataFrame, years: list[int]) -> DataFrame:
    """Distance from 0 to 1 between each feature's values in the training years and in each later year.

    Numbers are compared by the largest gap between their distributions (Kolmogorov-Smirnov),
    categories by half the summed differences of their shares.
    """
    splits = year_split_map(years)
    later = [y for y, split in splits.items() if split != "train"]
    train = F.col("year").isin(*(y for y, split in splits.items() if split == "train"))
    features = [F.struct(F.lit(f).alias("feature"), (nan_to_null(f).cast("double") / bound).alias("number"), F.lit(None).cast("string").alias("word"))
                for f, bound in DRIFT_RANGES.items()]
    features += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("number"),
                          F.coalesce(f, F.lit(UNKNOWN_AIRCRAFT_TYPE)).alias("word")) for f in DRIFT_CATEGORIES]
    values = clean.where("year is not null").select("year", F.inline(F.array(*features))).where("number is not null or word is not null")
    counts = values.groupBy("feature", "number", "word", F.when(~train, F.col("year")).alias("late")).count()
    # Counts of the training years are compared with each later year.
    against = F.explode(F.when(F.col("late").isNull(), F.array(*map(F.lit, later))).otherwise(F.array("late")))
    both = counts.select("feature", "number", "word", "late", "count", against.alias("year")).groupBy("feature", "year", "number", "word").agg(
        F.sum(F.when(F.col("late").isNull(), F.col("count")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("late").isNotNull(), F.col("count")).otherwise(0)).alias("neg"))
    name = F.concat_ws("|", "feature", "year")
    numbers = accumulate(both.where("word is null").select(name.alias("model"), F.col("number").alias("score"), "pos", "neg"))
    gaps = numbers.groupBy("model").agg(F.max(F.abs(F.col("tp") / F.col("P") - F.col("fp") / F.col("N"))).alias("drift"))
    words = both.where("word is not null").select(name.alias("model"), "pos", "neg")
    size = words.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    shares = words.join(F.broadcast(size), "model").groupBy("model").agg(  # one row per feature and year
        (F.sum(F.abs(F.col("pos") / F.col("P") - F.col("neg") / F.col("N"))) / 2).alias("drift"))
    part = F.split("model", r"\|")
    return gaps.unionByName(shares).select(part[0].alias("feature"), part[1].cast("int").alias("year"), "drift")


def flight_history(flights: DataFrame, carriers: tuple[str, ...] = DEFAULT_CLEANING.carriers) -> DataFrame:
    """Every delivered record (internal names) as a version of its flight, with the time it was current.

    Versions follow ``load_ts``, then ``row_id``, so the order of delivery does not matter.
    """
    key = [parse_flight_date(c).alias(c) if c == "flight_date" else F.col(c) for c in FLIGHT_KEY]
    records = flights.where(F.col("airline_code").isin(*carriers)).select(
        *key, "row_id", "load_ts", eligible("delay_minutes").cast("boolean").alias("is_compensable"))
    by_flight = Window.partitionBy(*FLIGHT_KEY).orderBy("load_ts", "row_id")
    once = records.withColumn("copy_of", F.lag("row_id").over(by_flight)).where("copy_of is null or copy_of <> row_id")
    version = F.row_number().over(by_flight)
    changed = ~F.col("is_compensable").eqNullSafe(F.lag("is_compensable").over(by_flight))
    return once.select(
        "row_id", F.first("row_id").over(by_flight).alias("first_row_id"), version.alias("version"), F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(by_flight).alias("valid_to"), "is_compensable", ((version > 1) & changed).alias("is_label_changed"))
