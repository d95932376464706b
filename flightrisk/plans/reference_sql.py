"""Reference SQL (DuckDB dialect) stating the results of the jobs.

Each statement reads the input tables as views named ``flights``,
``airports``, ``model_scores`` and ``claim_scenarios``. The tests run these
statements with DuckDB and compare them with the Spark jobs. Jobs whose
results are approximate or random (sketch percentiles, HyperLogLog counts,
Monte Carlo draws, hashed splits) and model fitting have no statement.
"""

from __future__ import annotations

CARRIERS_SQL = "('WN', 'NK', 'F9', 'G4')"


def parse_date_sql(c: str) -> str:
    """yyyy-MM-dd, yyyyMMdd or yyyy-MM-dd HH:mm:ss to DATE, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def round_even(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


KM = "(CAST(1.60934 AS DOUBLE))"
HOUR_BIN = (
    "CASE WHEN {h} >= 0 AND {h} < 6 THEN 'madrugada' WHEN {h} >= 6 AND {h} < 12 THEN 'manana' "
    "WHEN {h} >= 12 AND {h} < 18 THEN 'tarde' WHEN {h} >= 18 AND {h} < 24 THEN 'noche' END"
)
HOLIDAY = (
    "CASE WHEN (month({d}) = 12 AND day({d}) BETWEEN 20 AND 31) OR (month({d}) = 1 AND day({d}) BETWEEN 1 AND 7) "
    "OR (month({d}) = 3 AND day({d}) BETWEEN 25 AND 31) OR (month({d}) = 4 AND day({d}) BETWEEN 1 AND 10) "
    "OR (month({d}) = 6 AND day({d}) BETWEEN 1 AND 7) OR month({d}) IN (7, 8) "
    "OR (month({d}) = 9 AND day({d}) BETWEEN 1 AND 7) THEN 1 ELSE 0 END"
)


def band_sql(km: str) -> str:
    return f"(CASE WHEN {km} IS NULL THEN NULL WHEN {km} < 1500 THEN 250 WHEN {km} < 3500 THEN 400 ELSE 600 END)"


def price_sql(payout: str) -> str:
    return f"(CAST(CASE {payout} WHEN 250 THEN 35 WHEN 400 THEN 55 WHEN 600 THEN 90 ELSE 35 END AS DOUBLE))"


def dbl(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


WAGE_HOURS = f"({dbl(8.87)} * {dbl(8.0)})"
KEEP = f"({dbl(1.0)} - {dbl(0.30)})"


# Clean flights, keeping delivered column names plus fd (parsed date) and dl (delay).
CLEAN_CTE = f"""
clean AS (
  SELECT * FROM (
    SELECT *, {parse_date_sql('FL_DATE')} AS fd, {nan_null('ARR_DELAY')} AS dl
    FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL}
  ) t
  WHERE coalesce(CANCELLED, 0) <> 1 AND dl IS NOT NULL AND dl BETWEEN -360 AND 1440
    AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ORIGIN, DEST, AIRLINE_CODE, fd, CRS_DEP_TIME, FL_NUMBER ORDER BY row_id) = 1
),
cf AS (
  SELECT *, CAST(dl >= 180 AS INTEGER) AS y, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS hour,
    CAST(year(fd) AS INTEGER) AS yr, CAST(isodow(fd) - 1 AS INTEGER) AS dow, CAST(month(fd) AS INTEGER) AS mon,
    upper(ORIGIN) || '-' || upper(DEST) AS route,
    CAST(2024 - year(CASE WHEN regexp_full_match(aircraft_registration_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN CAST(try_strptime(aircraft_registration_date, '%Y-%m-%d') AS DATE) END) AS DOUBLE) AS age,
    {nan_null('DISTANCE')} * {KM} AS km
  FROM clean
)"""

YEAR_SPLIT_CTE = """
years AS (
  SELECT yr, row_number() OVER (ORDER BY yr) AS i, count(*) OVER () AS n FROM (SELECT DISTINCT yr FROM cf WHERE yr IS NOT NULL)
),
sp AS (
  SELECT cf.*, CASE WHEN years.i <= floor(years.n * 0.7) THEN 'train'
    WHEN years.i <= floor(years.n * (0.7 + 0.15)) THEN 'val' WHEN years.i IS NOT NULL THEN 'test' END AS split
  FROM cf LEFT JOIN years USING (yr)
)"""

SCORED_CTE = f"""
latest AS (
  SELECT model, row_id, score FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY model, row_id ORDER BY scored_at DESC) = 1
),
fl AS (
  SELECT row_id, {nan_null('ARR_DELAY')} AS d, AIRLINE_CODE, ORIGIN, DEST, DISTANCE, CRS_DEP_TIME, FL_DATE
  FROM flights QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1
),
scoredf AS (
  SELECT l.model, l.row_id, l.score, f.* EXCLUDE (row_id) FROM latest l JOIN fl f USING (row_id) WHERE l.score IS NOT NULL AND NOT isnan(l.score)
),
scored AS (
  SELECT *, CASE WHEN d >= 180 THEN 1 ELSE 0 END AS label FROM scoredf WHERE d IS NOT NULL
),
cnt AS (
  SELECT model, score AS threshold, CAST(sum(label) AS BIGINT) AS pos, CAST(count(*) - sum(label) AS BIGINT) AS neg
  FROM scored GROUP BY model, score
),
cum AS (
  SELECT *, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
    CAST(sum(pos) OVER (PARTITION BY model) AS BIGINT) AS P, CAST(sum(neg) OVER (PARTITION BY model) AS BIGINT) AS N
  FROM cnt WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
summ AS (
  SELECT model, max(P) AS P, max(N) AS N,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * tp - pos)) / (2.0 * max(P) * max(N)) END AS auc_roc,
    CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS ap,
    CASE WHEN max(P) > 0 THEN sum(pos * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0
      ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) / max(P) END AS trap
  FROM cum GROUP BY model
),
sweep AS (
  SELECT model, threshold, tp, fp, P,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(P, 0), 0.0) AS recall,
    coalesce(2.0 * tp / nullif(tp + fp + P, 0), 0.0) AS f1
  FROM cum
),
at_half AS (
  SELECT model, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn
  FROM scored GROUP BY model
),
thr AS (
  SELECT model, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM at_half
),
thr2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM thr),
ll AS (
  SELECT model, count(*) AS n_rows, avg(CASE WHEN label = 1 THEN -ln(greatest(least(score, 1 - 2.220446049250313e-16), 2.220446049250313e-16))
    ELSE -ln(1 - greatest(least(score, 1 - 2.220446049250313e-16), 2.220446049250313e-16)) END) AS log_loss
  FROM scored GROUP BY model
),
comparison AS (
  SELECT s.model, {round_even('s.auc_roc', 4)} AS auc_roc, {round_even('s.ap', 4)} AS auc_pr, {round_even('t.f1', 4)} AS f1,
    {round_even('t.precision', 4)} AS precision, {round_even('t.recall', 4)} AS recall,
    {round_even('l.log_loss', 4)} AS log_loss, 0.5 AS threshold
  FROM summ s JOIN thr2 t USING (model) JOIN ll l USING (model)
),
best_f1 AS (
  SELECT model, threshold AS optimal_threshold, f1 AS metric_value FROM sweep
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) = 1
)"""

VALUE_CTE = f"""
vals AS (
  SELECT *, {price_sql('payout')} AS ticket, score * payout * {KEEP} AS income,
    {price_sql('payout')} + {dbl(25.0)} + {WAGE_HOURS} AS cost,
    score * payout * {KEEP} - ({price_sql('payout')} + {dbl(25.0)} + {WAGE_HOURS}) AS ev
  FROM (SELECT *, coalesce({band_sql(f"{nan_null('DISTANCE')} * {KM}")}, 250) AS payout FROM scoredf) t
)"""

SCENARIO_CTE = f"""
sc0 AS (SELECT * FROM claim_scenarios QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY scenario_id) = 1),
sc1 AS (
  SELECT scenario_id, {nan_null('p_delay')} AS p, {nan_null('distance_km')} AS km,
    {band_sql(nan_null('distance_km'))} AS payout,
    coalesce({nan_null('ticket_price_eur')}, {price_sql(band_sql(nan_null('distance_km')))}) AS ticket,
    coalesce({nan_null('transport_cost_eur')}, {dbl(25.0)}) AS transport, coalesce({nan_null('hourly_wage_eur')}, {dbl(8.87)}) AS wage,
    coalesce({nan_null('hours_invested')}, {dbl(8.0)}) AS hours, coalesce({nan_null('p_claim_denied')}, {dbl(0.30)}) AS denied
  FROM sc0
),
scd AS (SELECT * FROM sc1 WHERE km IS NOT NULL AND km >= 0),
scv AS (SELECT * FROM scd WHERE p IS NOT NULL AND p >= 0 AND p <= 1)"""

DIM_CTE = """
ap0 AS (SELECT *, row_number() OVER () AS pos FROM airports),
ap1 AS (SELECT CASE WHEN iata = '\\N' THEN NULL ELSE iata END AS iata2,
  CASE WHEN name = '\\N' THEN NULL ELSE name END AS name2,
  CASE WHEN country = '\\N' THEN NULL ELSE country END AS country2, latitude, longitude, pos FROM ap0),
dim AS (
  SELECT iata2 AS iata, name2 AS name, country2 AS country, latitude, longitude FROM ap1
  WHERE iata2 IS NOT NULL AND length(iata2) = 3 QUALIFY row_number() OVER (PARTITION BY iata2 ORDER BY pos) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


RAW_RENAMES = [
    ("row_id", "row_id"), ("FL_DATE", "flight_date"), ("AIRLINE", "airline_name"), ("AIRLINE_CODE", "airline_code"),
    ("DOT_CODE", "DOT_CODE"), ("FL_NUMBER", "flight_number"), ("ORIGIN", "origin"), ("ORIGIN_CITY", "origin_city"),
    ("DEST", "destination"), ("DEST_CITY", "dest_city"), ("CRS_DEP_TIME", "sched_dep_hhmm"),
    ("DEP_TIME", "actual_dep_hhmm"), ("DEP_DELAY", "dep_delay_minutes"), ("TAXI_OUT", "TAXI_OUT"),
    ("WHEELS_OFF", "WHEELS_OFF"), ("WHEELS_ON", "WHEELS_ON"), ("TAXI_IN", "TAXI_IN"),
    ("CRS_ARR_TIME", "sched_arr_hhmm"), ("ARR_TIME", "actual_arr_hhmm"), ("ARR_DELAY", "delay_minutes"),
    ("CANCELLED", "cancelled"), ("CANCELLATION_CODE", "cancellation_code"), ("DIVERTED", "diverted"),
    ("CRS_ELAPSED_TIME", "CRS_ELAPSED_TIME"), ("ELAPSED_TIME", "ELAPSED_TIME"), ("AIR_TIME", "AIR_TIME"),
    ("DISTANCE", "distance_miles"), ("DELAY_DUE_CARRIER", "delay_carrier"), ("DELAY_DUE_WEATHER", "delay_weather"),
    ("DELAY_DUE_NAS", "delay_nas"), ("DELAY_DUE_SECURITY", "delay_security"),
    ("DELAY_DUE_LATE_AIRCRAFT", "delay_late_aircraft"), ("aircraft_type", "aircraft_type"),
    ("aircraft_registration_date", "aircraft_registration_date"), ("load_ts", "load_ts"),
]
RENAMED = ", ".join(f"{a} AS {b}" for a, b in RAW_RENAMES)
NUMERIC_RAW = [
    "DOT_CODE", "FL_NUMBER", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON",
    "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED", "DIVERTED", "CRS_ELAPSED_TIME",
    "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER", "DELAY_DUE_NAS",
    "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT",
]


def _correlation_sql() -> str:
    cols = [*NUMERIC_RAW, "is_eu261_eligible"]
    exprs = {c: f"{nan_null(f'CAST({c} AS DOUBLE)')}" for c in NUMERIC_RAW}
    exprs["is_eu261_eligible"] = "CAST(y AS DOUBLE)"
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            xa, xb = exprs[a], exprs[b]
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS ia, CAST(count(*) FILTER (WHERE {xa} IS NOT NULL AND {xb} IS NOT NULL) AS BIGINT) AS n_pairs, "
                f"CASE WHEN count(*) FILTER (WHERE {xa} IS NOT NULL AND {xb} IS NOT NULL) >= 2 "
                f"AND var_pop({xa}) FILTER (WHERE {xb} IS NOT NULL) > 0 AND var_pop({xb}) FILTER (WHERE {xa} IS NOT NULL) > 0 "
                f"THEN corr({xa}, {xb}) END AS r FROM cf"
            )
    return _with(CLEAN_CTE) + "SELECT col_a, col_b, n_pairs, r FROM (" + " UNION ALL ".join(parts) + ") ORDER BY ia"


CLEAN_FLIGHTS_SQL = _with(CLEAN_CTE) + f"""
SELECT row_id, fd AS flight_date, AIRLINE_CODE AS airline_code, ORIGIN AS origin, DEST AS destination,
  FL_NUMBER AS flight_number, hour, dl AS delay_minutes, y AS is_eu261_eligible, km AS distance_km,
  CAST({band_sql('km')} AS INTEGER) AS eu261_compensation, {HOUR_BIN.format(h='hour')} AS departure_hour_bin,
  coalesce(aircraft_type, 'DESCONOCIDO') AS aircraft_type
FROM cf"""

CLEANING_AUDIT_SQL = f"""
WITH b AS (SELECT *, {parse_date_sql('FL_DATE')} AS fd, {nan_null('ARR_DELAY')} AS dl FROM flights),
s1 AS (SELECT * FROM b WHERE AIRLINE_CODE IN {CARRIERS_SQL}),
s4 AS (SELECT * FROM s1 WHERE coalesce(CANCELLED, 0) <> 1 AND dl IS NOT NULL),
s5 AS (SELECT * FROM s4 WHERE dl BETWEEN -360 AND 1440),
s6 AS (SELECT * FROM s5 QUALIFY row_number() OVER (PARTITION BY ORIGIN, DEST, AIRLINE_CODE, fd, CRS_DEP_TIME, FL_NUMBER ORDER BY row_id) = 1),
s7 AS (SELECT * FROM s6 WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL),
c AS (SELECT (SELECT count(*) FROM b) n0, (SELECT count(*) FROM s1) n1, (SELECT count(*) FROM s1 WHERE fd IS NULL) bad,
  (SELECT count(*) FROM s1 WHERE dl >= 180) elig, (SELECT count(*) FROM s4) n4, (SELECT count(*) FROM s5) n5,
  (SELECT count(*) FROM s6) n6, (SELECT count(*) FROM s7) n7, (SELECT count(*) FROM s7 WHERE aircraft_type IS NULL) filled),
u AS (
  SELECT 1 AS step_no, 'filter_carriers' AS step, n0 AS rows_before, n1 AS rows_after, 0 AS flagged FROM c UNION ALL
  SELECT 2, 'parse_date', n1, n1, bad FROM c UNION ALL SELECT 3, 'label', n1, n1, elig FROM c UNION ALL
  SELECT 4, 'drop_cancelled', n1, n4, 0 FROM c UNION ALL SELECT 5, 'drop_outliers', n4, n5, 0 FROM c UNION ALL
  SELECT 6, 'dedup', n5, n6, 0 FROM c UNION ALL SELECT 7, 'drop_missing', n6, n7, 0 FROM c UNION ALL
  SELECT 8, 'fill_aircraft_type', n7, n7, filled FROM c
)
SELECT step_no, step, rows_before, rows_after, 100.0 * (rows_before - rows_after) / rows_before AS removed_pct,
  CAST(flagged AS BIGINT) AS flagged FROM u ORDER BY step_no"""


def _rate(key: str, name: str, where: str = "") -> str:
    cond = f"WHERE {key} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"SELECT {key} AS {name}, count(*) AS n_flights, avg(y) * 100 AS rate_pct FROM cf {cond} GROUP BY {key}"


def _top(key: str, name: str) -> str:
    return _with(CLEAN_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY rate_pct DESC, {name}) AS INTEGER) AS rank, {name}, n_flights, rate_pct
FROM ({_rate(key, name)}) WHERE n_flights >= 50 ORDER BY rate_pct DESC, {name} LIMIT 20"""


AGE_RATES = "SELECT CAST(age AS INTEGER) AS age, count(*) AS n_flights, avg(y) * 100 AS rate_pct FROM cf WHERE age IS NOT NULL GROUP BY age HAVING count(*) >= 20"

HIST_SQL = _with(CLEAN_CTE) + """
, x AS (SELECT greatest(least(dl, 600), -60) AS v FROM cf),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 100.0 AS w FROM x),
b AS (SELECT CASE WHEN st.w = 0 THEN 0 ELSE least(CAST(floor((v - lo) / w) AS INTEGER), 99) END AS bin FROM x, st),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(100) t(i), st WHERE st.w > 0 OR i = 0)
SELECT g.bin, lo + g.bin * w AS lower, CASE WHEN g.bin = 99 THEN hi ELSE lo + (g.bin + 1) * w END AS upper,
  CAST(coalesce(c.n_flights, 0) AS BIGINT) AS n_flights, CASE WHEN w > 0 THEN coalesce(c.n_flights, 0) / (n * w) END AS density
FROM g CROSS JOIN st LEFT JOIN (SELECT bin, count(*) AS n_flights FROM b GROUP BY bin) c USING (bin) ORDER BY g.bin"""

DENSITY_SQL = _with(CLEAN_CTE) + """
, x AS (SELECT greatest(least(dl, 600), -60) AS v FROM cf),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM x),
vc AS (SELECT v, count(*) AS c FROM x GROUP BY v),
g AS (SELECT CAST(i AS INTEGER) AS point, CASE WHEN i = 499 THEN hi ELSE lo + i * ((hi - lo) / 499.0) END AS gx
      FROM range(500) t(i), st)
SELECT point, gx AS x, sum(c * exp(-pow((gx - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, vc, st GROUP BY point, gx, n, h ORDER BY point"""

RATES_SQL = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + """
, tr AS (SELECT * FROM sp WHERE split = 'train'),
gl AS (SELECT avg(y) AS g FROM tr),
ra AS (SELECT AIRLINE_CODE AS k, avg(y) AS r FROM tr WHERE AIRLINE_CODE IS NOT NULL GROUP BY 1 HAVING count(*) >= 30),
ro AS (SELECT ORIGIN AS k, avg(y) AS r FROM tr WHERE ORIGIN IS NOT NULL GROUP BY 1 HAVING count(*) >= 30),
rd AS (SELECT DEST AS k, avg(y) AS r FROM tr WHERE DEST IS NOT NULL GROUP BY 1 HAVING count(*) >= 30),
rr AS (SELECT route AS k, avg(y) AS r FROM tr WHERE route IS NOT NULL GROUP BY 1 HAVING count(*) >= 30)
SELECT sp.row_id, sp.split, coalesce(ra.r, gl.g) AS airline_delay_rate, coalesce(ro.r, gl.g) AS origin_delay_rate,
  coalesce(rd.r, gl.g) AS dest_delay_rate, coalesce(rr.r, gl.g) AS route_delay_rate
FROM sp CROSS JOIN gl LEFT JOIN ra ON sp.AIRLINE_CODE = ra.k LEFT JOIN ro ON sp.ORIGIN = ro.k
  LEFT JOIN rd ON sp.DEST = rd.k LEFT JOIN rr ON sp.route = rr.k"""

NUMERIC_STATS = """
, tr AS (SELECT km, age FROM sp WHERE split = 'train'),
md AS (SELECT median(km) AS mkm, median(age) AS mage FROM tr),
imp AS (SELECT sp.row_id, coalesce(sp.km, md.mkm) AS km, coalesce(sp.age, md.mage) AS age, sp.split FROM sp, md),
mom AS (SELECT avg(km) AS akm, stddev_pop(km) AS skm, avg(age) AS aage, stddev_pop(age) AS sage FROM imp WHERE split = 'train')"""

SWEEP_POINTS = (
    [("ticket_price_eur", i, 100.0 if i == 9 else 10.0 + i * (90.0 / 9), 1) for i in range(10)]
    + [("p_delay", i, 0.40 if i == 14 else 0.01 + i * ((0.40 - 0.01) / 14), 3) for i in range(15)]
    + [("p_claim_denied", i, 0.70 if i == 9 else 0.10 + i * ((0.70 - 0.10) / 9), 2) for i in range(10)]
)
SWEEP_VALUES = ", ".join(f"('{n}', {i}, {v!r}, {d})" for n, i, v, d in SWEEP_POINTS)


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    q: dict[str, str] = {}
    q["rename_columns"] = f"SELECT {RENAMED} FROM flights"
    q["ingest_flights"] = f"SELECT {RENAMED} FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL}"
    q["filter_carriers"] = f"SELECT * FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL}"
    q["parse_flight_date"] = f"SELECT row_id, FL_DATE, {parse_date_sql('FL_DATE')} AS flight_date FROM flights"
    q["departure_hour"] = "SELECT row_id, CRS_DEP_TIME, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS hour FROM flights"
    q["coerce_delay"] = f"SELECT row_id, {nan_null('ARR_DELAY')} AS delay_minutes FROM flights"
    q["label_eligible"] = f"SELECT row_id, CAST({nan_null('ARR_DELAY')} >= 180 AS INTEGER) AS is_eu261_eligible FROM flights"
    q["drop_cancelled"] = f"SELECT * FROM flights WHERE coalesce(CANCELLED, 0) <> 1 AND {nan_null('ARR_DELAY')} IS NOT NULL"
    q["drop_outliers"] = f"SELECT * FROM flights WHERE {nan_null('ARR_DELAY')} IS NULL OR ARR_DELAY BETWEEN -360 AND 1440"
    q["dedup_flights"] = (
        f"SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY ORIGIN, DEST, AIRLINE_CODE, "
        f"{parse_date_sql('FL_DATE')}, CRS_DEP_TIME, FL_NUMBER ORDER BY row_id) = 1"
    )
    q["drop_missing"] = (
        f"SELECT * FROM flights WHERE {nan_null('ARR_DELAY')} IS NOT NULL AND AIRLINE_CODE IS NOT NULL "
        "AND ORIGIN IS NOT NULL AND DEST IS NOT NULL"
    )
    q["fill_aircraft_type"] = "SELECT row_id, coalesce(aircraft_type, 'DESCONOCIDO') AS aircraft_type FROM flights"
    d = "fd"
    q["calendar_features"] = f"""SELECT row_id, CAST(isodow({d}) - 1 AS INTEGER) AS day_of_week, CAST(month({d}) AS INTEGER) AS month,
  CAST(year({d}) AS INTEGER) AS year, CAST(dayofyear({d}) AS INTEGER) AS day_of_year,
  CASE WHEN isodow({d}) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN month({d}) BETWEEN 6 AND 9 THEN 1 ELSE 0 END AS is_summer,
  {HOLIDAY.format(d=d)} AS is_holiday_period
FROM (SELECT *, {parse_date_sql('FL_DATE')} AS fd FROM flights)"""
    q["departure_hour_bin"] = f"""SELECT row_id, h AS hour, {HOUR_BIN.format(h='h')} AS departure_hour_bin
FROM (SELECT row_id, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS h FROM flights)"""
    q["compensation_band"] = f"""SELECT row_id, km AS distance_km,
  CAST(CASE WHEN km < 0 THEN error('negative distance_km') ELSE {band_sql('km')} END AS INTEGER) AS eu261_compensation
FROM (SELECT row_id, {nan_null('DISTANCE')} * {KM} AS km FROM flights)"""
    q["route_key"] = "SELECT row_id, upper(ORIGIN) || '-' || upper(DEST) AS route FROM flights"
    q["aircraft_age"] = """SELECT row_id, CAST(2024 - year(CASE WHEN regexp_full_match(aircraft_registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(aircraft_registration_date, '%Y-%m-%d') AS DATE) END) AS DOUBLE) AS aircraft_age FROM flights"""
    q["display_labels"] = f"""SELECT row_id,
  CASE AIRLINE_CODE WHEN 'WN' THEN 'Southwest Airlines' WHEN 'NK' THEN 'Spirit Airlines' WHEN 'F9' THEN 'Frontier Airlines'
    WHEN 'G4' THEN 'Allegiant Air' END AS carrier_name,
  ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(fd)] AS month_name,
  ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][isodow(fd)] AS weekday_name
FROM (SELECT *, {parse_date_sql('FL_DATE')} AS fd FROM flights)"""
    q["carrier_counts"] = f"""WITH c AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE AIRLINE_CODE IN {CARRIERS_SQL}) AS n_kept FROM flights),
k AS (SELECT * FROM (VALUES ('WN'), ('NK'), ('F9'), ('G4')) t(airline_code))
SELECT k.airline_code, CAST((SELECT count(*) FROM flights f WHERE f.AIRLINE_CODE = k.airline_code) AS BIGINT) AS n_flights,
  coalesce(100.0 * (SELECT count(*) FROM flights f WHERE f.AIRLINE_CODE = k.airline_code) / nullif(c.n_kept, 0), 0.0) AS share_pct,
  coalesce(100.0 * c.n_kept / nullif(c.n_all, 0), 0.0) AS retained_pct
FROM k, c"""
    q["delay_summary"] = f"""SELECT count(*) AS n_flights, avg(d) AS mean_delay, quantile_cont(d, 0.5) AS median_delay,
  quantile_cont(d, 0.95) AS p95_delay, quantile_cont(d, 0.99) AS p99_delay
FROM (SELECT {nan_null('ARR_DELAY')} AS d FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL}) WHERE d IS NOT NULL"""
    q["cleaning_audit"] = CLEANING_AUDIT_SQL
    q["clean_flights"] = CLEAN_FLIGHTS_SQL
    q["incremental_clean_merge"] = _with(CLEAN_CTE) + """SELECT row_id, AIRLINE_CODE AS airline_code, ORIGIN AS origin,
  DEST AS destination, fd AS flight_date, dl AS delay_minutes, y AS is_eu261_eligible FROM cf"""
    q["stream_carrier_monthly_rates"] = _with(CLEAN_CTE) + """SELECT AIRLINE_CODE AS airline_code,
  CAST(date_trunc('month', fd) AS DATE) AS month, count(*) AS n_flights, CAST(sum(y) AS BIGINT) AS n_eligible,
  100.0 * sum(y) / count(*) AS rate_pct FROM cf GROUP BY 1, 2"""
    q["stream_ingest_flights"] = f"""SELECT row_id, AIRLINE_CODE AS airline_code, ORIGIN AS origin, DEST AS destination,
  FL_DATE AS flight_date, CRS_DEP_TIME AS sched_dep_hhmm, FL_NUMBER AS flight_number, {nan_null('ARR_DELAY')} AS delay_minutes,
  CANCELLED AS cancelled, DISTANCE AS distance_miles, load_ts
FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL} QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1"""
    q["rate_by_airline"] = _with(CLEAN_CTE) + _rate("AIRLINE_CODE", "airline_code") + " ORDER BY rate_pct, airline_code"
    q["rate_by_hour"] = _with(CLEAN_CTE) + _rate("hour", "hour")
    q["rate_by_month"] = _with(CLEAN_CTE) + _rate("mon", "month")
    q["route_delay_trend"] = _with(CLEAN_CTE) + """SELECT route, month, n_flights, rate_pct, slope FROM (
  SELECT route, CAST(date_trunc('month', fd) AS DATE) AS month, count(*) AS n_flights, 100.0 * avg(y) AS rate_pct
  FROM cf WHERE fd IS NOT NULL GROUP BY ALL
) JOIN (
  SELECT route, CASE WHEN count(DISTINCT 12 * year(fd) + month(fd)) > 1 THEN regr_slope(100.0 * y, 12 * year(fd) + month(fd)) END AS slope
  FROM cf WHERE fd IS NOT NULL GROUP BY route HAVING count(*) >= 30
) USING (route)"""
    q["top_origins"] = _top("ORIGIN", "origin")
    q["top_destinations"] = _top("DEST", "destination")
    q["rate_by_age"] = _with(CLEAN_CTE) + AGE_RATES
    q["age_trend"] = _with(CLEAN_CTE) + f"""SELECT regr_slope(rate_pct, age) AS slope, regr_intercept(rate_pct, age) AS intercept,
  count(*) AS n_points FROM ({AGE_RATES})"""
    cells = ", ".join(f"avg(y) FILTER (WHERE hour = {h}) * 100 AS h{h}" for h in range(25))
    q["weekday_hour_pivot"] = _with(CLEAN_CTE) + f"SELECT dow AS day_of_week, {cells} FROM cf WHERE dow IS NOT NULL GROUP BY dow"
    q["correlation_matrix"] = _correlation_sql()
    q["class_balance"] = _with(CLEAN_CTE) + """SELECT l.label, CAST(count(cf.y) AS BIGINT) AS n_flights,
  100.0 * count(cf.y) / (SELECT count(*) FROM cf) AS share_pct
FROM (VALUES (0), (1)) l(label) LEFT JOIN cf ON cf.y = l.label GROUP BY l.label"""
    q["delay_histogram"] = HIST_SQL
    q["delay_density"] = DENSITY_SQL
    q["table_profile"] = _with(CLEAN_CTE) + """SELECT count(*) AS n_flights, CAST(sum(y) AS BIGINT) AS n_eligible,
  100.0 * sum(y) / count(*) AS rate_pct, min(km) AS min_distance_km, max(km) AS max_distance_km,
  100.0 * count(km) / count(*) AS distance_coverage_pct, count(DISTINCT route) AS n_routes FROM cf"""
    q["split_by_year"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + "SELECT row_id, yr AS year, split FROM sp"
    q["split_statistics"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + f"""SELECT split, count(*) AS n_samples,
  CAST(sum(y) AS BIGINT) AS n_positive, {round_even('100.0 * sum(y) / count(*)', 4)} AS positive_rate_pct
FROM sp WHERE split IS NOT NULL GROUP BY split"""
    q["historical_rates"] = RATES_SQL
    q["impute_median"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + NUMERIC_STATS + " SELECT row_id, km AS distance_km, age AS aircraft_age FROM imp"
    q["standardize"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + NUMERIC_STATS + """ SELECT row_id,
  (km - akm) / CASE WHEN skm > 0 THEN skm ELSE 1 END AS distance_z, (age - aage) / CASE WHEN sage > 0 THEN sage ELSE 1 END AS age_z
FROM imp, mom"""
    q["one_hot"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + f"""
, lng AS (
  SELECT row_id, split, 'airline_code' AS feature, AIRLINE_CODE AS category FROM sp UNION ALL
  SELECT row_id, split, 'aircraft_type', coalesce(aircraft_type, 'DESCONOCIDO') FROM sp UNION ALL
  SELECT row_id, split, 'departure_hour_bin', {HOUR_BIN.format(h='hour')} FROM sp
), cats AS (SELECT DISTINCT feature, category FROM lng WHERE split = 'train')
SELECT row_id, feature, category FROM lng WHERE EXISTS (
  SELECT 1 FROM cats WHERE cats.feature = lng.feature AND cats.category IS NOT DISTINCT FROM lng.category)"""
    q["class_weights"] = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + """
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS q FROM sp WHERE split = 'train')
SELECT n AS n_train, p AS n_positive, q AS n_negative, CASE WHEN p > 0 THEN q / p ELSE 1.0 END AS scale_pos_weight,
  CASE WHEN p > 0 THEN n / (2.0 * p) END AS weight_positive, CASE WHEN q > 0 THEN n / (2.0 * q) END AS weight_negative FROM c"""
    causes = ["DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER", "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT"]
    names = ["delay_carrier", "delay_weather", "delay_nas", "delay_security", "delay_late_aircraft"]
    sums = ", ".join(f"coalesce(sum({nan_null(c)}), 0.0) AS {n}_minutes" for c, n in zip(causes, names))
    any_cause = " OR ".join(f"{nan_null(c)} IS NOT NULL" for c in causes)
    total = " + ".join(f"{n}_minutes" for n in names)
    shares = ", ".join(f"100.0 * {n}_minutes / nullif({total}, 0) AS {n}_share_pct" for n in names)
    q["delay_cause_breakdown"] = _with(CLEAN_CTE) + f"""SELECT airline_code, n_flights, n_with_causes,
  {", ".join(f"{n}_minutes" for n in names)}, {shares}
FROM (SELECT AIRLINE_CODE AS airline_code, count(*) AS n_flights, count(*) FILTER (WHERE {any_cause}) AS n_with_causes, {sums}
      FROM cf GROUP BY AIRLINE_CODE)"""
    q["cancellation_summary"] = f"""WITH once AS (
  SELECT * FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL} QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1)
SELECT AIRLINE_CODE AS airline_code, count(*) AS n_flights, count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1) AS n_cancelled,
  count(*) FILTER (WHERE coalesce(DIVERTED, 0) = 1) AS n_diverted,
  count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1 AND CANCELLATION_CODE = 'A') AS n_code_a,
  count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1 AND CANCELLATION_CODE = 'B') AS n_code_b,
  count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1 AND CANCELLATION_CODE = 'C') AS n_code_c,
  count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1 AND CANCELLATION_CODE = 'D') AS n_code_d,
  100.0 * count(*) FILTER (WHERE coalesce(CANCELLED, 0) = 1) / count(*) AS cancelled_pct
FROM once GROUP BY AIRLINE_CODE"""
    # Evaluation of stored scores.
    ev = _with(SCORED_CTE)
    q["roc_curve"] = ev + """SELECT c.model, c.threshold, c.tp, c.fp, CASE WHEN c.P > 0 THEN c.tp / c.P END AS tpr,
  CASE WHEN c.N > 0 THEN c.fp / c.N END AS fpr, s.auc_roc
FROM (SELECT model, threshold, tp, fp, P, N FROM cum UNION ALL
      SELECT model, NULL, 0, 0, max(P), max(N) FROM cum GROUP BY model) c JOIN summ s USING (model)"""
    q["average_precision"] = ev + "SELECT model, P + N AS n_rows, P AS n_positive, ap AS average_precision FROM summ"
    q["pr_curve"] = ev + """SELECT c.model, c.threshold, c.precision, c.recall, s.trap AS trapezoid_area, s.P / (s.P + s.N) AS base_rate
FROM (SELECT model, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM cum UNION ALL
      SELECT DISTINCT model, NULL, 1.0, 0.0 FROM cum) c JOIN summ s USING (model)"""
    q["threshold_metrics"] = ev + "SELECT model, 0.5 AS threshold, precision, recall, f1 FROM thr2"
    q["log_loss"] = ev + "SELECT model, n_rows, log_loss FROM ll"
    q["confusion_matrix"] = ev + "SELECT model, 0.5 AS threshold, tn, fp, fn, tp FROM at_half"
    q["threshold_sweep"] = ev + """SELECT s.model, s.threshold, s.precision, s.recall, s.f1, s.threshold = b.optimal_threshold AS is_best
FROM sweep s JOIN best_f1 b USING (model)"""
    q["optimal_threshold"] = ev + "SELECT model, 'f1' AS metric, optimal_threshold, metric_value FROM best_f1"
    q["model_comparison"] = ev + "SELECT * FROM comparison ORDER BY auc_pr DESC, model"
    q["best_model"] = ev + "SELECT model, auc_pr FROM comparison WHERE auc_pr IS NOT NULL ORDER BY auc_pr DESC, model LIMIT 1"
    q["observed_vs_predicted"] = ev + f"""SELECT model, AIRLINE_CODE AS airline_code, count(*) AS n_flights,
  {round_even('avg(label) * 100', 3)} AS observed_pct,
  CAST(round_even(avg(CAST(score AS DECIMAL(38, 10))) * 100, 3) AS DOUBLE) AS predicted_pct
FROM scored GROUP BY model, AIRLINE_CODE ORDER BY model, observed_pct DESC, airline_code"""
    q["evaluate_models"] = ev + """SELECT c.model, c.auc_roc, c.auc_pr, c.f1, c.precision, c.recall, c.log_loss,
  b.optimal_threshold, c.model = (SELECT model FROM comparison WHERE auc_pr IS NOT NULL ORDER BY auc_pr DESC, model LIMIT 1) AS is_best
FROM comparison c LEFT JOIN best_f1 b USING (model) ORDER BY c.auc_pr DESC, c.model"""
    # Claim values of scored flights.
    val = _with(SCORED_CTE, VALUE_CTE)
    lab = _with(SCORED_CTE, VALUE_CTE.replace("FROM scoredf", "FROM scored"))
    q["upsert_latest_scores"] = """SELECT model, row_id, score, scored_at FROM model_scores
QUALIFY row_number() OVER (PARTITION BY model, row_id ORDER BY scored_at DESC) = 1"""
    # What-if scenarios.
    scn = _with(SCENARIO_CTE)
    # Airport dimension.
    dim = _with(DIM_CTE)
    q["load_airports"] = dim + "SELECT iata, name, country, latitude, longitude FROM dim"
    q["route_distances"] = dim + """SELECT row_id, ORIGIN, DEST,
  2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km
FROM (SELECT f.row_id, f.ORIGIN, f.DEST, pow(sin(radians(d.latitude - o.latitude) / 2), 2)
    + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2) AS a
  FROM flights f LEFT JOIN dim o ON f.ORIGIN = o.iata LEFT JOIN dim d ON f.DEST = d.iata)"""
    q["unknown_airports"] = dim + """
, codes AS (SELECT 'origin' AS side, ORIGIN AS code FROM flights WHERE ORIGIN IS NOT NULL UNION ALL
            SELECT 'destination', DEST FROM flights WHERE DEST IS NOT NULL)
SELECT side, code, count(*) AS n_flights FROM codes
WHERE code NOT IN (SELECT iata FROM dim WHERE latitude IS NOT NULL AND longitude IS NOT NULL) GROUP BY side, code"""
    q["distance_consistency"] = _with(DIM_CTE, CLEAN_CTE) + f"""
, g AS (
  SELECT cf.ORIGIN AS origin, cf.DEST AS destination, cf.km,
    {band_sql('cf.km')} AS band,
    2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS gc
  FROM (SELECT cf.*, pow(sin(radians(d.latitude - o.latitude) / 2), 2)
      + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2) AS a
    FROM cf JOIN dim o ON cf.ORIGIN = o.iata JOIN dim d ON cf.DEST = d.iata) cf
)
SELECT origin, destination, count(*) AS n_flights, avg(km) AS reported_km, max(gc) AS great_circle_km,
  avg(km) / nullif(max(gc), 0) AS ratio, count(*) FILTER (WHERE band <> {band_sql('gc')}) AS n_band_mismatch
FROM g WHERE gc IS NOT NULL GROUP BY origin, destination"""
    return q
