"""Reference SQL (DuckDB dialect) of the jobs in ``backtests`` and ``monitoring``."""

from __future__ import annotations

from .reference_sql import CARRIERS_SQL, CLEAN_CTE, KM, SCORED_CTE, YEAR_SPLIT_CTE, _with, band_sql, nan_null, parse_date_sql, price_sql

DATED_CTE = f"""
dated AS (SELECT *, {parse_date_sql('FL_DATE')} AS fd FROM scored WHERE {parse_date_sql('FL_DATE')} IS NOT NULL)"""

CARRIER_ROUTE_PARADOX = _with(CLEAN_CTE) + """
, r AS (SELECT AIRLINE_CODE AS c, route, count(*) AS n, avg(y) AS rate FROM cf GROUP BY ALL),
t AS (SELECT AIRLINE_CODE AS c, avg(y) AS rate FROM cf GROUP BY ALL),
g AS (
  SELECT a.c AS carrier_a, b.c AS carrier_b, count(*) AS n_routes, any_value(ta.rate - tb.rate) AS crude_gap,
    sum((a.rate - b.rate) * a.n * b.n / (a.n + b.n)) / sum(a.n * b.n / (a.n + b.n)) AS adjusted_gap
  FROM r a JOIN r b ON a.route = b.route AND a.c < b.c JOIN t ta ON ta.c = a.c JOIN t tb ON tb.c = b.c GROUP BY a.c, b.c)
SELECT *, crude_gap * adjusted_gap < 0 AND abs(crude_gap) > 1e-9 AND abs(adjusted_gap) > 1e-9 AS is_reversed FROM g"""

RATE_REVISIONS = _with(CLEAN_CTE) + """
, l AS (SELECT CAST(date_trunc('month', fd) AS DATE) AS f, CAST(date_trunc('month', load_ts) AS DATE) AS l, y FROM cf WHERE fd IS NOT NULL),
m AS (SELECT f, l, count(*) AS n FROM l GROUP BY ALL)
SELECT m.f AS flight_month, m.l AS landing_month, m.n AS n_landed, count(*) FILTER (WHERE x.l <= m.l) AS n_so_far,
  100.0 * avg(x.y) FILTER (WHERE x.l <= m.l) AS rate_pct, 100.0 * count(*) FILTER (WHERE x.l <= m.l) / count(*) AS complete_pct
FROM m JOIN l x ON x.f = m.f GROUP BY m.f, m.l, m.n"""

_CAUSES = {c: nan_null(f"DELAY_DUE_{c}") for c in ("WEATHER", "NAS", "SECURITY", "CARRIER", "LATE_AIRCRAFT")}
DENIAL_ESTIMATE = _with(CLEAN_CTE) + f"""
, d AS (
  SELECT AIRLINE_CODE AS airline_code, CAST(coalesce({band_sql('km')}, 250) AS INTEGER) AS payout_eur,
    {_CAUSES['WEATHER']} + {_CAUSES['NAS']} + {_CAUSES['SECURITY']} AS outside, {_CAUSES['CARRIER']} + {_CAUSES['LATE_AIRCRAFT']} AS own
  FROM cf WHERE y = 1),
r AS (SELECT airline_code, payout_eur, count(*) AS n_delayed, count(*) FILTER (WHERE outside > own) AS n_extraordinary
  FROM d WHERE outside IS NOT NULL AND own IS NOT NULL GROUP BY ALL)
SELECT *, n_extraordinary / n_delayed AS denial_rate, CASE WHEN n_extraordinary < n_delayed
  THEN ({price_sql('payout_eur')} + 95.96) / (payout_eur * (1 - n_extraordinary / n_delayed)) END AS breakeven FROM r"""

FEATURE_DRIFT = _with(CLEAN_CTE, YEAR_SPLIT_CTE) + f"""
, n AS (SELECT 'hour' AS feature, split, yr, CAST(hour AS DOUBLE) AS v FROM sp WHERE split IS NOT NULL
  UNION ALL SELECT 'distance_km', split, yr, km FROM sp WHERE split IS NOT NULL AND km IS NOT NULL),
late AS (SELECT DISTINCT yr FROM sp WHERE split <> 'train'),
nv AS (SELECT feature, late.yr, v, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE n.yr = late.yr) AS b
  FROM n, late WHERE split = 'train' OR n.yr = late.yr GROUP BY ALL),
nc AS (SELECT feature, yr, sum(a) OVER w / sum(a) OVER p AS fa, sum(b) OVER w / sum(b) OVER p AS fb FROM nv
  WINDOW p AS (PARTITION BY feature, yr), w AS (PARTITION BY feature, yr ORDER BY v)),
c AS ({' UNION ALL '.join(f"SELECT '{name}' AS feature, split, yr, {value} AS v FROM sp WHERE split IS NOT NULL" for name, value in (
    ('airline_code', 'AIRLINE_CODE'), ('aircraft_type', "coalesce(aircraft_type, 'DESCONOCIDO')"), ('origin', 'ORIGIN'), ('destination', 'DEST')))}),
cv AS (SELECT feature, late.yr, v, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE c.yr = late.yr) AS b
  FROM c, late WHERE split = 'train' OR c.yr = late.yr GROUP BY ALL),
cs AS (SELECT feature, yr, a / sum(a) OVER p AS sa, b / sum(b) OVER p AS sb FROM cv WINDOW p AS (PARTITION BY feature, yr))
SELECT feature, yr AS year, max(abs(fa - fb)) AS drift FROM nc GROUP BY ALL
UNION ALL SELECT feature, yr, sum(abs(sa - sb)) / 2 FROM cs GROUP BY ALL"""

FLIGHT_HISTORY = f"""
WITH r AS (
  SELECT *, {parse_date_sql('FL_DATE')} AS fd, {nan_null('ARR_DELAY')} >= 180 AS c FROM flights WHERE AIRLINE_CODE IN {CARRIERS_SQL}
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT row_id, first_value(row_id) OVER w AS first_row_id, CAST(row_number() OVER w AS INTEGER) AS version, load_ts AS valid_from,
  lead(load_ts) OVER w AS valid_to, c AS is_compensable,
  row_number() OVER w > 1 AND c IS DISTINCT FROM lag(c) OVER w AS is_label_changed
FROM r WINDOW w AS (PARTITION BY ORIGIN, DEST, AIRLINE_CODE, fd, CRS_DEP_TIME, FL_NUMBER ORDER BY load_ts, row_id)"""

VALIDATED_THRESHOLDS = _with(SCORED_CTE, DATED_CTE) + """
, v AS (SELECT model, score, label FROM dated WHERE year(fd) = 2022),
f AS (SELECT t.model, t.score AS threshold, coalesce(2.0 * count(*) FILTER (WHERE v.score >= t.score AND label = 1)
    / nullif(count(*) FILTER (WHERE v.score >= t.score) + count(*) FILTER (WHERE label = 1), 0), 0) AS validation_f1
  FROM (SELECT DISTINCT model, score FROM v) t JOIN v ON v.model = t.model GROUP BY ALL),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY model ORDER BY validation_f1 DESC, threshold) = 1),
t AS (SELECT b.*, count(d.row_id) AS n_test, count(*) FILTER (WHERE d.score >= threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE d.score >= threshold) AS bought, count(*) FILTER (WHERE label = 1) AS P
  FROM b LEFT JOIN (SELECT * FROM dated WHERE year(fd) = 2023) d ON d.model = b.model GROUP BY ALL)
SELECT model, threshold, validation_f1, n_test, coalesce(tp / nullif(bought, 0), 0) AS precision, coalesce(tp / nullif(P, 0), 0) AS recall,
  coalesce(2 * tp / nullif(bought + P, 0), 0) AS f1 FROM t"""

CLAIM_BACKTEST = _with(SCORED_CTE, DATED_CTE) + f"""
, p AS (SELECT *, coalesce({band_sql(f"{nan_null('DISTANCE')} * {KM}")}, 250) AS payout FROM dated),
e AS (SELECT model, CAST(date_trunc('month', fd) AS DATE) AS month, label, score * payout * 0.7 - {price_sql('payout')} - 95.96 AS ev,
  label * payout * 0.7 - {price_sql('payout')} - 95.96 AS earned FROM p),
m AS (SELECT model, month, count(*) AS n_flights, count(*) FILTER (WHERE ev > 0) AS n_bought,
  count(*) FILTER (WHERE ev > 0 AND label = 1) AS n_delayed, coalesce(sum(ev) FILTER (WHERE ev > 0), 0) AS expected_profit,
  coalesce(sum(earned) FILTER (WHERE ev > 0), 0) AS realised_profit FROM e GROUP BY ALL)
SELECT *, sum(realised_profit) OVER (PARTITION BY model ORDER BY month) AS cumulative_profit FROM m"""

FORECAST_SCORES = """
WITH s AS (SELECT DISTINCT model, row_id, score, scored_at FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score))
SELECT model, row_id, load_ts, arg_max(score, scored_at) FILTER (WHERE scored_at <= load_ts) AS score,
  max(scored_at) FILTER (WHERE scored_at <= load_ts) AS scored_at, count(*) FILTER (WHERE scored_at > load_ts) AS n_later
FROM s JOIN (SELECT DISTINCT row_id, load_ts FROM flights) f USING (row_id) GROUP BY ALL"""

FORECAST_QUALITY = f"""
WITH s AS (SELECT DISTINCT model, row_id, score, scored_at FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
f AS (SELECT DISTINCT row_id, load_ts, CASE WHEN {nan_null('ARR_DELAY')} >= 180 THEN 1 ELSE 0 END AS y FROM flights WHERE {nan_null('ARR_DELAY')} IS NOT NULL),
l AS (SELECT model, load_ts, y, score FROM s JOIN f USING (row_id) WHERE scored_at <= load_ts AND scored_at >= load_ts - INTERVAL 8760 HOURS
  QUALIFY row_number() OVER (PARTITION BY model, row_id ORDER BY scored_at DESC) = 1)
SELECT model, CAST(date_trunc('month', load_ts) AS DATE) AS month, count(*) AS n_flights, count(*) FILTER (WHERE y = 1) AS n_delayed,
  avg(score) AS mean_score, avg(y) AS observed_rate, avg((score - y) ** 2) AS brier_score FROM l GROUP BY ALL"""

STATEMENTS = {
    "carrier_route_paradox": CARRIER_ROUTE_PARADOX,
    "rate_revisions": RATE_REVISIONS,
    "denial_estimate": DENIAL_ESTIMATE,
    "feature_drift": FEATURE_DRIFT,
    "flight_history": FLIGHT_HISTORY,
    "validated_thresholds": VALIDATED_THRESHOLDS,
    "claim_backtest": CLAIM_BACKTEST,
    "forecast_scores": FORECAST_SCORES,
    "stream_forecast_quality": FORECAST_QUALITY,
}
