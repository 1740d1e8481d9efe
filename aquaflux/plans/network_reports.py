"""Reports for running the network: silent meters, pressure drops, night flow, compliance, current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aquaflux.operators import network
from aquaflux.operators.events import deduplicate
from aquaflux.operators.profiles import score
from aquaflux.plans.risk_reports import BAND_SQL, SCORING_SQL
from aquaflux.plans.tables import readings, stored_model
from aquaflux.schemas import MEASURES, SILVER_COLUMNS

_STATE_COLUMNS = (
    "hidrometro_id", "timestamp_evento", "data_processamento", "event_id", "unidade_operacional", "cidade", "estado",
    *MEASURES, "status_sistema",
)


def meter_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: its readings, the last one's time and its longest silence, to find meters that stopped reporting."""
    return network.reporting_gaps(readings(spark, tables_dir))


METER_REPORTING_GAPS_SQL = """
WITH r AS (
  SELECT hidrometro_id, CASE WHEN timestamp_evento >= '2000-01-01 00:00:00+00' THEN timestamp_evento END AS t
  FROM meter_readings WHERE hidrometro_id IS NOT NULL),
g AS (
  SELECT hidrometro_id, lag(t) OVER (PARTITION BY hidrometro_id ORDER BY t) AS a, t AS b
  FROM (SELECT DISTINCT hidrometro_id, t FROM r WHERE t IS NOT NULL)),
longest AS (
  SELECT hidrometro_id, a, b, epoch_us(b) - epoch_us(a) AS gap FROM g WHERE a IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hidrometro_id ORDER BY gap DESC, a) = 1)
SELECT m.hidrometro_id, m.readings, m.last_reading, gap / 1e6 AS longest_gap_s, a AS gap_start, b AS gap_end
FROM (SELECT hidrometro_id, count(t) AS readings, max(t) AS last_reading FROM r GROUP BY ALL) m
LEFT JOIN longest USING (hidrometro_id)
"""


def pressure_drop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose pressure fell by more than 20 psi since the meter's previous one: a direct leak signal."""
    return network.pressure_drops(readings(spark, tables_dir))


PRESSURE_DROP_EVENTS_SQL = """
WITH r AS (
  SELECT hidrometro_id, timestamp_evento, min(pressao_psi) AS pressao_psi FROM meter_readings
  WHERE hidrometro_id IS NOT NULL AND isfinite(pressao_psi) AND timestamp_evento >= '2000-01-01 00:00:00+00'
  GROUP BY ALL),
p AS (
  SELECT *, lag(timestamp_evento) OVER w AS previous_time, lag(pressao_psi) OVER w AS previous_psi
  FROM r WINDOW w AS (PARTITION BY hidrometro_id ORDER BY timestamp_evento))
SELECT *, round(previous_psi - pressao_psi, 2) AS drop_psi FROM p WHERE round(previous_psi - pressao_psi, 2) > 20
"""


def meter_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's runs of alert readings with start, end and recovery: how long faults last and which are open."""
    return network.alert_episodes(readings(spark, tables_dir))


METER_ALERT_EPISODES_SQL = """
WITH r AS (
  SELECT hidrometro_id, timestamp_evento AS t, bool_or(status_sistema <> 'NORMAL') AS alert FROM meter_readings
  WHERE hidrometro_id IS NOT NULL AND status_sistema IS NOT NULL AND timestamp_evento >= '2000-01-01 00:00:00+00'
  GROUP BY ALL),
g AS (
  SELECT *, lead(t) OVER w AS following, count(*) FILTER (WHERE NOT alert) OVER w AS run
  FROM r WINDOW w AS (PARTITION BY hidrometro_id ORDER BY t))
SELECT hidrometro_id, min(t) AS started, max(t) AS last_alert, count(*) AS alert_readings, nullif(arg_max(following, t), 'infinity') AS recovered
FROM (SELECT * REPLACE (coalesce(following, 'infinity') AS following) FROM g) WHERE alert GROUP BY hidrometro_id, run
"""


def range_compliance_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, month and measure: how many values lie outside the normal range."""
    return network.range_compliance(readings(spark, tables_dir))


RANGE_COMPLIANCE_MONTHLY_SQL = "\nUNION ALL\n".join(
    f"""SELECT unidade_operacional, CAST(date_trunc('month', timestamp_evento) AS DATE) AS month, '{m}' AS medida,
  count(*) FILTER (WHERE isfinite({m})) AS measured, count(*) FILTER (WHERE isfinite({m}) AND {m} < {low}) AS below,
  count(*) FILTER (WHERE isfinite({m}) AND {m} > {high}) AS above,
  CASE WHEN measured > 0 THEN (measured - below - above) / measured * 100 END AS pct_within
FROM meter_readings GROUP BY 1, 2"""
    for m, (low, high) in network.NORMAL_RANGES.items())


def night_flow_leak_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and day: night flow against the week before; flow that rises while people sleep suggests a leak."""
    return network.night_flow(readings(spark, tables_dir))


NIGHT_FLOW_LEAK_WATCH_SQL = """
WITH n AS (
  SELECT unidade_operacional, CAST(timestamp_evento AS DATE) AS data_leitura, count(*) AS night_readings,
    median(vazao_lps) AS night_flow_lps
  FROM meter_readings WHERE isfinite(vazao_lps) AND hour(timestamp_evento) BETWEEN 5 AND 7 GROUP BY ALL)
SELECT *, avg(night_flow_lps) OVER (
    PARTITION BY unidade_operacional ORDER BY data_leitura
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline_lps,
  CASE WHEN baseline_lps <> 0 THEN night_flow_lps / baseline_lps END AS ratio
FROM n
"""


def meter_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and UTC day: measured time and the water volume in it, for the balance that shows losses."""
    return network.daily_volume(readings(spark, tables_dir))


METER_DAILY_VOLUME_SQL = """
WITH r AS (
  SELECT hidrometro_id, epoch_us(timestamp_evento) AS t1, min(vazao_lps) AS f1 FROM meter_readings
  WHERE hidrometro_id IS NOT NULL AND isfinite(vazao_lps) AND timestamp_evento >= '2000-01-01 00:00:00+00' GROUP BY ALL),
s AS (
  SELECT *, lag(t1) OVER w AS t0, lag(f1) OVER w AS f0 FROM r WINDOW w AS (PARTITION BY hidrometro_id ORDER BY t1)),
p AS (
  SELECT *, unnest(range(t0 // 86400000000, (t1 - 1) // 86400000000 + 1)) AS n FROM s WHERE t1 - t0 <= 172800000000),
c AS (SELECT *, greatest(t0, n * 86400000000) AS a, least(t1, (n + 1) * 86400000000) AS b FROM p),
m AS (SELECT *, (a - t0 + b - t0) / 2 / (t1 - t0) AS middle FROM c)
SELECT hidrometro_id, DATE '1970-01-01' + n::INT AS data_leitura, sum(b - a) / 1e6 AS measured_s,
  sum((f0 * (1 - middle) + f1 * middle) * ((b - a) / 1e9) ORDER BY a) AS volume_m3
FROM m GROUP BY ALL
"""


def unit_concurrent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC day: the most meters in alert at once, which tells a network fault from single faulty meters."""
    return network.concurrent_alerts(readings(spark, tables_dir))


UNIT_CONCURRENT_ALERTS_SQL = """
WITH r AS (
  SELECT hidrometro_id, timestamp_evento AS t, unidade_operacional AS u, status_sistema <> 'NORMAL' AS alert FROM meter_readings
  WHERE hidrometro_id IS NOT NULL AND status_sistema IS NOT NULL AND timestamp_evento >= '2000-01-01 00:00:00+00'),
n AS (
  SELECT hidrometro_id, t, lead(t) OVER (PARTITION BY hidrometro_id ORDER BY t) AS following
  FROM (SELECT DISTINCT hidrometro_id, t FROM r)),
i AS (
  SELECT DISTINCT u, hidrometro_id, t AS a, least(following, t + INTERVAL 24 HOUR) AS b FROM r JOIN n USING (hidrometro_id, t) WHERE alert),
m AS (
  SELECT DISTINCT u, a AS moment FROM i UNION SELECT u, date_trunc('day', b) FROM i WHERE date_trunc('day', b) > a AND date_trunc('day', b) < b),
c AS (
  SELECT m.u, m.moment, count(*) AS meters FROM m JOIN i ON i.u IS NOT DISTINCT FROM m.u AND i.a <= m.moment AND m.moment < i.b GROUP BY ALL)
SELECT u AS unidade_operacional, CAST(moment AS DATE) AS data_leitura, meters AS peak_meters, moment AS peak_start FROM c
QUALIFY row_number() OVER (PARTITION BY u, CAST(moment AS DATE) ORDER BY meters DESC, moment) = 1
"""


def sensor_peer_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, unit, month and measure: the usual distance from the unit's other meters, to find sensors that drift."""
    return network.peer_offsets(readings(spark, tables_dir))


_MEASURE_ROWS = " UNION ALL ".join(
    f"SELECT hidrometro_id, unidade_operacional, timestamp_evento, '{m}' AS medida, {m} AS value FROM meter_readings"
    for m in network.NORMAL_RANGES)
SENSOR_PEER_OFFSET_SQL = f"""
WITH own AS (
  SELECT hidrometro_id, unidade_operacional, CAST(timestamp_evento AS DATE) AS d, medida, median(value) AS value
  FROM ({_MEASURE_ROWS})
  WHERE isfinite(value) AND hidrometro_id IS NOT NULL AND unidade_operacional IS NOT NULL AND timestamp_evento IS NOT NULL GROUP BY ALL),
unit AS (SELECT unidade_operacional, d, medida, median(value) AS typical FROM own GROUP BY ALL HAVING count(*) >= 3)
SELECT hidrometro_id, unidade_operacional, CAST(date_trunc('month', d) AS DATE) AS month, medida, count(*) AS days,
  round(median(value - typical), 6) AS typical_offset
FROM own JOIN unit USING (unidade_operacional, d, medida) GROUP BY ALL
"""


def unit_flow_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 5, 25)) -> DataFrame:
    """Each unit's expected mean flow on the seven days from ``cutoff`` on, to plan pumping and treatment."""
    return network.flow_forecast(readings(spark, tables_dir), cutoff)


UNIT_FLOW_FORECAST_SQL = """
WITH daily AS (
  SELECT unidade_operacional, CAST(timestamp_evento AS DATE) AS d, avg(vazao_lps) AS flow FROM meter_readings
  WHERE unidade_operacional IS NOT NULL AND isfinite(vazao_lps) AND data_processamento < DATE '2025-05-25'
    AND d BETWEEN DATE '2025-04-27' AND DATE '2025-05-24' GROUP BY ALL)
SELECT unidade_operacional, DATE '2025-05-25' + unnest(range(7))::INT AS data_leitura, forecast_lps
FROM (SELECT unidade_operacional, avg(flow) AS forecast_lps FROM daily GROUP BY ALL)
"""


def meter_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter's latest reading with its place, status and leak-risk band, for the control room."""
    rows = readings(spark, tables_dir).where("hidrometro_id IS NOT NULL")
    latest = deduplicate(rows, "hidrometro_id", ("timestamp_evento", "data_processamento"))
    return score(latest, stored_model(spark, tables_dir)).select(*_STATE_COLUMNS, "classificacao_risco")


_REST = [c for c in SILVER_COLUMNS if c not in ("hidrometro_id", "timestamp_evento", "data_processamento")]
METER_CURRENT_STATE_SQL = f"""{SCORING_SQL}
SELECT {', '.join(_STATE_COLUMNS)}, {BAND_SQL} AS classificacao_risco FROM n WHERE hidrometro_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hidrometro_id ORDER BY
  {', '.join(f'{c} DESC NULLS LAST' for c in ('timestamp_evento', 'data_processamento', *_REST))}) = 1
"""
