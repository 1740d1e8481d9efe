"""Operators over the readings of meters and units in time order.

A single meter can hold a large share of all readings, so its series is cut by
day: neighbours are found within each day, and the last reading of every day is
carried to the next day that has one, however many days later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaflux.functions.metrics import alert_flag
from aquaflux.operators.rollups import event_date

#: Event times before this come from device clocks that were reset.
CLOCKS_VALID_FROM = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

_DAY_US = 86_400_000_000

# Least and greatest value of each measure's normal range.
NORMAL_RANGES = {
    "vazao_lps": (10.0, 150.0),
    "pressao_psi": (25.0, 75.0),
    "ph_agua": (6.5, 8.5),
    "turbidez_unt": (0.1, 5.0),
    "cloro_residual_mg_l": (0.2, 2.0),
}


def is_finite(value: Column) -> Column:
    """Non-null, not NaN and not infinite; never null."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def with_previous(series: DataFrame, key: str, time: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``previous``: the ``time`` and ``carry`` columns of the key's latest earlier row.

    ``series`` has one row per key and time, keys not null. ``previous`` is null for
    a key's first row. A row with a null time counts as the earliest.
    """
    dated = series.withColumn("_day", F.to_date(time))
    row = F.struct(time, *carry)
    within = Window.partitionBy(key, "_day").orderBy(time)
    by_day = Window.partitionBy(key).orderBy("_day")
    days = dated.groupBy(key, "_day").agg(F.max(row).alias("_last"))
    before = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.lag("_last").over(by_day).alias("_before"))
    near = dated.withColumn("_near", F.lag(row).over(within))
    joined = near.join(before, (F.col(key) == F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")))
    return joined.select(*series.columns, F.coalesce("_near", "_before").alias("previous"))


def reporting_gaps(silver: DataFrame, valid_from: dt.datetime = CLOCKS_VALID_FROM) -> DataFrame:
    """Per meter: readings, the last one's time, and the longest silence between two (the earliest on a tie)."""
    time = F.when(F.col("timestamp_evento") >= F.lit(valid_from), F.col("timestamp_evento"))
    times = silver.where("hidrometro_id IS NOT NULL").groupBy("hidrometro_id", time.alias("at")).agg(
        F.count(F.lit(1)).alias("n"))
    since = F.col("previous.at")
    gap = F.unix_micros("at") - F.unix_micros(since)
    silence = F.when(gap.isNotNull(), F.struct(gap.alias("gap"), (-F.unix_micros(since)).alias("early"), since.alias("from"), F.col("at").alias("to")))
    return (
        with_previous(times, "hidrometro_id", "at").groupBy("hidrometro_id")
        .agg(F.coalesce(F.sum(F.when(F.col("at").isNotNull(), F.col("n"))), F.lit(0)).alias("readings"),
             F.max("at").alias("last_reading"), F.max(silence).alias("_s"))
        .select("hidrometro_id", "readings", "last_reading", (F.col("_s.gap") / 1e6).alias("longest_gap_s"),
                F.col("_s.from").alias("gap_start"), F.col("_s.to").alias("gap_end"))
    )


def pressure_drops(silver: DataFrame, min_drop_psi: float = 20.0, valid_from: dt.datetime = CLOCKS_VALID_FROM) -> DataFrame:
    """Readings whose pressure is more than ``min_drop_psi`` below the meter's previous one.

    Rows of a meter with the same time are one reading, with the lowest pressure.
    """
    counted = silver.where(
        F.col("hidrometro_id").isNotNull() & is_finite(F.col("pressao_psi")) & (F.col("timestamp_evento") >= F.lit(valid_from)))
    one = counted.groupBy("hidrometro_id", "timestamp_evento").agg(F.min("pressao_psi").alias("pressao_psi"))
    drop = F.round(F.col("previous.pressao_psi") - F.col("pressao_psi"), 2)
    return (
        with_previous(one, "hidrometro_id", "timestamp_evento", ("pressao_psi",))
        .select("hidrometro_id", "timestamp_evento", "pressao_psi", F.col("previous.timestamp_evento").alias("previous_time"),
                F.col("previous.pressao_psi").alias("previous_psi"), drop.alias("drop_psi"))
        .where(F.col("drop_psi") > F.lit(min_drop_psi))
    )


def alert_episodes(silver: DataFrame, valid_from: dt.datetime = CLOCKS_VALID_FROM) -> DataFrame:
    """Unbroken runs of alert readings per meter, over any number of days.

    Rows of a meter with the same time are one reading, in alert if any of them
    is; rows without a meter, time or status don't count. ``started`` and
    ``last_alert`` are the times of the first and last reading of a run, and
    ``recovered`` that of the meter's next reading, null while the run is open.
    """
    key, time = "hidrometro_id", "timestamp_evento"
    counted = silver.where(F.col(key).isNotNull() & F.col("status_sistema").isNotNull() & (F.col(time) >= F.lit(valid_from)))
    one = counted.groupBy(key, time).agg(F.max(alert_flag()).alias("alert"))
    after_alert = F.coalesce(F.col("previous.alert"), F.lit(False))
    # the first reading after a run belongs to it as well: the recovery
    rows = with_previous(one, key, time, ("alert",)).where(F.col("alert") | after_alert).select(
        key, time, "alert", F.to_date(time).alias("_day"), F.when(F.col("alert") & ~after_alert, F.col(time)).alias("_start"))
    # a run's start is the latest one so far: of the same day, or carried from an earlier day
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_day").agg(F.max("_start").alias("_last")).select(
        key, "_day", F.max("_last").over(earlier).alias("_carried"))
    today = F.max("_start").over(Window.partitionBy(key, "_day").orderBy(time))
    placed = rows.withColumn("_today", today).join(carried, [key, "_day"])
    return placed.groupBy(key, F.coalesce("_today", "_carried").alias("started")).agg(
        F.max(F.when(F.col("alert"), F.col(time))).alias("last_alert"), F.count_if("alert").alias("alert_readings"),
        F.min(F.when(~F.col("alert"), F.col(time))).alias("recovered"))


def range_compliance(silver: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> DataFrame:
    """Per unit, month and measure: values, those below and above the normal range, and the percentage within."""
    counts = []
    for m, (low, high) in ranges.items():
        value, finite = F.col(m), is_finite(F.col(m))
        counts.append(F.struct(
            F.lit(m).alias("medida"), F.count_if(finite).alias("measured"),
            F.count_if(finite & (value < low)).alias("below"), F.count_if(finite & (value > high)).alias("above")))
    month = F.trunc(event_date(), "month").alias("month")
    grouped = silver.groupBy("unidade_operacional", month).agg(F.array(*counts).alias("_m"))
    within = F.try_divide(F.col("measured") - F.col("below") - F.col("above"), F.col("measured")) * 100
    return grouped.select("unidade_operacional", "month", F.inline("_m")).withColumn("pct_within", within)


def night_flow(silver: DataFrame, from_hour: int = 5, to_hour: int = 8, days: int = 7) -> DataFrame:
    """Per unit and UTC day: the median night flow, against the mean of the nights in the ``days`` days before.

    The median is exact. Equal flows are counted together before the shuffle, so
    a group takes room for its different values, not for its rows.
    """
    hour = F.hour("timestamp_evento")
    rows = silver.where(is_finite(F.col("vazao_lps")) & (hour >= from_hour) & (hour < to_hour))
    nights = rows.groupBy("unidade_operacional", event_date().alias("data_leitura")).agg(
        F.count(F.lit(1)).alias("night_readings"), F.percentile("vazao_lps", F.lit(0.5)).alias("night_flow_lps"))
    week = Window.partitionBy("unidade_operacional").orderBy(F.unix_date("data_leitura")).rangeBetween(-days, -1)
    return nights.withColumn("baseline_lps", F.avg("night_flow_lps").over(week)).withColumn(
        "ratio", F.try_divide("night_flow_lps", "baseline_lps"))


def _by_day(stretches: DataFrame, start: str, end: str) -> DataFrame:
    """Cut each stretch [start, end) at midnight UTC: adds ``data_leitura`` and the part's ``_from`` and ``_to``.

    All times are in microseconds. A stretch gives one row for each day that it touches.
    """
    first, last = F.expr(f"{start} div {_DAY_US}"), F.expr(f"({end} - 1) div {_DAY_US}")
    cut = stretches.withColumn("_n", F.explode(F.sequence(first, last)))
    return cut.select(
        *stretches.columns, F.date_from_unix_date(F.col("_n").cast("int")).alias("data_leitura"),
        F.greatest(F.col(start), F.col("_n") * _DAY_US).alias("_from"), F.least(F.col(end), (F.col("_n") + 1) * _DAY_US).alias("_to"))


def daily_volume(silver: DataFrame, max_gap_hours: int = 48, valid_from: dt.datetime = CLOCKS_VALID_FROM) -> DataFrame:
    """Per meter and UTC day: measured seconds and the cubic metres that flowed in them.

    Between two readings the flow changes evenly from one to the other. Silences
    longer than ``max_gap_hours`` are unmeasured. Rows of a meter with the same
    time are one reading, with the lowest flow.
    """
    key, time = "hidrometro_id", "timestamp_evento"
    counted = silver.where(F.col(key).isNotNull() & is_finite(F.col("vazao_lps")) & (F.col(time) >= F.lit(valid_from)))
    one = counted.groupBy(key, time).agg(F.min("vazao_lps").alias("vazao_lps"))
    stretches = with_previous(one, key, time, ("vazao_lps",)).where("previous IS NOT NULL").select(
        key, F.unix_micros(f"previous.{time}").alias("_t0"), F.unix_micros(time).alias("_t1"),
        F.col("previous.vazao_lps").alias("_f0"), F.col("vazao_lps").alias("_f1"))
    parts = _by_day(stretches.where(F.col("_t1") - F.col("_t0") <= max_gap_hours * 3_600_000_000), "_t0", "_t1")
    # an evenly changing flow has its mean at the middle of the part
    middle = (F.col("_from") - F.col("_t0") + F.col("_to") - F.col("_t0")) / 2 / (F.col("_t1") - F.col("_t0"))
    flow = F.col("_f0") * (1 - middle) + F.col("_f1") * middle
    length = F.col("_to") - F.col("_from")
    return parts.groupBy(key, "data_leitura").agg(
        (F.sum(length) / 1e6).alias("measured_s"), F.sum(flow * (length / 1e9)).alias("volume_m3"))


def concurrent_alerts(silver: DataFrame, max_hours: int = 24, valid_from: dt.datetime = CLOCKS_VALID_FROM) -> DataFrame:
    """Per unit and UTC day: the most meters in alert at one moment, and the earliest such moment.

    From an alert reading on, a meter is in alert until its next reading, but for
    less than ``max_hours``, at each unit that the reading's alert rows name.
    Rows of a meter with the same time are one reading, in alert if any of them is.
    """
    key, time = "hidrometro_id", "timestamp_evento"
    counted = silver.where(F.col(key).isNotNull() & F.col("status_sistema").isNotNull() & (F.col(time) >= F.lit(valid_from)))
    # units are wrapped, as a set leaves out plain nulls; a reading without alert has no units
    units = F.array_sort(F.collect_set(F.when(alert_flag(), F.struct("unidade_operacional"))))
    one = counted.groupBy(key, time).agg(units.alias("units"))
    ended = with_previous(one, key, time, ("units",)).select("previous", F.unix_micros(time).alias("_next"))
    still = one.groupBy(key).agg(F.max(F.struct(time, "units")).alias("previous")).select("previous", F.lit(None).cast("bigint").alias("_next"))
    start = F.unix_micros(f"previous.{time}")
    alerts = ended.union(still).select(
        F.inline("previous.units"), start.alias("_t0"), F.least("_next", start + max_hours * 3_600_000_000).alias("_t1"))
    parts = _by_day(alerts, "_t0", "_t1")
    changes = parts.select("unidade_operacional", "data_leitura", F.inline(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("unidade_operacional", "data_leitura", "at").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("unidade_operacional", "data_leitura").orderBy("at"))
    peak = F.max(F.struct("meters", (-F.col("at")).alias("early")))
    return moments.withColumn("meters", so_far).groupBy("unidade_operacional", "data_leitura").agg(peak.alias("_p")).select(
        "unidade_operacional", "data_leitura", F.col("_p.meters").alias("peak_meters"), F.timestamp_micros(-F.col("_p.early")).alias("peak_start"))


def peer_offsets(silver: DataFrame, min_meters: int = 3) -> DataFrame:
    """Per meter, unit, month and measure: how far the meter typically reads from the other meters of its unit.

    A meter's value of a day is the median of its finite values, the unit's is the
    median over its meters. Days with fewer than ``min_meters`` meters don't count.
    """
    place = ["unidade_operacional", "data_leitura"]
    counted = silver.where("hidrometro_id IS NOT NULL AND unidade_operacional IS NOT NULL AND timestamp_evento IS NOT NULL")
    medians = [F.percentile(F.when(is_finite(F.col(m)), F.col(m)), F.lit(0.5)).alias(m) for m in NORMAL_RANGES]
    wide = counted.groupBy("hidrometro_id", "unidade_operacional", event_date().alias("data_leitura")).agg(*medians)
    each = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).alias("value")) for m in NORMAL_RANGES])
    own = wide.select("hidrometro_id", *place, F.inline(each)).where("value IS NOT NULL")
    unit = own.groupBy(*place, "medida").agg(F.percentile("value", F.lit(0.5)).alias("typical"), F.count(F.lit(1)).alias("meters"))
    offsets = own.join(unit.where(F.col("meters") >= min_meters), [*place, "medida"])
    return offsets.groupBy("hidrometro_id", "unidade_operacional", F.trunc("data_leitura", "month").alias("month"), "medida").agg(
        F.count(F.lit(1)).alias("days"), F.round(F.percentile(F.col("value") - F.col("typical"), F.lit(0.5)), 6).alias("typical_offset"))


def flow_forecast(silver: DataFrame, cutoff: dt.date, past_days: int = 28, days: int = 7) -> DataFrame:
    """Each unit's expected mean flow on the ``days`` days from ``cutoff`` on: the mean of its last daily flows.

    Only readings made and loaded before ``cutoff`` are used. Units without a
    daily flow in the ``past_days`` days before it get no forecast.
    """
    day = event_date().alias("_day")
    known = silver.where(
        F.col("unidade_operacional").isNotNull() & is_finite(F.col("vazao_lps")) & (F.col("data_processamento") < F.lit(cutoff))
        & (event_date() < F.lit(cutoff)) & (event_date() >= F.lit(cutoff - dt.timedelta(past_days))))
    daily = known.groupBy("unidade_operacional", day).agg(F.avg("vazao_lps").alias("flow"))
    ahead = F.explode(F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days - 1)))).alias("data_leitura")
    expected = daily.groupBy("unidade_operacional").agg(F.avg("flow").alias("forecast_lps"))
    return expected.select("unidade_operacional", ahead, "forecast_lps")
