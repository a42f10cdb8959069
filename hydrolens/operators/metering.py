"""Metering views: tariffs, gauge bands, running registers, expected slots,
missing and orphan readings, per-meter profiles and zone totals over history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.money import TARIFF_C_MAX, TARIFF_C_MIN, TARIFF_HIGH, TARIFF_LOW, tariff
from hydrolens.functions.timefmt import instant
from hydrolens.operators.contracts import bridge
from hydrolens.operators.dashboard import consumption

# Reading slots of a day, as hours after midnight UTC.
SLOT_HOURS = (0, 8, 16)


def rate_readings(readings: DataFrame, lo: str = TARIFF_LOW, hi: str = TARIFF_HIGH,
                  c_min: int = TARIFF_C_MIN, c_max: int = TARIFF_C_MAX) -> DataFrame:
    """Price every reading from its consumption with the linear tariff; the
    stored charge is ignored."""
    return readings.select(
        "meter_id", "ts", "consumption",
        tariff(F.col("consumption"), lo, hi, c_min, c_max).alias("charge"),
    )


def consumption_bands(readings: DataFrame, low: int = 50, high: int = 100) -> DataFrame:
    """'low' under ``low``, 'high' over ``high``, 'normal' between, both bounds normal."""
    c = F.col("consumption")
    band = F.when(c < low, "low").when(c > high, "high").when(c.isNotNull(), "normal")
    return readings.select("meter_id", "ts", band.alias("band"))


def cumulative_register(readings: DataFrame) -> DataFrame:
    """Running consumption per meter in time order, from zero.

    Computed in two phases so that no meter's whole history is one window
    group: running sums within (meter, day), then per-day totals whose
    running sum per meter (one row per day, not per reading) gives each
    day's offset.
    """
    r = readings.select("meter_id", "ts", consumption().alias("c"), F.to_date("ts").alias("day"))
    in_day = Window.partitionBy("meter_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    local = r.withColumn("local", F.sum("c").over(in_day))
    days = r.groupBy("meter_id", "day").agg(F.sum("c").alias("day_total"))
    before = Window.partitionBy("meter_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.withColumn("offset", F.coalesce(F.sum("day_total").over(before), F.lit(0)))
    return local.join(offsets.select("meter_id", "day", "offset"), ["meter_id", "day"], "inner").select(
        "meter_id", "ts", (F.col("offset") + F.col("local")).cast("bigint").alias("running")
    )


def install_dates(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """Listed meters with the earliest install date seen in their readings."""
    listed = bridge(contracts).select("meter_id").distinct()
    first = readings.groupBy("meter_id").agg(F.min("installed_on").alias("installed_on"))
    return listed.join(first, "meter_id", "inner")


def expected_schedule(contracts: DataFrame, readings: DataFrame, first_day: str, last_day: str,
                      slots=SLOT_HOURS) -> DataFrame:
    """Meter x day x slot from ``first_day`` to ``last_day`` inclusive, on days
    on or after the meter's install date. Each meter generates its own days
    (no cross join); meters whose install date is after the window get none."""
    d0 = F.lit(instant(first_day).date())
    d1 = F.lit(instant(last_day).date())
    meters = install_dates(contracts, readings).withColumn(
        "start", F.greatest(d0, F.coalesce(F.col("installed_on"), d0))
    ).filter(F.col("start") <= d1)
    days = meters.select("meter_id", F.explode(F.sequence(F.col("start"), d1)).alias("day"))
    hours = F.array(*[F.lit(h) for h in slots])
    expanded = days.select("meter_id", "day", F.explode(hours).alias("h"))
    ts = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("h") * 3600)
    return expanded.select("meter_id", ts.alias("ts"))


def missing_readings(contracts: DataFrame, readings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Expected slots without a stored reading, counted per meter."""
    expected = expected_schedule(contracts, readings, first_day, last_day)
    missing = expected.join(readings.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")
    return missing.groupBy("meter_id").agg(
        F.count("*").alias("missing"), F.min("ts").alias("first_missing"), F.max("ts").alias("last_missing")
    )


def charges_by_zone(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """Reading count and tariff total per contract zone over all history.

    Readings are priced and summed per meter first, so the bridge join sees
    one row per meter instead of one per reading.
    """
    per_meter = rate_readings(readings).groupBy("meter_id").agg(
        F.count("*").alias("n"), F.sum("charge").alias("charges")
    )
    joined = bridge(contracts, "zone").join(per_meter, "meter_id", "inner")
    return joined.groupBy("zone").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.sum("charges").cast("decimal(22,2)").alias("charges"),
    )


def zone_daily_consumption(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """Consumption per (zone, UTC day) over all history, pre-summed per (meter, day)."""
    per_meter_day = readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(F.sum(consumption()).alias("c"))
    joined = bridge(contracts, "zone").join(per_meter_day, "meter_id", "inner")
    return joined.groupBy("zone", "day").agg(F.sum("c").cast("bigint").alias("total"))


def daily_error_rate(contracts: DataFrame, readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Fault records per stored reading for each (zone, UTC day), for trend charts.

    Readings and fault records are counted per (meter, day) first, map-side
    combined, and the two counts are outer-joined so a day with faults but no
    reading still shows. Each meter then counts once in every zone whose
    contracts list it. ``rate`` is errors / readings, NULL without readings.
    """
    def per_meter_day(df, name):
        return df.groupBy("meter_id", F.to_date("ts").alias("day")).agg(F.count("*").alias(name))

    counts = per_meter_day(readings, "readings").join(
        per_meter_day(errors, "errors"), ["meter_id", "day"], "full_outer"
    )
    zones = bridge(contracts, "zone").select("zone", "meter_id").distinct()
    per_zone = zones.join(counts, "meter_id", "inner").groupBy("zone", "day").agg(
        F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
    )
    rate = F.when(F.col("readings") > 0, F.col("errors") / F.col("readings"))
    return per_zone.select("zone", "day", "readings", "errors", rate.alias("rate"))


def orphan_readings(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """Per meter that no contract lists: reading count, consumption, first and last time."""
    per_meter = readings.groupBy("meter_id").agg(
        F.count("*").alias("readings"), F.sum(consumption()).alias("total"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    listed = bridge(contracts).select("meter_id").distinct()
    return per_meter.join(listed, "meter_id", "left_anti").select(
        "meter_id", "readings", F.col("total").cast("bigint").alias("total"), "first_ts", "last_ts"
    )


def meter_profile(readings: DataFrame) -> DataFrame:
    """Latest time, consumption and register, and consumption per UTC hour of day."""
    h = F.hour("ts")
    by_hour = F.array(*[F.sum(F.when(h == i, consumption()).otherwise(F.lit(0).cast("bigint"))) for i in range(24)])
    return readings.groupBy("meter_id").agg(
        F.max("ts").alias("last_ts"),
        F.max_by("consumption", "ts").alias("last_consumption"),
        F.max_by("register", "ts").alias("last_register"),
        by_hour.alias("by_hour"),
    )


def with_previous(readings: DataFrame, cols: list[str], by: tuple[str, ...] = ("meter_id",)) -> DataFrame:
    """Add ``prev_ts`` and ``prev_<col>``: the previous reading of the same
    ``by`` group (a meter by default) in time order.

    Two phases keep every window group to one group-day: the previous row
    within the day, and for a day's first reading the last reading of the
    group's previous day with data (from one row per group-day).
    """
    by = list(by)
    r = readings.withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy(*by, "day").orderBy("ts")
    local = r.select(
        "*", F.row_number().over(in_day).alias("_rn"),
        F.lag("ts").over(in_day).alias("_lag_ts"),
        *[F.lag(c).over(in_day).alias(f"_lag_{c}") for c in cols],
    )
    last = r.groupBy(*by, "day").agg(F.max_by(F.struct("ts", *cols), "ts").alias("_last"))
    by_day = Window.partitionBy(*by).orderBy("day")
    carried = last.select(*by, "day", F.lag("_last").over(by_day).alias("_carry"))
    joined = local.join(carried, [*by, "day"], "inner")
    first = F.col("_rn") == 1
    out = joined.select(
        *readings.columns,
        F.when(first, F.col("_carry.ts")).otherwise(F.col("_lag_ts")).alias("prev_ts"),
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in cols],
    )
    return out


def running_count(df: DataFrame, by: list[str], flag: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of the ``by`` group, up to and including
    this one in time order, have ``flag`` set.

    As in ``cumulative_register``, the count runs within each group-day and
    is offset by the running total of earlier days (one row per day), so no
    window group spans a whole group's history.
    """
    r = df.withColumn("_day", F.to_date("ts"))
    n = F.col(flag).cast("bigint")
    in_day = Window.partitionBy(*by, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    local = r.withColumn("_local", F.sum(n).over(in_day))
    days = r.groupBy(*by, "_day").agg(F.sum(n).alias("_day_total"))
    before = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*by, "_day", F.coalesce(F.sum("_day_total").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, [*by, "_day"], "inner").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(name)
    )


def register_runs(events: DataFrame, by: list[str], min_length: int = 2) -> DataFrame:
    """Runs of one unchanged register per ``by`` group in time order.

    ``events`` has ``by`` columns, ``ts`` and ``register`` with one row per
    group and time. A run starts wherever the register differs from the
    group's previous one; runs of at least ``min_length`` readings are
    returned with their register, first and last time and length.
    """
    prev = with_previous(events.select(*by, "ts", "register"), ["register"], tuple(by))
    starts = prev.withColumn(
        "_start", F.col("prev_register").isNull() | (F.col("prev_register") != F.col("register"))
    )
    numbered = running_count(starts, by, "_start", "_run")
    return (
        numbered.groupBy(*by, "_run")
        .agg(
            F.first("register").alias("register"), F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"), F.count("*").alias("readings"),
        )
        .filter(F.col("readings") >= min_length)
        .select(*by, "register", "first_ts", "last_ts", "readings")
    )


def flat_register_meters(readings: DataFrame) -> DataFrame:
    """Meters whose register did not move between consecutive readings.

    Per meter with at least one such pair: readings, flat (readings whose
    register equals the previous reading's), and last_change (the latest
    reading whose register differs from the previous one; NULL if never).
    """
    r = with_previous(readings.select("meter_id", "ts", "register"), ["register"])
    flat = F.col("register") == F.col("prev_register")
    changed = F.col("prev_register").isNotNull() & (F.col("register") != F.col("prev_register"))
    return (
        r.groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.coalesce(flat, F.lit(False))).alias("flat"),
            F.max(F.when(changed, F.col("ts"))).alias("last_change"),
        )
        .filter(F.col("flat") > 0)
    )


def meter_model_changes(readings: DataFrame) -> DataFrame:
    """Readings whose meter model differs from the meter's previous reading
    with a known model: a device swap, with the old and new model.

    Readings with a null or blank model are skipped, so a missing model is
    not read as a swap. The previous reading comes from ``with_previous``,
    which keeps every window group to one meter-day.
    """
    known = readings.filter(F.col("model").isNotNull() & (F.col("model") != "")).select("meter_id", "ts", "model")
    r = with_previous(known, ["model"])
    return r.filter(F.col("prev_model").isNotNull() & (F.col("model") != F.col("prev_model"))).select(
        "meter_id", "ts", "prev_ts", F.col("prev_model").alias("old_model"), F.col("model").alias("new_model")
    )


def register_gaps(readings: DataFrame) -> DataFrame:
    """Readings whose consumption differs from the register's change since the
    meter's previous reading (a missed period or an inconsistent delivery)."""
    r = with_previous(readings.select("meter_id", "ts", "register", "consumption"), ["register"])
    delta = F.col("register").cast("bigint") - F.col("prev_register").cast("bigint")
    return r.filter(
        F.col("prev_register").isNotNull() & F.col("consumption").isNotNull() & (delta != F.col("consumption"))
    ).select(
        "meter_id", "ts", "prev_ts", "prev_register", "register", "consumption",
        (delta - F.col("consumption")).alias("gap"),
    )
