"""Reports over the stored history: statements, contract versions, unusual and missing readings.

One meter may hold a large share of all readings. Readings are therefore summed
or counted before they are shuffled. Where they have to be matched one by one,
the other side is written first, because adaptive execution can split a busy
meter only in a join of two shuffled tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.operators.contracts import bridge
from hydrolens.operators.dashboard import consumption
from hydrolens.operators.metering import expected_schedule
from hydrolens.schemas import CONTRACT_COLUMNS
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged


def ownership(assignments: DataFrame) -> DataFrame:
    """Who owned each meter and when: meter_id, contract_id, zone, since and until
    (not included, null for now). Times without an owner are left out."""
    later = Window.partitionBy("meter_id").orderBy("assigned_at")
    return assignments.select(
        "meter_id", "contract_id", "zone", F.col("assigned_at").alias("since"), F.lead("assigned_at").over(later).alias("until")
    ).where("contract_id IS NOT NULL")


def with_owner(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """``readings`` with contract_id and zone of the meter's owner at the time, null if it had none."""
    owned = staged(ownership(assignments), run_dir(readings.sparkSession, "ownership")).alias("o")
    read = readings.alias("r")
    then = (
        (F.col("r.meter_id") == F.col("o.meter_id")) & (F.col("r.ts") >= F.col("o.since"))
        & (F.col("o.until").isNull() | (F.col("r.ts") < F.col("o.until")))
    )
    return read.join(owned, then, "left").select("r.*", "o.contract_id", "o.zone")


def monthly_statements(readings: DataFrame, assignments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Consumption and charges per month, contract and zone.

    A reading counts for the owner of its meter at its time, or for no contract
    (null) if the meter had none, so the totals are those of all readings.
    """
    read = with_owner(readings.select("meter_id", "ts", "consumption", "charge_usd"), assignments)
    per_meter = read.groupBy(F.trunc("ts", "month").alias("month"), "contract_id", "zone", "meter_id").agg(
        F.count("*").alias("readings"), F.sum(consumption()).alias("consumption"),
        F.sum(F.coalesce("charge_usd", F.lit(0).cast("decimal(12,2)"))).alias("charges"),
    )
    statements = per_meter.groupBy("month", "contract_id", "zone").agg(
        F.count("*").alias("meters"), F.sum("readings").alias("readings"), F.sum("consumption").alias("consumption"),
        F.sum("charges").cast("decimal(22,2)").alias("charges"),
    )
    holders = contracts.select("contract_id", F.when(F.col("name") == "", F.col("company")).otherwise(F.col("name")).alias("holder"))
    return statements.join(holders, "contract_id", "left").select(
        "month", "contract_id", "zone", "holder", "meters", "readings", "consumption", "charges"
    )


def contract_history(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every version of each contract, with the time from and to which it held.

    The stored row is the oldest version. Of the ``cleaned`` records that arrived
    at one time the last counts, and one that changes nothing starts no version.
    """
    row = F.struct(*CONTRACT_COLUMNS)
    delivered = cleaned.groupBy("contract_id", "arrived_at").agg(
        F.max_by(row, F.struct("batch_id", "file", "pos")).alias("row")
    )
    known = stored.select("contract_id", F.lit(None).cast("timestamp").alias("arrived_at"), row.alias("row"))
    order = Window.partitionBy("contract_id").orderBy(F.asc_nulls_first("arrived_at"))
    changes = known.unionByName(delivered).withColumns({
        "first": F.row_number().over(order) == 1, "before": F.lag("row").over(order),
    }).where(F.col("first") | ~F.col("row").eqNullSafe(F.col("before")))
    return changes.select(
        "contract_id", F.row_number().over(order).alias("version"), F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"), *[f"row.{c}" for c in CONTRACT_COLUMNS if c != "contract_id"],
    )


def unusual_consumption(readings: DataFrame, factor: float = 5, least: int = 10) -> DataFrame:
    """Readings above ``factor`` times the exact median of the same meter and hour of day.

    Medians come from how often each value occurs, so no meter's readings are
    ever sorted in one task. Hours with fewer than ``least`` readings are left out.
    """
    read = readings.where("consumption IS NOT NULL").select("meter_id", "ts", "consumption", F.hour("ts").alias("hour"))
    values = read.groupBy("meter_id", "hour", "consumption").agg(F.count("*").alias("times"))
    usual = values.groupBy("meter_id", "hour").agg(
        F.percentile("consumption", F.lit(0.5), F.col("times")).alias("usual"), F.sum("times").alias("peers"), F.max("consumption").alias("most")
    ).where((F.col("peers") >= least) & (F.col("most") > factor * F.col("usual"))).drop("most")
    usual = staged(usual, run_dir(readings.sparkSession, "usual-consumption"))
    return read.join(usual, ["meter_id", "hour"]).where(F.col("consumption") > factor * F.col("usual")).select(
        "meter_id", "ts", "consumption", "usual", "peers"
    )


def estimate_missing_readings(contracts: DataFrame, readings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """An estimated register for every expected reading that is missing.

    It lies on the straight line between the meter's nearest stored readings. It
    is null if one of them is missing or the register went down between them.
    Neighbours are looked up within a day; those on other days come from one row
    per meter and day, so a busy meter is spread over its days.
    """
    expected = expected_schedule(contracts, readings, first_day, last_day)
    gaps = staged(expected.join(readings.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti"), run_dir(readings.sparkSession, "gaps"))
    at = F.struct("ts", "register")
    events = readings.select("meter_id", "ts", at.alias("known")).unionByName(
        gaps.withColumn("known", F.lit(None).cast("struct<ts: timestamp, register: int>"))
    ).withColumn("day", F.to_date("ts"))

    within = Window.partitionBy("meter_id", "day").orderBy("ts")
    near = events.select(
        "meter_id", "day", "ts", "known", F.last("known", True).over(within).alias("before"),
        F.first("known", True).over(within.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("after"),
    ).where("known IS NULL")
    days = Window.partitionBy("meter_id").orderBy("day")
    others = events.groupBy("meter_id", "day").agg(F.min("known").alias("low"), F.max("known").alias("high")).select(
        "meter_id", "day", F.last("high", True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("low", True).over(days.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    near = near.join(others, ["meter_id", "day"]).select(
        "meter_id", "ts", F.coalesce("before", "earlier").alias("a"), F.coalesce("after", "later").alias("b")
    )
    passed = (F.unix_micros("ts") - F.unix_micros("a.ts")) / (F.unix_micros("b.ts") - F.unix_micros("a.ts"))
    rise = F.col("b.register").cast("double") - F.col("a.register")
    return near.select(
        "meter_id", "ts", F.col("a.ts").alias("before_ts"), F.col("b.ts").alias("after_ts"),
        F.when(rise >= 0, F.col("a.register") + rise * passed).alias("register"),
    )


def zone_days(contracts: DataFrame, readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Readings, consumption and faulty meters per zone and UTC day.

    A meter counts once for each place in a contract's list. Faults count each
    contract's meter once a day.
    """
    day = F.to_date("ts").alias("day")
    read = readings.groupBy("meter_id", day).agg(F.count("*").alias("readings"), F.sum(consumption()).alias("consumption"))
    listed = bridge(contracts, "zone")
    read = listed.join(read, "meter_id").groupBy("zone", "day").agg(F.sum("readings").alias("readings"), F.sum("consumption").alias("consumption"))
    failed = errors.select("meter_id", day).distinct()
    failed = listed.select("contract_id", "meter_id", "zone").distinct().join(failed, "meter_id").groupBy("zone", "day").agg(
        F.count("*").alias("faulty_meters")
    )
    return read.join(failed, ["zone", "day"], "full_outer").select(
        "zone", "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readings", "consumption", "faulty_meters")]
    )
