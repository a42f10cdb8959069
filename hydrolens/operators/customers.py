"""Customers: which contracts belong together, and what they use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.contracts import bridge
from hydrolens.operators.dashboard import consumption
from hydrolens.operators.groups import components
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged


def holder():
    """A contract's holder: the person, or the company where no person is named."""
    return F.when(F.col("name") == "", F.col("company")).otherwise(F.col("name"))


def customers(contracts: DataFrame) -> DataFrame:
    """``contract_id`` and ``customer``, the smallest contract id of the same customer.

    Contracts belong together if they share a tax id, or a holder and an email,
    or if others link them. A tax id of null or 0 and empty texts link nothing.
    Contracts that share a value are linked to the first of them only, so a
    value on very many contracts gives one link each.
    """
    tax = F.when(F.col("tax_id") != 0, F.struct(F.col("tax_id").cast("string").alias("one"), F.lit(None).cast("string").alias("two")))
    person = F.when((holder() != "") & (F.col("email") != ""), F.struct(holder().alias("one"), F.col("email").alias("two")))
    shared = contracts.select("contract_id", F.explode(F.array_compact(F.array(tax, person))).alias("key"))
    firsts = shared.groupBy("key").agg(F.min("contract_id").alias("b"), F.count("*").alias("times")).where("times > 1")
    firsts = staged(firsts, run_dir(contracts.sparkSession, "shared-holders"))
    links = shared.join(firsts, "key").where("contract_id > b").select(F.col("contract_id").alias("a"), "b").distinct()
    linked = components(links).withColumnsRenamed({"node": "contract_id", "first": "customer"})
    return contracts.select("contract_id").join(linked, "contract_id", "left").select(
        "contract_id", F.coalesce("customer", "contract_id").alias("customer")
    )


def customer_accounts(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per customer: its contracts, number of meters, consumption and charges.

    A meter counts once per customer, however often it is listed. Readings are
    summed per meter before they meet the contracts.
    """
    owned = staged(customers(contracts), run_dir(contracts.sparkSession, "customers"))
    used = readings.groupBy("meter_id").agg(
        F.sum(consumption()).alias("consumption"), F.sum("charge_usd").alias("charges")
    )
    meters = bridge(contracts).where("meter_id IS NOT NULL").join(owned, "contract_id").select("customer", "meter_id").distinct()
    totals = meters.join(used, "meter_id", "left").groupBy("customer").agg(
        F.count("*").alias("meters"), F.sum("consumption").alias("consumption"), F.sum("charges").alias("charges")
    )
    accounts = owned.groupBy("customer").agg(F.array_sort(F.collect_set("contract_id")).alias("contracts"))
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return accounts.join(totals, "customer", "left").select(
        "customer", "contracts", zero("meters", "bigint"), zero("consumption", "bigint"), zero("charges", "decimal(22,2)")
    )
