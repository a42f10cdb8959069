"""Service contracts: cleaning raw records, upserts, the meter bridge, lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import jsonfields as J
from hydrolens.functions.text import strip
from hydrolens.schemas import CONTRACT_COLUMNS

# Raw contract keys and the text columns they become.
TEXT_FIELDS = {
    "Categoria": "category", "DescripcionCategoria": "category_desc", "Nombre": "name",
    "Razon Social": "company", "Email": "email", "Telefono": "phone",
    "Tipo Infraestructura": "premises_type", "Zona": "zone",
}
# The borough key is spelled with and without the accent in deliveries.
BOROUGH_KEYS = ("SubAlcaldia", "SubAlcaldía")


def _text_or_empty(v: Column, key: str) -> Column:
    return F.coalesce(J.as_text(v, key), F.lit(""))


def _district(v: Column) -> Column:
    """District as text, stripped, prefixed once with 'D' unless empty."""
    d = strip(J.as_text(v, "Distrito"))
    return (
        F.when(d.isNull(), F.lit(""))
        .when((d == "") | d.startswith("D"), d)
        .otherwise(F.concat(F.lit("D"), d))
    )


def _meters(v: Column) -> Column:
    """Meter list: an array keeps order and repeats, a bare string becomes a
    one-element list, anything else an empty list."""
    kind = J.kind(v, "Medidores")
    arr = F.try_variant_get(v, J.path("Medidores"), "array<string>")
    return (
        F.when(kind.startswith("ARRAY"), F.coalesce(arr, F.array().cast("array<string>")))
        .when(kind == "STRING", F.array(J.text(v, "Medidores")))
        .otherwise(F.array().cast("array<string>"))
    )


def _coordinate(v: Column, key: str) -> Column:
    """Missing gives 0.0; a JSON null stays NULL."""
    return F.when(~J.present(v, key), F.lit(0.0)).otherwise(F.try_variant_get(v, J.path(key), "double"))


def clean_contracts(feed: DataFrame) -> DataFrame:
    """Typed contract rows from raw records (``file``, ``pos``, ``body``).

    Only JSON objects with a non-empty text ContratoID are kept; repeats of an
    id stay. Text missing or null becomes ''; tax id 0; coordinates 0.0 when
    missing and NULL when null; borough newlines become spaces.
    """
    stamp = [c for c in ("batch_id", "arrived_at") if c in feed.columns]
    parsed = J.with_parsed(feed, "body", "v")
    v = F.col("v")
    cid = J.text(v, "ContratoID")
    keep = J.is_object(F.col("body"), v) & (F.length(cid) > 0)
    borough_raw = F.coalesce(*[J.as_text(v, k) for k in BOROUGH_KEYS])
    borough = F.coalesce(strip(F.regexp_replace(borough_raw, "\r\n|\n|\r", " ")), F.lit(""))
    cols = {
        "contract_id": cid,
        **{name: _text_or_empty(v, key) for key, name in TEXT_FIELDS.items()},
        "tax_id": F.coalesce(F.try_variant_get(v, J.path("CI/NIT"), "bigint"), F.lit(0).cast("bigint")),
        "borough": borough,
        "district": _district(v),
        "lat": _coordinate(v, "Latitud"),
        "lon": _coordinate(v, "Longitud"),
        "meters": _meters(v),
    }
    return parsed.filter(keep).select(
        *stamp, "file", "pos", *[c.alias(n) for n, c in cols.items()]
    )


def contract_quarantine(feed: DataFrame) -> DataFrame:
    """Raw contract records without a usable id, kept with their origin."""
    parsed = J.with_parsed(feed, "body", "v")
    cid = J.text(F.col("v"), "ContratoID")
    is_obj = J.is_object(F.col("body"), F.col("v"))
    reason = (
        F.when(F.col("v").isNull(), F.lit("malformed JSON"))
        .when(~is_obj, F.lit("not an object"))
        .otherwise(F.lit("no contract id"))
    )
    usable_id = F.coalesce(is_obj & (F.length(cid) > 0), F.lit(False))
    return parsed.filter(~usable_id).select(
        "file", "pos", F.col("body").alias("raw"), reason.alias("reason")
    )


def upsert_contracts(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Merge cleaned feed records into the stored contracts by ``contract_id``.

    Feed records replace stored rows; among feed records of one id the
    greatest (arrived_at, batch_id, file, pos) wins. The winner per id is a
    ``max_by`` aggregate, combined map-side, so an id repeated many times is
    reduced before the shuffle.
    """
    order = [c for c in ("arrived_at", "batch_id", "file", "pos") if c in cleaned.columns]
    payload = [c for c in CONTRACT_COLUMNS if c != "contract_id"]
    winners = cleaned.groupBy("contract_id").agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_new"))
    # One full outer join on the id: a delivered row replaces the stored one,
    # stored ids without a delivery keep their row.
    joined = stored.select("contract_id", F.struct(*payload).alias("_old")).join(winners, "contract_id", "full_outer")
    row = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
    return joined.select("contract_id", row.alias("_row")).select(
        "contract_id", *[F.col(f"_row.{c}").alias(c) for c in payload]
    )


def meters_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


def bridge(contracts: DataFrame, *extra: str) -> DataFrame:
    """One row per element of each meter list: contract_id, meter_pos, meter_id.

    A meter listed twice gives two rows; null or empty lists give none.
    """
    return contracts.select(
        "contract_id", *extra, F.posexplode("meters").alias("meter_pos", "meter_id")
    ).withColumn("meter_pos", F.col("meter_pos").cast("int"))


HOLDER_COLUMNS = ["contract_id", "name", "company", "tax_id", "email", "phone"]
PREMISES_COLUMNS = [
    "contract_id", "category", "category_desc", "premises_type", "borough", "district",
    "zone", "lat", "lon",
]


def normalize_contracts(contracts: DataFrame) -> dict[str, DataFrame]:
    """Split contracts into holders, premises and the meter bridge."""
    return {
        "holders": contracts.select(*HOLDER_COLUMNS),
        "premises": contracts.select(*PREMISES_COLUMNS),
        "bridge": bridge(contracts),
    }


def classify_contracts(contracts: DataFrame) -> DataFrame:
    """Category code stripped and upper-cased; residential when the lower-cased
    description contains 'residencial'."""
    residential = F.coalesce(F.lower("category_desc").contains("residencial"), F.lit(False))
    return contracts.select(
        "contract_id", F.upper(strip(F.col("category"))).alias("category_code"),
        residential.alias("residential"),
    )


def shared_meters(contracts: DataFrame) -> DataFrame:
    """Meters listed more than once in total, with listing and contract counts
    and the smallest contract listing them."""
    b = bridge(contracts)
    return (
        b.groupBy("meter_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("contract_id").alias("contracts"),
            F.min("contract_id").alias("first_contract"),
        )
        .filter(F.col("listings") > 1)
    )


def contract_by_id(contracts: DataFrame, contract_id: str) -> DataFrame:
    """The contract whose id equals ``contract_id`` exactly; null lists as []."""
    return contracts.filter(F.col("contract_id") == contract_id).withColumn(
        "meters", meters_or_empty(F.col("meters"))
    )


def contracts_by_name(contracts: DataFrame, name: str | Column) -> DataFrame:
    """All contracts whose holder name equals ``name`` exactly (company names
    are not searched); null lists as []."""
    return contracts.filter(F.col("name") == name).withColumn("meters", meters_or_empty(F.col("meters")))


def first_named_holder(contracts: DataFrame) -> DataFrame:
    """One-row frame with the name of the smallest contract id whose name is not ''."""
    return contracts.filter(F.col("name") != "").agg(F.min_by("name", "contract_id").alias("name"))


def contracts_by_meter(contracts: DataFrame, meter_id: str) -> DataFrame:
    """Contracts whose list contains ``meter_id``; a double listing appears once."""
    return contracts.filter(F.array_contains("meters", meter_id)).select("contract_id", "zone", "meters")
