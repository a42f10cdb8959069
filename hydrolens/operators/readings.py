"""Raw reading records: parsing, typing, duplicate flags and validation.

Input is a feed DataFrame with one row per JSON array element:
``file``, ``pos`` (position in the file's array), ``body`` (the element's JSON
text), optionally ``batch_id`` and ``arrived_at``.

Every per-file or per-key decision is an aggregate that Spark combines map-side
(``groupBy(...).agg(min(...))``) and then joins back on its key, instead of a
window over the whole group: a stuck meter that fills a tenth of a file, or a
file that holds a third of a delivery, is then pre-aggregated before the
shuffle. The aggregate is written before it is joined back, because adaptive
execution splits a hot key only in a join of two tables that are both shuffled
for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import jsonfields as J
from hydrolens.functions.money import CHARGE, charge_from_text
from hydrolens.functions.text import strip
from hydrolens.functions.timefmt import calendar_date, reading_time
from hydrolens.operators.lookup_tables import bounded_broadcast
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged

# Status values of a good reading; anything else is a fault named by its text.
GOOD_STATUSES = ("Automatico (Bien)", "Manual")

DUPLICATE = "DUPLICADO"
PARSE_ERROR = "PARSE_ERROR"
NO_STATUS = "Sin estado"
VALID = "valid"
QUARANTINE = "quarantine"

# Quarantine reasons.
UNREADABLE_FILE = "unreadable file"
NOT_AN_OBJECT = "not an object"
NO_METER = "no meter id"
BAD_TIME = "bad or missing time"

KEY = ["meter_id", "ts"]


# Keys of a reading record and the short names of their extracted columns.
FIELDS = {
    "CodigoMedidor": "meter", "FechaHora": "time", "Antena": "antenna", "Modelo": "model",
    "Estado": "status", "Lectura": "register", "ConsumoPeriodo": "consumption",
    "TarifaUSD": "charge", "FechaInstalacion": "installed",
}
INT_FIELDS = ("antenna", "register", "consumption")


def numeric_kind(kind: Column) -> Column:
    return kind.isin(*J.NUMBER_TYPES) | kind.startswith("DECIMAL")


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse each body once and extract every field the loaders use.

    Adds ``v`` (VARIANT, NULL for malformed JSON), ``well_formed``,
    ``is_object``, and per field ``k_<name>`` (its JSON type, NULL when the
    key is missing) and ``x_<name>`` (its scalar value as text). Integer
    fields also get ``n_<name>`` (number truncated to INT) and the charge
    ``d_charge`` (number as DECIMAL(12,2)).

    Then ``meter_id``, ``ts`` and ``keyed`` (an object with a non-empty text
    meter id and a reading time of the right shape).
    """
    df = J.with_parsed(feed, "body", "v")
    v = F.col("v")
    cols = [
        v.isNotNull().alias("well_formed"),
        J.is_object(F.col("body"), v).alias("is_object"),
    ]
    for key, name in FIELDS.items():
        cols.append(J.kind(v, key).alias(f"k_{name}"))
        cols.append(J.as_text(v, key).alias(f"x_{name}"))
    df = df.select("*", *cols)
    # Numeric casts run only on values that are JSON numbers: a failed cast of
    # text inside try_variant_get is far slower than the type test.
    numbers = [
        F.when(numeric_kind(F.col(f"k_{name}")), F.try_variant_get(v, J.path(key), "int")).alias(f"n_{name}")
        for key, name in FIELDS.items() if name in INT_FIELDS
    ]
    numbers.append(
        F.when(numeric_kind(F.col("k_charge")), F.try_variant_get(v, J.path("TarifaUSD"), CHARGE)).alias("d_charge")
    )
    df = df.select("*", *numbers)
    meter = F.when(F.col("is_object") & (F.col("k_meter") == "STRING") & (F.length("x_meter") > 0),
                   F.col("x_meter"))
    ts = F.when(F.col("is_object") & (F.col("k_time") == "STRING"), reading_time(F.col("x_time")))
    df = df.select("*", meter.alias("meter_id"), ts.alias("ts"))
    return df.withColumn("keyed", F.col("meter_id").isNotNull() & F.col("ts").isNotNull())


def quarantine_reason() -> Column:
    """Why a record of a readable file can't be keyed."""
    return (
        F.when(~F.col("is_object"), F.lit(NOT_AN_OBJECT))
        .when(F.col("meter_id").isNull(), F.lit(NO_METER))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
    )


# Columns of ``parse_records`` that decide whether a record can be keyed.
PARSED_KEY_COLUMNS = ["file", "pos", "meter_id", "ts", "keyed", "well_formed"]


def usable_rows(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed feed (at least ``PARSED_KEY_COLUMNS``) that a load
    can key: readable file, object, meter and time."""
    cut_off = parsed.filter("NOT well_formed").select("file").distinct()
    return parsed.filter("keyed").join(bounded_broadcast(cut_off), "file", "left_anti")


def usable(feed: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Feed records that a load can key, with more ``columns`` of the parsed record.

    The feed is parsed once: these few columns are written to the shared folder,
    and everything else reads them there.
    """
    stamp = [c for c in ("batch_id", "arrived_at") if c in feed.columns]
    parsed = parse_records(feed).select(*stamp, *PARSED_KEY_COLUMNS, *[c.alias(n) for n, c in (columns or {}).items()])
    return usable_rows(staged(parsed, run_dir(feed.sparkSession, "parsed")))


def first_positions(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Smallest ``order`` tuple per key, as column ``name`` (map-side combined)."""
    if len(order) == 1:
        first = F.min(order[0])
    else:
        first = F.min(F.struct(*order))
    return df.groupBy(*keys).agg(first.alias(name))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their smallest ``pos`` as ``_first``."""
    return df.groupBy(*keys).agg(F.min("pos").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")


def few_keys(keys: DataFrame) -> DataFrame:
    """The much smaller side of a join, so that the larger side needn't be sorted."""
    small = bounded_broadcast(keys)
    return keys.hint("shuffle_hash") if small is keys else small


def flag_earlier(df: DataFrame, keys: list[str], order: list[str], flag: str) -> DataFrame:
    """``flag`` is true on every row after the first of its key in ``order``.

    The first positions are an aggregate, combined before the shuffle, and
    written before they are joined back, so that a hot key can be split.
    """
    firsts = staged(first_positions(df, keys, order, "_first"), run_dir(df.sparkSession, "first-positions"))
    me = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return df.join(firsts, keys, "inner").withColumn(flag, me > F.col("_first")).drop("_first")


def with_file_duplicates(keyed: DataFrame) -> DataFrame:
    """``dup``: an earlier position of the same file has the same (meter, time)."""
    return flag_earlier(keyed, ["file", *KEY], ["pos"], "dup")


def _int_value(name: str) -> Column:
    """A number truncated to INT; missing 0; null, text or overflow NULL."""
    k = F.col(f"k_{name}")
    return F.when(k.isNull(), F.lit(0)).when(numeric_kind(k), F.col(f"n_{name}"))


def _charge() -> Column:
    k = F.col("k_charge")
    return (
        F.when(k.isNull(), F.lit(0).cast(CHARGE))
        .when(numeric_kind(k), F.col("d_charge"))
        .when(k == "STRING", charge_from_text(F.col("x_charge")))
    )


def typed_values() -> dict[str, Column]:
    """Typed values of a parsed record, with the loader's defaults.

    Numbers: JSON numbers truncated; missing 0; null or text NULL.
    Model: text as given; missing ''; null NULL. Status: text as given, else
    NULL. Charge: '$' amount or number to two decimals; missing 0. Install
    date: y-M-d text, else NULL.
    """
    km = F.col("k_model")
    return {
        "antenna": _int_value("antenna"),
        "model": F.when(km.isNull(), F.lit("")).when(km != "VOID", F.col("x_model")),
        "status": F.when(F.col("k_status") == "STRING", F.col("x_status")),
        "register": _int_value("register"),
        "consumption": _int_value("consumption"),
        "charge_usd": _charge(),
        "installed_on": F.when(F.col("k_installed") == "STRING", calendar_date(F.col("x_installed"))),
    }


def typed_columns() -> list[Column]:
    return [c.alias(n) for n, c in typed_values().items()]


def with_typed(parsed: DataFrame) -> DataFrame:
    """Add the typed columns and ``casts_ok`` (every typed field readable)."""
    typed = parsed.select("*", *typed_columns())
    ok = (
        F.col("antenna").isNotNull() & F.col("register").isNotNull() & F.col("consumption").isNotNull()
        & F.col("charge_usd").isNotNull() & F.col("installed_on").isNotNull()
    )
    return typed.withColumn("casts_ok", ok)


def type_readings(feed: DataFrame) -> DataFrame:
    """Typed columns of every record that is an object with a meter and a time."""
    parsed = parse_records(feed).filter(F.col("keyed"))
    return parsed.select("file", "pos", "meter_id", "ts", *typed_columns())


def status_outcome() -> Column:
    """Outcome of a keyed, non-duplicate typed record; first matching rule wins."""
    k = F.col("k_status")
    stripped = strip(F.col("x_status"))
    return (
        F.when(k.isNotNull() & (k != "STRING"), F.lit(PARSE_ERROR))
        .when(k.isNull() | (stripped == ""), F.lit(NO_STATUS))
        .when(~stripped.isin(*GOOD_STATUSES), stripped)
        .when(~F.col("casts_ok"), F.lit(PARSE_ERROR))
        .otherwise(F.lit(VALID))
    )


def classify(feed: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every feed row with ``outcome``: 'valid', an error type or 'quarantine'.

    Keyed rows carry the typed columns; quarantined rows carry ``body`` and a
    ``reason`` and have NULL meter and time. ``extra`` adds columns computed
    from the parsed record before the duplicate join, so that the raw text
    and VARIANT never travel through that shuffle.

    The feed is parsed once: the parsed columns are written to the shared
    folder, with the raw text only of records that can't be keyed. The few files
    with a malformed element are taken whole from the feed instead.
    """
    extra = extra or {}
    spark = feed.sparkSession
    stamp = [c for c in ("batch_id", "arrived_at") if c in feed.columns]
    rows = with_typed(parse_records(feed)).select(
        *stamp, "file", "pos", "meter_id", "ts", "keyed", "is_object", "well_formed",
        F.when(~F.col("keyed"), F.col("body")).alias("body"), *TYPED,
        status_outcome().alias("status_outcome"), *[c.alias(n) for n, c in extra.items()],
    )
    rows = staged(rows, run_dir(spark, "parsed"))
    firsts = staged(repeated_keys(rows.filter("keyed"), ["file", *KEY]), run_dir(spark, "first-positions"))
    cut_off = bounded_broadcast(rows.filter("NOT well_formed").select("file").distinct())
    readable = rows.join(cut_off, "file", "left_anti").join(few_keys(firsts), ["file", *KEY], "left")
    dup = F.when(F.col("keyed"), F.coalesce(F.col("pos") > F.col("_first"), F.lit(False)))
    outcome = (
        F.when(~F.col("keyed"), F.lit(QUARANTINE))
        .when(dup, F.lit(DUPLICATE))
        .otherwise(F.col("status_outcome"))
    )
    keep_if_keyed = lambda c: F.when(F.col("keyed"), F.col(c)).alias(c)
    readable = readable.select(
        *stamp, "file", "pos", keep_if_keyed("meter_id"), keep_if_keyed("ts"),
        *[keep_if_keyed(c) for c in TYPED], *extra.keys(), dup.alias("dup"), outcome.alias("outcome"),
        F.when(~F.col("keyed"), quarantine_reason()).alias("reason"), "body",
    )
    given = {*stamp, "file", "pos", "body"}
    stated = {"outcome": QUARANTINE, "reason": UNREADABLE_FILE}
    unreadable = feed.join(cut_off, "file", "left_semi").select(*[
        F.col(f.name) if f.name in given else F.lit(stated.get(f.name)).cast(f.dataType).alias(f.name) for f in readable.schema
    ])
    return readable.unionByName(unreadable)


TYPED_TYPES = {
    "antenna": "int", "model": "string", "status": "string", "register": "int",
    "consumption": "int", "charge_usd": CHARGE, "installed_on": "date", "casts_ok": "boolean",
}
TYPED = list(TYPED_TYPES)


def validate_readings(feed: DataFrame) -> DataFrame:
    """One outcome per feed row: 'valid', an error type, or 'quarantine'."""
    return classify(feed).select("file", "pos", "meter_id", "ts", "outcome")


def is_error(outcome: Column) -> Column:
    return (outcome != VALID) & (outcome != QUARANTINE)


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid records, status stripped, with their write stamp."""
    stamp = [c for c in ("arrived_at", "batch_id") if c in classified.columns]
    typed = classified.filter(F.col("outcome") == VALID).select(
        *stamp, "file", "pos", "meter_id", "ts", *TYPED[:-1]
    )
    return typed.withColumn("status", strip(F.col("status")))


def error_rows(classified: DataFrame) -> DataFrame:
    """(meter_id, ts, error_type) of every error outcome, repeats kept."""
    return classified.filter(is_error(F.col("outcome"))).select(
        "meter_id", "ts", F.col("outcome").alias("error_type")
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Records no load can key, with their origin and raw text."""
    return classified.filter(F.col("outcome") == QUARANTINE).select(
        "file", "pos", F.col("body").alias("raw"), "reason"
    )


def keyed_records(feed: DataFrame) -> DataFrame:
    """(file, pos, meter_id, ts) of every record a load can key."""
    return keyed_from(parse_records(feed))


def keyed_from(parsed: DataFrame) -> DataFrame:
    """``keyed_records`` of an already parsed (or staged) feed."""
    return usable_rows(parsed).select("file", "pos", "meter_id", "ts")


def duplicate_flags(keyed: DataFrame) -> DataFrame:
    """``keyed_records`` rows with ``dup`` (earlier in the same file) and
    ``dup_global`` (earlier in (file, pos) order anywhere in the input)."""
    local = with_file_duplicates(keyed)
    return flag_earlier(local, KEY, ["file", "pos"], "dup_global").select(
        "file", "pos", "meter_id", "ts", "dup", "dup_global"
    )


def flag_duplicates(feed: DataFrame) -> DataFrame:
    """Keyed records with ``dup`` and ``dup_global``; see ``duplicate_flags``."""
    return duplicate_flags(keyed_records(feed))


# Parsed columns that the register reports read.
PARSED_REGISTER_COLUMNS = [*PARSED_KEY_COLUMNS, "k_register", "n_register"]


def register_records(feed: DataFrame) -> DataFrame:
    """(file, pos, meter_id, register) of keyed records whose Lectura is a JSON number."""
    return register_records_from(parse_records(feed))


def register_records_from(parsed: DataFrame) -> DataFrame:
    """``register_records`` of an already parsed (or staged) feed."""
    rows = usable_rows(parsed).filter(numeric_kind(F.col("k_register")) & F.col("n_register").isNotNull())
    return rows.select("file", "pos", "meter_id", F.col("n_register").alias("register"))


def repeated_registers(rows: DataFrame) -> DataFrame:
    """``register_records`` rows with ``repeated``: the same (meter, register)
    occurs at an earlier (file, pos).

    A stuck meter repeats one register for a large share of the feed, so the
    first position per (meter, register) is a map-side combined aggregate,
    not a window.
    """
    return flag_earlier(rows, ["meter_id", "register"], ["file", "pos"], "repeated").select(
        "file", "pos", "meter_id", "register", "repeated"
    )


def flag_repeated_register(feed: DataFrame) -> DataFrame:
    """Keyed records whose register repeats an earlier one of the same meter."""
    return repeated_registers(register_records(feed))


def register_events(feed: DataFrame) -> DataFrame:
    """One register per (batch_id, meter_id, ts) from records a load can key
    whose Lectura is a JSON number: the value of the first delivered copy in
    (file, pos) order. A map-side combined aggregate, so a record resent many
    times is reduced before the shuffle; after it, one meter has at most one
    row per minute of a batch.
    """
    return register_events_from(parse_records(feed))


def register_events_from(parsed: DataFrame) -> DataFrame:
    """``register_events`` of an already parsed (or staged) feed."""
    rows = usable_rows(parsed).filter(numeric_kind(F.col("k_register")) & F.col("n_register").isNotNull())
    return rows.groupBy("batch_id", "meter_id", "ts").agg(
        F.min_by("n_register", F.struct("file", "pos")).alias("register")
    )


STATUS_AUTOMATIC, STATUS_MANUAL = GOOD_STATUSES
INVALID_STATUS = "Estado inválido: "
REPEATED_REGISTER = "Lectura duplicada (valor repetido)"


def audit_coded(feed: DataFrame) -> DataFrame:
    """Every parsed reading the audit loader keeps, with its status code.

    Records that would be quarantined or whose numbers, charge or install
    date cannot be read are skipped. Codes use the raw text, untrimmed:
    '1' automatic, '2' manual, else 'X'.
    """
    k = F.col("k_status")
    raw = F.when(k == "STRING", F.col("x_status"))
    code = F.when(raw == STATUS_AUTOMATIC, "1").when(raw == STATUS_MANUAL, "2").otherwise("X")
    raw_text = (
        F.when(k.isNull(), F.lit(""))
        .when(k == "STRING", F.col("x_status"))
        .otherwise(F.to_json(J.field(F.col("v"), "Estado")))
    )
    columns = {"status_code": code, "raw_status": raw_text, **{n: c for n, c in typed_values().items() if n != "status"}}
    numbers = ["antenna", "register", "consumption", "charge_usd", "installed_on"]
    return usable(feed, columns).dropna(subset=numbers).select(
        "file", "pos", "meter_id", "ts", "status_code", "raw_status", "antenna", "model", "register", "consumption",
        "charge_usd", "installed_on",
    )


def audit_readings(coded: DataFrame) -> DataFrame:
    """Keep-everything audit log over ``audit_coded`` rows: one row per finding.

    Findings: an invalid status (code 'X'), logged with the raw status ('' when
    missing, the JSON text when it is not a string); and a (meter, register)
    already seen at an earlier (file, pos) anywhere in the input. A record can
    log both.
    """
    rows = flag_earlier(coded, ["meter_id", "register"], ["file", "pos"], "repeated")
    findings = F.array_compact(F.array(
        F.when(F.col("status_code") == "X", F.concat(F.lit(INVALID_STATUS), F.col("raw_status"))),
        F.when(F.col("repeated"), F.lit(REPEATED_REGISTER)),
    ))
    return rows.select(
        "file", "pos", "meter_id", "ts", F.explode(findings).alias("description"),
        "status_code", "register", "charge_usd",
    )


def audit_log(findings: DataFrame, run_time: str) -> DataFrame:
    """Audit findings as log rows with a stable id and the run's time.

    The id is a hash of file, position and finding, so re-running the audit
    over the same input gives the same ids; ``run_time`` is passed in rather
    than read from the clock inside the plan.
    """
    from hydrolens.functions.timefmt import at
    key = F.concat_ws("\u0001", F.col("file"), F.col("pos").cast("string"), F.col("description"))
    return findings.select(
        F.sha2(key, 256).alias("id"), "meter_id", at(run_time).alias("created_at"), "description",
        F.col("status_code").alias("status"), "ts", "register", "charge_usd",
    )
