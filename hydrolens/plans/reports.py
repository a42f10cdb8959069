"""Named jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns one DataFrame. Jobs that write
(loads, exports) put their output in a new folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators import categories as Y
from hydrolens.operators import contracts as C
from hydrolens.operators import corrections as K
from hydrolens.operators import customers as U
from hydrolens.operators import dashboard as D
from hydrolens.operators import day_loads as N
from hydrolens.operators import exports as X
from hydrolens.operators import geo as G
from hydrolens.operators import history as H
from hydrolens.operators import ingest as I
from hydrolens.operators import lookup_tables as L
from hydrolens.operators import metering as M
from hydrolens.operators import readings as R
from hydrolens.operators import search as S
from hydrolens.operators import suggestions as W
from hydrolens.plans import refresh
from hydrolens.schemas import READING_COLUMNS
from hydrolens.session import prepare, run_dir
from hydrolens.sources.tables import read_table, staged

# Report parameters.
REPORT_TIME = "2025-05-20 08:00:00"
SUMMARY_FROM = "2025-05-01 00:00:00"
SUMMARY_TO = "2025-06-05 16:00:00"
SCHEDULE_FROM = "2025-05-01"
SCHEDULE_TO = "2025-05-30"
BILLED_MONTH = "2025-05-01"
LOOKUP_CONTRACT = "CT-00000001"
LOOKUP_METER = "MD-00000000A1"
MAP_BOX = (-17.45, -17.35, -66.25, -66.15)  # lat_min, lat_max, lon_min, lon_max
MAP_DISTRICT = "D6"
FOCUS_DISTRICT = "D5"


def _t(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    return read_table(spark, root, name, list(cols) or None)


def _contracts(spark, root):
    return _t(spark, root, "service_contracts")


def _readings(spark, root):
    return _t(spark, root, "meter_readings")


def _errors(spark, root):
    return _t(spark, root, "iot_errors")


def _feed(spark, root):
    return read_table(spark, root, "reading_feed")


# Dashboard -----------------------------------------------------------------

def consumption_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Consumption per stored zone at the report time, through meter lists."""
    prepare(spark)
    return D.consumption_by_zone(_contracts(spark, root), _readings(spark, root), REPORT_TIME)


def consumption_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Consumption per normalised category description at the report time."""
    prepare(spark)
    return D.consumption_by_category(_contracts(spark, root), _readings(spark, root), REPORT_TIME)


def faulty_meters(spark: SparkSession, root: str) -> DataFrame:
    """Listed meters with any stored error at the report time."""
    prepare(spark)
    return D.faulty_meters(_contracts(spark, root), _errors(spark, root), REPORT_TIME)


def errors_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Faulty listed meters per zone at the report time."""
    prepare(spark)
    return D.errors_by_zone(_contracts(spark, root), _errors(spark, root), REPORT_TIME)


def daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Consumption per UTC day over the stored history."""
    prepare(spark)
    return D.daily_consumption(_readings(spark, root))


def recent_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of the latest fifteen days with readings."""
    prepare(spark)
    return D.recent_daily_consumption(_readings(spark, root), 15)


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct normalised category descriptions."""
    prepare(spark)
    return D.distinct_categories(_contracts(spark, root))


def total_consumption(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.total_consumption(_readings(spark, root), REPORT_TIME)


def meters_reporting(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.meters_reporting(_readings(spark, root), REPORT_TIME)


def meters_with_errors(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.meters_with_errors(_errors(spark, root), REPORT_TIME)


def average_consumption(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.average_consumption(_readings(spark, root), REPORT_TIME)


def model_usage(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.model_usage(_readings(spark, root), REPORT_TIME)


def top_errors(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.top_errors(_errors(spark, root), REPORT_TIME, 5)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """The four dashboard figures for every 8-hour slot of the summary window."""
    prepare(spark)
    return D.dashboard_summary(_readings(spark, root), _errors(spark, root), SUMMARY_FROM, SUMMARY_TO)


def slice_at(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return D.slice_at(_readings(spark, root), REPORT_TIME)


# Contracts -----------------------------------------------------------------

def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed contract rows from the raw contract deliveries."""
    prepare(spark)
    cleaned = C.clean_contracts(read_table(spark, root, "contract_feed"))
    return cleaned.select(
        "file", "pos", "contract_id", "category", "category_desc", "name", "company", "tax_id",
        "borough", "district", "zone", "lat", "lon", "meters",
    )


def load_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the contract deliveries into the stored contracts; writes the
    merged table and the quarantined records and returns the merged table."""
    prepare(spark)
    feed = read_table(spark, root, "contract_feed")
    out = run_dir(spark, "load_contracts")
    merged = C.upsert_contracts(_contracts(spark, root), C.clean_contracts(feed))
    I.write_table(C.contract_quarantine(feed), f"{out}/quarantine")
    I.write_table(merged, f"{out}/contracts")
    from hydrolens.schemas import SERVICE_CONTRACTS
    return spark.read.schema(SERVICE_CONTRACTS).parquet(f"{out}/contracts")


def normalize_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Write holders, premises and the meter bridge; return the bridge as written."""
    prepare(spark)
    parts = C.normalize_contracts(_contracts(spark, root))
    out = run_dir(spark, "normalize_contracts")
    for name, df in parts.items():
        I.write_table(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/bridge").select("contract_id", "meter_pos", "meter_id")


def classify_contracts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.classify_contracts(_contracts(spark, root))


def clean_category_sheet(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return L.clean_category_sheet(_t(spark, root, "category_sheet"))


def forward_fill_areas(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return L.forward_fill_areas(_t(spark, root, "area_sheet"))


def shared_meters(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.shared_meters(_contracts(spark, root))


def contract_by_id(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.contract_by_id(_contracts(spark, root), LOOKUP_CONTRACT)


def contracts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Contracts of the holder named on the first contract with a holder name."""
    prepare(spark)
    contracts = _contracts(spark, root)
    holder = C.first_named_holder(contracts)
    return contracts.join(holder, "name", "left_semi").withColumn(
        "meters", C.meters_or_empty(F.col("meters"))
    ).select(*contracts.columns)


def contracts_by_meter(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.contracts_by_meter(_contracts(spark, root), LOOKUP_METER)


# Search --------------------------------------------------------------------

def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return S.search_outcomes(_t(spark, root, "search_terms"), _contracts(spark, root))


def contract_detail(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return S.contract_detail(_t(spark, root, "search_terms"), _contracts(spark, root), _readings(spark, root), REPORT_TIME)


def identify_contracts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return S.identify_contracts(_t(spark, root, "search_terms"), _contracts(spark, root), _readings(spark, root), REPORT_TIME)


def readings_for_meters(spark: SparkSession, root: str) -> DataFrame:
    """Readings at the report time of the meters that were searched for."""
    prepare(spark)
    terms = _t(spark, root, "search_terms").filter(F.col("term").startswith("MD-")).select(F.col("term").alias("meter_id"))
    return S.readings_for_meters(_readings(spark, root), terms, REPORT_TIME)


def contract_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    joined = S.contract_readings(_contracts(spark, root), _readings(spark, root), REPORT_TIME, "zone")
    return joined.select("contract_id", "meter_pos", "meter_id", "zone", "consumption", "status")


def contract_readings_nested(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return S.contract_readings_nested(_contracts(spark, root), _readings(spark, root), REPORT_TIME)


# Geography -----------------------------------------------------------------

def boundary_extents(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.boundary_extents(_t(spark, root, "district_boundaries"))


def contracts_in_district(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.contracts_in_district(_contracts(spark, root), _t(spark, root, "district_boundaries"), FOCUS_DISTRICT).select(
        "contract_id", "lat", "lon"
    )


def assign_district(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.assign_district(_contracts(spark, root), _t(spark, root, "district_boundaries"))


def district_for_zone(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return L.district_for_zone(_contracts(spark, root), _t(spark, root, "area_sheet"))


def attach_borough(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return L.attach_borough(_contracts(spark, root), _t(spark, root, "area_sheet"))


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.density_grid(_contracts(spark, root), _readings(spark, root), REPORT_TIME, 0.01)


def consumption_by_district(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.consumption_by_district(
        _contracts(spark, root), _readings(spark, root), _t(spark, root, "district_boundaries"), REPORT_TIME
    )


def district_mismatch(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.district_mismatch(_contracts(spark, root), _t(spark, root, "district_boundaries"))


def contracts_in_bbox(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.contracts_in_bbox(_contracts(spark, root), *MAP_BOX).select("contract_id", "name", "lat", "lon", "zone", "meters")


def viewport(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return G.viewport(_contracts(spark, root), _t(spark, root, "district_boundaries"), MAP_BOX, MAP_DISTRICT, 500)


# Reading feed --------------------------------------------------------------

def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every raw reading record.

    The classification is computed once and written; the quarantine table
    (file, pos, body, reason) and the returned outcomes are read from it.
    """
    prepare(spark)
    out = run_dir(spark, "validate_readings")
    classified = R.classify(_feed(spark, root)).select("file", "pos", "meter_id", "ts", "outcome", "reason", "body")
    I.write_table(classified, f"{out}/outcomes")
    back = spark.read.schema(classified.schema).parquet(f"{out}/outcomes")
    I.write_table(
        back.filter(F.col("outcome") == R.QUARANTINE).select("file", "pos", F.col("body").alias("raw"), "reason"),
        f"{out}/quarantine",
    )
    return back.select("file", "pos", "meter_id", "ts", "outcome")


def type_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return R.type_readings(_feed(spark, root))


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Records no load can key; written to the quarantine table and returned."""
    prepare(spark)
    out = f"{run_dir(spark, 'quarantine_records')}/quarantine"
    I.write_table(R.quarantine_rows(R.classify(_feed(spark, root))), out)
    return spark.read.parquet(out).select("file", "pos", "raw", "reason")


def load_errors(spark: SparkSession, root: str) -> DataFrame:
    """The error set after loading the feed; written and returned."""
    prepare(spark)
    out = f"{run_dir(spark, 'load_errors')}/errors"
    I.write_table(I.load_errors(_feed(spark, root), _errors(spark, root)), out)
    return spark.read.schema(_errors(spark, root).schema).parquet(out)


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table after the feed was validated and merged into it. Only
    the days that the feed changes are written."""
    prepare(spark)
    out, stored = run_dir(spark, "load_readings"), _readings(spark, root)
    N.load_deliveries(_feed(spark, root), 0, out, stored, _errors(spark, root), with_figures=False)
    return N.loaded_readings(out, stored)


def load_new_readings(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of the loader that rejects already-stored keys; writes the
    rows to append."""
    prepare(spark)
    outcomes, _ = I.load_new_readings(
        _feed(spark, root), _readings(spark, root), _errors(spark, root), run_dir(spark, "load_new_readings")
    )
    return outcomes


def append_new_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table after a load that only adds: stored readings stay as
    they are, and each new key gets one reading. Errors and quarantined records
    are written beside it."""
    prepare(spark)
    _, paths = I.load_new_readings(
        _feed(spark, root), _readings(spark, root), _errors(spark, root), run_dir(spark, "append_new_readings")
    )
    return I.read_readings(spark, paths["readings"])


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return I.ingest_summary(R.classify(_feed(spark, root)))


def audit_readings(spark: SparkSession, root: str) -> DataFrame:
    """Audit findings; the parsed readings with their status codes are stored
    first and the findings are computed from the stored rows."""
    prepare(spark)
    out = f"{run_dir(spark, 'audit_readings')}/coded"
    I.write_table(R.audit_coded(_feed(spark, root)), out)
    return R.audit_readings(spark.read.parquet(out))


def _parsed_once(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """The feed's parsed ``columns`` for every record, written once under a
    new run folder and read back: the JSON is parsed once, and the per-file
    readability check and the per-key steps that follow read the narrow
    written columns instead of re-parsing the feed in each branch."""
    parsed = R.parse_records(_feed(spark, root)).select(*columns)
    return staged(parsed, f"{run_dir(spark, name)}/parsed")


def approx_duplicate_filter(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    parsed = _parsed_once(spark, root, "approx_duplicate_filter", R.PARSED_KEY_COLUMNS)
    return I.approx_flags(R.keyed_from(parsed))


def flag_duplicates(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    parsed = _parsed_once(spark, root, "flag_duplicates", R.PARSED_KEY_COLUMNS)
    return R.duplicate_flags(R.keyed_from(parsed))


def flag_repeated_register(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    parsed = _parsed_once(spark, root, "flag_repeated_register", R.PARSED_REGISTER_COLUMNS)
    return R.repeated_registers(R.register_records_from(parsed))


def stuck_meter_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch and meter, runs of two or more consecutive readings
    (in time order) that repeat one register: meters that resend one value."""
    prepare(spark)
    parsed = _parsed_once(spark, root, "stuck_meter_report", ["batch_id", *R.PARSED_REGISTER_COLUMNS])
    return M.register_runs(R.register_events_from(parsed), ["batch_id", "meter_id"], 2)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return I.late_readings(_feed(spark, root), 48)


def delivery_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay of keyed records per delivery batch, in hours."""
    prepare(spark)
    return I.delivery_delay_profile(_feed(spark, root))


def error_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return I.error_rate_by_model(_feed(spark, root))


def assign_owner(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return I.assign_owner(_feed(spark, root), _contracts(spark, root))


# Exports -------------------------------------------------------------------

def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return X.export_snapshot(_contracts(spark, root), _readings(spark, root), REPORT_TIME, run_dir(spark, "snapshot"))


def export_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return X.export_all_snapshots(_feed(spark, root), _contracts(spark, root), run_dir(spark, "snapshots"))


# Metering ------------------------------------------------------------------

def rate_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.rate_readings(_readings(spark, root))


def consumption_bands(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.consumption_bands(_readings(spark, root), 50, 100)


def cumulative_register(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.cumulative_register(_readings(spark, root))


def expected_schedule(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.expected_schedule(_contracts(spark, root), _readings(spark, root), SCHEDULE_FROM, SCHEDULE_TO)


def missing_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.missing_readings(_contracts(spark, root), _readings(spark, root), SCHEDULE_FROM, SCHEDULE_TO)


def charges_by_zone(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.charges_by_zone(_contracts(spark, root), _readings(spark, root))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.orphan_readings(_contracts(spark, root), _readings(spark, root))


def meter_profile(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.meter_profile(_readings(spark, root))


def zone_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.zone_daily_consumption(_contracts(spark, root), _readings(spark, root))


def meter_model_changes(spark: SparkSession, root: str) -> DataFrame:
    """Device swaps in the stored history: model changes between readings."""
    prepare(spark)
    return M.meter_model_changes(_readings(spark, root))


def daily_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fault records per stored reading per zone and UTC day."""
    prepare(spark)
    return M.daily_error_rate(_contracts(spark, root), _readings(spark, root), _errors(spark, root))


def flat_register_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose stored register stops moving between consecutive readings."""
    prepare(spark)
    return M.flat_register_meters(_readings(spark, root))


def register_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings whose consumption disagrees with the register's change."""
    prepare(spark)
    return M.register_gaps(_readings(spark, root))


# History -------------------------------------------------------------------

def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption and charges of the contract that owned each meter at the time."""
    prepare(spark)
    return H.monthly_statements(_readings(spark, root), _t(spark, root, "meter_assignments"), _contracts(spark, root))


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each contract; written with the records that can't be used."""
    prepare(spark)
    feed, out = _t(spark, root, "contract_feed"), run_dir(spark, "contract_history")
    I.write_table(C.contract_quarantine(feed), f"{out}/quarantine")
    return staged(H.contract_history(_contracts(spark, root), C.clean_contracts(feed)), f"{out}/history")


def unusual_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Readings over five times the usual consumption of their meter and hour."""
    prepare(spark)
    return H.unusual_consumption(_readings(spark, root), 5, 10)


def estimate_missing_readings(spark: SparkSession, root: str) -> DataFrame:
    """An estimated register for each expected reading that is missing."""
    prepare(spark)
    return H.estimate_missing_readings(_contracts(spark, root), _readings(spark, root), SCHEDULE_FROM, SCHEDULE_TO)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Readings, consumption and faulty meters per zone and day, after loading both feeds."""
    prepare(spark)
    feeds = _t(spark, root, "contract_feed"), _contracts(spark, root), _feed(spark, root), _readings(spark, root), _errors(spark, root)
    return refresh.refresh(*feeds, run_dir(spark, "nightly_refresh"))[-1]


# Corrections and customers --------------------------------------------------

def bill_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bills of the closed month that the delivered readings change."""
    prepare(spark)
    return K.bill_corrections(_readings(spark, root), load_readings(spark, root), _t(spark, root, "meter_assignments"), BILLED_MONTH)


def recover_rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Good readings that a load rejected because of a faulty record before them.

    The load is followed by a second one that adds them to the readings table.
    """
    prepare(spark)
    out, feed, stored = run_dir(spark, "recover_rejected_readings"), _feed(spark, root), _readings(spark, root)
    classified = staged(K.classify_with_reason(feed), f"{out}/outcomes")
    N.load_deliveries(feed, 0, out, stored, _errors(spark, root), with_figures=False, classified=classified)
    found = staged(K.recoverable_readings(classified, N.loaded_readings(out, stored)), f"{out}/recovered")
    N.add_readings(found, 1, out, stored)
    return found.select(*READING_COLUMNS, "file", "pos", "claimed_by")


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, meters, consumption and charges of each customer."""
    prepare(spark)
    return U.customer_accounts(_contracts(spark, root), _readings(spark, root))


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """What searches without a result may have meant."""
    prepare(spark)
    return W.search_suggestions(_t(spark, root, "search_terms"), _contracts(spark, root))


def suspect_categories(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose meters are used unlike their category, with the chance that they are residential."""
    prepare(spark)
    return Y.suspect_categories(_contracts(spark, root), _readings(spark, root), 30)
