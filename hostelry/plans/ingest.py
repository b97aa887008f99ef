"""Jobs that load feeds into the tables, change stored rows, and lay tables out.

Every writing job takes an optional ``warehouse`` folder; by default it writes under a
fresh folder in the shared ``spark.checkpoint.dir``. Stored input tables are never
modified: appends go to ``<warehouse>/<table>.parquet``, full new versions of a table are
written there as snapshots, and rejected rows go to ``<warehouse>/quarantine/<feed>``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import availability, expand, ingest, reports, views
from hostelry.operators.bookings import parsed_bookings
from hostelry.operators.reports import DEFAULT_AS_OF
from hostelry.plans.store import load_delivery, materialise, output_dir, store_outcome, write_snapshot
from hostelry.schema import STORED_TABLES
from hostelry.sources import load_tables, read_feed, write_clustered


def ingest_bookings(
    spark: SparkSession, root: str, as_of: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Validate, price and admit the booking feed into reservation."""
    out = output_dir(spark, "ingest_bookings", warehouse)
    return load_delivery(
        spark, root, out, "booking_batch", "reservation", lambda t, batch: ingest.ingest_reservations(t, batch, as_of)
    )


def ingest_guests(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Register the guest feed into client, stamping ``as_of`` as registration time."""
    out = output_dir(spark, "ingest_guests", warehouse)
    return load_delivery(
        spark, root, out, "guest_batch", "client", lambda t, batch: ingest.ingest_clients(t, batch, as_of)
    )


def ingest_service_requests(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    out = output_dir(spark, "ingest_service_requests", warehouse)
    return load_delivery(spark, root, out, "request_batch", "service_request", ingest.ingest_service_requests)


def ingest_services(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    out = output_dir(spark, "ingest_services", warehouse)
    return load_delivery(spark, root, out, "service_batch", "service", ingest.ingest_services)


def guest_feed_merge(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Merge the guest feed into client: new passports add guests, known ones update their
    contact data. Writes the merged table and a quarantine."""
    out = output_dir(spark, "guest_feed_merge", warehouse)
    checked = materialise(ingest.check_guest_feed(read_feed(spark, root, "guest_batch")), f"{out}/outcome/guest_batch")
    checked.where("rules is not null").write.parquet(f"{out}/quarantine/guest_batch")
    merged = materialise(ingest.merge_guests(load_tables(spark, root).client, checked, as_of), f"{out}/outcome/client")
    write_snapshot(merged, out, "client")
    return merged


def update_reservations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the stay-change feed; writes a new reservation snapshot and a quarantine."""
    out = output_dir(spark, "update_reservations", warehouse)
    t = load_tables(spark, root)
    outcome = store_outcome(ingest.update_reservations(t, read_feed(spark, root, "stay_change")), out, "stay_change", None)
    write_snapshot(ingest.apply_reservation_changes(t.reservation, outcome), out, "reservation")
    return outcome


def relocate_double_bookings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Move double-booked stays to free rooms of their category; writes a new reservation
    snapshot."""
    out = output_dir(spark, "relocate_double_bookings", warehouse)
    t = load_tables(spark, root)
    moves = materialise(availability.relocate_double_bookings(t.reservation, t.suite), f"{out}/outcome/relocations")
    new = moves.where("new_suite_number is not null").select("id", "new_suite_number")
    moved = t.reservation.join(new, "id", "left")
    write_snapshot(moved.withColumn("suite_number", F.coalesce("new_suite_number", "suite_number")), out, "reservation")
    return moves


DELETE_KEYS = [1, 29, 30, 99]
LAYOUT_NOTE = "hostelry: rows laid out by key"


def delete_suite_types(
    spark: SparkSession, root: str, keys: list[int] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Remove categories; writes the new suite (children) first, then suite_type."""
    out = output_dir(spark, "delete_suite_types", warehouse)
    t = load_tables(spark, root)
    k = spark.createDataFrame([(int(x),) for x in (DELETE_KEYS if keys is None else keys)], "suite_type_id bigint")
    outcome, _, _ = ingest.delete_suite_types(t, k)
    outcome = materialise(outcome, f"{out}/outcome/delete_suite_types")
    gone = outcome.where(F.col("outcome") == "deleted").select(F.col("suite_type_id").alias("_gone"))
    s = t.suite.join(gone, t.suite["suite_type_id"] == gone["_gone"], "left")
    write_snapshot(
        s.select(
            "suite_number",
            F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("suite_type_id")).alias("suite_type_id"),
            "suite_status",
        ),
        out,
        "suite",
    )
    write_snapshot(t.suite_type.join(gone, t.suite_type["id"] == gone["_gone"], "left_anti"), out, "suite_type")
    return outcome


def delete_unreferenced(
    spark: SparkSession,
    root: str,
    table: str = "service",
    keys: list | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Delete rows of ``table`` that no child references (default: try every service)."""
    out = output_dir(spark, "delete_unreferenced", warehouse)
    t = load_tables(spark, root)
    key_col = ingest.CHILDREN[table][0]
    if keys is None:
        k = t.get(table).select(F.col(key_col).alias("key"))
    else:
        k = spark.createDataFrame([(str(x),) for x in keys], "key string")
    outcome, _ = ingest.delete_unreferenced(t, table, k)
    outcome = materialise(outcome, f"{out}/outcome/delete_unreferenced")
    parent = t.get(table)
    gone = outcome.where(F.col("outcome") == "deleted").select(
        F.col("key_value").cast(parent.schema[key_col].dataType).alias(key_col)
    )
    write_snapshot(parent.join(gone, key_col, "left_anti"), out, table)
    return outcome


def rejections_by_rule(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rejected rows per feed and failed rule, over the four ingests."""
    out = output_dir(spark, "rejections_by_rule", warehouse)
    t = load_tables(spark, root)
    outcomes = {
        "guest_batch": ingest.ingest_clients(t, read_feed(spark, root, "guest_batch"), DEFAULT_AS_OF),
        "booking_batch": ingest.ingest_reservations(t, read_feed(spark, root, "booking_batch"), None),
        "request_batch": ingest.ingest_service_requests(t, read_feed(spark, root, "request_batch")),
        "service_batch": ingest.ingest_services(t, read_feed(spark, root, "service_batch")),
    }
    # Each outcome has one row per distinct seq and names each failed rule once, so plain
    # counts are counts of distinct rows.
    parts = []
    for feed, o in outcomes.items():
        o = materialise(o.select("seq", "rules"), f"{out}/outcome/{feed}")
        rows = o.count()
        per = (
            o.where(F.col("rules").isNotNull())
            .select(F.explode(F.split("rules", ",")).alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
        )
        parts.append(
            per.select(
                F.lit(feed).alias("feed"),
                "rule",
                F.col("rejected_rows").cast("bigint"),
                F.lit(rows).cast("bigint").alias("feed_rows"),
            )
        )
    return materialise(reduce(DataFrame.unionByName, parts), f"{out}/rejections_by_rule")


def lookup_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Look up the stored stay of every complete, readable request in the booking feed."""
    t = load_tables(spark, root)
    b = parsed_bookings(read_feed(spark, root, "booking_batch"))
    probes = b.where(
        F.col("client_passport").isNotNull()
        & F.col("suite_number").isNotNull()
        & F.col("arrival").isNotNull()
        & F.col("departure").isNotNull()
    )
    return reports.lookup_reservations(t, probes)


def expand_suites(spark: SparkSession, root: str, per_type: int = 3) -> DataFrame:
    return expand.expand_suites(load_tables(spark, root), per_type)


def expand_reservations(
    spark: SparkSession, root: str, start: str = "2024-01-01", suites: int = 2, horizon: int = 12
) -> DataFrame:
    return expand.expand_reservations(load_tables(spark, root), start, suites, horizon)


def expand_service_requests(
    spark: SparkSession, root: str, on_date: str = "2024-01-02", service_ids=(1, 2, 3)
) -> DataFrame:
    return expand.expand_service_requests(load_tables(spark, root), on_date, service_ids)


def load_hotel_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the seven tables with their declared schemas (a mismatch fails the job),
    register them and the nine views by name, and report the rows read per table."""
    t = load_tables(spark, root, verify=True)
    for name in STORED_TABLES:
        t.get(name)
    views.register_views(spark, t)
    counts = [
        t.get(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def cluster_reservations_by_suite(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite reservation sorted by room (then arrival) and suite by category, register
    them as ``reservation_by_suite`` and ``suite_by_type``, and read reservation back."""
    out = output_dir(spark, "cluster_reservations_by_suite", warehouse)
    t = load_tables(spark, root)
    layouts = {
        "reservation_by_suite": (t.reservation, f"{out}/reservation_by_suite", ["suite_number", "arrival"]),
        "suite_by_type": (t.suite, f"{out}/suite_by_type", ["suite_type_id", "suite_number"]),
    }
    for name, (df, path, keys) in layouts.items():
        write_clustered(df, path, keys)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).description != LAYOUT_NOTE:
                raise ValueError(f"table {name} exists and was not made by this job")
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet", description=LAYOUT_NOTE)
    return spark.table("reservation_by_suite")


__all__ = [
    "cluster_reservations_by_suite",
    "delete_suite_types",
    "delete_unreferenced",
    "expand_reservations",
    "expand_service_requests",
    "expand_suites",
    "ingest_bookings",
    "ingest_guests",
    "ingest_service_requests",
    "ingest_services",
    "load_hotel_tables",
    "lookup_reservations",
    "rejections_by_rule",
    "relocate_double_bookings",
    "update_reservations",
]


def ingest_suite_type_batch(
    spark: SparkSession, batch: DataFrame, root: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load wide category rows (seq, name, capacity, price, suite_variant, beds_count,
    rooms_count). Without ``root`` the store starts empty. Categories and their layouts
    come from one written outcome; categories are written first, layouts second, so a
    layout never refers to a missing category."""
    out = output_dir(spark, "ingest_suite_types", warehouse)
    existing = load_tables(spark, root) if root else None
    outcome = materialise(ingest.ingest_suite_types(batch, existing), f"{out}/outcome/suite_type_batch")
    types, specs = ingest.split_suite_types(outcome)
    write_snapshot(types, out, "suite_type")
    write_snapshot(specs, out, "suite_type_spec")
    outcome.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{out}/quarantine/suite_type_batch")
    return outcome


def ingest_suite_batch(spark: SparkSession, root: str, batch: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Load new rooms (seq, suite_number, suite_type_id[, suite_status]) against the stored
    rooms and categories."""
    out = output_dir(spark, "ingest_suites", warehouse)
    outcome = ingest.ingest_suites(load_tables(spark, root), batch)
    return store_outcome(outcome, out, "suite_batch", "suite")


def move_service_requests(spark: SparkSession, root: str, changes: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Move stored requests to new dates (changes: seq, id, service_request_date) and write
    the new service_request snapshot."""
    out = output_dir(spark, "update_service_requests", warehouse)
    t = load_tables(spark, root)
    outcome = materialise(ingest.update_service_requests(t, changes), f"{out}/outcome/request_moves")
    write_snapshot(ingest.apply_request_moves(t.service_request, outcome), out, "service_request")
    return outcome


def find_clients(spark: SparkSession, root: str, probes: DataFrame) -> DataFrame:
    """Answer (service_pattern, request_date) probes: who ordered that service that day."""
    return reports.find_client_of_request(load_tables(spark, root), probes)
