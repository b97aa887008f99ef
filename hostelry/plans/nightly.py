"""The nightly load: one delivery of all five feeds, in the order in which they depend on
each other.

Every load has its own folder in the warehouse with the four changed tables as they stand
after it, the quarantined rows and the outcome. The next load starts from the last complete
one. The outcome is written last, so a load that was interrupted counts as not begun."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import ingest
from hostelry.operators.reports import DEFAULT_AS_OF
from hostelry.plans.store import delivery_name, materialise, output_dir, write_snapshot
from hostelry.schema import Tables
from hostelry.session import completed_folders
from hostelry.sources import conform, load_tables, read_feed, read_table

#: The feeds in loading order, with the column that holds an accepted row's key.
FEED_KEYS = {
    "guest_batch": "passport_number",
    "service_batch": "id",
    "booking_batch": "id",
    "stay_change": "reservation_id",
    "request_batch": "id",
}
CHANGED_TABLES = ("client", "service", "reservation", "service_request")


def _load(t: Tables, feeds: dict[str, DataFrame], folder: str, as_of: str) -> DataFrame:
    """Take the feeds in turn; each sees the tables with what earlier ones brought."""
    spark = feeds["guest_batch"].sparkSession
    outcomes = {}

    def decided(feed: str, outcome: DataFrame) -> DataFrame:
        outcomes[feed] = materialise(outcome, f"{folder}/decided/{feed}")
        outcomes[feed].where("not accepted").write.parquet(f"{folder}/quarantine/{feed}")
        return outcomes[feed]

    def stored(table: str, rows: DataFrame) -> Tables:
        write_snapshot(rows, folder, table)
        return t.replace(**{table: read_table(spark, folder, table)})

    def with_accepted(table: str, outcome: DataFrame) -> DataFrame:
        return t.get(table).unionByName(conform(outcome.where("accepted"), table))

    guests = decided("guest_batch", ingest.ingest_clients(t, feeds["guest_batch"], as_of))
    t = stored("client", with_accepted("client", guests))
    services = decided("service_batch", ingest.ingest_services(t, feeds["service_batch"]))
    t = stored("service", with_accepted("service", services))
    bookings = decided("booking_batch", ingest.ingest_reservations(t, feeds["booking_batch"]))
    # Changes may move the new bookings too, so reservation is written once, after them.
    t = t.replace(reservation=with_accepted("reservation", bookings))
    changes = decided("stay_change", ingest.update_reservations(t, feeds["stay_change"]))
    t = stored("reservation", ingest.apply_reservation_changes(t.reservation, changes))
    requests = decided("request_batch", ingest.ingest_service_requests(t, feeds["request_batch"]))
    stored("service_request", with_accepted("service_request", requests))

    rows = [
        outcomes[feed].select(
            F.lit(feed).alias("feed"), "seq", "accepted", "rules", F.when(F.col("accepted"), F.col(key).cast("string")).alias("row_key")
        )
        for feed, key in FEED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def nightly_load(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load the delivery under ``root`` and return what became of each of its rows. The first
    load into a warehouse starts from the stored tables under ``root``. Loading a delivery
    again adds nothing and returns its first outcome."""
    out = output_dir(spark, "nightly_load", warehouse)
    feeds = {feed: read_feed(spark, root, feed) for feed in FEED_KEYS}
    name = "_".join(delivery_name(feed) for feed in feeds.values())
    before = completed_folders(spark, f"{out}/loads/*/outcome")
    for path in before:
        if spark.read.parquet(path).where(F.col("delivery") == name).limit(1).count():
            return spark.read.parquet(path).drop("delivery")
    t = load_tables(spark, root)
    if before:
        last = before[-1].rpartition("/")[0]
        t = t.replace(**{table: read_table(spark, last, table) for table in CHANGED_TABLES})
    folder = f"{out}/loads/{len(before) + 1:06d}-{uuid.uuid4().hex[:12]}"
    return materialise(_load(t, feeds, folder, as_of).withColumn("delivery", F.lit(name)), f"{folder}/outcome").drop("delivery")
