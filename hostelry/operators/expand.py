"""Bulk generators: seeding loops as set-based jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.ids import ordinal
from hostelry.operators.reports import first_rows
from hostelry.schema import MONEY, Tables


def expand_suites(t: Tables, per_type: int = 3) -> DataFrame:
    """A block of rooms for every category: numbers id*1000+1 .. id*1000+per_type, all
    available. Numbers are made whether or not they are valid room numbers."""
    ids = t.suite_type.select("id").distinct()
    blocks = ids.select("id", F.explode(F.sequence(F.lit(1), F.lit(per_type))).alias("_k"))
    return blocks.select(
        (F.col("id") * 1000 + F.col("_k")).try_cast("int").alias("suite_number"),
        F.col("id").alias("suite_type_id"),
        F.lit(1).cast("smallint").alias("suite_status"),
    )


def expand_reservations(t: Tables, start: dt.date | str = "2024-01-01", suites: int = 2, horizon: int = 12) -> DataFrame:
    """Every guest booked into each of the first ``suites`` rooms: pair k (ordered by
    passport, then room) is a four-night cash stay from the first of month
    ``start + (k - 1) % horizon``. The few rooms travel as a literal array; guests are
    numbered by a distributed sort."""
    s, y = t.suite, t.suite_type
    rooms = (
        first_rows(s, suites, "suite_number")
        .join(y, s["suite_type_id"] == y["id"], "left")
        .select(s["suite_number"], y["price"])
        .orderBy("suite_number")
        .collect()
    )
    if not rooms:
        return t.client.sparkSession.createDataFrame(
            [], "k bigint, client_passport string, suite_number int, arrival date, departure date, payment_option string, sum decimal(18,4)"
        )
    room_array = F.array(
        *[
            F.struct(F.lit(r["suite_number"]).cast("int").alias("suite_number"), F.lit(r["price"]).cast(MONEY).alias("price"))
            for r in rooms
        ]
    )
    guests = ordinal(t.client.select("passport_number"), ["passport_number"], "_g")
    pairs = guests.select("_g", "passport_number", F.posexplode(room_array).alias("_pos", "_room"))
    k = F.col("_g") * len(rooms) + F.col("_pos") + 1
    arrival = F.add_months(F.lit(str(start)).cast("date"), ((k - 1) % horizon).cast("int"))
    return pairs.select(
        k.cast("bigint").alias("k"),
        F.col("passport_number").alias("client_passport"),
        F.col("_room.suite_number").alias("suite_number"),
        arrival.alias("arrival"),
        F.date_add(arrival, 4).alias("departure"),
        F.lit("CASH").alias("payment_option"),
        (F.col("_room.price") * F.lit(4)).cast(MONEY).alias("sum"),
    )


def expand_service_requests(t: Tables, on_date: dt.date | str = "2024-01-02", service_ids=(1, 2, 3)) -> DataFrame:
    """Each listed service that exists, ordered once for every stored stay on one date."""
    wanted = list(dict.fromkeys(int(i) for i in service_ids))
    present = [
        int(r["id"]) for r in t.service.where(F.col("id").isin(wanted)).select("id").distinct().collect()
    ]
    if not present:
        return t.reservation.sparkSession.createDataFrame(
            [], "reservation_id bigint, service_id bigint, service_request_date date"
        )
    ids = F.array(*[F.lit(i).cast("bigint") for i in sorted(present)])
    return t.reservation.select(
        F.col("id").alias("reservation_id"),
        F.explode(ids).alias("service_id"),
        F.lit(str(on_date)).cast("date").alias("service_request_date"),
    )
