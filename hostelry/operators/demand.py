"""When guests book, and how full the house will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.operators.bookings import parsed_bookings


def booking_pace(batch: DataFrame) -> DataFrame:
    """For every month of arrival and every lead (days from sending a request to its arrival)
    that occurs in it: the requests with at least this lead, their nights, and their share of
    the month's requests. Requests without readable dates or a time of sending are left out."""
    lead = F.datediff("arrival", F.to_date("sent_at"))
    requests = parsed_bookings(batch).where("arrival < departure and sent_at is not null")
    by_lead = requests.groupBy(F.trunc("arrival", "month").alias("month"), lead.alias("lead_days")).agg(
        F.count("*").alias("requests"), F.sum(F.datediff("departure", "arrival")).alias("nights")
    )
    month = Window.partitionBy("month")
    so_far = month.orderBy(F.desc("lead_days"))
    in_time = F.sum("requests").over(so_far)
    return by_lead.select(
        "month",
        "lead_days",
        in_time.alias("requests"),
        F.sum("nights").over(so_far).alias("nights"),
        (in_time / F.sum("requests").over(month)).alias("share"),
    )


def forecast_demand(
    reservation: DataFrame, suite: DataFrame, first_night: dt.date, nights: int = 90, past_nights: int = 365
) -> DataFrame:
    """The stays expected in the house for each room category and night from ``first_night`` on.

    Only stays that arrive before ``first_night`` are used. Those that last beyond it are
    counted as they are. Stays yet to arrive can have lasted for ``ahead`` nights at most on the
    night that lies ``ahead`` nights in the future, so they are expected to be as many as there
    were stays no older than that on an average one of the ``past_nights`` before."""
    first, begin = F.lit(first_night), F.lit(first_night - dt.timedelta(days=past_nights))
    end = F.lit(first_night + dt.timedelta(days=nights))
    rooms = suite.where("suite_type_id is not null").select("suite_number", "suite_type_id")
    r = reservation.where("arrival < departure").where((F.col("arrival") < first) & (F.col("departure") > begin))
    # Rooms and dates are few, so a busy room's stays are counted before they are joined.
    by_room = r.groupBy("suite_number", "arrival", "departure").agg(F.count("*").alias("stays"))
    stays = by_room.join(rooms, "suite_number").groupBy("suite_type_id", "arrival", "departure").agg(F.sum("stays").alias("stays"))
    in_house = F.sequence(F.greatest("arrival", begin), F.date_sub(F.least("departure", end), 1))
    slept = stays.select("suite_type_id", "arrival", "stays", F.explode(in_house).alias("night"))
    future = F.col("night") >= first
    counts = slept.groupBy(
        "suite_type_id", F.datediff("night", F.when(future, first).otherwise(F.col("arrival"))).alias("ahead")
    ).agg(F.sum(F.when(future, F.col("stays"))).alias("staying"), F.sum(F.when(~future, F.col("stays"))).alias("begun"))
    every = rooms.select("suite_type_id").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(nights - 1))))
    younger = F.sum(F.coalesce("begun", F.lit(0))).over(Window.partitionBy("suite_type_id").orderBy("ahead"))
    return every.join(counts, ["suite_type_id", "ahead"], "left").select(
        "suite_type_id",
        F.date_add(first, F.col("ahead")).alias("night"),
        (F.coalesce("staying", F.lit(0)) + younger / past_nights).cast("double").alias("expected_stays"),
    )
