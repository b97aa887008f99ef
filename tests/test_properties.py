"""Outcomes keep every input row once and do not depend on partitioning."""

import pytest

from hostelry.operators import ingest
from hostelry.sources import load_tables, read_feed
from tests.conftest import data_root, rows_of


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_booking_outcome_is_independent_of_partitioning(spark, partitions):
    root = data_root("odd")
    t = load_tables(spark, root)
    feed = read_feed(spark, root, "booking_batch")
    partitions(3)
    few = rows_of(ingest.ingest_reservations(t, feed.repartition(2)).collect())
    partitions(17)
    many = rows_of(ingest.ingest_reservations(t, feed.repartition(11)).collect())
    assert few == many


@pytest.mark.parametrize(
    "feed,run",
    [
        ("guest_batch", lambda t, b: ingest.ingest_clients(t, b, "2024-06-15 12:00:00")),
        ("booking_batch", lambda t, b: ingest.ingest_reservations(t, b)),
        ("request_batch", lambda t, b: ingest.ingest_service_requests(t, b)),
        ("service_batch", lambda t, b: ingest.ingest_services(t, b)),
    ],
)
def test_every_seq_appears_once(spark, feed, run):
    root = data_root("odd")
    batch = read_feed(spark, root, feed)
    out = run(load_tables(spark, root), batch)
    seqs = [r.seq for r in out.select("seq").collect()]
    assert len(seqs) == len(set(seqs)) == batch.select("seq").distinct().count()
    bad = out.where("(accepted AND rules IS NOT NULL) OR (NOT accepted AND rules IS NULL)").count()
    assert bad == 0
    if "id" in out.columns:
        ids = [r.id for r in out.where("accepted").orderBy("seq").select("id").collect()]
        assert ids == list(range(ids[0], ids[0] + len(ids))) if ids else True
