"""The batch log: replays, replaced batches, folding, compaction, and readers that began earlier."""

import tempfile

from pyspark.sql import functions as F

from shopstream.sources import batch_log
from shopstream.sources.batch_log import BatchLog, range_edges, ranges_of

COLUMNS = "at long, n long"


def totals(rows):
    return {r["at"]: r["n"] for r in rows.groupBy("at").agg(F.sum("n").alias("n")).collect()}


def new_log(spark):
    fold = lambda rows: rows.groupBy("at").agg(F.sum("n").alias("n"))
    return BatchLog(spark, tempfile.mkdtemp(prefix="log-"), spark.createDataFrame([], COLUMNS).schema, "at", fold)


def test_batches_are_folded_and_replays_count_once(spark, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    log = new_log(spark)
    assert totals(log.read()) == {}
    want = {}
    for batch in range(11):
        rows = [(at, batch + 1) for at in (batch, batch // 2, 100 * (batch % 4 == 3))]
        for at, n in rows:
            want[at] = want.get(at, 0) + n
        for _ in range(2):  # the second write replaces the first
            log.add(spark.createDataFrame(rows, COLUMNS), batch)
    assert totals(log.read()) == want
    assert len(log._manifest()[1]) <= 6
    assert totals(log.read(last=9, near=[(5, 5), (100, 200)])).keys() == {5, 100}
    log.add(spark.createDataFrame([], COLUMNS), 11)
    assert totals(log.read()) == want


def test_single_batches_of_a_wide_write_can_be_replaced(spark):
    log = new_log(spark)
    log.add(spark.range(10).select(F.col("id").alias("at"), F.lit(1).cast("long").alias("n")), 0, 9)
    log.add(spark.createDataFrame([(4, 7)], COLUMNS), 4, 5)
    assert totals(log.read()) == {n: 1 for n in range(10) if n not in (4, 5)} | {4: 7}
    log.compact(9, spark.createDataFrame([(4, 1), (None, 2)], COLUMNS))
    assert totals(log.read()) == {n: 1 for n in range(10) if n not in (4, 5)} | {4: 8, None: 2}


def test_a_reader_keeps_what_it_began_with(spark):
    log = new_log(spark)
    for batch in range(3):
        log.add(spark.createDataFrame([(batch, 1)], COLUMNS), batch)
    reading = log.read()
    log.add(spark.createDataFrame([(2, 50)], COLUMNS), 2)
    log.compact(2)
    assert totals(reading) == {0: 1, 1: 1, 2: 1}
    assert totals(log.read()) == {0: 1, 1: 1, 2: 50}


def test_writers_at_the_same_time_lose_nothing(spark):
    log, other = new_log(spark), None
    other = BatchLog(spark, log.root, log.schema, "at")
    manifest, raced = log._manifest, []

    def slow():
        found = manifest()
        if not raced:  # another writer commits between this one's read and its rename
            raced.append(1)
            other.add(spark.createDataFrame([(7, 1)], COLUMNS), 7)
        return found

    log._manifest = slow
    log.add(spark.createDataFrame([(8, 1)], COLUMNS), 8)
    assert totals(log.read()) == {7: 1, 8: 1}


def test_ranges(spark):
    rows = spark.createDataFrame([(n, 1) for n in [*range(30, 60), 5, 500, None]], COLUMNS)
    assert sorted(ranges_of(rows, "at", 10)) == [(0, 9), (30, 59), (500, 509)]
    assert ranges_of(rows.limit(0), "at", 10) == []
    assert ranges_of(spark.range(0, 1000, 2).withColumnRenamed("id", "at"), "at", 1) == [(0, 998)]


def test_ranges_are_found_without_gathering_all_positions_in_one_task(spark):
    edges = range_edges(spark.createDataFrame([(n,) for n in (7, 3, 4, 4, 9, 5, -1)], "b long"))
    assert "SinglePartition" not in edges._jdf.queryExecution().executedPlan().toString()
    assert sorted(at for (at,) in edges.collect()) == [-1, 0, 3, 6, 7, 8, 9, 10]
