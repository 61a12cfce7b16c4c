"""The stored fact table over several deliveries, against tables built anew."""

import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans.fact_store import UnitFactStore, crash_digests
from crashlens.plans.facts import conflicting_unit_rows, unit_facts
from crashlens.sources.extracts import CrashExtracts
from tests.helpers import as_bag


def tables(spark, folder):
    x = CrashExtracts(spark, folder)
    return x.units, x.persons, x.reports


@pytest.fixture
def store(spark, scratch):
    return UnitFactStore(spark, tempfile.mkdtemp(dir=scratch))


def assert_current(store, delivery):
    assert as_bag(store.facts().drop("change").collect()) == as_bag(unit_facts(*delivery).collect())
    stored = store.conflicts().drop("change")
    assert as_bag(stored.collect()) == as_bag(conflicting_unit_rows(delivery[0]).select(stored.columns).distinct().collect())


def test_every_delivery_equals_a_new_table(spark, store, odd):
    units, persons, reports = tables(spark, odd)
    third = F.col("crash_id") % 3
    deliveries = [
        (units.where(third != 0), persons, reports),
        # The same rows in another order and number, and one crash in three has other persons.
        (units.unionByName(units.where(third == 1)).repartition(7), persons.withColumn("prsn_age", F.when(third == 2, 41).otherwise(F.col("prsn_age"))), reports),
        (units.where(third != 1), persons.where(third != 1), reports.where(third != 1)),
    ]
    for number, delivery in enumerate(deliveries, 1):
        store.refresh(*delivery, delivery=number)
        assert_current(store, delivery)
    assert store.deliveries() == [1, 2, 3]
    assert {r.change for r in store.facts(2).where(third == 1).collect()} == {"same"}
    # Only what differs is written, and earlier deliveries can still be read.
    assert spark.read.parquet(f"{store.path}/facts/delivery=2").where(third == 1).count() == 0
    assert as_bag(store.facts(1).drop("change").collect()) == as_bag(unit_facts(*deliveries[0]).collect())


def test_refresh_after_a_stop(spark, store, sf0001, monkeypatch):
    units, persons, reports = tables(spark, sf0001)
    before, after = (units.where("crash_id % 2 = 0"), persons, reports), (units, persons, reports)
    store.refresh(*before, delivery=1)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr("crashlens.plans.fact_store.conflicting_unit_rows", stop)
        store.refresh(*after, delivery=2)
    # Facts without an index, as a stop between the two leaves them.
    units.limit(5).write.parquet(f"{store.path}/facts/delivery=2")
    assert store.deliveries() == [1]
    for _ in range(2):
        store.refresh(*after, delivery=2)
        assert_current(store, after)
        assert {r.change for r in store.facts().select("change").distinct().collect()} <= {"new", "changed", "same"}


def test_digests_tell_nulls_and_tables_apart(spark):
    rows = [(1, None, "a"), (2, "a", None), (3, "a", "a"), (4, None, None)]
    one = spark.createDataFrame(rows, "crash_id long, x string, y string")
    assert crash_digests(one.drop("crash_id").withColumn("crash_id", F.monotonically_increasing_id())).select("digest").distinct().count() == 4
    both = crash_digests(one.where("crash_id = 3"), one.where("crash_id = 3")).first().digest
    assert both != crash_digests(one.where("crash_id = 3"), one.limit(0)).first().digest != crash_digests(one.limit(0), one.where("crash_id = 3")).first().digest
    assert crash_digests(one.unionByName(one)).select("digest").collect() == crash_digests(one).select("digest").collect()


def test_few_conflicting_rows_are_picked_without_a_shuffle(spark, monkeypatch):
    """A crash may hold a large share of all unit rows, which one task would get if they were shuffled by crash."""
    made_up = [(1, 1, "FORD"), (1, 1, "KIA"), (1, 2, "FORD"), (1, 2, " ford"), (2, 1, None), (2, 1, "KIA"), (3, 1, "KIA"), (3, 1, "FORD")]
    units = spark.createDataFrame(made_up, "crash_id long, unit_nbr int, veh_make_id string").selectExpr("*", "'VAN' AS veh_body_styl_id", "0 AS tot_injry_cnt", "0 AS death_cnt")
    wanted = [(1, 1, "FORD"), (1, 1, "KIA"), (2, 1, None), (2, 1, "KIA")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = conflicting_unit_rows(units, units.where("crash_id < 3")).select("crash_id", "unit_nbr", "veh_make_id")
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        assert as_bag(rows.collect()) == as_bag(wanted)
        monkeypatch.setattr("crashlens.plans.facts.MOST_KEYS_SENT", 0)
        rows = conflicting_unit_rows(units, units.where("crash_id < 3")).select("crash_id", "unit_nbr", "veh_make_id")
        assert "Exchange hashpartitioning" in rows._jdf.queryExecution().executedPlan().toString()
        assert as_bag(rows.collect()) == as_bag(wanted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
