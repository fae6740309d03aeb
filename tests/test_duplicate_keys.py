"""Key values are counted in more tasks the more rows a table has, so that no task holds a large share of them."""

from __future__ import annotations

from scanlane.operators import quality

from .tiny import build_store


def test_values_are_dealt_out_by_table_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 10, raising=False)
    store = build_store(spark)
    alerts = store.alerts.limit(1).crossJoin(spark.range(95).select("id").withColumnRenamed("id", "n"))
    # Ids 1000 to 1094, and one of them four times.
    alerts = alerts.withColumn("id", alerts["n"] + 1000).select(*store.alerts.columns)
    again = alerts.where("id = 1007")
    store = store.replace(alerts=alerts.unionByName(again).unionByName(again).unionByName(again))
    found = quality.duplicate_keys(store)
    assert [r.occurrences for r in found.where("key_name = 'alerts.id' AND key_value = '1007'").collect()] == [4]
    assert found.where("key_name = 'alerts.id'").count() == 1
    assert found.where("key_name = 'alerts.id'").rdd.getNumPartitions() >= 10
