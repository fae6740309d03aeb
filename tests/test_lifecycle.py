"""The store kept current by the stream equals a plain store fed the same batches, and rewrites only touched buckets."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from scanlane.sources.buckets import TRIP_COLUMN, folders_by_bucket
from scanlane.sources.store import load_store
from scanlane.sources.versions import locations, read_version
from scanlane.streaming import lifecycle as L

from .plain_store import TABLES, PlainStore, rows_of
from .test_through_time import carts, paid, wanted_carts, wanted_payments


def test_batches_equal_a_plain_store(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    log = pq.read_table(f"{path}/api_requests.parquet")
    log = log.take(pc.sort_indices(log, sort_keys=[("received_at", "ascending"), ("request_id", "ascending")]))
    half = log.num_rows // 2
    syncs = log.filter(pc.equal(log["route"], "PUT /api/sessions/:id/items"))
    last = syncs.slice(syncs.num_rows - 1).set_column(0, "request_id", pa.array([10**9], pa.int64()))
    # The second file repeats requests of the first, and the third touches a single trip.
    parts = [log.slice(0, half), pa.concat_tables([log.slice(half), log.slice(0, 40)]), last]

    model = PlainStore({name: rows_of(path, name) for name in TABLES}, {}, every_write=False)
    root, out, checkpoint = (str(tmp_path / name) for name in ("store", "out", "checkpoint"))
    (tmp_path / "log").mkdir()
    versions, seen = [], set()
    for i, part in enumerate(parts):
        pq.write_table(part, tmp_path / "log" / f"api_requests-{i}.parquet")
        L.start_session_lifecycle(spark, f"{tmp_path}/log/api_requests*.parquet", path, root, "live", out, checkpoint).awaitTermination()
        versions.append(L.latest_version(spark, root, "live"))
        model.run([r for r in part.to_pylist() if r["request_id"] not in seen])
        seen |= set(part["request_id"].to_pylist())
    assert len(set(versions)) == 3

    got = {r.request_id: r.reason for r in L.read_outcomes(spark, out).where("kind <> 'session_open'").collect()}
    assert got == {i: reason for i, (route, reason, _) in model.outcomes.items() if route != "POST /api/sessions"}
    store = read_version(spark, root, versions[-1])
    status = {r.id: r.status for r in store.shop_sessions.collect()}
    assert {t["id"]: t["status"] for t in model.trips.values()}.items() <= status.items()
    assert carts(store.cart_lines) == wanted_carts(model)
    assert paid(store.payments) - paid(load_store(spark, path).payments) == wanted_payments(model)
    ids = [r.id for r in store.cart_lines.collect()]
    assert len(ids) == len(set(ids))

    # The last batch names one trip: one bucket of each table is new, all others stay where they were.
    before, after = (locations(spark, root, label, path) for label in versions[1:])
    for name in TRIP_COLUMN:
        old, new = folders_by_bucket(before[name]), folders_by_bucket(after[name])
        assert sum(new.get(b) != old.get(b) for b in range(L.BUCKETS)) <= 1
        assert len(new) > 20
