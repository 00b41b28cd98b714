import os

import pytest

from sieveline.operators.guards import GuardFailed
from sieveline.plans import grocery as g
from sieveline.plans.stages import (full_run, gold_stage,
                                    )
from sieveline.sources.manifest import compare_manifests, file_manifest
from sieveline.sources.store import LayerStore, publish_layer

HEADERS = {d: ",".join(f.name for f in g.TABLE_SCHEMAS[d].fields) for d in g.DATASETS}


def write_raw(folder, orders_rows=None):
    os.makedirs(folder, exist_ok=True)
    body = {
        g.ORDERS: orders_rows or ["1,1,prior,1,0,8,", "2,1,train,2,1,9,5.0", "3,1,test,3,2,10,6.0"],
        g.PRODUCTS: ['10,"Say ""Cheese"", Please",1,1'],
        g.AISLES: ["1,aisle"],
        g.DEPARTMENTS: ["1,department"],
        g.PRIOR: ["1,10,1,0"],
        g.TRAIN: ["2,10,1,1"],
    }
    for d, lines in body.items():
        with open(os.path.join(folder, g.CSV_FILES[d]), "w") as f:
            f.write("\n".join([HEADERS[d], *lines]) + "\n")
    return folder


def test_unmocked_csv_to_gold(spark, scratch, tmp_path):
    raw = write_raw(str(tmp_path / "raw"))
    before = file_manifest(spark, raw)
    before.write.parquet(f"{scratch}/before")
    store = LayerStore(spark, scratch)
    stages, details = full_run(spark, raw, store)
    assert {r["stage"]: (r["status"], r["tables_written"]) for r in stages.collect()} == \
        {"bronze": ("SUCCESS", 6), "silver": ("SUCCESS", 6), "gold": ("SUCCESS", 4)}
    counts = {t: store.read("gold", t).count() for t in
              ("gold_dim_product", "gold_fact_order_items", "gold_fact_orders",
               "gold_user_behavior")}
    assert counts == {"gold_dim_product": 1, "gold_fact_order_items": 2, "gold_fact_orders": 3,
                      "gold_user_behavior": 3}
    bronze = store.read("bronze", g.PRODUCTS).first()
    assert bronze["product_name"] == 'Say "Cheese", Please'
    assert bronze["_source_file"] == os.path.join(raw, "products.csv")
    changes = compare_manifests(spark.read.parquet(f"{scratch}/before"),
                                file_manifest(spark, raw)).collect()
    assert {r["change"] for r in changes} == {"UNCHANGED"} and len(changes) == 6


def test_refused_run_writes_only_quarantine(spark, scratch, tmp_path):
    raw = write_raw(str(tmp_path / "raw"), ["1,1,prior,1,9,8,", "2,1,train,2,9,9,5.0",
                                            "3,1,test,3,9,10,6.0"])
    store = LayerStore(spark, scratch)
    stages, details = full_run(spark, raw, store)
    got = {r["stage"]: r["status"] for r in stages.collect()}
    assert got == {"bronze": "SUCCESS", "silver": "FAILED", "gold": "NOT_RUN"}
    q = {r["dataset"]: r for r in details["silver"]["quarantine"]}
    assert q[g.ORDERS]["quarantined_rows"] == 3
    assert spark.read.parquet(q[g.ORDERS]["path"]).count() == 3
    assert store.latest_run("silver") is None


def test_missing_source_writes_nothing(spark, scratch, tmp_path):
    raw = write_raw(str(tmp_path / "raw"))
    os.remove(os.path.join(raw, g.CSV_FILES[g.TRAIN]))
    store = LayerStore(spark, scratch)
    stages, details = full_run(spark, raw, store, stage="bronze")
    assert stages.where("stage = 'bronze'").first()["status"] == "FAILED"
    assert "SourceUnavailable" in details["bronze"]["error"]
    assert store.latest_run("bronze") is None


def test_publish_layer_stops_at_failed_write(spark, scratch):
    df = spark.range(3)
    blocked = f"{scratch}/b"
    os.makedirs(scratch.replace("file:", ""), exist_ok=True)
    with open(blocked.replace("file:", ""), "w") as f:
        f.write("occupied\n")
    report, done, error = publish_layer(spark, [("a", df, f"{scratch}/a"), ("b", df, blocked),
                                                ("c", df, f"{scratch}/c")])
    assert [(r["table_name"], r["state"], r["recovery_required"]) for r in
            report.orderBy("position").collect()] == \
        [("a", "COMPLETED", True), ("b", "UNKNOWN", True), ("c", "NOT_ATTEMPTED", True)]
    assert error is not None and len(done) == 1


def test_gold_stage_refuses_dirty_input_and_writes_nothing(spark, scratch):
    s = {d: spark.createDataFrame([], g.TABLE_SCHEMAS[d]) for d in g.DATASETS}
    s[g.PRIOR] = spark.createDataFrame([(1, 1, 1, 0), (1, 1, 1, 0)], g.TABLE_SCHEMAS[g.PRIOR])
    store = LayerStore(spark, scratch)
    with pytest.raises(GuardFailed):
        gold_stage(spark, s, store)
    assert store.latest_run("gold") is None


def test_single_stage_runs_alone(spark, scratch, tmp_path):
    raw = write_raw(str(tmp_path / "raw"))
    store = LayerStore(spark, scratch)
    full_run(spark, raw, store)
    first = store.latest_run("gold")
    stages, _ = full_run(spark, raw, store, stage="gold")
    got = {r["stage"]: (r["status"], r["tables_written"]) for r in stages.collect()}
    assert got == {"bronze": ("NOT_RUN", 0), "silver": ("NOT_RUN", 0), "gold": ("SUCCESS", 4)}
    second = store.latest_run("gold")
    assert second != first
    for t in ("gold_dim_product", "gold_fact_order_items", "gold_fact_orders",
              "gold_user_behavior"):
        a, b = store.read("gold", t, first), store.read("gold", t, second)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
