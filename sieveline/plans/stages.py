"""The three stages of the pipeline: bronze ingestion, the silver quality stage and gold modelling.

Each stage reads its inputs lazily, decides everything it must decide before
its first write, writes new run directories through ``LayerStore`` and marks
the run successful only at the end, so a failed or refused stage never
leaves a partial layer visible to readers.  Results are small DataFrames.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieveline.operators.checks import run_checks
from sieveline.operators.gate import APPROVED, DEFAULT_MAX_ERROR_RATE, publication_gate
from sieveline.operators.guards import GuardFailed, enforce, guards
from sieveline.operators.frames import union_all
from sieveline.operators.rules import (ANNOTATION_COLUMNS, annotate, quality_summary,
                                       split_valid_invalid)
from sieveline.plans import grocery as g
from sieveline.plans.buckets import BUCKETED, bucket_column, bucket_folders, in_buckets
from sieveline.plans.reconcile import validation_guards
from sieveline.plans.star import (DIM_PRODUCT, FACT_ORDER_ITEMS, FACT_ORDERS, GOLD_SOURCES,
                                  GOLD_TABLES, build_gold)
from sieveline.sources.csv_files import SourceUnavailable, preflight, strict_csv_scan
from sieveline.sources.landing import stamp
from sieveline.sources.store import (FAILED, LAYERS, SUCCESS, LayerStore, WriteOutcome, new_run_id,
                                     publish_layer, read_layer, require_apart, write_table)

BRONZE_COLUMNS = ("_ingested_at", "_source_file", "_batch_id")
QUARANTINE_COLUMNS = ("_quarantined_at", "_quarantine_dataset", "_quarantine_batch_id")
PUBLICATION_COLUMNS = ("_published_at", "_publication_status", "_publication_reason")
LINEAGE = "lineage"  # table of each gold run that names the files and runs behind its tables

Writer = Callable[[DataFrame, str, str], WriteOutcome]


class GateRejected(RuntimeError):
    """Silver publication refused; carries every decision and the quarantine outcomes."""

    def __init__(self, decisions: list[dict], quarantine: list[dict]):
        self.decisions = decisions
        self.quarantine = quarantine
        refused = [d["dataset"] for d in decisions if d["status"] != APPROVED]
        super().__init__(f"publication refused for {refused}")


class LayerWriteFailed(RuntimeError):
    """A layer stopped at a failed write; ``report`` lists completed, failed and untried tables."""

    def __init__(self, report: list[dict], cause: Exception):
        self.report = report
        super().__init__(f"layer write stopped, recovery required: {cause}")


def _guard_columns(frame: DataFrame, required: tuple[str, ...], added: tuple[str, ...],
                   where: str) -> None:
    cols = frame.columns
    if len(set(cols)) != len(cols):
        raise ValueError(f"{where}: duplicate column names")
    missing = [c for c in required if c not in cols]
    if missing:
        raise ValueError(f"{where}: missing columns {missing}")
    present = [c for c in added if c in cols]
    if present:
        raise ValueError(f"{where}: input already holds {present}")


# ---------------------------------------------------------------- bronze

def ingest_dataset(spark: SparkSession, dataset: str, path: str, schema: StructType,
                   store: LayerStore, batch_id: str, ingested_at: _dt.datetime,
                   null_value: str = "", writer: Writer | None = None) -> WriteOutcome:
    """One strict scan, lineage stamp and write of a dataset into the bronze run ``batch_id``."""
    frame = stamp(strict_csv_scan(spark, path, schema, null_value), F.lit(path), batch_id,
                  ingested_at)
    if writer is not None:
        return writer(frame, "bronze", dataset)
    return store.write(frame, "bronze", batch_id, dataset)


def bronze_stage(spark: SparkSession, sources: Mapping[str, tuple[str, StructType]],
                 store: LayerStore, batch_id: str | None = None, null_value: str = "",
                 writer: Writer | None = None) -> DataFrame:
    """Preflight every source, then ingest each under one batch id into a new bronze run.

    ``sources`` maps dataset to (CSV path, declared schema).  Rows are kept as
    read; lineage columns are appended.  Returns (dataset, row_count, batch_id).
    A store whose layer folders overlap each other or a source folder is refused before any write.
    """
    raw = sorted({path.rstrip("/").rpartition("/")[0] or "." for path, _ in sources.values()})
    layers = {layer: store.folder(layer) for layer in LAYERS}
    require_apart(spark, layers)
    for folder in raw:
        require_apart(spark, {"raw": folder, **layers})
    batch_id = batch_id or new_run_id()
    problems = {d: e for d, e in preflight(spark, sources, null_value).items() if e}
    if problems:
        raise SourceUnavailable(problems)
    instant = _dt.datetime.now(_dt.timezone.utc)
    rows = []
    try:
        for dataset, (path, schema) in sources.items():
            outcome = ingest_dataset(spark, dataset, path, schema, store, batch_id, instant,
                                     null_value, writer)
            rows.append((dataset, outcome.rows, batch_id))
    except BaseException:
        store.record_run("bronze", batch_id, FAILED)
        raise
    store.record_run("bronze", batch_id, SUCCESS, tables=list(sources))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, batch_id string")


# ---------------------------------------------------------------- silver

def quarantine_write(invalid: DataFrame, dataset: str, attempt_id: str, dest: str,
                     known_rows: int | None = None) -> dict:
    """Store invalid rows with quarantine columns; a dataset with none writes nothing.

    ``known_rows`` skips the emptiness probe when the caller already counted them.
    """
    if not str(dataset).strip() or not str(attempt_id).strip():
        raise ValueError("dataset and attempt id must not be blank")
    _guard_columns(invalid, ANNOTATION_COLUMNS, QUARANTINE_COLUMNS, f"quarantine {dataset}")
    empty = (known_rows == 0) if known_rows is not None else invalid.isEmpty()
    if empty:
        return {"dataset": dataset, "quarantined_rows": 0, "written": False, "path": None}
    frame = invalid.withColumns({
        "_quarantined_at": F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp"),
        "_quarantine_dataset": F.lit(dataset),
        "_quarantine_batch_id": F.lit(attempt_id)})
    out = write_table(frame, dest, dataset)
    return {"dataset": dataset, "quarantined_rows": out.rows, "written": out.rows > 0,
            "path": dest}


def gated_publish(valid: DataFrame, dataset: str, decision: Mapping, store: LayerStore,
                  run_id: str | None = None, published_at: _dt.datetime | None = None,
                  known_rows: int | None = None) -> dict:
    """Replace a silver table only for an APPROVED decision of the same dataset and non-empty rows.

    A refusal reads and writes nothing; the previous table stays as it was.  Without a ``run_id``
    the table is published by itself, at once; with one it is part of a run that the caller records.
    ``known_rows`` skips the emptiness probe when the caller already counted them.
    """
    if decision["dataset"] != dataset:
        raise ValueError(f"decision of {decision['dataset']!r} given for {dataset!r}")
    _guard_columns(valid, BRONZE_COLUMNS + ANNOTATION_COLUMNS, PUBLICATION_COLUMNS,
                   f"publish {dataset}")
    base = {"dataset": dataset, "status": decision["status"], "reason": decision["reason"]}
    if decision["status"] != APPROVED:
        return {**base, "row_count": 0, "written": False}
    empty = (known_rows == 0) if known_rows is not None else valid.isEmpty()
    if empty:
        return {**base, "row_count": 0, "written": False}
    frame = valid.withColumns({
        "_published_at": F.lit(published_at or _dt.datetime.now(_dt.timezone.utc))
        .cast("timestamp"),
        "_publication_status": F.lit(decision["status"]),
        "_publication_reason": F.lit(decision["reason"])})
    run = run_id or new_run_id()
    out = store.write(frame, "silver", run, dataset)
    if run_id is None:
        store.record_run("silver", run, SUCCESS, tables=[dataset])
    return {**base, "row_count": out.rows, "written": True}


@dataclass
class SilverResult:
    attempt_id: str
    decisions: list[dict]
    quarantine: list[dict]
    published: bool
    publications: list[dict] = field(default_factory=list)

    def rows(self, spark: SparkSession) -> DataFrame:
        q = {r["dataset"]: r["quarantined_rows"] for r in self.quarantine}
        return spark.createDataFrame(
            [(d["dataset"], d["status"], d["invalid_rows"], q.get(d["dataset"], 0),
              self.published) for d in self.decisions],
            "dataset string, gate_status string, invalid_rows bigint, quarantined_rows bigint, "
            "published boolean")


def decide(bronze: Mapping[str, DataFrame], checked_at: _dt.datetime,
           max_error_rate: float = DEFAULT_MAX_ERROR_RATE,
           ) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Annotated datasets, the 14 check results and the gate decisions, all lazy."""
    checks = run_checks(bronze, g.CHECKS, checked_at)
    annotated = {d: annotate(bronze[d], d, g.rules_for(d), checked_at) for d in g.DATASETS}
    summaries = union_all([quality_summary(annotated[d], d) for d in g.DATASETS])
    return annotated, checks, publication_gate(summaries, checks, max_error_rate)


def silver_stage(spark: SparkSession, bronze: Mapping[str, DataFrame], store: LayerStore,
                 attempt_id: str | None = None,
                 max_error_rate: float = DEFAULT_MAX_ERROR_RATE,
                 writer: Writer | None = None, raise_on_refusal: bool = False) -> SilverResult:
    """Decide all six gates first, quarantine invalid rows per attempt, publish only if all approve."""
    attempt_id = attempt_id or new_run_id()
    checked_at = _dt.datetime.now(_dt.timezone.utc)
    annotated, _, decisions_df = decide(bronze, checked_at, max_error_rate)
    decisions = [r.asDict() for r in decisions_df.collect()]  # one row per dataset
    order = {d: i for i, d in enumerate(g.DATASETS)}
    decisions.sort(key=lambda r: order.get(r["dataset"], len(order)))

    quarantine = []
    for d in decisions:
        invalid = split_valid_invalid(annotated[d["dataset"]])[1]
        quarantine.append(quarantine_write(
            invalid, d["dataset"], attempt_id,
            f"{store.folder('quarantine')}/{d['dataset']}/{attempt_id}", known_rows=d["invalid_rows"]))

    if any(d["status"] != APPROVED for d in decisions):
        store.record_run("silver", attempt_id, FAILED, "gate refused")
        result = SilverResult(attempt_id, decisions, quarantine, False)
        if raise_on_refusal:
            raise GateRejected(decisions, quarantine)
        return result

    published_at = _dt.datetime.now(_dt.timezone.utc)
    publications = []
    try:
        for d in decisions:
            valid = split_valid_invalid(annotated[d["dataset"]])[0]
            if writer is not None:
                frame = valid.withColumns({
                    "_published_at": F.lit(published_at).cast("timestamp"),
                    "_publication_status": F.lit(d["status"]),
                    "_publication_reason": F.lit(d["reason"])})
                out = writer(frame, "silver", d["dataset"])
                publications.append({"dataset": d["dataset"], "status": d["status"],
                                     "reason": d["reason"], "row_count": out.rows,
                                     "written": True})
            else:
                publications.append(gated_publish(valid, d["dataset"], d, store, attempt_id,
                                                  published_at, known_rows=d["valid_rows"]))
    except BaseException:
        store.record_run("silver", attempt_id, FAILED, "publication stopped")
        raise
    store.record_run("silver", attempt_id, SUCCESS, tables=[d["dataset"] for d in decisions])
    return SilverResult(attempt_id, decisions, quarantine, True, publications)


# ---------------------------------------------------------------- gold

def silver_inputs(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables without their metadata columns, as the gold builders take them."""
    drop = BRONZE_COLUMNS + ANNOTATION_COLUMNS + PUBLICATION_COLUMNS
    return {d: f.drop(*[c for c in drop if c in f.columns]) for d, f in silver.items()}


def gold_expected(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame | None]:
    """Source frames whose row counts the gold tables must preserve."""
    return {DIM_PRODUCT: silver[g.PRODUCTS],
            FACT_ORDER_ITEMS: silver[g.PRIOR].select("order_id").unionByName(
                silver[g.TRAIN].select("order_id")),
            FACT_ORDERS: silver[g.ORDERS]}


def table_lineage(silver: Mapping[str, DataFrame], silver_run: str | None, gold_run: str) -> DataFrame:
    """One row per gold table, dataset behind it, source file and bronze batch, with the rows from there.

    Datasets without bronze columns have rows whose file and batch are unknown.
    """
    def origin(frame: DataFrame, column: str) -> Column:
        return F.col(column) if column in frame.columns else F.lit(None).cast("string")

    tables = [F.struct(F.lit(t).alias("table_name"), F.lit(d).alias("dataset"))
              for t, datasets in GOLD_SOURCES.items() for d in datasets]
    sources = union_all([
        f.groupBy(F.element_at(F.split(origin(f, "_source_file"), "/"), -1).alias("source_file"),
                  origin(f, "_batch_id").alias("bronze_batch_id"))
        .agg(F.count(F.lit(1)).alias("source_rows")).withColumn("dataset", F.lit(d)) for d, f in silver.items()])
    behind = sources.sparkSession.range(1).select(F.inline(F.array(*tables)))
    return behind.join(sources, "dataset").select(
        "table_name", "dataset", "source_file", "source_rows", "bronze_batch_id",
        F.lit(silver_run).cast("string").alias("silver_run_id"), F.lit(gold_run).alias("gold_run_id"))


def gold_stage(spark: SparkSession, silver: Mapping[str, DataFrame], store: LayerStore,
               run_id: str | None = None, destinations: Mapping[str, str] | None = None,
               silver_run: str | None = None, buckets: int = 0) -> DataFrame:
    """Build the four gold tables, validate all of them, then write them in order.

    Every builder guard and reconciliation is evaluated in one job before the
    first write; any failure raises ``GuardFailed`` and writes nothing.  The
    joined basket lines feed three of the four tables and most guards, and are
    persisted for the stage (memory, spilling to disk; recomputed from lineage if
    an executor is lost).  If ``silver_run`` names the run that wrote ``silver``, the run
    also stores the lineage of its tables.  With ``buckets``, the facts and the user aggregate are stored
    in so many buckets by user, and ``refresh_gold`` writes only those that change.
    Returns (table_name, row_count).
    """
    run_id = run_id or new_run_id()
    inputs = silver_inputs(silver)
    held: list[DataFrame] = []

    def keep(frame: DataFrame) -> DataFrame:
        held.append(frame.persist(StorageLevel.MEMORY_AND_DISK))
        return held[-1]

    gold, builder_guards = build_gold(inputs, persist=keep)
    try:
        # Keys of the dimension, item fact and order fact are already guarded by
        # the builders; the reconciliation adds counts, totals and the user key.
        try:
            enforce(guards([builder_guards,
                            validation_guards(gold, gold_expected(inputs),
                                              keys_guarded=(DIM_PRODUCT, FACT_ORDER_ITEMS,
                                                            FACT_ORDERS))]))
        except GuardFailed as exc:
            store.record_run("gold", run_id, FAILED, str(exc))
            raise
        dests = {t: (destinations or {}).get(t) or store.path("gold", run_id, t)
                 for t in GOLD_TABLES}
        split = BUCKETED if buckets else ()
        report, done, error = publish_layer(
            spark, [(t, in_buckets(gold[t], buckets) if t in split else gold[t], dests[t]) for t in GOLD_TABLES],
            store.fmt, {t: [bucket_column(buckets)] for t in split})
        if error is not None:
            store.record_run("gold", run_id, FAILED, "layer write stopped")
            raise LayerWriteFailed([r.asDict() for r in report.collect()], error)
        if silver_run is not None:
            store.write(table_lineage(silver, silver_run, run_id), "gold", run_id, LINEAGE)
        store.record_run("gold", run_id, SUCCESS,
                         tables=GOLD_TABLES if silver_run is None else (*GOLD_TABLES, LINEAGE),
                         parts=bucket_folders(store, run_id, buckets) if buckets else None)
    finally:
        for frame in held:
            frame.unpersist()
    return spark.createDataFrame([(o.table, o.rows) for o in done],
                                 "table_name string, row_count bigint")


# ---------------------------------------------------------------- full run

def csv_sources(raw_dir: str, schemas: Mapping[str, StructType] | None = None
                ) -> dict[str, tuple[str, StructType]]:
    """The six CSV sources of a raw folder with their declared schemas."""
    schemas = schemas or g.TABLE_SCHEMAS
    return {d: (f"{raw_dir.rstrip('/')}/{g.CSV_FILES[d]}", schemas[d]) for d in g.DATASETS}


def full_run(spark: SparkSession, raw_dir: str, store: LayerStore, stage: str = "full",
             schemas: Mapping[str, StructType] | None = None, null_value: str = "",
             max_error_rate: float = DEFAULT_MAX_ERROR_RATE) -> tuple[DataFrame, dict]:
    """Raw CSV to gold, or one stage alone; a failed stage stops the later ones.

    Returns (stage, status, tables_written) rows and details of a failure
    (gate decisions and quarantine, or the partial-write report).
    """
    order = ("bronze", "silver", "gold")
    wanted = order if stage == "full" else (stage,)
    status = {s: ("NOT_RUN", 0) for s in order}
    details: dict = {}
    run_id = new_run_id()
    failed = False
    for s in order:
        if s not in wanted or failed:
            continue
        try:
            if s == "bronze":
                out = bronze_stage(spark, csv_sources(raw_dir, schemas), store, run_id,
                                   null_value)
                status[s] = ("SUCCESS", out.count())
            elif s == "silver":
                bronze = read_layer(store, "bronze", g.DATASETS)
                res = silver_stage(spark, bronze, store, run_id, max_error_rate)
                details["silver"] = {"decisions": res.decisions, "quarantine": res.quarantine}
                if not res.published:
                    status[s] = ("FAILED", 0)
                    failed = True
                else:
                    status[s] = ("SUCCESS", len(res.publications))
            else:
                silver_run = store.latest_run("silver", g.DATASETS)
                silver = read_layer(store, "silver", g.DATASETS, silver_run)
                out = gold_stage(spark, silver, store, run_id, silver_run=silver_run)
                status[s] = ("SUCCESS", out.count())
        except LayerWriteFailed as exc:
            details[s] = {"error": str(exc), "report": exc.report}
            status[s] = ("FAILED", sum(1 for r in exc.report if r["state"] == "COMPLETED"))
            failed = True
        except Exception as exc:  # report the failing stage and stop the later ones
            details[s] = {"error": f"{type(exc).__name__}: {exc}"}
            status[s] = ("FAILED", 0)
            failed = True
    rows = [(s, status[s][0], int(status[s][1])) for s in order]
    return (spark.createDataFrame(rows, "stage string, status string, tables_written int"),
            details)
