"""The distribution-centre stock pipeline, composed from the operators.

* history load: legacy extract -> retention -> status rank -> one row per
  cleaned key -> enrichment -> hash -> replace the fact;
* incremental load: one feed batch -> gates -> enrichment -> hash -> type-1 merge;
* catch-up: every pending batch of the process log, folded in one plan, then
  the affected partitions rewritten, one audit row per applied batch and the
  daily counts upserted.

The pure plan builders (``history_rows``, ``stage_batches``, ``catch_up_fold``)
return lazy DataFrames; :class:`StockPipeline` owns the stored tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import datetime_literal, safe_compact_date
from tidemark.operators.backlog import audit_rows, now_utc, pending_batches
from tidemark.operators.conform import (
    FEED_KEY,
    conform_feed,
    conform_legacy,
    enrich,
    finalize,
    legacy_key_columns,
    stamp_audit,
)
from tidemark.operators.dedup import dedup_by_priority
from tidemark.operators.filters import legacy_retention_filter, quality_gate, retention_filter
from tidemark.operators.lookups import checked_broadcast, join_status_rank
from tidemark.operators.merge import DATA_DATETIME, KEY_BROADCAST_MAX_ROWS, ORDER, BatchFold, merge_batch
from tidemark.operators.sinks import assert_required, enforce_not_null
from tidemark.schema import DAILY_COUNTS, PROCESS_DEPS, PROCESS_LOG, STOCK_FACT
from tidemark.sources.store import FactStore, KeyedTable, LogTable, Workspace
from tidemark.sources.tables import StockInputs, read_stock_inputs, scan_batch

# Load clock and reporting date of the stock jobs.
AS_OF = dt.datetime(2027, 1, 1)
# Principal of the hourly loads.
PRINCIPAL = "svc_stock_loader"
# Principal and source system of the history load.
HISTORY_PRINCIPAL = "svc_stock_history"
LEGACY_SOURCE = "LEGACY_EXTRACT"
# Process name the fact logs its batches under.
FACT_PROCESS = "stock_fact"

# Raw legacy columns used to break ties between equally ranked rows, in order.
LEGACY_TIE_BREAK = (
    "ZDC_ID", "ZSKU", "ZSTATUS", "ZPARNA", "ZPARTYP", "ZLOCKCODE", "ZASN", "ZPO", "ZMERGRP", "ZMERTYP",
    "ZIDX", "ZFLAGS", "ZLASPITIME", "ZEXPDAT", "ZUPDTIME", "ZQTY", "ZORGQTY", "ZPICKQTY", "ZALLOCQTY",
    "ZCASEWEIG", "ZCASEHEIG", "ZCASEWID", "ZCASELEN", "INGEST_DATE",
)


# ---- history load -----------------------------------------------------------------
def legacy_candidates(inputs: StockInputs, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Legacy rows inside retention with a listed status, plus their cleaned key
    and ``_UPD_DAY`` (safe-parsed update day)."""
    rows = legacy_retention_filter(inputs.legacy, "ZUPDTIME", as_of)
    rows = join_status_rank(rows, inputs.status_rank, "ZSTATUS")
    return rows.select(
        "*",
        *[c.alias(f"_K_{n}") for c, n in zip(legacy_key_columns(), STOCK_FACT.keys)],
        safe_compact_date("ZUPDTIME").alias("_UPD_DAY"),
    )


def legacy_winners(inputs: StockInputs, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One legacy row per cleaned key: highest status code, then latest update
    day; remaining ties go to the smallest raw row, so the choice is repeatable."""
    rows = legacy_candidates(inputs, as_of)
    keys = [f"_K_{n}" for n in STOCK_FACT.sort_keys]
    order = [F.col("STATUS_CODE").desc(), F.col("_UPD_DAY").desc()] + [
        F.col(c).asc_nulls_first() for c in LEGACY_TIE_BREAK
    ]
    return dedup_by_priority(rows, keys, order)


def history_rows(inputs: StockInputs, as_of: dt.datetime = AS_OF, principal: str = HISTORY_PRINCIPAL,
                 source_system: str = LEGACY_SOURCE) -> DataFrame:
    """The history load's fact rows (lazy)."""
    winners = legacy_winners(inputs, as_of)
    rows = conform_legacy(winners, source_system)
    rows = enrich(rows, inputs.site_dim, inputs.item_dim, inputs.calendar, inputs.clock)
    rows = stamp_audit(rows, -1, principal, as_of, source_system)
    return finalize(rows)


# ---- feed staging -----------------------------------------------------------------
def gate_feed(feed: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Quality gate and retention on feed rows."""
    return retention_filter(quality_gate(feed), "UPDATETIME", as_of)


def stage_feed(rows: DataFrame, inputs: StockInputs, principal: str | None, as_of: dt.datetime,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform, enrich, stamp and hash gated feed rows; BATCH_ID is the row's batch."""
    conf = conform_feed(rows, keep)
    conf = enrich(conf, inputs.site_dim, inputs.item_dim, inputs.calendar, inputs.clock)
    conf = stamp_audit(conf, F.col("_FEED_BATCH_ID"), principal, as_of)
    return finalize(conf, keep=keep)


def latest_per_batch_key(rows: DataFrame) -> DataFrame:
    """Opt-in reduction of gated feed rows to the latest row per batch and
    cleaned key: latest file datetime, then latest ingest time, NULLs last."""
    keys = [F.col("BATCH_ID"), *[expr() for expr in FEED_KEY.values()]]
    return dedup_by_priority(
        rows, keys, [F.col("SOURCE_FILEDATE").desc_nulls_last(), F.col("INGEST_DATE").desc_nulls_last()]
    )


def landed_rows(inputs: StockInputs, pending: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Feed rows of the (BATCH_ID, DATA_DATETIME) pairs that pass the gates, with their apply position."""
    p = pending.select(
        F.col("BATCH_ID").alias("_P_BATCH"),
        F.col("DATA_DATETIME").alias(DATA_DATETIME),
        F.col("APPLY_ORDER").alias(ORDER),
    )
    rows = inputs.feed.join(
        checked_broadcast(p),
        (F.col("BATCH_ID") == F.col("_P_BATCH")) & (F.col("SOURCE_FILEDATE") == F.col(DATA_DATETIME)),
        "inner",
    )
    return gate_feed(rows, as_of)


def feed_keys(rows: DataFrame) -> DataFrame:
    """The distinct business keys of raw feed rows."""
    return rows.select(*[expr().alias(name) for name, expr in FEED_KEY.items()]).distinct()


def stage_batches(inputs: StockInputs, pending: DataFrame, principal: str | None = PRINCIPAL,
                  as_of: dt.datetime = AS_OF, dedup_latest: bool = False, only_keys: DataFrame | None = None) -> DataFrame:
    """Fact-shaped rows of every pending (BATCH_ID, DATA_DATETIME) pair, with
    their apply position ``_APPLY_ORDER`` and ``_DATA_DATETIME``.

    The hourly load does not deduplicate; ``dedup_latest`` keeps only the latest
    row per batch and key first. With ``only_keys`` other business keys are left
    out before the lookups."""
    gated = landed_rows(inputs, pending, as_of)
    if only_keys is not None:
        wanted = only_keys.select(*[F.col(name).alias(f"_K_{name}") for name in FEED_KEY])
        gated = gated.join(wanted, [expr() == F.col(f"_K_{name}") for name, expr in FEED_KEY.items()], "left_semi")
    if dedup_latest:
        gated = latest_per_batch_key(gated)
    return stage_feed(gated, inputs, principal, as_of, keep=(ORDER, DATA_DATETIME))


def batch_rows(inputs: StockInputs, batch_id: int, file_date: dt.datetime,
               principal: str | None = PRINCIPAL, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Fact-shaped rows of one landed batch."""
    rows = gate_feed(scan_batch(inputs.feed, batch_id, file_date), as_of)
    return stage_feed(rows, inputs, principal, as_of)


# ---- catch-up ---------------------------------------------------------------------
def catch_up_fold(base: DataFrame, staged: DataFrame) -> BatchFold:
    """Fold all staged batches onto ``base``, stopping before a failing batch.

    The staged rows are checkpointed first (to ``spark.checkpoint.dir``), so the
    enrichment runs once and a lost executor does not recompute it.
    """
    return BatchFold(base, staged.checkpoint(eager=True), STOCK_FACT, stop_at_conflict=True)


# Steps of a run: 'staged' with the table version it was built on and its drafted
# version, then 'done', or 'void' if the table was replaced in between.
RUN_STATES = T.StructType(
    [
        T.StructField("RUN", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("BASE", T.LongType()),
        T.StructField("DRAFT", T.StringType()),
    ]
)
# Batches that each run applied to the fact or took back out of it.
APPLIED = T.StructType(
    [
        T.StructField("RUN", T.StringType()),
        T.StructField("BATCH_ID", T.LongType()),
        T.StructField("DATA_DATETIME", T.TimestampNTZType()),
        T.StructField("WITHDRAWN", T.BooleanType()),
    ]
)
# Cause of the table version that a history load publishes.
RELOAD = "reload"
# What identifies a row of the process log.
LOG_KEY = ["PROCESS", "BATCH_ID", "DATA_DATETIME", "STARTED_AT"]
# Inserts and updates of the fact, by the micro-batch that applied them.
CHANGES = T.StructType(
    [
        T.StructField("BATCH_ID", T.LongType()),
        T.StructField("SOURCE_FILEDATE", T.TimestampNTZType()),
        *(STOCK_FACT.struct(with_comments=False)[key] for key in STOCK_FACT.keys),
        T.StructField("ACTION", T.StringType()),
        T.StructField("HASH_HEX", T.StringType()),
        T.StructField("EPOCH_ID", T.LongType()),
    ]
)


@dataclass
class Backlog:
    """Pending batches folded onto the stored fact, before anything is stored."""

    pending: DataFrame
    fold: BatchFold
    started: dt.datetime

    @property
    def applied(self) -> DataFrame:
        """The batches before the first one that fails to merge."""
        failed = self.fold.failed_order
        return self.pending if failed is None else self.pending.where(F.col("APPLY_ORDER") < failed)


@dataclass
class CatchUpReport:
    applied: int
    failed_batch: tuple[int, dt.datetime] | None


class StockPipeline:
    """Owns the stored fact, the process log, the configuration and the counts."""

    def __init__(self, spark: SparkSession, inputs: StockInputs, workspace: Workspace,
                 as_of: dt.datetime = AS_OF, principal: str | None = PRINCIPAL):
        self.spark = spark
        self.inputs = inputs
        self.ws = workspace
        self.as_of = as_of
        self.principal = principal
        self.fact = FactStore(spark, workspace.path("stock_fact"), STOCK_FACT, count_by="SOURCE_UPDATED_DATE")
        self.tracker = LogTable(spark, workspace.path("process_log"), PROCESS_LOG)
        self.config = LogTable(spark, workspace.path("process_deps"), PROCESS_DEPS)
        self.runs = LogTable(spark, workspace.path("run_states"), RUN_STATES)
        self.applied = LogTable(spark, workspace.path("applied_batches"), APPLIED)
        self.changes = LogTable(spark, workspace.path("stream_changes"), CHANGES)
        self.counts = KeyedTable(spark, workspace.path("daily_counts"), DAILY_COUNTS,
                                 ["TABLE_NAME", "DAY_DATE"], workspace)

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str = "stock", **kw) -> "StockPipeline":
        """A pipeline over the inputs under ``root`` with control tables copied
        into a fresh workspace (the given tables are never written)."""
        p = cls(spark, read_stock_inputs(spark, root), Workspace(spark, name), **kw)
        p.tracker.append(p.inputs.process_log)
        p.config.append(p.inputs.process_deps)
        return p

    # writes ----------------------------------------------------------------------
    def load_history(self) -> None:
        """Replace the fact with the history load, after it is fully written.

        Whatever a stopped run has staged is void from then on: it was built on
        a version of the table that is no longer current."""
        rows = enforce_not_null(history_rows(self.inputs, self.as_of), STOCK_FACT.required)
        self.fact.replace(rows, RELOAD)
        self._store_counts()

    def load_batch(self, batch_id: int, file_date: dt.datetime) -> None:
        """Merge one batch, log it and recount; a conflict or a NULL required
        value fails before any write."""
        self.finish_stopped_runs()
        started = now_utc()
        source = batch_rows(self.inputs, batch_id, file_date, self.principal, self.as_of)
        source = source.checkpoint(eager=True)
        assert_required(source, STOCK_FACT.required)
        fold = merge_batch(self.stored_for(source), source)
        pair = self.spark.range(1).select(F.lit(batch_id).alias("BATCH_ID"), datetime_literal(file_date).alias("DATA_DATETIME"))
        self.apply_run(uuid.uuid4().hex, fold, audit_rows(pair, FACT_PROCESS, started, now_utc()))

    def stored_for(self, staged: DataFrame) -> DataFrame:
        """The part of the stored fact that staged rows can meet."""
        keys = staged.select(*STOCK_FACT.keys).distinct()
        return self.fact.holding(checked_broadcast(keys, KEY_BROADCAST_MAX_ROWS))

    def fold_onto_stored(self, staged: DataFrame, stop_at_conflict: bool) -> BatchFold:
        """Fold materialized staged rows onto the part of the stored fact they can meet.

        Their distinct keys are found once, for that part and for the fold."""
        keys = staged.select(*STOCK_FACT.keys).distinct().checkpoint(eager=True)
        stored = self.fact.holding(checked_broadcast(keys, KEY_BROADCAST_MAX_ROWS))
        return BatchFold(stored, staged, STOCK_FACT, stop_at_conflict, staged_keys=keys)

    def apply_run(self, run: str, fold: BatchFold, audit: DataFrame, changes: DataFrame | None = None) -> None:
        """Store a run's results so that a stop at any point loses and repeats nothing.

        A new version of the touched days, the log rows and the change rows are
        written beside the live tables first. Once the run is marked as staged,
        readers are switched to them by steps that can be repeated.
        """
        self._stage_fold(run, fold, audit, changes)
        self.finish(run)

    def _stage_fold(self, run: str, fold: BatchFold, audit: DataFrame, changes: DataFrame | None = None) -> None:
        rows, days = self._touched_days(fold)
        pairs = audit.select("BATCH_ID", "DATA_DATETIME", F.lit(False).alias("WITHDRAWN"))
        self.stage_run(run, rows, days, audit, pairs, changes)

    def stage_run(self, run: str, rows: DataFrame, days: list[dt.date], audit: DataFrame, pairs: DataFrame,
                  changes: DataFrame | None = None) -> None:
        """Write everything a run will store, without showing any of it.

        ``rows`` is the full new content of ``days``, ``audit`` the rows to log,
        and ``pairs`` the batches that the run adds to the fact or withdraws."""
        base = self.fact.versions.current().number
        draft = self.fact.draft(enforce_not_null(rows, STOCK_FACT.required), days)
        for name, part in {"audit": audit, "changes": changes}.items():
            if part is not None:
                part.write.mode("overwrite").parquet(self._run_path(run, name))
        self.applied.append(pairs.withColumn("RUN", F.lit(run)))
        self._mark(run, "staged", base, draft)

    def finish_stopped_runs(self) -> None:
        """Complete runs that were staged but stopped before their end, unless the
        fact has been replaced since."""
        states = self.runs.read().groupBy("RUN").agg(F.collect_set("STATE").alias("STATES"))
        for row in states.where(~F.arrays_overlap("STATES", F.array(F.lit("done"), F.lit("void")))).collect():
            self.finish(row["RUN"])

    def has_run(self, prefix: str) -> bool:
        """Whether a run of this name prefix was staged and is not void."""
        states = self.runs.read().where(F.col("RUN").startswith(prefix))
        void = states.where("STATE = 'void'").select("RUN")
        return not states.join(void, "RUN", "left_anti").isEmpty()

    def _run_path(self, run: str, name: str) -> str:
        return self.ws.path("runs", run, name)

    def _mark(self, run: str, state: str, base: int | None = None, draft: str | None = None) -> None:
        values = {"RUN": run, "STATE": state, "BASE": base, "DRAFT": draft}
        self.runs.append(self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()]))

    def store_days(self, run: str) -> bool:
        """Switch the fact to a staged run's version, the first step of finishing it.

        False if the fact has moved on from the version that the run was built on."""
        staged = self.runs.read().where((F.col("RUN") == run) & (F.col("STATE") == "staged")).first()
        current = self.fact.versions.current()
        if current.cause == run:
            return True
        if current.number != staged["BASE"]:
            return False
        self.fact.publish(staged["DRAFT"], run)
        return True

    def finish(self, run: str) -> bool:
        """Show a staged run's results and log its batches; False if it is void."""
        if not self.store_days(run):
            self._mark(run, "void")
            return False
        audit = self.spark.read.schema(PROCESS_LOG).parquet(self._run_path(run, "audit"))
        logged = self.tracker.read().select(*LOG_KEY).alias("logged")
        same = F.lit(True)
        for name in LOG_KEY:
            same &= F.col(f"new.{name}").eqNullSafe(F.col(f"logged.{name}"))
        self.tracker.append(audit.alias("new").join(logged, same, "left_anti").select(*PROCESS_LOG.names))
        changes = LogTable(self.spark, self._run_path(run, "changes"), CHANGES)
        if changes.exists():
            overwrite = changes.read().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            overwrite.partitionBy("EPOCH_ID").parquet(self.changes.path)
        self._store_counts()
        self._mark(run, "done")
        return True

    def _store_counts(self) -> None:
        counts = self.fact.day_counts().withColumn("TABLE_NAME", F.lit(FACT_PROCESS))
        self.counts.replace_where("TABLE_NAME", FACT_PROCESS, counts)

    def _touched_days(self, fold: BatchFold) -> tuple[DataFrame, list[dt.date]]:
        """The partition days that hold an inserted or overwritten row, with
        their full new content.

        The new state of the rows in the fold is checkpointed once; the rest of each
        touched day comes from a partition-pruned scan of the stored table. The fold
        was given whole days (:meth:`fold_onto_stored`), so if all their rows take part,
        only the other days have a rest.
        """
        day = F.to_date(F.col(STOCK_FACT.partition_source))
        touched = fold.touched.checkpoint(eager=True)
        states = touched.groupBy(day.alias("DAY")).agg(F.max("_CHANGED").alias("CHANGED"), F.min("_BASE_ORDER").alias("FIRST")).collect()
        days = [row["DAY"] for row in states if row["CHANGED"]]
        if fold.takes_all:
            untouched = self.fact.of_days([row["DAY"] for row in states if row["CHANGED"] and row["FIRST"] > 0])
        else:
            untouched = self.fact.of_days(days).join(fold.staged_keys, STOCK_FACT.keys, "left_anti")
        return untouched.unionByName(touched.where(day.isin(days)).select(*STOCK_FACT.names)), days

    def pending(self, start_after: int | None = None) -> DataFrame:
        return pending_batches(self.tracker.read(), self.config.read(), FACT_PROCESS, start_after)

    def catch_up(self, start_after: int | None = None) -> CatchUpReport:
        """Apply every pending batch in order (stopping before a failing one),
        write the affected partitions, then log the applied batches and recount
        the days. A run that stopped midway is finished first.

        ``start_after`` replaces the logged watermark, for example to reload
        the batches a history reload wiped out."""
        run, report = self.stage_catch_up(start_after)
        if not self.finish(run):
            raise RuntimeError("the fact was replaced while the catch-up ran; run it again")
        return report

    def fold_backlog(self, start_after: int | None = None) -> Backlog:
        """The pending batches and what they change, with nothing stored yet."""
        self.finish_stopped_runs()
        started = now_utc()
        pending = self.pending(start_after).checkpoint(eager=True)
        staged = stage_batches(self.inputs, pending, self.principal, self.as_of).checkpoint(eager=True)
        fold = self.fold_onto_stored(staged, stop_at_conflict=True)
        assert_required(fold.staged, STOCK_FACT.required)
        return Backlog(pending, fold, started)

    def stage_backlog(self, backlog: Backlog) -> str:
        """Stage the run that applies a backlog; returns its name for :meth:`finish`."""
        run = uuid.uuid4().hex
        self._stage_fold(run, backlog.fold, audit_rows(backlog.applied, FACT_PROCESS, backlog.started, now_utc()))
        return run

    def stage_catch_up(self, start_after: int | None = None) -> tuple[str, CatchUpReport]:
        """Everything of :meth:`catch_up` up to its staged results; returns the run's name too."""
        backlog = self.fold_backlog(start_after)
        run = self.stage_backlog(backlog)
        failed_pair = None
        if backlog.fold.failed_order is not None:
            r = backlog.pending.where(F.col("APPLY_ORDER") == backlog.fold.failed_order).first()
            failed_pair = (r["BATCH_ID"], r["DATA_DATETIME"])
        return run, CatchUpReport(backlog.applied.count(), failed_pair)


# ---- lazy state shared by the reports ----------------------------------------------
def catch_up_state(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                   principal: str | None = PRINCIPAL, cut_after_batch: int | None = None) -> BatchFold:
    """The catch-up on top of the history load as a lazy fold (nothing stored).

    ``cut_after_batch`` keeps only pending pairs with a batch id at or below it.
    """
    inputs = read_stock_inputs(spark, root)
    pending = pending_batches(inputs.process_log, inputs.process_deps, FACT_PROCESS)
    if cut_after_batch is not None:
        pending = pending.where(F.col("BATCH_ID") <= F.lit(cut_after_batch))
    base = history_rows(inputs, as_of).checkpoint(eager=True)
    staged = stage_batches(inputs, pending, principal, as_of)
    return catch_up_fold(base, staged)


CATCH_UP_INPUTS = ("stock_feed", "stock_legacy", "process_log", "process_deps", "item_dim", "site_dim", "calendar_dim",
                   "clock_dim", "status_rank")
_FOLDS: dict[tuple, BatchFold | DataFrame] = {}


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Names, sizes and times of the input files, from their listing alone."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in CATCH_UP_INPUTS]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("FILE"))
    return tuple(files.agg(F.count("*"), F.bit_xor("FILE")).first())


def shared_catch_up(spark: SparkSession, root: str, cut_after_batch: int | None = None) -> BatchFold:
    """:func:`catch_up_state`, kept for further reports of the session until an
    input file changes."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), cut_after_batch, _input_state(spark, root))
    if key not in _FOLDS:
        _FOLDS[key] = catch_up_state(spark, root, cut_after_batch=cut_after_batch)
    return _FOLDS[key]


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The caught-up fact, kept like :func:`shared_catch_up`."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), "fact", _input_state(spark, root))
    if key not in _FOLDS:
        _FOLDS[key] = shared_catch_up(spark, root).fact.checkpoint(eager=True)
    return _FOLDS[key]
