"""Type-1 upserts: one batch or a whole ordered backlog in one plan.

Semantics, per business key, batch by batch in apply order:

* a source row whose key is not stored is inserted (all its copies);
* a source row matching stored rows overwrites every tracked, hash and mutable
  audit column of each matched row whose hash differs; insert-only columns are
  kept; an equal hash changes nothing (not even the batch id);
* a stored row matched by two or more source rows of one batch makes that
  batch's merge fail; nothing is ever deleted.

:class:`BatchFold` evaluates this for many batches at once, without a loop.
After its first batch a key meets at most one source row per batch (more is a
conflict), and every stored copy of the key holds the previous row's hash, so a
source row changes the table exactly when its hash differs from the previous
source row's (the first one is compared with each stored copy). The final
state of a copy is the last such changing row. One shuffle and one sort by the
business key give all of this.

Few staged keys are broadcast, and only their stored rows go through that shuffle.
With many, finding those rows would shuffle the stored table by itself, and leaving
them out of the rest once more. So then all its rows take part in the one shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lookups import checked_broadcast, small_enough
from tidemark.schema import STOCK_FACT, TableSpec

# Position of a source batch in apply order (0 = the stored table).
ORDER = "_APPLY_ORDER"
# File datetime of a source batch, kept next to ORDER.
DATA_DATETIME = "_DATA_DATETIME"
# Most distinct staged keys broadcast to find their stored rows, some 50 MB of
# them; past this the stored table is shuffled on the key.
KEY_BROADCAST_MAX_ROWS = 500_000


class MergeConflictError(RuntimeError):
    """A stored row is matched by several source rows of one batch."""


def _payload(spec: TableSpec, extra: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in (*spec.overwritten, *extra)])


class BatchFold:
    """Apply ordered source batches to a stored table.

    ``base`` is the stored table (the spec's columns). ``staged`` holds
    conformed source rows with the spec's columns, :data:`ORDER` (1, 2, ...)
    and :data:`DATA_DATETIME`. With ``stop_at_conflict`` the fold applies the
    batches before the first conflicting one (as a run that stops at a failing
    batch); otherwise a conflict raises :class:`MergeConflictError`. ``staged_keys``
    are the distinct keys of ``staged``, if the caller has them already.
    """

    def __init__(self, base: DataFrame, staged: DataFrame, spec: TableSpec = STOCK_FACT,
                 stop_at_conflict: bool = True, materialize: bool = True, staged_keys: DataFrame | None = None):
        self.spec = spec
        self.keys = spec.keys
        self.base = base.select(*spec.names)
        self.all_staged = staged
        self.stop_at_conflict = stop_at_conflict
        self.materialize = materialize
        self._given_keys = staged_keys

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a reused intermediate (reliable checkpoint) when enabled."""
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def all_staged_keys(self) -> DataFrame:
        """Distinct staged keys."""
        if self._given_keys is not None:
            return self._given_keys
        return self.all_staged.select(*self.keys).distinct()

    @cached_property
    def takes_all(self) -> bool:
        """Whether every stored row takes part, as the staged keys are too many to broadcast."""
        return not small_enough(self.all_staged_keys, KEY_BROADCAST_MAX_ROWS)

    @cached_property
    def stored_hits(self) -> DataFrame:
        """The stored rows that the fold reads: those whose key is staged, taken
        with one scan of the stored table, or all of them (:attr:`takes_all`)."""
        if self.takes_all:
            return self.base
        return self._keep(self.base.join(F.broadcast(self.all_staged_keys), self.keys, "left_semi"))

    # ---- conflicts ----------------------------------------------------------------
    @cached_property
    def first_order(self) -> DataFrame:
        """Per key that a batch repeats: 0 when stored, else the first batch that stages it."""
        orders = self.stored_hits.select(*self.keys, F.lit(0).alias(ORDER)).unionByName(
            self.all_staged.select(*self.keys, ORDER)
        )
        repeated = checked_broadcast(self.repeated.select(*self.keys).distinct(), KEY_BROADCAST_MAX_ROWS)
        return orders.join(repeated, self.keys, "left_semi").groupBy(*self.keys).agg(F.min(ORDER).alias("_BASE_ORDER"))

    @cached_property
    def repeated(self) -> DataFrame:
        """(batch, key) pairs with two or more staged rows."""
        per_batch = self.all_staged.groupBy(*self.keys, ORDER, "BATCH_ID", DATA_DATETIME).agg(
            F.count(F.lit(1)).alias("SOURCE_ROWS")
        )
        return self._keep(per_batch.where("SOURCE_ROWS >= 2"))

    @cached_property
    def conflicts(self) -> DataFrame:
        """(batch, key) pairs where a key that already exists (stored, or staged
        by an earlier batch) is carried by two or more rows of the batch."""
        joined = self.repeated.join(self.first_order, self.keys)
        return joined.where(F.col(ORDER) > F.col("_BASE_ORDER")).drop("_BASE_ORDER")

    @cached_property
    def failed_order(self) -> int | None:
        """Apply position of the first batch whose merge fails, or None."""
        return self.conflicts.agg(F.min(ORDER)).first()[0]

    @cached_property
    def staged(self) -> DataFrame:
        """The staged rows of the batches that get applied."""
        f = self.failed_order
        if f is None:
            return self.all_staged
        if not self.stop_at_conflict:
            raise MergeConflictError(
                f"batch at apply position {f} matches a stored row with several source rows"
            )
        return self.all_staged.where(F.col(ORDER) < F.lit(f))

    # ---- fold ---------------------------------------------------------------------
    @cached_property
    def staged_keys(self) -> DataFrame:
        """Distinct keys of the applied batches, for joins with the stored table."""
        keys = self.all_staged_keys if self.failed_order is None else self.staged.select(*self.keys).distinct()
        return keys if self.takes_all else F.broadcast(keys)

    @cached_property
    def untouched(self) -> DataFrame:
        """Stored rows that take no part in the fold."""
        if self.takes_all:
            return self.base.where(F.lit(False))
        return self.base.join(self.staged_keys, self.keys, "left_anti")

    @cached_property
    def keyed(self) -> DataFrame:
        """The stored rows that take part and all applied staged rows, in the order
        they reach their key.

        Adds the key's base position ``_BASE_ORDER`` (0 = stored, else its insert
        batch); ``_FIRST_UPDATE`` for the first row after the base; and ``_CHG`` for a
        later one whose hash differs from the source row before it."""
        stored = self.stored_hits
        if self.failed_order is not None and not self.takes_all:
            stored = stored.join(self.staged_keys, self.keys, "left_semi")
        stored = stored.select(
            *self.spec.names, F.lit(0).alias(ORDER), F.lit(None).cast("timestamp_ntz").alias(DATA_DATETIME)
        )
        rows = stored.unionByName(self.staged.select(*self.spec.names, ORDER, DATA_DATETIME))
        h = self.spec.hash_col
        w = Window.partitionBy(*self.spec.sort_keys).orderBy(ORDER)
        base, before = F.col("_BASE_ORDER"), F.col("_ORDER_BEFORE")
        return (
            rows.withColumns({
                "_BASE_ORDER": F.first(ORDER).over(w), "_ORDER_BEFORE": F.lag(ORDER).over(w), "_HASH_BEFORE": F.lag(h).over(w),
            })
            .withColumn("_FIRST_UPDATE", (F.col(ORDER) > base) & (before == base))
            .withColumn("_CHG", (F.col(ORDER) > base) & (before > base) & (F.col(h) != F.col("_HASH_BEFORE")))
            .drop("_ORDER_BEFORE", "_HASH_BEFORE")
        )

    @cached_property
    def base_rows(self) -> DataFrame:
        """Rows a key starts from: its stored copies, or the copies its first batch inserts."""
        return self.keyed.where(F.col(ORDER) == F.col("_BASE_ORDER")).drop("_FIRST_UPDATE", "_CHG")

    @cached_property
    def updates(self) -> DataFrame:
        """Source rows after a key's base, one per batch."""
        return self.keyed.where(F.col(ORDER) > F.col("_BASE_ORDER"))

    @cached_property
    def touched(self) -> DataFrame:
        """The new state of every row that takes part, with ``_CHANGED`` (inserted
        or overwritten).

        The key's first update and its last changing one are found by a window of
        the same partitioning and order as :attr:`keyed`, so wide rows are shuffled
        and sorted once."""
        h = self.spec.hash_col
        whole = Window.partitionBy(*self.spec.sort_keys).orderBy(ORDER).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        state = _payload(self.spec)
        j = self.keyed.withColumns({
            "_FIRST": F.first(F.when(F.col("_FIRST_UPDATE"), state), ignorenulls=True).over(whole),
            "_LAST": F.last(F.when(F.col("_CHG"), state), ignorenulls=True).over(whole),
        }).where(F.col(ORDER) == F.col("_BASE_ORDER"))
        last = F.col("_LAST").isNotNull()
        first = (~last) & F.col("_FIRST").isNotNull() & (F.col("_FIRST").getField(h) != F.col(h))
        cols = []
        for c in self.spec.names:
            if c in self.spec.overwritten:
                cols.append(
                    F.when(last, F.col("_LAST").getField(c))
                    .when(first, F.col("_FIRST").getField(c))
                    .otherwise(F.col(c))
                    .alias(c)
                )
            else:
                cols.append(F.col(c))
        changed = last | first | (F.col("_BASE_ORDER") > 0)
        return j.select(*cols, changed.alias("_CHANGED"), "_BASE_ORDER")

    @cached_property
    def fact(self) -> DataFrame:
        """The whole new table: untouched stored rows plus :attr:`touched`."""
        return self.untouched.unionByName(self.touched.select(*self.spec.names))

    # ---- labels -------------------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Every applied staged row with ACTION 'insert', 'update' or 'unchanged'
        against the state it meets."""
        h = self.spec.hash_col
        base_hashes = self.base_rows.groupBy(*self.keys).agg(
            F.min(h).alias("_BASE_MIN"), F.max(h).alias("_BASE_MAX")
        )
        inserts = self.base_rows.where(F.col("_BASE_ORDER") > 0).withColumn("ACTION", F.lit("insert"))
        ups = self.updates.join(base_hashes, self.keys)
        first_same = (F.col("_BASE_MIN") == F.col(h)) & (F.col("_BASE_MAX") == F.col(h))
        action = (
            F.when(F.col("_FIRST_UPDATE"), F.when(first_same, "unchanged").otherwise("update"))
            .when(F.col("_CHG"), "update")
            .otherwise("unchanged")
        )
        ups = ups.withColumn("ACTION", action)
        cols = [*self.spec.names, ORDER, DATA_DATETIME, "ACTION"]
        return inserts.select(*cols).unionByName(ups.select(*cols))


def merge_batch(target: DataFrame, source: DataFrame, spec: TableSpec = STOCK_FACT) -> BatchFold:
    """Upsert one conformed batch into ``target``; a conflict raises."""
    staged = source.select(
        *spec.names, F.lit(1).alias(ORDER), F.lit(None).cast("timestamp_ntz").alias(DATA_DATETIME)
    )
    return BatchFold(target, staged, spec, stop_at_conflict=False)


def merge_updates(target: DataFrame, source: DataFrame, spec: TableSpec = STOCK_FACT) -> DataFrame:
    """Stored rows a batch overwrites, in their new state (matched, hash differs)."""
    t = merge_batch(target, source, spec).touched
    return t.where(F.col("_CHANGED") & (F.col("_BASE_ORDER") == 0)).select(*spec.names)


def merge_inserts(target: DataFrame, source: DataFrame, spec: TableSpec = STOCK_FACT) -> DataFrame:
    """Source rows whose key is not stored: all of them are inserted."""
    return source.join(target.select(*spec.keys).distinct(), spec.keys, "left_anti").select(*spec.names)


def scd1_merge(target: DataFrame, source: DataFrame, spec: TableSpec = STOCK_FACT) -> DataFrame:
    """The whole table after a type-1 merge of one batch (never deletes)."""
    return merge_batch(target, source, spec).fact
