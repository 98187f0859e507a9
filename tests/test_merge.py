"""Type-1 merge and the batch fold, on small hand-built tables."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import DATA_DATETIME, ORDER, BatchFold, MergeConflictError, merge_batch
from tidemark.schema import STOCK_FACT, Column, TableSpec

# A three-column model of a fact: key, one tracked value, hash, batch and an
# insert-only stamp.
SPEC = TableSpec(
    name="model",
    hash_col="H",
    partition_source="CREATED",
    columns=(
        Column("K", T.StringType(), True, "key"),
        Column("V", T.LongType(), False, "tracked"),
        Column("H", T.StringType(), True, "hash"),
        Column("BATCH_ID", T.LongType(), True, "mutable"),
        Column("CREATED", T.LongType(), True, "insert_only"),
    ),
)
SCHEMA = "K string, V long, H string, BATCH_ID long, CREATED long"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def staged(spark, rows):
    """rows: (K, V, H, BATCH_ID, CREATED, ORDER)"""
    df = spark.createDataFrame(rows, SCHEMA + f", {ORDER} int")
    return df.withColumn(DATA_DATETIME, F.lit(None).cast("timestamp_ntz"))


def state(df):
    return sorted(tuple(r) for r in df.select(*SPEC.names).collect())


def test_resend_keeps_batch_and_change_back_applies(spark):
    base = table(spark, [("a", 0, "A0", -1, 100), ("b", 0, "B0", -1, 100)])
    src = staged(spark, [
        ("a", 1, "A", 1, 201, 1), ("a", 2, "B", 2, 202, 2), ("a", 2, "B", 3, 203, 3),
        ("b", 1, "A", 1, 201, 1), ("b", 2, "B", 2, 202, 2), ("b", 1, "A", 3, 203, 3),
    ])
    fold = BatchFold(base, src, SPEC)
    assert state(fold.fact) == [("a", 2, "B", 2, 100), ("b", 1, "A", 3, 100)]


def test_keys_sort_by_numbers_first():
    assert STOCK_FACT.keys[0] == "DISTRIBUTION_CENTER_ID"
    assert STOCK_FACT.sort_keys == ["STOCK_SEQUENCE_NUM", "DISTRIBUTION_CENTER_ID", "ITEM_ID", "STOCK_STATUS"]


def test_given_keys_are_those_of_the_applied_batches_after_a_conflict(spark):
    base = table(spark, [("a", 0, "A0", -1, 100), ("b", 0, "B0", -1, 100)])
    src = staged(spark, [("a", 1, "A1", 1, 201, 1), ("b", 1, "B1", 2, 202, 2), ("b", 2, "B2", 2, 202, 2)])
    fold = BatchFold(base, src, SPEC, staged_keys=src.select("K").distinct())
    assert fold.failed_order == 2
    assert state(fold.fact) == [("a", 1, "A1", 1, 100), ("b", 0, "B0", -1, 100)]


def test_equal_hash_changes_nothing(spark):
    base = table(spark, [("a", 5, "X", 7, 100)])
    fold = merge_batch(base, table(spark, [("a", 5, "X", 9, 300)]), SPEC)
    assert state(fold.fact) == [("a", 5, "X", 7, 100)]
    assert [r.ACTION for r in fold.labels.collect()] == ["unchanged"]


def test_new_duplicates_are_all_inserted_and_later_updated_together(spark):
    base = table(spark, [("z", 0, "Z", -1, 100)])
    src = staged(spark, [("n", 1, "N1", 1, 201, 1), ("n", 1, "N1", 1, 201, 1), ("n", 2, "N2", 2, 202, 2)])
    fold = BatchFold(base, src, SPEC)
    assert state(fold.fact) == [("n", 2, "N2", 2, 201), ("n", 2, "N2", 2, 201), ("z", 0, "Z", -1, 100)]
    assert sorted(r.ACTION for r in fold.labels.collect()) == ["insert", "insert", "update"]


def test_matched_duplicates_raise_in_a_single_merge(spark):
    base = table(spark, [("a", 0, "A0", -1, 100)])
    fold = merge_batch(base, table(spark, [("a", 1, "A1", 1, 1), ("a", 1, "A1", 1, 1)]), SPEC)
    with pytest.raises(MergeConflictError):
        fold.fact.collect()


def test_catch_up_stops_before_a_failing_batch(spark):
    base = table(spark, [("a", 0, "A0", -1, 100)])
    src = staged(spark, [("a", 1, "A1", 1, 201, 1), ("a", 2, "A2", 2, 202, 2), ("a", 2, "A2", 2, 202, 2),
                         ("b", 3, "B3", 3, 203, 3)])
    fold = BatchFold(base, src, SPEC)
    assert fold.failed_order == 2
    assert state(fold.fact) == [("a", 1, "A1", 1, 100)]


def test_copies_with_different_hashes_are_each_compared(spark):
    base = table(spark, [("a", 1, "P", -1, 100), ("a", 2, "Q", -1, 101)])
    fold = merge_batch(base, table(spark, [("a", 1, "P", 5, 300)]), SPEC)
    assert state(fold.fact) == [("a", 1, "P", -1, 100), ("a", 1, "P", 5, 101)]


def sequential(spark, base, batches):
    cur = base
    for rows in batches:
        cur = merge_batch(cur, table(spark, rows), SPEC).fact.checkpoint()
    return cur


def test_fold_equals_batch_by_batch_merging(spark):
    rnd = random.Random(7)
    keys = [f"k{i}" for i in range(12)]
    base_rows = [(k, rnd.randint(0, 2), None, -1, 100) for k in keys[:8]]
    base_rows = [(k, v, f"h{v}", b, c) for k, v, _, b, c in base_rows]
    batches = []
    for b in range(1, 9):
        chosen = rnd.sample(keys, 6)
        rows = []
        for k in chosen:
            v = rnd.randint(0, 2)
            rows.append((k, v, f"h{v}", b, 100 + b))
        batches.append(rows)
    base = table(spark, base_rows)
    src = staged(spark, [(*r, i + 1) for i, rows in enumerate(batches) for r in rows])
    fold = BatchFold(base, src, SPEC)
    assert fold.failed_order is None
    assert state(fold.fact) == state(sequential(spark, base, batches))


def test_named_merge_views(spark):
    from tidemark.operators.merge import merge_inserts, merge_updates, scd1_merge

    base = table(spark, [("a", 0, "A0", -1, 100), ("b", 0, "B0", -1, 100)])
    src = table(spark, [("a", 1, "A1", 1, 200), ("b", 0, "B0", 1, 200), ("c", 3, "C3", 1, 200)])
    assert state(merge_updates(base, src, SPEC)) == [("a", 1, "A1", 1, 100)]
    assert state(merge_inserts(base, src, SPEC)) == [("c", 3, "C3", 1, 200)]
    assert len(state(scd1_merge(base, src, SPEC))) == 3


def test_wide_rows_are_shuffled_once(spark):
    base = table(spark, [("a", 0, "A0", -1, 100)])
    fold = BatchFold(base, staged(spark, [("a", 1, "A1", 1, 201, 1), ("a", 2, "A2", 2, 202, 2)]), SPEC)
    fold.stored_hits, fold.failed_order
    plan = fold.touched._jdf.queryExecution().sparkPlan().toString()
    executed = fold.touched._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_with_many_staged_keys_all_rows_share_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.merge.KEY_BROADCAST_MAX_ROWS", 1)
    base = table(spark, [("a", 0, "A0", -1, 100), ("b", 0, "B0", -1, 100), ("b", 0, "B0", -1, 100)])
    fold = BatchFold(base, staged(spark, [("a", 1, "A1", 1, 201, 1), ("n", 2, "N2", 2, 202, 2)]), SPEC)
    assert state(fold.fact) == [("a", 1, "A1", 1, 100), ("b", 0, "B0", -1, 100), ("b", 0, "B0", -1, 100), ("n", 2, "N2", 2, 202)]
    assert {r.K for r in fold.touched.where("_CHANGED").collect()} == {"a", "n"}
    plan = fold.fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_hot_inserted_key_with_many_copies(spark):
    # One new key carries a third of all staged rows (copies in its first batch).
    hot = [("hot", 1, "H1", 1, 201, 1)] * 300
    cold = [(f"c{i}", 1, "C1", 1, 201, 1) for i in range(600)]
    later = [("hot", 2, "H2", 2, 202, 2), ("hot", 2, "H2", 3, 203, 3), ("c1", 5, "C5", 3, 203, 3)]
    base = table(spark, [("c0", 0, "C0", -1, 100)])
    fold = BatchFold(base, staged(spark, hot + cold + later), SPEC)
    assert fold.failed_order is None
    rows = fold.fact.where("K = 'hot'").collect()
    assert len(rows) == 300 and {(r.V, r.BATCH_ID, r.CREATED) for r in rows} == {(2, 2, 201)}
    assert fold.fact.count() == 300 + 600
