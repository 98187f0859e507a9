"""Change tracking against a plain batch-by-batch simulation of the catch-up."""

from collections import Counter, defaultdict

import pytest

from tidemark.operators.merge import DATA_DATETIME, ORDER
from tidemark.plans.stock import shared_catch_up
from tidemark.schema import STOCK_FACT

KEYS = STOCK_FACT.keys
OVER = STOCK_FACT.overwritten
H = STOCK_FACT.hash_col


def simulate(base_rows, staged_rows):
    """Apply batches one at a time over Python dicts, recording what happens."""
    state = defaultdict(list)
    for r in base_rows:
        state[tuple(r[k] for k in KEYS)].append(dict(r))
    versions = {k: [(min(c[H] for c in copies), -1, None)] for k, copies in state.items()}
    by_order = defaultdict(list)
    for r in staged_rows:
        by_order[r[ORDER]].append(r)
    labels, events = Counter(), []
    for order in sorted(by_order):
        rows = by_order[order]
        per_key = Counter(tuple(r[k] for k in KEYS) for r in rows)
        if any(n >= 2 and k in state for k, n in per_key.items()):
            break
        for r in rows:
            key = tuple(r[k] for k in KEYS)
            pair = (r["BATCH_ID"], r[DATA_DATETIME])
            if key not in state or all(c.get("_new_in") == order for c in state[key]):
                fresh = dict(r)
                fresh["_new_in"] = order
                state[key].append(fresh)
                labels[(*pair, *key, "insert")] += 1
                events.append((*pair, *key, "insert", None, r["STOCK_QTY"], None, r["UPDATED_DATETIME"], None))
                if len(state[key]) == 1:
                    versions[key] = [(r[H], r["BATCH_ID"], r[DATA_DATETIME])]
                continue
            changed = False
            for c in state[key]:
                if c[H] != r[H]:
                    events.append((*pair, *key, "update", c["STOCK_QTY"], r["STOCK_QTY"], c["UPDATED_DATETIME"],
                                   r["UPDATED_DATETIME"], c["BATCH_ID"]))
                    for col in OVER:
                        c[col] = r[col]
                    changed = True
            labels[(*pair, *key, "update" if changed else "unchanged")] += 1
            if r[H] != versions[key][-1][0]:
                versions[key].append((r[H], r["BATCH_ID"], r[DATA_DATETIME]))
    return state, labels, events, versions


@pytest.fixture(scope="module")
def sim(spark, small_dir):
    fold = shared_catch_up(spark, small_dir)
    base = [r.asDict() for r in fold.base.collect()]
    staged = [r.asDict() for r in fold.all_staged.collect()]
    return fold, simulate(base, staged)


def test_final_fact(sim):
    fold, (state, *_) = sim
    want = Counter(tuple(c[n] for n in STOCK_FACT.names) for copies in state.values() for c in copies)
    got = Counter(tuple(r) for r in fold.fact.select(*STOCK_FACT.names).collect())
    assert got == want
