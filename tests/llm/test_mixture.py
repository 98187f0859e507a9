import numpy as np
import pytest

from tidemark.llm.mixture import fill_budget, length_counts, mix_sources, source_targets


def test_targets_share_by_weight_up_to_the_limit():
    assert source_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert source_targets([10, 1000, 200], [3, 1, 1]) == [30, 590, 590]
    assert source_targets([0, 10], [1, 1]) == [0, 10]
    assert source_targets([], []) == []


def test_small_budgets_are_met_as_nearly_as_possible():
    draw = np.random.default_rng(3)
    for _ in range(60):
        lengths = np.unique(draw.integers(1, 25, 5))
        available = draw.integers(0, 4, len(lengths))
        budget = int(draw.integers(0, 60))
        sums = {0}
        for length, count in zip(lengths, available):
            sums = {s + int(length) * k for s in sums for k in range(int(count) + 1)}
        taken = fill_budget(lengths, available, budget)
        assert (taken <= available).all() and (taken >= 0).all()
        assert int((taken * lengths).sum()) == max(s for s in sums if s <= budget)


def test_length_counts_stay_within_what_there_is():
    lengths, counts = np.array([1, 7, 20, 300]), np.array([5, 50, 400, 9])
    for budget in (0, 1, 999, 5000, int((lengths * counts).sum())):
        taken = length_counts(lengths, counts, budget)
        assert (taken <= counts).all() and int((taken * lengths).sum()) == budget


def test_a_budget_is_met_wherever_it_can_be():
    draw = np.random.default_rng(4)
    for _ in range(40):
        lengths = np.unique(draw.integers(200, 9_000, 25))
        counts = draw.integers(1, 3, len(lengths))
        budget = int((lengths * counts).sum() * draw.uniform(0.1, 0.9))
        reached = 1
        for length, count in zip(lengths, counts):
            for _ in range(count):
                reached |= reached << int(length)
        nearest = (reached & (1 << budget + 1) - 1).bit_length() - 1
        taken = length_counts(lengths, counts, budget)
        assert (taken <= counts).all() and int((taken * lengths).sum()) == nearest


@pytest.fixture
def docs(spark):
    rows = [(i, "a" if i % 3 else "b", i % 40) for i in range(900)] + [(2000 + i, None, 5) for i in range(10)] + [(3000 + i, "hot", 9) for i in range(2000)]
    rows += [(4000, "b", None), (1, "a", 1), (None, "a", 3)]
    return spark.createDataFrame(rows, "doc_id long, source string, size int").fillna(0, ["size"])


def test_each_source_meets_its_target(docs):
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == docs.count()
    assert mixed.copies.between(0, 3).all()
    mixed["taken"] = mixed["size"] * mixed.copies
    sources = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"), own=("size", "sum"))
    assert (sources["size"] == sources.own).all()
    assert (abs(sources.taken - sources.target) <= 9).all()
    again = mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id", "source", "size", "copies"]
    assert again[key].sort_values(key).reset_index(drop=True).equals(mixed[key].sort_values(key).reset_index(drop=True))


def test_empty_table(docs):
    assert mix_sources(docs.limit(0)).count() == 0
