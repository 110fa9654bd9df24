"""Sets that share many lookup keys are paired once, not once per key."""

from innkeep.llm import shingle_join


def test_pairs_of_sets_with_many_common_keys(spark):
    """Made-up sets: ten share fifty keys, and two more meet only at a late key of theirs."""
    rows = [(key, s, s, s == 0) for key in range(50) for s in range(10)]
    rows += [(key, s, s, False) for s in (20, 21) for key in [*range(100 * s, 100 * s + 40), 9000]]
    left = spark.createDataFrame(rows, "key long, set long, part long, main boolean")
    sketches = spark.createDataFrame([(s, 100, [0] * 8) for s in (*range(10), 20, 21)], "set long, size long, bits array<long>")
    found = sorted(tuple(sorted(r)) for r in shingle_join._apart(left, sketches, 80).collect())
    assert found == [(a, b) for a in range(10) for b in range(a + 1, 10)] + [(20, 21)]
