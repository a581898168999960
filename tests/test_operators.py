import random

import pytest

from fundlens.operators.fill import fill_gaps
from fundlens.operators.rank import value_at


@pytest.mark.parametrize("made", ["spread", "one heavy value", "fractions"])
def test_value_at_a_position_equals_the_sorted_column(spark, made):
    rng = random.Random(3)
    # Made-up columns of 400 rows.
    values = {"spread": [rng.randrange(-10**12, 10**12) for _ in range(400)],
              "one heavy value": [7 if i % 3 else rng.randrange(20) for i in range(400)],
              "fractions": [rng.choice([0.1, 0.1 + 1e-9, 3.5, 1e9]) for _ in range(400)]}[made]
    df = spark.createDataFrame([(v,) for v in values], "x double" if made == "fractions" else "x long")
    ordered = sorted(values)
    for position in (1, 100, 267, 400):
        value = ordered[position - 1]
        assert value_at(df, "x", position) == (value, ordered.index(value))


def test_gaps_take_the_nearest_value_above_or_else_below(spark):
    rng = random.Random(5)
    # Made-up rows: a third of the cells are empty, and so is the first place of some blocks.
    rows = [(day, group, place, rng.choice([None, "a", "b"]), rng.choice([None, 1.5, 2.5]))
            for day in range(8) for group in range(3) for place in (None, *range(-2, 3)) if rng.random() < 0.4]
    rows.sort(key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
    want = [list(r) for r in rows]
    for c in (3, 4):
        for order in (want, want[::-1]):
            last = None
            for row in order:
                row[c] = last = last if row[c] is None else row[c]
    df = spark.createDataFrame(rows, "day int, block int, place bigint, name string, value double").repartition(5)
    found = fill_gaps(df, "day", "block", ["place"], ["name", "value"]).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(tuple(r)) for r in want)


def test_stored_summaries_give_the_same_fill_with_fewer_reads(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up rows: names are missing in whole blocks, numbers in blocks of one row; some keys are empty.
    rows = [(1, None, None, None, None), (2, 1, 5, "a", 1.5), (2, 1, 6, "a", 2.5), (2, 1, 6, "a", 2.5), (2, 2, 5, None, 3.5),
            (2, 2, 7, None, 4.5), (2, None, 5, "c", 5.5), (3, None, None, None, None), (4, 3, None, "d", 6.5)]
    df = spark.createDataFrame(rows, "day int, block int, place bigint, name string, value double")
    cached = []
    plain = fill_gaps(df, "day", "block", ["place"], ["name", "value"], within_block=False).collect()
    found = fill_gaps(df.mapInArrow(counted, df.schema), "day", "block", ["place"], ["name", "value"],
                      within_block=False, cached=cached).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, plain)) and len(found) == len(rows)
    assert seen.value == 3 * len(rows)  # to sum up the blocks, for complete rows and for rows with gaps
    for step in cached:
        step.unpersist()
