"""Tasks must not grow with the input."""

import pytest
from lodforge.operators import crop as cr
from lodforge.sources import tables as tb


@pytest.fixture
def settings(spark):
    """Set session options for one test."""
    before = {}

    def put(name, value):
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.set(name, value)


def test_more_points_get_more_partitions(spark, sf001, settings, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    settings(name, "2")
    monkeypatch.setattr(tb, "POINTS_PER_PARTITION", 1000)
    rows = tb.read_points_table(spark, sf001).count()
    assert int(spark.conf.get(name)) == -(-rows // 1000) > 2
    settings(name, "100000")
    tb.read_points_table(spark, sf001)
    assert spark.conf.get(name) == "100000"


def test_copies_are_sought_after_the_shuffle(spark, sf001, capsys):
    cr.distinct_clean_points(tb.read_points_table(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
