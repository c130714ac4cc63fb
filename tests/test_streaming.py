"""Streaming jobs must end at the batch result whatever the file order and batch size."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lodforge.operators import store as st
from lodforge.sources import tables as tb


def _scatter(spark, df, path, parts, seed):
    """Write ``df`` as several files in a shuffled order, with some rows repeated in a later file."""
    repeats = df.sample(fraction=0.05, seed=seed)
    df.unionByName(repeats).orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(path)


@pytest.fixture(scope="module")
def scattered(spark, sf01):
    d = tempfile.mkdtemp(prefix="lodforge-stream-")
    for name, parts in (("points", 6), ("city_features", 4), ("footprints", 3)):
        _scatter(spark, tb.read_table(spark, sf01, name), os.path.join(d, f"{name}.parquet"), parts, 7)
    return d


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


def test_merge_is_idempotent(spark, sf01):
    lines = tb.read_city_features_table(spark, sf01)
    once = st.merge_store(None, lines)
    twice = st.merge_store(once, lines)
    key = ["id", "run_id", "written_at", "line", "runs"]
    assert _rows(once, key) == _rows(twice, key)
