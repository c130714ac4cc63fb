"""Filling gaps in building rasters and merging small roof parts."""
from lodforge.operators.blocks import connected_blocks


def test_long_terrace_is_one_block(spark):
    names = [f"b{n:04d}" for n in range(300)]
    blocks = connected_blocks(spark.createDataFrame([(n,) for n in [*names, "far"]], "bid string"),
                              spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")).collect()
    assert {(r.block_id, r.block_size) for r in blocks if r.bid != "far"} == {("b0000", 300)}
