"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lodforge.session import new_work_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    The plan behind it is cut there: what follows reads files that survive the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, row: str = "row") -> DataFrame:
    """``docs``, written once, with ``row`` added: each row's own number, in the order of id and text.

    Rows without an id come last. The numbers have gaps. They tell apart what shares an id or has none,
    down to rows that are equal in every column.
    """
    text = F.col("text").cast("binary")
    # Range bounds are sampled; a text's beginning keeps whole texts out of them and sorts like the text.
    dealt = docs.repartitionByRange(F.col("doc_id").asc_nulls_last(), F.substring(text, 1, 256).asc())
    others = F.xxhash64(*[c for c in docs.columns if c != "text"])
    return written(dealt.sortWithinPartitions(F.col("doc_id").asc_nulls_last(), text.asc(), others).withColumn(
        row, F.monotonically_increasing_id()), name)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def map_texts(df: DataFrame, text: str, keep: Sequence[str], added: str,
              make: Callable[[], Callable[[list[bytes]], Sequence[Sequence]]]) -> DataFrame:
    """Add columns that Python computes from whole texts, in Arrow batches and without a shuffle.

    ``keep`` names the input columns to pass through and ``added`` gives the new ones as a schema text.
    ``make`` runs once per task and returns a function from a batch of UTF-8 texts (null: empty) to one
    list per new column. A kept column with the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
            columns = compute(texts)
            arrays = [batch.column(c) for c in keep] + [pa.array(v, k) for v, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *new.names])

    schema = T.StructType([T.StructField(df.schema[c].name, df.schema[c].dataType) for c in keep] + list(new))
    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
