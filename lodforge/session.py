"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app: str = "lodforge", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the lodforge jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced, skewed joins are split and
    sort-merge joins become broadcast joins once the real size of a side is known.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or write intermediate tables put them here. The setting has to be
    present (or a checkpoint folder set on the context): a machine-local fallback would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; lodforge needs a shared folder for its work tables")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_shuffle_partitions(spark: SparkSession, rows: int, rows_per_partition: int) -> None:
    """Raise the session's ``spark.sql.shuffle.partitions`` so that ``rows`` rows fit, ``rows_per_partition`` in each.

    With a fixed count, partitions grow with the input until tasks spill or run out of memory. A higher setting stays,
    and adaptive execution merges partitions that turn out small.
    """
    wanted = -(-rows // rows_per_partition)
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/lodforge/{name}/{uuid.uuid4().hex}"
