"""Session helpers: recommended settings, checkpoint folder and lineage cuts.

Iterative graph algorithms build a new DataFrame from the previous one in
every round.  Left alone, the logical plan grows with each round and a lost
executor forces Spark to recompute every earlier round.  ``cut_lineage``
materialises a round with ``DataFrame.checkpoint`` into the shared folder the
cluster names in ``spark.checkpoint.dir``, which both bounds the plan and makes
the round survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings the library is designed around.  Adaptive execution re-plans joins
# from measured shuffle sizes, splits skewed partitions and coalesces small
# ones.  Static broadcast from size *estimates* is switched off: a side is
# broadcast only when adaptive execution has measured it, or when a library
# operator has counted it first.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "graphloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config.

    The folder comes from the running context or from ``spark.checkpoint.dir``.
    Only when neither names one and the master is local (a test or a laptop)
    is a fresh temporary folder used; on a cluster a machine-local folder would
    not survive executor loss, so the caller must configure a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; iterative "
        "graph jobs checkpoint every round there")


_settings_lock = threading.Lock()
# session -> setting -> (holders, value before the first of them)
_held_settings: WeakKeyDictionary = WeakKeyDictionary()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str
                    ) -> Iterator[None]:
    """Hold ``key`` at ``value`` while the block runs, from any thread.

    Concurrent blocks that hold the same setting share it: the first one
    stores the previous value and the last one to leave restores it.
    """
    with _settings_lock:
        held = _held_settings.setdefault(spark, {})
        holders, before = held.get(key, (0, None))
        if holders == 0:
            before = spark.conf.get(key, None)
            spark.conf.set(key, value)
        held[key] = (holders + 1, before)
    try:
        yield
    finally:
        with _settings_lock:
            holders, before = held[key]
            held[key] = (holders - 1, before)
            if holders == 1:
                if before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, before)


# Largest shuffled side that joins broadcast in ``measured_broadcasts``.
MEASURED_BROADCAST = "512KB"


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """In the block, joins broadcast only what adaptive execution has measured.

    Spark estimates a table by its compressed files and takes no account of the
    rows that ``explode`` adds, so a side that passes as small may be too large
    for the driver to build.  What is measured are compressed shuffle files; the
    driver needs many times their size for the hash table, and joins of one plan
    build theirs at once, so the limit is low.  Explicit broadcast hints hold as ever.
    """
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
            session_setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold",
                            MEASURED_BROADCAST):
        yield


# Tables that operators stored for themselves in the innermost block.
_own_tables: ContextVar[list[str] | None] = ContextVar("own_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, what operators stored for themselves in it.

    Results are lazy and may read those tables, so use or write them inside::

        with temporary_tables(spark):
            shortest_paths(spark, folder).write.parquet(target)

    Outputs that a job was asked to write stay, and so does all that was there before.
    """
    token = _own_tables.set([])
    try:
        yield
    finally:
        made = _own_tables.get()
        _own_tables.reset(token)
        context = spark.sparkContext
        for name in made:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The table cuts the lineage and survives lost executors, like a
    checkpoint, but is compressed and columnar.  Shuffle files of the job that
    wrote it are dropped as soon as it ends.  ``name`` only labels the folder.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    made = _own_tables.get()
    if made is not None:
        made.append(path)
    with session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return the new frame.

    The checkpointed frame keeps the hash partitioning of the plan that
    produced it, so a vertex state partitioned by id stays co-partitioned with
    the edges (partitioned by source) in the next round, and the round's only
    exchange is the map-side-combined message shuffle.  Spark records that
    partitioning only for a plan that is not adaptive, so this one job is
    planned with adaptive execution off; the setting is restored when the
    last concurrent call ends.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled",
                         "false"):
        return df.checkpoint(eager=True)


def cut_lineage_observed(df: DataFrame, **metrics: Column
                         ) -> tuple[DataFrame, dict]:
    """``cut_lineage`` that also returns aggregate ``metrics`` of ``df``.

    The metrics are computed by the same job that writes the checkpoint
    (``DataFrame.observe``), so a loop learns e.g. how many vertices changed
    without a second pass over the round's state.
    """
    observation = Observation(f"round-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation,
                          *[expr.alias(name) for name, expr in metrics.items()])
    return cut_lineage(observed), observation.get


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for job outputs.

    Used when a job is asked to write its side tables (quarantine, ranks)
    without an explicit output folder; the checkpoint folder is the shared
    storage the session already relies on.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/graphloom-{name}-{uuid.uuid4().hex[:12]}"
