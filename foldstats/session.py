"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew
# handling, and JSON parsing that keeps the last of repeated keys.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams keep their state on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Spark infers a `size(array) > 0` filter below every explode/inline and
# pushes it through the projections below, substituting their definitions.
# The jobs explode arrays that come from parsing whole files, so that filter
# would parse every file a second time; the inference is turned off.
EXCLUDED_RULES = ["org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate"]
EXCLUDED_RULES_KEY = "spark.sql.optimizer.excludedRules"


def _excluded_rules(current: str | None) -> str:
    rules = [r for r in (current or "").split(",") if r.strip()]
    return ",".join(rules + [r for r in EXCLUDED_RULES if r not in rules])


def build_session(master: str | None = None, app_name: str = "foldstats", **conf: str) -> SparkSession:
    """Create or get a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config(EXCLUDED_RULES_KEY, _excluded_rules(conf.get(EXCLUDED_RULES_KEY)))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session.

    Also ships this package's Python functions with the tasks that call them
    (pickled by value), so Arrow-batched steps run on executors where the
    package is not installed.
    """
    import foldstats
    from pyspark import cloudpickle

    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set(EXCLUDED_RULES_KEY, _excluded_rules(spark.conf.get(EXCLUDED_RULES_KEY, None)))
    cloudpickle.register_pickle_by_value(foldstats)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep state across restarts write under it, so
    that every executor and a restarted driver see the same files.  A local
    session that names no folder gets a temporary one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="foldstats-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage all executors share"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
