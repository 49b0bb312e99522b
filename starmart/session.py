"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from starmart.functions.variant import enable_duplicate_keys

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """UTC calendar arithmetic and last-key-wins JSON objects; adaptive execution stays on.

    Before a query runs, Spark takes rows parsed from landed lines for some forty
    times smaller than they are.  A table is therefore only broadcast once its
    size has been measured, or where a job asks for it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
    enable_duplicate_keys(spark)
    ship_package()
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs on one machine, as in local tests, a
    fresh temporary folder is created and registered as the checkpoint folder.
    On a cluster it must be set, since executors don't see each other's disks.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="starmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's written tables."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def ship_package() -> None:
    """Serialises this package's functions by value, so Python workers need not have it installed."""
    import starmart
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(starmart)
