"""Session-level helpers: scratch locations and the few settings the jobs rely on."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    through ``SparkContext.setCheckpointDir``). Only when the session has none,
    as in a local test run, a fresh local folder is set; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        local = tempfile.mkdtemp(prefix="strata-checkpoint-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
        sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (Arrow batch functions) need it there.
    The package is zipped in memory once per application, written to the
    session's shared checkpoint folder and distributed with ``addPyFile``;
    deployments that install it on every node can skip this.
    """
    import io
    import os
    import zipfile

    from strata.sources import files

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    archive = f"{scratch_path(spark, 'package')}/strata.zip"
    files.write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
