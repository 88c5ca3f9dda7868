"""Session settings the jobs rely on.

Every job reads and writes calendar months in UTC, so the session time zone
is pinned to UTC. Jobs that keep state between runs (streams, incremental
refreshes) store it under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions and
    granule decoders run there), once per application.

    The package is zipped on the driver and added with ``addPyFile``, which
    Spark distributes to every executor; jobs submitted with the package in
    ``--py-files`` are unaffected.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="hydrogrid-package-")
    archive = shutil.make_archive(
        os.path.join(staging, "hydrogrid"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all month arithmetic assumes,
    and make the package importable in Python workers."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``. When it is unset, a local session
    gets a fresh temporary folder (as in tests); a cluster session must set it,
    because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for stateful jobs"
            )
        root = tempfile.mkdtemp(prefix="hydrogrid-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job;
    the first write creates it."""
    root = checkpoint_root(spark)
    return f"{root}/hydrogrid/{name}-{uuid.uuid4().hex[:12]}"
