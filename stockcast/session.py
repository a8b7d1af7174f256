"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, incremental state and reused intermediates live
    under it, because every executor can reach it. A cluster without the
    setting is a configuration error; a session whose executors run in the
    driver's own process gets a temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir (a folder every executor can reach) before running this job")
            path = tempfile.mkdtemp(prefix="stockcast-checkpoints-")
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder name under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def reuse(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several plans of one job read.

    It is written to the shared checkpoint folder, so that a lost executor
    loses none of it. Spark removes the files once the frame is no longer
    referenced, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``stockcast`` importable by Python workers, as ``--py-files`` would.

    Python stages (the model fits) unpickle functions of this package on the
    executors. When the package is not installed there, a zip of it is added
    once per application with ``SparkContext.addPyFile``; Spark copies it to
    every executor and puts it on the workers' path.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(importlib.util.find_spec("stockcast").origin))
    if "site-packages" in pkg_dir.split(os.sep):
        _shipped.add(sc.applicationId)
        return
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="stockcast-pyfiles-"), "stockcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _shipped.add(sc.applicationId)
