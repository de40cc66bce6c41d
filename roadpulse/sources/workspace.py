"""Where jobs put the tables and checkpoints they create.

Everything a job writes for itself goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder per run,
so concurrent runs never collide and executors on any node can read it.
Only when the session names no folder (a local test session) does this
module pick a temporary one and register it.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one only when none is set."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: no local SparkContext; the setting must name the folder.
        if not conf_dir:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return conf_dir
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = conf_dir or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(conf_dir or tempfile.mkdtemp(prefix="roadpulse-"))
    return sc.getCheckpointDir()


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the Python workers of a running session, once.

    Jobs whose functions run in Python workers need it there, unless every
    machine of the cluster has the package installed.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
