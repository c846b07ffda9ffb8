"""Session helpers: the shared working folder and run folders for written outputs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or publish outputs write below this folder, which every
    executor must reach. It has to be set before the session starts. Only a session on
    a single machine may leave it unset, as in tests; it gets a folder of its own.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found and sc.master.split("[")[0] == "local":
        found = tempfile.mkdtemp(prefix="tarmac-")
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tarmac/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file system path of ``uri``, or None for a remote URI."""
    if uri.startswith("file:"):
        return uri[len("file:") :].replace("///", "/", 1) if uri.startswith("file:///") else uri[len("file:") :]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
