"""Where jobs keep the tables they write and the state they checkpoint.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read what another wrote and a
lost executor's work can be recomputed. ``spark.meterflow.workspace`` overrides the
location. Only a local session with neither setting gets a fresh folder of its
own; a cluster session without one is an error, because a machine-local folder
would be invisible to the other nodes.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.meterflow.workspace"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables and stream checkpoints.

    ``parts`` name a subfolder; an input location is hashed into a short key so
    that jobs over different inputs never share tables.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = ensure_checkpoint_dir(spark)
        root = f"{base.rstrip('/')}/meterflow"
    return "/".join([root.rstrip("/"), *parts])


def input_key(location: str) -> str:
    """Short stable key of an input location, for naming workspace folders."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def content_key(spark: SparkSession, path: str) -> str:
    """Short key of the files at ``path``: their names, sizes and times, not their contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime")
    return hashlib.sha1(str(files.agg(F.count("*"), F.bit_xor(each)).first()).encode()).hexdigest()[:12]
