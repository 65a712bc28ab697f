"""Making the package importable on Python workers.

Operators that run Python on executors (Arrow batch scoring, batch
inference, generators) pickle functions of this package by reference, so the
workers must be able to import it. The first such operator in a session
zips the package and hands it to ``SparkContext.addPyFile``, which copies it
to every executor, current and future.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    fd, path = tempfile.mkstemp(prefix="warta-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    return path


def ensure_on_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once per Spark application."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(key)
