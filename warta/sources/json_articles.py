"""Reading raw article records from JSON files with the declared schema.

Two layouts are read from one folder: ``*.json`` files each hold one JSON
array of article objects (read with ``multiLine``, one document per file),
and ``*.jsonl`` files hold one object per line (split like any text file).
The six-string schema is applied instead of inferred, so a missing key or a
JSON null gives NULL, unknown keys are ignored, and text round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta.schemas import RAW_ARTICLE, RAW_FIELDS
from warta.sources.warehouse import path_exists


def _has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def scan_articles_json(spark: SparkSession, folder: str) -> DataFrame:
    """All article objects of the folder's JSON array files and JSON Lines files."""
    parts = []
    if path_exists(spark, folder) and _has_files(spark, folder, "*.json"):
        parts.append(
            spark.read.schema(RAW_ARTICLE)
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .option("pathGlobFilter", "*.json")
            .json(folder)
        )
    if path_exists(spark, folder) and _has_files(spark, folder, "*.jsonl"):
        parts.append(spark.read.schema(RAW_ARTICLE).option("pathGlobFilter", "*.jsonl").json(folder))
    if not parts:
        return spark.createDataFrame([], RAW_ARTICLE)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RAW_FIELDS)
