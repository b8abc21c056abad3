"""Versioned table folders on any Hadoop-compatible file system.

A table lives in ``<root>/v<NNNNNN>/`` folders; each load writes the next
version from the previous one and never modifies a version in place, so a
reader always sees a complete table and a failed load leaves the last good
version current. ``current`` returns the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str) -> list[str]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _SUCCESS)):
                out.append(name)
    return sorted(out)


def versions_like(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of complete (``_SUCCESS``) sub-folders of root starting with ``prefix``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _SUCCESS)))


def current(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root.rstrip('/')}/{v[-1]}" if v else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    path = current(spark, root)
    if path is None:
        return None
    return spark.read.parquet(path)


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version below root and return its path."""
    spark = df.sparkSession
    v = versions(spark, root)
    n = int(v[-1][1:]) + 1 if v else 1
    path = f"{root.rstrip('/')}/v{n:06d}"
    df.write.mode("overwrite").parquet(path)
    return path
