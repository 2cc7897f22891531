"""A table replaced atomically by writing numbered versions.

Each version is a Parquet folder ``v=<n>`` under the table root.  Spark writes
``_SUCCESS`` only when the whole job has committed, so readers take the highest
version that has it: a failed write leaves an incomplete folder that nobody
reads, and the previous version stays current.  Versions are never deleted
here.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, root: str):
    """The file system of ``root``, its path there, and the JVM."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path, jvm = file_system(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append(int(name[2:]))
    return sorted(found)


def _all_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path, _ = file_system(spark, root)
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()[2:]) for s in fs.listStatus(path)
                  if s.isDirectory() and s.getPath().getName().startswith("v="))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def current_folder(spark: SparkSession, root: str) -> str:
    """Where rows are appended to: the newest version, or ``root`` itself before the first one."""
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else root


def current_files(spark: SparkSession, root: str) -> str:
    """What to read: as ``current_folder``, leaving out a first version that was never finished."""
    folder = current_folder(spark, root)
    return f"{root.rstrip('/')}/*.parquet" if folder == root and _all_versions(spark, root) else folder


def read_current(spark: SparkSession, root: str, schema) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_next(spark: SparkSession, root: str, df: DataFrame, fmt: str = "parquet",
               options: dict | None = None) -> int:
    """Write ``df`` as the next version; it becomes current only once committed."""
    existing = _all_versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    df.write.mode("errorifexists").format(fmt).options(**(options or {})) \
        .save(version_path(root, version))
    return version
