"""Table scans and versioned table writes.

A table is a folder of Parquet data.  Writes never overwrite a folder that is
being read: each write goes to a new version folder, and readers take the
newest complete version (one holding ``_SUCCESS``).  That makes a replace
atomic for readers and lets a job read a table and write its next version.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself and needs no more."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path``; none when it does not exist."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files inside ``path``."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a finished file to its final name in one step; a file already there stays."""
    fs, to = _fs(spark, target)
    if fs.exists(to):
        return False
    fs.mkdirs(to.getParent())
    if not fs.rename(_fs(spark, source)[1], to):
        raise OSError(f"cannot move {source} to {target}")
    return True


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders of a versioned table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                st.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its folder."""
    version = f"{root.rstrip('/')}/v={time.time_ns():020d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Newest complete version of the table at ``root``, or None when it has none."""
    versions = list_versions(spark, root)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(versions[-1])


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """Stream a Parquet table; a single-file table streams its folder filtered to that file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
