"""Landing-drop jobs: encodings, raw records, the bad-line policy, cleaning and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.text import sanitize
from martflow.operators import cleaning, publishing
from martflow.plans import sql_parts as q
from martflow.schema import RAW_COLUMNS
from martflow.session import run_dir
from martflow.sources.landing import detect_encoding, has_bom
from martflow.sources.tables import read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing(spark, data_dir).select(
        "file_name", detect_encoding("content").alias("encoding"),
        has_bom("content").alias("has_bom"))


def read_raw_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.raw_records(_landing(spark, data_dir))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.raw_records(_landing(spark, data_dir), drop_empty=True)


def split_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_malformed(cleaning.policy_files(_landing(spark, data_dir), headers_only=True))


def clean_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_drops(_landing(spark, data_dir))


def publish_cleaned_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a cleaned file per accepted drop under ``out_dir``, archive the drop and report on it."""
    return publishing.publish(_landing(spark, data_dir), out_dir or run_dir(spark, "published"))


def map_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.source_headers(_landing(spark, data_dir))


def sanitize_text_columns(df: DataFrame) -> DataFrame:
    """Every string column sanitized (CR/LF to space, ends stripped); others unchanged."""
    return df.select(*[sanitize(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def sanitize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return sanitize_text_columns(read_table(spark, data_dir, "dispatch_lines"))


SANITIZE_CELLS_SQL = ("SELECT " + ", ".join(
    [q.sanitize("source_file") + " AS source_file", "line_no"]
    + [f"{q.sanitize(c)} AS {c}" for c in RAW_COLUMNS]) + " FROM dispatch_lines")


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records longer than their header, with file, record number and the file's outcome."""
    return cleaning.rejected_records(cleaning.policy_files(_landing(spark, data_dir)))
