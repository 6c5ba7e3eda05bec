"""CSV sinks and typed CSV scans.

Reports are written as ';'-separated UTF-8 text with a header, quoting only
fields that need it, doubled inner quotes, nulls as empty fields and empty
strings as "".  Values are never trimmed.  Each task writes its own part
file, so a large report is written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.schema import staged_schema
from martflow.sources.tables import folder_exists

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str, only_if_rows: bool = True) -> bool:
    """Write ``df`` as a ';' CSV report folder; with ``only_if_rows`` nothing is written when empty.

    Returns whether a report was written.
    """
    if only_if_rows and df.isEmpty():
        return False
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


# Empty unquoted fields are read as this marker and then as null, so that a
# quoted empty field ("") reads back as an empty string.
_NULL_MARK = "\u0000null\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Read a ';' CSV report back as text columns; ``multiline`` lets quoted fields span lines.

    A report without rows was never written and reads as none.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema)
                 .options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", nullValue=_NULL_MARK)
                 .csv(path))


def read_typed_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a standardized extract CSV with the declared staging layout.

    A value that does not convert fails the whole read, whichever columns are used, with an
    error that names its file and the extract line (``source_file`` and ``line_no``) it came
    from.  Values are read as text and converted here, because the reader itself only parses
    the columns in use.  The file is splittable (no embedded line breaks).
    """
    layout = staged_schema()
    text = read_csv_text(spark, path, layout.names, multiline=False)
    bad = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
           for f in layout if not isinstance(f.dataType, T.StringType)]
    found = F.concat_ws(", ", *bad)
    message = F.concat(F.lit("does not convert: "), found, F.lit(" in "), F.input_file_name(), F.lit(", line "),
                       F.coalesce("line_no", F.lit("?")), F.lit(" of "), F.coalesce("source_file", F.lit("?")))
    return (text.where(F.when(found == "", True).otherwise(F.raise_error(message).cast("boolean")))
                .select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in layout]))


def write_staged_csv(staged: DataFrame, path: str) -> None:
    """Write typed staging rows as a ';' CSV with ISO dates and true/false flags."""
    staged.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
