"""Delivery of the AML extract as monthly text files with a manifest of control totals.

Files are UTF-8 with a header line and one line for each row. Fields are separated by tabs. A backslash starts
an escape: ``\\\\`` is a backslash, ``\\t`` a tab, ``\\n`` and ``\\r`` the two line breaks, ``\\0`` a zero byte, and a field of ``\\N`` is
NULL. So every text survives, an empty one stays distinct from NULL, and any line break ends a row: files can be
split between readers at any line.

A delivery has its own folder and one subfolder for each calendar month, ``month=2024-01``. Its manifest is worked out from
the files as read back, after these were compared with what was written. Committing the manifest makes the
delivery visible; until then, and if anything fails, readers find the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import MONEY_TOTAL
from bankreports.functions import month_text
from bankreports.sources import tables as Tb

MANIFEST = "manifest"
NULL = r"\N"
#: Each character that a field cannot hold as it is, with the letter after the backslash. The backslash comes first, the line break last.
ESCAPES = (("\\", "\\"), ("\0", "0"), ("\t", "t"), ("\r", "r"), ("\n", "n"))
#: While escapes are undone, a line break stands for a backslash, which would else start an escape, and the other way round.
_HELD = {"\\": "\n", "\n": "\\"}


class DeliveryDiffers(ValueError):
    """The files read back are not the rows that were to be delivered."""


def _field(column: Column, kind: T.DataType) -> Column:
    text = column.cast("string")
    if isinstance(kind, T.StringType):
        for character, letter in ESCAPES:
            text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL))


def _value(field: Column, kind: T.DataType) -> Column:
    text = field
    if isinstance(kind, T.StringType):
        for character, letter in ESCAPES:
            text = F.replace(text, F.lit("\\" + letter), F.lit(_HELD.get(character, character)))
        text = F.translate(text, "".join(_HELD.values()), "".join(_HELD))
    return F.when(field != NULL, text.cast(kind))


def _fingerprint(columns: list[str]) -> list[Column]:
    """Number of rows and a sum over them that does not depend on their order."""
    return [F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("hashes")]


def write_text(rows: DataFrame, path: str, month_of: str) -> dict[str, object]:
    """Write the rows into a folder for each month of ``month_of``; return their fingerprint."""
    seen = Observation()
    month = month_text(month_of).alias("month")
    # Spark deals months out to tasks and splits large ones, so a month has few files but is not one task's work.
    dealt = rows.select(month, *rows.columns).hint("rebalance", "month").observe(seen, *_fingerprint(rows.columns))
    line = F.concat_ws("\t", *(_field(F.col(f.name), f.dataType) for f in rows.schema.fields)).alias("\t".join(rows.columns))
    # The writer gets whole lines: with no quotes and a separator that no line holds, it adds only the header.
    plain = {"header": True, "sep": "\r", "quote": "", "escape": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    dealt.select("month", line).write.partitionBy("month").options(**plain).csv(path)
    return seen.get


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a delivery's files in the declared types, with their ``month`` (NULL for undated rows)."""
    header = "\t".join(schema.names)
    month = F.regexp_extract("_metadata.file_path", r"/month=(\d{4}-\d\d)/[^/]*$", 1)
    # A delivery without rows has no month folders, so the month is taken from each file's path.
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path).select(F.nullif(month, F.lit("")).alias("month"), "value")
    lines, fields = lines.where(F.col("value") != header), F.split("value", "\t", -1)
    return lines.select("month", *(_value(fields[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))


def manifest(delivered: DataFrame) -> DataFrame:
    """Control totals of each month of a delivery."""
    return delivered.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("CUSTOMER_ID").alias("n_customers"),
        F.countDistinct("TRANSACTION_ID").alias("n_transactions"),
        F.sum("AMOUNT").cast(MONEY_TOTAL).alias("amount"),
    )


def files_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/files/run={run_id}"


def deliver(spark: SparkSession, extract: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Write the extract's rows as text files under ``root`` and commit them with their manifest, which is returned.

    A run that was committed stays as it is. Files that read back as other rows raise :class:`DeliveryDiffers`, and nothing becomes visible.
    """
    run_id = run_id or uuid.uuid4().hex
    if Tb.committed_runs(spark, root).where(F.col("run_id") == run_id).isEmpty():
        path = f"{files_path(root, run_id)}/{uuid.uuid4().hex}"  # a stopped attempt leaves a folder that nobody reads
        written = write_text(extract, path, "TRANSACTION_DATE")
        delivered = read_text(spark, path, extract.schema)
        found = delivered.agg(*_fingerprint(extract.columns)).first().asDict()
        if found != written:
            raise DeliveryDiffers(f"{path}: {written} was written, {found} read back")
        Tb.publish(spark, root, {MANIFEST: manifest(delivered).withColumn("path", F.lit(path)).coalesce(1)}, run_id)
    return delivered_manifest(spark, root)


def delivered_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the newest delivery."""
    return Tb.read_published(spark, root, MANIFEST).drop("path")


def delivered_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest delivery, read from its files."""
    first = Tb.read_published(spark, root, MANIFEST).select("path").first()
    return read_text(spark, first[0], schema).drop("month") if first else spark.createDataFrame([], schema)
