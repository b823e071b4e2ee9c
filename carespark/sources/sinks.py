"""Writers: CSV exports for BI tools and clustered fact-table layouts.

Exports are written as new versions (see ``carespark.sources.warehouse``), so
an export replaces the earlier one for readers without deleting it, and a
failed export leaves the earlier one readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.functions import expr as X
from carespark.sources import schemas as S
from carespark.sources import warehouse as W

# CSV options that survive a round trip: quotes doubled, no trimming, UTF-8,
# microsecond timestamps with their offset, NULL as an empty field and an empty
# string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
}
# On read, Spark turns a quoted empty field into ``emptyValue`` and then treats
# anything equal to ``nullValue`` as NULL, so "" and NULL would collapse. The
# reader marks quoted empty fields with a token no text contains and maps it
# back to the empty string.
EMPTY_MARK = "\u0000carespark-empty\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def export_csv(df: DataFrame, folder: str, version: str, single_file: bool = False) -> int:
    """Write ``df`` as a header CSV version of ``folder``; returns the number of data rows written.

    Part files are written in parallel; ``single_file`` coalesces to one file
    for small marts whose consumers want a single download.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    W.write_version(out, folder, version, fmt="csv", **CSV_OPTIONS)
    return int(obs.get["rows"])


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest committed CSV export of ``folder``, read with the mart's schema."""
    df = W.read_latest(spark, folder, fmt="csv", schema=schema, **CSV_READ_OPTIONS)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, folder: str, version: str) -> int:
    """Write ``df`` as a Parquet version of ``folder``; returns the row count (observed while writing)."""
    obs = Observation()
    W.write_version(df.observe(obs, F.count(F.lit(1)).alias("rows")), folder, version, compression="zstd")
    return int(obs.get["rows"])


def cluster_by_year(df: DataFrame, event_col: str, patient_col: str, partitions: int | None = None) -> DataFrame:
    """Rows ready for a year-partitioned layout, ordered by patient and time inside each file.

    Range partitioning on (year, patient) spreads a large year over many tasks
    and gives each file a narrow patient range, so Parquet min/max statistics
    prune patient filters; year folders prune date filters.
    """
    year = X.utc_year(event_col) if dict(df.dtypes)[event_col] == "timestamp" else F.year(event_col)
    with_year = df.withColumn("event_year", year.cast("int"))
    ranged = (
        with_year.repartitionByRange(partitions, "event_year", patient_col)
        if partitions
        else with_year.repartitionByRange("event_year", patient_col)
    )
    return ranged.sortWithinPartitions("event_year", patient_col, event_col)


def write_clustered(
    df: DataFrame, folder: str, version: str, event_col: str, patient_col: str, code_cols: tuple[str, ...] = ("code",)
) -> str:
    """Write ``df`` clustered by year and patient, with a Bloom filter for each code column.

    Codes are spread over all patients, so minima and maxima don't tell where one occurs; the
    filters do, and a reader that looks for a code skips the row groups without it.
    """
    path = f"{folder}/v={version}"
    writer = cluster_by_year(df, event_col, patient_col).write.mode("overwrite").partitionBy("event_year")
    for c in set(code_cols) & set(df.columns):
        # The size follows the number of different codes in a row group.
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.parquet(path)
    return path


def cluster_fact_tables(raw, root: str, version: str, tables: list[str] | None = None) -> DataFrame:
    """Rewrite encounters and the fact tables laid out by event year and patient.

    Values are unchanged except ids, which are lower-cased. Returns one row per
    table and year with its row count, read back from the written layout.
    """
    from carespark.session import in_parallel

    spark = raw.spark
    tables = tables or list(S.EVENT_TIME)

    def rewrite(t: str) -> DataFrame:
        df = raw.table(t)
        df = df.select(
            *[X.lower_id(c).alias(c) if c in S.UUID_COLUMNS[t] else F.col(c) for c in df.columns]
        )
        path = write_clustered(df, f"{root}/clustered/{t}", version, S.EVENT_TIME[t], "patient")
        return (
            spark.read.parquet(path)
            .groupBy("event_year")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), F.col("event_year").cast("int"), "rows")
        )

    done = in_parallel({t: (lambda t=t: rewrite(t)) for t in tables})
    return reduce(DataFrame.unionByName, [done[t] for t in tables])
