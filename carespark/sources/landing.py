"""Loading landing extracts (one header CSV per table, all text) into typed raw tables.

Steps per table, parents first:

1. scan the CSV as text (no type inference; only an empty field is NULL),
2. lower-case the headers, apply the aliases (``START`` -> ``start_time``) and match the
   rest ignoring underscores (``SERVICEDATE`` -> ``service_date``),
3. keep the declared columns, adding absent ones as NULL,
4. convert to the declared types (ids lower-cased), with shape checks so that
   e.g. a bare ``2020`` is not taken for a date,
5. check conversion, required columns, keys (against rows already loaded too)
   and references (against the parent tables already loaded),
6. append the batch to the raw table, or reject it whole.

The typed batch is written once (one CSV parse); validation reads that
columnar copy. A batch becomes part of the raw table only when its acceptance
marker is written, so a rejected or half-done batch is never read as data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructType, TimestampType

from carespark.functions import expr as X
from carespark.sources import schemas as S
from carespark.sources import warehouse as W

DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"
TIMESTAMP_TEXT = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
)
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
UUID_TEXT = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z"
# Text columns of one character.
SINGLE_LETTER = {"gender", "marital"}


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV read as text. Only an empty field becomes NULL; ``NA`` stays text.

    Quoted line breaks belong to their field, so a file is read by one task; ``path`` can be
    a folder of part files, which are read in parallel. Files may be compressed (``.csv.gz``).
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )


def normalize_header(name: str) -> str:
    lowered = name.strip().lower()
    return S.HEADER_ALIASES.get(lowered, lowered)


def header_mapping(table: str, headers: list[str]) -> list[tuple]:
    """How each landing header maps to a declared column of ``table``.

    One tuple ``(source_header, target_column, position)`` per header (target
    None when dropped) and one per declared column no header supplies
    (source and position None).
    """
    declared = S.columns(table)
    run_together = {c.replace("_", ""): c for c in declared}
    exact = {normalize_header(h) for h in headers}
    rows, seen = [], set()
    for pos, h in enumerate(headers, start=1):
        target = normalize_header(h)
        if target not in declared:
            target = run_together.get(target.replace("_", ""))
            if target in exact:  # another header names this column in full
                target = None
        if target in declared and target not in seen:
            rows.append((h, target, pos))
            seen.add(target)
        else:
            rows.append((h, None, pos))
    rows += [(None, c, None) for c in declared if c not in seen]
    return rows


def conform(text: DataFrame, table: str) -> DataFrame:
    """Declared columns of ``table`` (as text), by name; unknown headers dropped, absent ones NULL."""
    by_target = {}
    for src, target, _ in header_mapping(table, text.columns):
        if src is not None and target is not None:
            by_target[target] = src
    cols = []
    for c in S.columns(table):
        if c in by_target:
            v = F.col(f"`{by_target[c]}`")
            cols.append(F.nullif(v, F.lit("")).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return text.select(*cols)


def _convert(c: str, t, is_uuid: bool) -> tuple:
    """(typed value, conversion-failed flag) for a text column."""
    v = F.col(c)
    if isinstance(t, DateType):
        typed = F.when(v.rlike(DATE_TEXT), F.trim(v).try_cast("date"))
    elif isinstance(t, TimestampType):
        typed = F.when(v.rlike(TIMESTAMP_TEXT), F.trim(v).try_cast("timestamp"))
    elif isinstance(t, IntegerType):
        typed = F.when(v.rlike(INTEGER_TEXT), F.trim(v).try_cast("int"))
    elif isinstance(t, DecimalType):
        typed = F.when(X.is_number_text(v), F.trim(v).try_cast(t.simpleString()))
    elif is_uuid:
        typed = F.when(v.rlike(UUID_TEXT), X.lower_id(c))
    elif c in SINGLE_LETTER:
        typed = F.when(F.length(F.rtrim(v)) <= 1, v)
    else:
        typed = v
    return typed.cast(t), v.isNotNull() & typed.isNull()


def convert(conformed: DataFrame, table: str) -> DataFrame:
    """Typed columns plus ``_bad`` (count of values that failed to convert in the row)."""
    schema: StructType = S.TABLES[table]
    uuid_cols = set(S.uuid_columns(table))
    typed, bad = [], []
    for f in schema.fields:
        value, failed = _convert(f.name, f.dataType, f.name in uuid_cols)
        typed.append(value.alias(f.name))
        bad.append(failed.cast("int"))
    return conformed.select(*typed, reduce(lambda a, b: a + b, bad).alias("_bad"))


def check_types(conformed: DataFrame, table: str) -> DataFrame:
    """Values that do not convert to their declared type (bad dates, numbers, ids, overflow).

    One row per failing value: ``column_name`` and the text ``value``; empty
    means every value converts.
    """
    structs = []
    for f in S.TABLES[table].fields:
        _, failed = _convert(f.name, f.dataType, f.name in S.uuid_columns(table))
        structs.append(F.when(failed, F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"))))
    return conformed.select(F.explode(F.filter(F.array(*structs), lambda x: x.isNotNull())).alias("_v")).select("_v.*")


def type_profile(conformed: DataFrame, table: str) -> DataFrame:
    """Per declared column of ``table``: its non-empty landing values and those unfit for its type.

    All columns are counted in a single pass over the file.
    """
    names = S.columns(table)
    counts = []
    for f in S.TABLES[table].fields:
        _, failed = _convert(f.name, f.dataType, f.name in S.uuid_columns(table))
        counts += [F.count(f.name).alias(f"{f.name}_checked"), F.count_if(failed).alias(f"{f.name}_bad")]
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_checked").alias("values_checked"), F.col(f"{c}_bad").alias("bad_values"))
        for c in names
    ]
    return conformed.agg(*counts).select(F.lit(table).alias("table_name"), F.inline(F.array(*columns)))


def check_landing_types(spark: SparkSession, landing_dir: str, tables: list[str]) -> DataFrame:
    """``type_profile`` of the landing files of ``tables``, before anything is loaded."""
    profiles = [type_profile(conform(scan_csv(spark, f"{landing_dir}/{t}.csv"), t), t) for t in tables]
    return reduce(DataFrame.unionByName, profiles)


def _count(df: DataFrame) -> int:
    return df.count()


def validate(
    spark: SparkSession, batch: DataFrame, table: str, existing: DataFrame | None, parents: dict[str, DataFrame]
) -> dict:
    """Violation counts of a typed batch: conversion, required columns, keys and references."""
    required = S.required_columns(table)
    if "_bad" not in batch.columns:
        batch = batch.withColumn("_bad", F.lit(0))
    stats = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_bad").alias("bad_values"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
    ).first()
    report = {
        "rows": stats["rows"],
        "bad_values": stats["bad_values"] or 0,
        "null_required": sum(stats[f"null_{c}"] for c in required),
        "key_violations": 0,
        "orphans": 0,
    }
    if S.is_keyed(table):
        keys = batch.select(X.id_key("id").alias("id"))
        if existing is not None:
            keys = keys.unionByName(existing.select(X.id_key(X.lower_id("id")).alias("id")))
        report["key_violations"] = (
            keys.groupBy("id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("id").isNull() | (F.col("_c") > 1)).count()
        )
    orphan_sets = [
        batch.where(F.col(column).isNotNull())
        .select(X.id_key(column).alias("_ref"))
        .join(parents[parent].select(X.id_key(X.lower_id("id")).alias("_ref")), "_ref", "left_anti")
        for column, parent in S.parents(table)
    ]
    if orphan_sets:
        report["orphans"] = _count(reduce(DataFrame.unionByName, orphan_sets))
    report["accepted"] = (
        report["bad_values"] == 0
        and report["null_required"] == 0
        and report["key_violations"] == 0
        and report["orphans"] == 0
    )
    return report


def accepted_path(root: str, table: str, batch: str, anew: bool = False) -> str:
    return f"{root}/raw/{table}/_accepted/{'anew' if anew else 'batch'}={batch}"


def accepted_markers(spark: SparkSession, root: str, table: str) -> list[str]:
    """Markers of the batches that make up the table: the last one that began it anew and those after it."""
    names = W.list_markers(spark, f"{root}/raw/{table}/_accepted", "*")
    begun = [i for i, n in enumerate(names) if n.startswith("anew=")]
    return names[begun[-1] :] if begun else names


def accepted_batches(spark: SparkSession, root: str, table: str) -> list[str]:
    return [n.split("=", 1)[1] for n in accepted_markers(spark, root, table)]


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw table: every accepted batch, typed as declared."""
    schema = S.TABLES[table]
    batches = accepted_batches(spark, root, table)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[W.batch_path(root, table, b) for b in batches])


def raw_row_count(spark: SparkSession, root: str, table: str) -> int:
    """Rows of a raw table, from the acceptance markers (no data scan)."""
    total = 0
    for name in accepted_markers(spark, root, table):
        marker = W.read_marker(spark, f"{root}/raw/{table}/_accepted/{name}")
        total += int(marker["rows"]) if marker else 0
    return total


def load_batch(
    spark: SparkSession, typed: DataFrame, root: str, table: str, batch: str, anew: bool = False
) -> dict:
    """Validate a typed batch against the raw layer and append it whole, or reject it whole.

    With ``anew`` an accepted batch takes the place of the table's earlier batches.
    """
    accepted = accepted_path(root, table, batch, anew)
    marker = W.read_marker(spark, accepted)
    if marker is not None:
        return {"table_name": table, "rows": int(marker["rows"]), "accepted": True, "resumed": True}
    staged = f"{root}/raw/{table}/batch={batch}"
    typed.write.mode("overwrite").option("compression", "zstd").parquet(staged)
    written = spark.read.parquet(staged)
    existing = read_raw_table(spark, root, table) if S.is_keyed(table) and not anew else None
    parents = {p: read_raw_table(spark, root, p) for _, p in S.parents(table)}
    report = validate(spark, written, table, existing, parents)
    if report["accepted"]:
        W.write_marker(spark, accepted, rows=report["rows"], table=table)
    return {"table_name": table, **report, "resumed": False}


def typed_batch(df: DataFrame, table: str) -> DataFrame:
    """An already-typed batch (e.g. from Parquet) in the declared layout, ids lower-cased."""
    uuid_cols = set(S.uuid_columns(table))
    return df.select(
        *[
            (X.lower_id(f.name) if f.name in uuid_cols else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in S.TABLES[table].fields
        ]
    )


def append_table_checked(spark: SparkSession, batch: DataFrame, root: str, table: str, batch_id: str) -> tuple:
    """Append ``batch`` to raw table ``table`` if, with the rows already there, keys stay unique,
    required columns are filled and references resolve; otherwise append nothing.

    Returns ``(table_name, rows_before, rows_after, rejected)``.
    """
    before = raw_row_count(spark, root, table)
    report = load_batch(spark, typed_batch(batch, table), root, table, batch_id)
    after = raw_row_count(spark, root, table)
    return (table, before, after, not report["accepted"])


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame | None:
    """The typed batch of ``<landing_dir>/<table>.csv``; None when the file is missing."""
    try:
        text = scan_csv(spark, f"{landing_dir}/{table}.csv")
    except AnalysisException:
        return None
    return convert(conform(text, table), table)


class RejectedTables(RuntimeError):
    """Landing files that were read but not accepted."""


def load_tables(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    batch: str,
    table: str | None = None,
    must_accept: bool = False,
    anew: bool = False,
    levels: list[list[str]] = S.LOAD_LEVELS,
) -> DataFrame:
    """Load one table or all of ``levels``, parents first; one row per table with ``rows_loaded``.

    A missing file is skipped (0 rows). Loading is repeatable: a table whose
    batch was already accepted under ``batch`` is not loaded again. With ``must_accept``
    a rejected table raises ``RejectedTables`` before tables that refer to it are loaded.
    With ``anew`` each loaded table holds only this load's rows; a table without a file keeps its own.
    """
    from carespark.session import in_parallel

    levels = [[table]] if table else levels
    loaded: dict[str, int] = {}
    any_file = False

    def load_one(t: str) -> int | None:
        typed = read_landing(spark, landing_dir, t)
        if typed is None:
            return None
        report = load_batch(spark, typed, root, t, batch, anew)
        if must_accept and not report["accepted"]:
            raise RejectedTables(f"{t} was rejected: {report}")
        return int(report["rows"]) if report["accepted"] else 0

    for level in levels:
        for t, n in in_parallel({t: (lambda t=t: load_one(t)) for t in level}).items():
            any_file = any_file or n is not None
            loaded[t] = n or 0
    if not any_file:
        raise FileNotFoundError(f"no landing CSV under {landing_dir}")
    order = sorted(loaded, key=list(S.TABLES).index)
    return spark.createDataFrame([(t, loaded[t]) for t in order], "table_name string, rows_loaded bigint")


def conform_headers_report(spark: SparkSession, landing_dir: str, tables: list[str] = S.LOAD_ORDER) -> DataFrame:
    """Header-to-column mapping of each landing file (read from the file's header line)."""
    rows = []
    for t in tables:
        try:
            headers = scan_csv(spark, f"{landing_dir}/{t}.csv").columns
        except AnalysisException:
            continue
        rows += [(t, *r) for r in header_mapping(t, headers)]
    return spark.createDataFrame(
        rows, "table_name string, source_header string, target_column string, position int"
    )


class LoadedTables:
    """The raw layer of a warehouse root, with the same interface as ``RawTables``."""

    def __init__(self, spark: SparkSession, root: str):
        from carespark.session import configure

        self.spark = configure(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        if name not in S.TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return read_raw_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in S.TABLES:
            return self.table(name)
        raise AttributeError(name)
