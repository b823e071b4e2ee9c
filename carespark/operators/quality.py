"""Data-quality checks. Each returns its findings as a small DataFrame.

The load-time constraints of the raw layer (keys, required columns,
references, UUID form) and the declared data tests of the staging layer are
expressed as aggregates, so each table is scanned once per check and only
counts leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.staging import Staged
from carespark.sources import schemas as S
from carespark.sources.tables import RawTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows_from_struct_list(df: DataFrame, structs: list) -> DataFrame:
    """Turn one aggregated row into several rows (one per struct)."""
    return df.select(F.inline(F.array(*structs)))


def row_counts(raw: RawTables, tables: list[str] = S.LOAD_ORDER) -> DataFrame:
    """Rows per raw table, repeated rows and rows with NULLs included."""
    return _union(
        [
            raw.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), "rows"
            )
            for t in tables
        ]
    )


def check_required_columns(raw: RawTables) -> DataFrame:
    """NULL count of every required raw column (an empty string is not NULL)."""
    frames = []
    for table, cols in S.REQUIRED.items():
        agg = raw.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols])
        frames.append(
            _rows_from_struct_list(
                agg,
                [
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_n_{c}").alias("null_rows"),
                    )
                    for c in cols
                ],
            )
        )
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def check_primary_keys(raw: RawTables, tables: list[str] = S.KEYED_TABLES) -> DataFrame:
    """NULL ids, repeated ids (compared lower-cased) and rows holding a repeated id, per keyed table."""
    frames = []
    for t in tables:
        per_key = raw.table(t).groupBy(X.lower_id("id").alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_c"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col("_k").isNotNull() & (F.col("_c") > 1)).alias("repeated_keys"),
                F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0))
                .alias("rows_with_repeated_key"),
            ).select(
                F.lit(t).alias("table_name"),
                F.col("null_keys").cast("bigint").alias("null_keys"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
                F.col("rows_with_repeated_key").cast("bigint").alias("rows_with_repeated_key"),
            )
        )
    return _union(frames).withColumn(
        "passed",
        (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0) & (F.col("rows_with_repeated_key") == 0),
    )


def reference_values(raw: RawTables, references=S.REFERENCES) -> DataFrame:
    """Every non-NULL reference value, counted per (child table, column, parent, lower-cased value).

    One scan per child table; repeated values collapse before any shuffle, so a
    patient referenced by a third of all rows becomes a single row here.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in references:
        by_child.setdefault(child, []).append((column, parent))
    frames = []
    for child, refs in by_child.items():
        structs = [
            F.struct(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                X.lower_id(column).alias("value"),
            )
            for column, parent in refs
        ]
        frames.append(raw.table(child).select(F.inline(F.array(*structs))))
    return (
        _union(frames)
        .where(F.col("value").isNotNull())
        .groupBy("child_table", "child_column", "parent_table", "value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def parent_keys(raw: RawTables, parents: list[str]) -> DataFrame:
    """Distinct lower-cased ids of each parent table, tagged with the table name."""
    return _union(
        [raw.table(p).select(F.lit(p).alias("parent_table"), X.lower_id("id").alias("value")) for p in parents]
    ).distinct()


def check_foreign_keys(raw: RawTables, references=S.REFERENCES) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id (letter case ignored)."""
    spark = raw.spark
    parents = sorted({p for _, _, p in references})
    orphans = (
        reference_values(raw, references)
        .join(parent_keys(raw, parents), ["parent_table", "value"], "left_anti")
        .groupBy("child_table", "child_column")
        .agg(F.sum("_rows").alias("orphan_rows"))
    )
    declared = spark.createDataFrame(
        [(c, col, p) for c, col, p in references], "child_table string, child_column string, parent_table string"
    )
    return declared.join(orphans, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        (F.coalesce(F.col("orphan_rows"), F.lit(0)) == 0).alias("passed"),
    )


def uuid_case_audit(raw: RawTables) -> DataFrame:
    """Non-NULL, non-canonical and lower-case-fixable UUID values per id and reference column."""
    frames = []
    for table, cols in S.UUID_COLUMNS.items():
        aggs = []
        for c in cols:
            v = F.col(c)
            bad = v.isNotNull() & ~X.is_canonical_uuid(v)
            aggs += [
                F.count(v).alias(f"_nn_{c}"),
                F.count_if(bad).alias(f"_bad_{c}"),
                F.count_if(bad & X.is_canonical_uuid(F.lower(v))).alias(f"_fix_{c}"),
            ]
        agg = raw.table(table).agg(*aggs)
        frames.append(
            _rows_from_struct_list(
                agg,
                [
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_nn_{c}").alias("non_null_rows"),
                        F.col(f"_bad_{c}").alias("non_canonical_rows"),
                        F.col(f"_fix_{c}").alias("fixable_rows"),
                    )
                    for c in cols
                ],
            )
        )
    return _union(frames)


def repeated_fact_rows(raw: RawTables, tables: list[str] = S.FACT_TABLES) -> DataFrame:
    """Exact repeated rows per keyless fact table (all columns equal, NULL equal to NULL).

    Copies of one row are counted with a grouped count, which combines map-side,
    so even a row repeated millions of times costs one shuffle row per task.
    """
    frames = []
    for t in tables:
        df = raw.table(t)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(
            copies.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.max("_c"), F.lit(0)).cast("bigint").alias("max_copies"),
            ).select(
                F.lit(t).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies",
            )
        )
    return _union(frames)


# The declared data tests of the staging layer: (view, column, test).
DATA_TESTS = [
    ("stg_patients", "patient_id", "unique"),
    ("stg_patients", "patient_id", "not_null"),
    ("stg_patients", "gender", "not_null"),
    ("stg_patients", "birthdate", "not_null"),
    ("stg_encounters", "encounter_id", "unique"),
    ("stg_encounters", "encounter_id", "not_null"),
    ("stg_encounters", "patient_id", "not_null"),
    ("stg_conditions", "patient_id", "not_null"),
    ("stg_medications", "patient_id", "not_null"),
    ("stg_procedures", "patient_id", "not_null"),
    ("stg_observations", "patient_id", "not_null"),
]


def data_test_failures(views: dict[str, DataFrame], tests=DATA_TESTS) -> DataFrame:
    """Failures of each declared test: NULL rows for not_null, repeated non-NULL values for unique."""
    frames = []
    by_view: dict[str, list[tuple[str, str]]] = {}
    for view, column, test in tests:
        by_view.setdefault(view, []).append((column, test))
    for view, checks in by_view.items():
        df = views[view]
        not_null = [(c, t) for c, t in checks if t == "not_null"]
        if not_null:
            agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c, _ in not_null])
            frames.append(
                _rows_from_struct_list(
                    agg,
                    [
                        F.struct(
                            F.lit(view).alias("model"), F.lit(c).alias("column_name"),
                            F.lit("not_null").alias("test"), F.col(f"_nn_{c}").alias("failures"),
                        )
                        for c, _ in not_null
                    ],
                )
            )
        for c, t in checks:
            if t != "unique":
                continue
            repeated = (
                df.where(F.col(c).isNotNull())
                .groupBy(X.id_key(c))
                .agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.count_if(F.col("_c") > 1).alias("failures"))
            )
            frames.append(
                repeated.select(
                    F.lit(view).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("unique").alias("test"), "failures",
                )
            )
    return _union(frames).withColumn("passed", F.col("failures") == 0)


def observation_value_parse_failures(observations: DataFrame) -> DataFrame:
    """Observations typed exactly ``numeric`` whose non-NULL value text is not a number."""
    return observations.where(
        (F.col("type") == F.lit("numeric")) & F.col("value").isNotNull() & ~X.is_number_text("value")
    ).select(
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("encounter").alias("encounter_id"),
        F.col("date_time").alias("observed_at"),
        F.col("code").alias("loinc_code"),
        "value",
    )


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(RawTables(spark, data_dir))


def run_check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_required_columns(RawTables(spark, data_dir))


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_primary_keys(RawTables(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys(RawTables(spark, data_dir))


def run_uuid_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return uuid_case_audit(RawTables(spark, data_dir))


def run_repeated_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_fact_rows(RawTables(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return data_test_failures(Staged(RawTables(spark, data_dir), as_of).views())


def run_observation_value_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_value_parse_failures(RawTables(spark, data_dir).observations)
