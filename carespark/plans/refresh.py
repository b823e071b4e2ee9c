"""The refresh: raw tables -> staging views -> six marts -> data tests -> CSV exports.

A refresh runs under a run id inside a warehouse root:

* ``<root>/raw/<table>/``: raw batches (see ``carespark.sources.landing``),
* ``<root>/marts/<mart>/v=<run id>/``: mart versions (Parquet),
* ``<root>/exports/<mart>/v=<run id>/``: CSV exports,
* ``<root>/runs/<run id>/steps/<step>/``: a marker per finished step.

Every write goes to a new version, so readers see either the previous or the
new mart, never a half-written one. Restarting a stopped run with the same run
id skips what the markers show as finished: a table loaded under that run is
not loaded again, finished marts are not rebuilt, and tests always run again
before any export. Exports are written only when every data test passes; a run whose
tests fail withdraws the exports of earlier runs. Every run loads the landing files
anew: its batches replace what earlier runs loaded, so repeating a refresh repeats its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.operators.anomalies import encounter_cost_anomalies, monthly_volume_anomalies
from carespark.operators.marts import (
    condition_prevalence,
    encounter_trends,
    medication_utilization,
    patient_demographics,
)
from carespark.operators.quality import data_test_failures
from carespark.operators.staging import Staged
from carespark.sources import warehouse as W
from carespark.sources.landing import LoadedTables, load_tables
from carespark.session import in_parallel
from carespark.sources.sinks import export_csv, write_table

MARTS = [
    "patient_demographics",
    "encounter_trends",
    "condition_prevalence",
    "medication_utilization",
    "encounter_cost_anomalies",
    "monthly_volume_anomalies",
]
STAGING_VIEWS = [
    "stg_patients", "stg_encounters", "stg_conditions",
    "stg_medications", "stg_procedures", "stg_observations",
]
STAGING_NAMESPACE = "global_temp"


def publish_staging(staged: Staged) -> dict[str, DataFrame]:
    """Register the six staging transforms as views in the staging namespace.

    The namespace is Spark's global temporary view database, kept apart from
    raw tables and marts; views are replaced on every run.
    """
    views = staged.views()
    for name, df in views.items():
        df.createOrReplaceGlobalTempView(name)
    return {name: df.sparkSession.table(f"{STAGING_NAMESPACE}.{name}") for name, df in views.items()}


def staging_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view_name"), "rows") for n, df in views.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_folder(root: str, mart: str) -> str:
    return f"{root}/marts/{mart}"


def export_folder(root: str, mart: str) -> str:
    return f"{root}/exports/{mart}"


def build_marts(
    spark: SparkSession,
    staged: Staged,
    payers: DataFrame,
    root: str,
    version: str,
    on_step: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Write the six marts as version ``version``, patient demographics first.

    The fact marts read the written patient mart (narrowed to id, band and
    demographics), so demographics are computed once. A mart already committed
    under ``version`` is not rebuilt.
    """
    rows: dict[str, int] = {}

    def build(name: str, make: Callable[[], DataFrame]) -> None:
        folder = mart_folder(root, name)
        path = f"{folder}/v={version}"
        if W.is_committed(spark, path):
            rows[name] = spark.read.parquet(path).count()
        else:
            rows[name] = write_table(make(), folder, version)
        if on_step:
            on_step(f"mart:{name}")

    build("patient_demographics", lambda: patient_demographics(staged.patients, staged.encounters, staged.conditions))
    patients = spark.read.parquet(f"{mart_folder(root, 'patient_demographics')}/v={version}")
    bands = patients.select("patient_id", "age_band", "gender", "race", "state")
    readers = {
        "encounter_trends": lambda: encounter_trends(staged.encounters, bands, payers),
        "condition_prevalence": lambda: condition_prevalence(staged.conditions, bands, staged.patients, staged.encounters),
        "medication_utilization": lambda: medication_utilization(staged.medications, bands, payers),
        "encounter_cost_anomalies": lambda: encounter_cost_anomalies(staged.encounters, bands),
        "monthly_volume_anomalies": lambda: monthly_volume_anomalies(staged.encounters),
    }
    # The five marts that read the patient mart are independent of each other.
    in_parallel({name: (lambda name=name, make=make: build(name, make)) for name, make in readers.items()})
    return {m: rows[m] for m in MARTS}


MART_NAMESPACE = "marts"


def publish_marts(spark: SparkSession, root: str, version: str, database: str = MART_NAMESPACE) -> None:
    """Point the catalog tables ``<database>.<mart>`` at version ``version`` of each mart.

    The marts get their own namespace, apart from raw tables and the staging
    views; re-pointing a table is a catalog change, so readers switch from one
    complete version to the next.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in MARTS:
        path = f"{mart_folder(root, name)}/v={version}"
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def export_marts(
    spark: SparkSession, root: str, version: str, marts: list[str] = MARTS, single_file: bool = False
) -> dict[str, int]:
    """Export each mart version as a header CSV version of the same id."""
    def export(name: str) -> int:
        path = f"{export_folder(root, name)}/v={version}"
        mart = spark.read.parquet(f"{mart_folder(root, name)}/v={version}")
        if W.is_committed(spark, path):
            if W.latest_version(spark, export_folder(root, name)) is None:
                W.commit(spark, path)  # withdrawn since
            return mart.count()
        return export_csv(mart, export_folder(root, name), version, single_file)

    return in_parallel({name: (lambda name=name: export(name)) for name in marts})


def _step(root: str, run_id: str, step: str) -> str:
    return f"{root}/runs/{run_id}/steps/{step}"


def full_refresh(
    spark: SparkSession,
    root: str,
    run_id: str,
    landing_dir: str | None = None,
    as_of=None,
    skip_load: bool = False,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load (unless ``skip_load``), stage, build marts, test, and export if every test passes.

    Returns one row per mart: ``mart_name, rows, tests_passed, exported``.
    Calling it again with the same ``run_id`` resumes a stopped run. A rejected table stops
    the run before anything is built; the next call reads its corrected file.
    ``on_step`` is called with each finished step's name (for progress reporting).
    """
    def done(step: str, **fields) -> None:
        W.write_marker(spark, _step(root, run_id, step), step=step, **fields)
        if on_step:
            on_step(step)

    if not skip_load:
        if W.read_marker(spark, _step(root, run_id, "load")) is None:
            if landing_dir is None:
                raise ValueError("landing_dir is required unless skip_load is set")
            load_tables(spark, landing_dir, root, batch=run_id, must_accept=True, anew=True)
            done("load")
    raw = LoadedTables(spark, root)
    staged = Staged(raw, as_of)
    views = publish_staging(staged)
    done("staging")
    rows = build_marts(spark, staged, raw.payers, root, run_id, on_step)
    publish_marts(spark, root, run_id)
    done("marts")
    tests = data_test_failures(views)
    passed = tests.where(~F.col("passed")).isEmpty()
    done("tests", passed=passed)
    exported = False
    if passed:
        export_marts(spark, root, run_id)
        exported = True
        done("export")
    else:
        in_parallel({m: (lambda m=m: W.withdraw(spark, export_folder(root, m), run_id)) for m in MARTS})
    return spark.createDataFrame(
        [(m, rows[m], passed, exported) for m in MARTS],
        "mart_name string, rows bigint, tests_passed boolean, exported boolean",
    )


def run_publish_staging_layer(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish the staging views over the raw tables of ``data_dir``; rows per view."""
    from carespark.sources.tables import RawTables

    return staging_row_counts(publish_staging(Staged(RawTables(spark, data_dir), as_of)))


def _built_marts(spark: SparkSession, data_dir: str, as_of=None) -> tuple[str, str, dict[str, int]]:
    from carespark.session import workspace
    from carespark.sources.tables import RawTables

    raw = RawTables(spark, data_dir)
    root, version = workspace(spark, "warehouse"), W.new_run_id()
    return root, version, build_marts(spark, Staged(raw, as_of), raw.payers, root, version)


def run_build_mart_tables(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild the six marts from the raw tables of ``data_dir`` into the shared warehouse folder."""
    root, version, rows = _built_marts(spark, data_dir, as_of)
    publish_marts(spark, root, version)
    return spark.createDataFrame([(m, rows[m]) for m in MARTS], "mart_name string, rows bigint")


def run_export_marts_csv(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Build the six marts and export each as a header CSV; rows exported per mart."""
    root, version, _ = _built_marts(spark, data_dir, as_of)
    exported = export_marts(spark, root, version)
    return spark.createDataFrame([(m, exported[m]) for m in MARTS], "mart_name string, rows_exported bigint")


def anomaly_review(spark: SparkSession, root: str, version: str, k_top: int = 20, k_types: int = 10, k_classes: int = 5) -> DataFrame:
    """Read both anomaly marts, write the six review tables, export the six marts; rows per artifact."""
    from carespark.operators import review

    cost = spark.read.parquet(f"{mart_folder(root, 'encounter_cost_anomalies')}/v={version}")
    volume = spark.read.parquet(f"{mart_folder(root, 'monthly_volume_anomalies')}/v={version}")
    tables = {
        "cost_anomaly_rate": review.cost_anomaly_rate(cost),
        "top_cost_anomalies": review.top_cost_anomalies(cost, k_top),
        "cost_score_points": review.cost_score_points(cost),
        "anomalies_by_type": review.anomalies_by_type(cost, k_types),
        "top_encounter_classes": review.top_encounter_classes(volume, k_classes),
        "top_class_volume_series": review.top_class_volume_series(volume, k_classes),
    }
    written = in_parallel({name: (lambda name=name, df=df: write_table(df, f"{root}/review/{name}", version))
                           for name, df in tables.items()})
    counts = [(name, written[name]) for name in tables]
    exported = export_marts(spark, root, version)
    counts += [(m, exported[m]) for m in MARTS]
    return spark.createDataFrame(counts, "artifact string, rows bigint")


def run_anomaly_review(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    root, version, _ = _built_marts(spark, data_dir, as_of)
    return anomaly_review(spark, root, version)


def run_cluster_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite encounters and fact tables by event year and patient; rows per table and year."""
    from carespark.session import workspace
    from carespark.sources.sinks import cluster_fact_tables
    from carespark.sources.tables import RawTables

    return cluster_fact_tables(RawTables(spark, data_dir), workspace(spark, "clustered"), W.new_run_id())
