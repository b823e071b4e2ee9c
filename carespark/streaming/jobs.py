"""Structured Streaming jobs over arriving encounters and observations.

Sources are Parquet file streams (a folder new extract files land in). Every
job keeps its progress in a checkpoint folder under the shared checkpoint
directory, so it can be stopped and started again: Spark replays an
unfinished micro-batch and skips finished ones.

* Ingest and dedup use Spark's streaming deduplication state and the file sink,
  which commits each micro-batch exactly once.
* Monthly counts and the trends mart use streaming aggregation state; exact
  distinct patients come from a deduplicating stream of (group, patient) keys
  feeding a count. Results are written per micro-batch as a new committed
  version of a small result table (complete output).
* Cost alerts need each encounter's baseline in arrival order, which is not a
  streaming aggregate: ``foreachBatch`` scores the micro-batch against the
  per-group cost moments kept from earlier batches (a versioned table) and the
  earlier rows of the same batch, then writes the updated moments. Versions are
  keyed by batch id, so a replayed batch rewrites exactly what it wrote before.
* Claim balances and each patient's latest observations are keyed tables that every
  micro-batch is merged into (see ``merged``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carespark.functions import expr as X
from carespark.operators import file_order as FO
from carespark.operators.marts import patient_bands, payer_names
from carespark.operators.staging import stage_encounters, stage_patients
from carespark.session import configure, workspace
from carespark.sources import schemas as S
from carespark.sources import warehouse as W
from carespark.streaming.merged import MergedTable

TREND_KEYS = [
    "encounter_year", "encounter_month", "encounter_class", "encounter_type",
    "payer_name", "age_band", "gender", "race", "state",
]


def file_stream(
    spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of a raw table's files in ``folder``, with arrival order columns ``_file`` and ``_row``.

    The table can be single files or folders of part files, as Spark writes them.
    """
    configure(spark)
    reader = spark.readStream.format("parquet").schema(S.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder.rstrip('/')}/{glob or f'{table}*.parquet'}").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_stream(rows: DataFrame, table: MergedTable, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of ``rows`` into ``table``."""
    return (
        rows.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _version_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _complete_to_versions(folder: str):
    """foreachBatch sink: each micro-batch's complete result becomes a committed version."""
    def write(df: DataFrame, batch_id: int) -> None:
        W.write_version(df, folder, _version_id(batch_id))
    return write


# ---------------------------------------------------------------- ingest and dedup


def ingested_encounters(stream: DataFrame) -> DataFrame:
    """Encounters in the raw layout with ids lower-cased and renamed, first arrival of each id kept."""
    return stream.select(
        X.lower_id("id").alias("encounter_id"), "start_time", "stop_time",
        X.lower_id("patient").alias("patient_id"),
        X.lower_id("organization").alias("organization_id"),
        X.lower_id("provider").alias("provider_id"),
        X.lower_id("payer").alias("payer_id"),
        F.col("encounterclass").alias("encounter_class"), "code", "description",
        "base_encounter_cost", "total_claim_cost", "payer_coverage",
        F.col("reasoncode").alias("reason_code"), F.col("reasondescription").alias("reason_description"),
    ).dropDuplicates(["encounter_id"])


def ingest_encounters(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each new encounter id to the raw table at ``sink`` exactly once."""
    return (
        ingested_encounters(stream).writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def dedup_observations(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct observation row once, however far apart its repeats arrive.

    The state holds a SHA-256 of each row, not the row. JSON of the values as text tells
    all rows apart: it leaves out NULLs, quotes text and names every value.
    """
    cols = S.columns("observations")
    row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]), {"ignoreNullFields": "true"})
    return (
        stream.select(*cols, F.unhex(F.sha2(row, 256)).alias("_row_hash"))
        .dropDuplicates(["_row_hash"]).drop("_row_hash").writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# ---------------------------------------------------------------- monthly counts


def monthly_count_queries(stream: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    rows = stream.select(
        F.col("encounterclass").alias("encounter_class"),
        X.utc_month("start_time").alias("encounter_month"),
        X.lower_id("patient").alias("patient_id"),
        "total_claim_cost",
    )
    counts = rows.groupBy("encounter_class", "encounter_month").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
    )
    patients = (
        rows.dropDuplicates(["encounter_class", "encounter_month", "patient_id"])
        .groupBy("encounter_class", "encounter_month")
        .agg(F.count(F.lit(1)).alias("unique_patients"))
    )
    return [
        counts.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(f"{out}/counts"))
        .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start(),
        patients.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(f"{out}/patients"))
        .option("checkpointLocation", f"{checkpoint}/patients").trigger(availableNow=True).start(),
    ]


def _null_safe_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])
    return a.join(b, cond, "left").select(a["*"], *[b[c] for c in b.columns if c not in keys])


def monthly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    counts = W.read_latest(spark, f"{out}/counts")
    patients = W.read_latest(spark, f"{out}/patients")
    keys = ["encounter_class", "encounter_month"]
    return _null_safe_join(counts, patients, keys).select(
        *keys, "encounter_count", F.col("unique_patients").cast("bigint"),
        F.col("total_claim_cost").cast("decimal(38,2)"),
    )


# ---------------------------------------------------------------- encounter trends


def trend_rows(stream: DataFrame, bands: DataFrame, payers: DataFrame) -> DataFrame:
    staged = stage_encounters(stream)
    return (
        staged.join(bands, "patient_id", "left")
        .join(payer_names(payers), "payer_id", "left")
        .select(
            "encounter_year", "encounter_month", "encounter_class",
            F.col("description").alias("encounter_type"), "payer_name", "age_band", "gender", "race", "state",
            "patient_id", "total_claim_cost", "payer_coverage", "patient_oop",
            X.micros_between("start_time", "stop_time").alias("_micros"),
        )
    )


def trend_queries(stream: DataFrame, bands: DataFrame, payers: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    rows = trend_rows(stream, bands, payers)
    sums = rows.groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("_cost_sum"), F.count("total_claim_cost").alias("_cost_n"),
        F.sum("payer_coverage").alias("_cov_sum"), F.sum("patient_oop").alias("_oop_sum"),
        F.sum(F.col("_micros").cast("decimal(38,0)")).alias("_us_sum"), F.count("_micros").alias("_us_n"),
    )
    patients = (
        rows.dropDuplicates(TREND_KEYS + ["patient_id"]).groupBy(*TREND_KEYS)
        .agg(F.count(F.lit(1)).alias("unique_patients"))
    )
    return [
        sums.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(f"{out}/sums"))
        .option("checkpointLocation", f"{checkpoint}/sums").trigger(availableNow=True).start(),
        patients.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(f"{out}/patients"))
        .option("checkpointLocation", f"{checkpoint}/patients").trigger(availableNow=True).start(),
    ]


def trends_result(spark: SparkSession, out: str) -> DataFrame:
    sums = W.read_latest(spark, f"{out}/sums")
    patients = W.read_latest(spark, f"{out}/patients")
    joined = _null_safe_join(sums, patients, TREND_KEYS)
    return joined.select(
        *TREND_KEYS,
        "encounter_count", F.col("unique_patients").cast("bigint"),
        X.round_div(X.units("_cost_sum"), F.col("_cost_n") * F.lit(100), 2).alias("avg_claim_cost"),
        X.round_half_up(F.col("_cost_sum"), 2).alias("total_claim_cost"),
        X.round_half_up(F.col("_cov_sum"), 2).alias("total_payer_coverage"),
        X.round_half_up(F.col("_oop_sum"), 2).alias("total_patient_oop"),
        X.round_div(F.col("_us_sum"), F.col("_us_n") * F.lit(X.MICROS_PER_HOUR), 2).alias("avg_duration_hours"),
    )


# ---------------------------------------------------------------- cost alerts


def cost_alert_writer(out: str, z: float = 3.0, min_baseline: int = 10, block_rows: int = FO.BLOCK_ROWS):
    """foreachBatch function: score a micro-batch in arrival order and carry per-group moments forward."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = _version_id(batch_id)
        earlier = [n for n in W.committed_children(spark, f"{out}/state") if n < f"v={version}"]
        state = spark.read.parquet(f"{out}/state/{earlier[-1]}") if earlier else None
        rows = FO.with_blocks(batch, block_rows).persist()
        W.write_version(FO.cost_alerts(rows, z, min_baseline, state), f"{out}/alerts", version)
        W.write_version(FO.peer_state_update(rows, state), f"{out}/state", version)
        rows.unpersist()
    return process


def alert_query(stream: DataFrame, out: str, checkpoint: str, z: float = 3.0, min_baseline: int = 10) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(cost_alert_writer(out, z, min_baseline))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def alerts_result(spark: SparkSession, out: str) -> DataFrame:
    versions = W.committed_children(spark, f"{out}/alerts")
    if not versions:
        return spark.createDataFrame(
            [], "encounter_id string, encounter_class string, encounter_type string, total_claim_cost decimal(10,2), "
            "baseline_count bigint, baseline_mean decimal(38,2), z_score double"
        )
    return spark.read.parquet(*[f"{out}/alerts/{v}" for v in versions])


# ---------------------------------------------------------------- latest observation


def latest_observations(spark: SparkSession, folder: str) -> MergedTable:
    """Each patient's latest value per code; of rows at the same time, the greatest value and unit."""
    keys = ["patient_id", "loinc_code"]
    return MergedTable(
        spark, folder, "patient_id string, loinc_code string, latest struct<date_time: timestamp, value: string, units: string>",
        keys, lambda rows: rows.groupBy(*keys).agg(F.max("latest").alias("latest")),
    )


def latest_observation_query(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``latest_observations`` current as observations arrive, late ones included."""
    rows = stream.select(
        X.lower_id("patient").alias("patient_id"), F.col("code").alias("loinc_code"),
        F.struct("date_time", "value", "units").alias("latest"),
    )
    return merge_stream(rows, latest_observations(stream.sparkSession, out), checkpoint)


def latest_observation_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_observations(spark, out).read().select(
        "patient_id", "loinc_code", F.col("latest.date_time").alias("observed_at"), "latest.value", "latest.units"
    )


# ---------------------------------------------------------------- claim balances


def claim_sums(spark: SparkSession, folder: str) -> MergedTable:
    """Transactions and money per claim."""
    money = ["charged", "paid", "adjusted"]
    return MergedTable(
        spark, folder, "claim_id string, transaction_count bigint, " + ", ".join(f"{c} decimal(38,2)" for c in money), ["claim_id"],
        lambda rows: rows.groupBy("claim_id").agg(
            F.sum("transaction_count").alias("transaction_count"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in money]
        ),
    )


def claim_balance_query(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``claim_sums`` current as billing transactions arrive; those without a claim are left out."""

    def of(kind: str, column: str):
        value = F.when(F.col("type") == kind, F.col(column))
        return F.coalesce(value, F.lit(0)).cast("decimal(38,2)")

    rows = stream.where("claim_id IS NOT NULL").select(
        X.lower_id("claim_id").alias("claim_id"), F.lit(1).cast("bigint").alias("transaction_count"),
        of("CHARGE", "amount").alias("charged"), of("PAYMENT", "payments").alias("paid"), of("ADJUSTMENT", "adjustments").alias("adjusted"),
    )
    return merge_stream(rows, claim_sums(stream.sparkSession, out), checkpoint)


def claim_balances(spark: SparkSession, out: str) -> DataFrame:
    """What is charged, paid and adjusted per claim, and what is still open (negative if overpaid)."""
    balance = F.col("charged") - F.col("paid") - F.col("adjusted")
    return claim_sums(spark, out).read().select("*", balance.cast("decimal(38,2)").alias("balance"))


# ---------------------------------------------------------------- (spark, data_dir) jobs


def run_incremental_encounter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "ingest")
    run_until_caught_up(ingest_encounters(file_stream(spark, data_dir, "encounters"), f"{base}/raw", f"{base}/chk"))
    return spark.read.parquet(f"{base}/raw")


def run_stream_observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "obs-dedup")
    run_until_caught_up(dedup_observations(file_stream(spark, data_dir, "observations"), f"{base}/raw", f"{base}/chk"))
    return spark.read.parquet(f"{base}/raw")


def run_stream_monthly_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "monthly-counts")
    for q in monthly_count_queries(file_stream(spark, data_dir, "encounters"), f"{base}/out", f"{base}/chk"):
        run_until_caught_up(q)
    return monthly_counts_result(spark, f"{base}/out")


def run_stream_encounter_trends(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    from carespark.sources.tables import RawTables

    raw = RawTables(spark, data_dir)
    bands = patient_bands(stage_patients(raw.patients, as_of))
    base = workspace(spark, "trends")
    for q in trend_queries(file_stream(spark, data_dir, "encounters"), bands, raw.payers, f"{base}/out", f"{base}/chk"):
        run_until_caught_up(q)
    return trends_result(spark, f"{base}/out")


def run_stream_cost_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "alerts")
    run_until_caught_up(alert_query(file_stream(spark, data_dir, "encounters"), f"{base}/out", f"{base}/chk"))
    return alerts_result(spark, f"{base}/out")


def run_latest_observation_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "latest-observations")
    run_until_caught_up(latest_observation_query(file_stream(spark, data_dir, "observations"), f"{base}/out", f"{base}/chk"))
    return latest_observation_result(spark, f"{base}/out")


def run_stream_claim_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace(spark, "claim-balances")
    run_until_caught_up(claim_balance_query(file_stream(spark, data_dir, "claims_transactions"), f"{base}/out", f"{base}/chk"))
    return claim_balances(spark, f"{base}/out")
