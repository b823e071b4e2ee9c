"""Queries that depend on arrival order: late encounters, restated monthly counts and
cost alerts against earlier encounters.

Arrival order is the order of rows in the table's files (files by name, rows
by their index in the file, from Spark's ``_metadata`` columns).

Running values over that order (the newest start time seen so far, running
cost moments of a peer group) are computed with a two-level scan instead of
one window over the whole table, which would put every row in one task:

1. rows are cut into blocks of ``BLOCK_ROWS`` consecutive rows of a file;
2. each block (per group) is reduced to its totals, a small table;
3. a window over that small table gives the totals of all earlier blocks;
4. a window inside each block (at most ``BLOCK_ROWS`` rows) adds the earlier
   rows of the same block.

A group holding a third of all rows is therefore still spread over many
blocks and tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import size_checked

BLOCK_ROWS = 1 << 20
DEFAULT_LATENESS_DAYS = 30
ORDER = ["_file", "_row"]
BLOCK = ["_file", "_block"]


def read_in_file_order(spark: SparkSession, path: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A Parquet table with its arrival order: ``_file``, ``_row`` and ``_block``."""
    from carespark.session import configure

    configure(spark)
    return with_blocks(
        spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                        F.col("_metadata.row_index").alias("_row")),
        block_rows,
    )


def with_blocks(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)).cast("long"))


def with_position_and_running_max(df: DataFrame, value: str) -> DataFrame:
    """Adds ``position`` (1-based arrival position) and ``_prev_max`` (greatest ``value`` of all
    earlier rows; NULL for the first row)."""
    blocks = df.groupBy(*BLOCK).agg(F.max(value).alias("_bmax"), F.count(F.lit(1)).alias("_bcount"))
    earlier = Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(
        *BLOCK,
        F.max("_bmax").over(earlier).alias("_before_max"),
        F.coalesce(F.sum("_bcount").over(earlier), F.lit(0)).alias("_before_rows"),
    )
    in_block = Window.partitionBy(*BLOCK).orderBy("_row")
    return (
        df.join(size_checked(prefix), BLOCK)
        .withColumn("_in_max", F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("position", F.col("_before_rows") + F.row_number().over(in_block))
        .withColumn("_prev_max", F.greatest("_before_max", "_in_max"))
        .drop("_in_max", "_before_max", "_before_rows")
    )


def lateness(df: DataFrame, allowed_days: float = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Encounters with ``position``, ``lateness_micros`` and ``is_late`` (lateness beyond the allowance)."""
    scanned = with_position_and_running_max(df, "start_time")
    late_us = F.greatest(
        F.coalesce(F.unix_micros("_prev_max") - F.unix_micros("start_time"), F.lit(0)), F.lit(0)
    )
    allowed_us = int(allowed_days * X.MICROS_PER_DAY)
    return scanned.withColumn("lateness_micros", late_us).withColumn("is_late", late_us > F.lit(allowed_us))


def late_encounter_audit(encounters_in_order: DataFrame, allowed_days: float = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Encounters that arrive more than ``allowed_days`` behind the newest start time already seen."""
    return (
        lateness(encounters_in_order, allowed_days)
        .where("is_late")
        .select(
            X.lower_id("id").alias("encounter_id"),
            F.col("encounterclass").alias("encounter_class"),
            "start_time",
            F.col("position").cast("bigint").alias("position"),
            (F.col("lateness_micros") / F.lit(float(X.MICROS_PER_HOUR))).alias("lateness_hours"),
        )
    )


def restate_monthly_counts(encounters_in_order: DataFrame, allowed_days: float = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Class-months whose count changes once late encounters are merged in."""
    return (
        lateness(encounters_in_order, allowed_days)
        .groupBy(F.col("encounterclass").alias("encounter_class"), X.utc_month("start_time").alias("encounter_month"))
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time_count"),
            F.count(F.lit(1)).alias("final_count"),
        )
        .withColumn("late_rows", F.col("final_count") - F.col("on_time_count"))
        .where(F.col("late_rows") != 0)
    )


PEER = ["encounterclass", "description"]


def running_peer_moments(rows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Adds ``_n, _s, _q``: count, sum and sum of squares (in cents) of the costs of earlier rows
    of the same peer group, plus the group's totals carried in ``state`` from earlier batches.

    ``rows`` holds only rows with a peer group and a cost, with ``_c`` the cost in cents.
    """
    blocks = rows.groupBy(*PEER, *BLOCK).agg(
        F.count(F.lit(1)).alias("_bn"),
        F.sum("_c").cast("decimal(38,0)").alias("_bs"),
        F.sum(F.col("_c") * F.col("_c")).cast("decimal(38,0)").alias("_bq"),
    )
    earlier = Window.partitionBy(*PEER).orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(
        *PEER, *BLOCK,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_bs").over(earlier), F.lit(0)).cast("decimal(38,0)").alias("_ps"),
        F.coalesce(F.sum("_bq").over(earlier), F.lit(0)).cast("decimal(38,0)").alias("_pq"),
    )
    if state is not None:
        prefix = prefix.join(size_checked(state), PEER, "left").select(
            *PEER, *BLOCK,
            (F.col("_pn") + F.coalesce("state_n", F.lit(0))).alias("_pn"),
            (F.col("_ps") + F.coalesce("state_s", F.lit(0))).cast("decimal(38,0)").alias("_ps"),
            (F.col("_pq") + F.coalesce("state_q", F.lit(0))).cast("decimal(38,0)").alias("_pq"),
        )
    in_block = Window.partitionBy(*PEER, *BLOCK).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(size_checked(prefix), PEER + BLOCK)
        .withColumn("_n", F.col("_pn") + F.coalesce(F.count("_c").over(in_block), F.lit(0)))
        .withColumn("_s", (F.col("_ps") + F.coalesce(F.sum("_c").over(in_block), F.lit(0))).cast("decimal(38,0)"))
        .withColumn(
            "_q",
            (F.col("_pq") + F.coalesce(F.sum(F.col("_c") * F.col("_c")).over(in_block), F.lit(0))).cast("decimal(38,0)"),
        )
        .drop("_pn", "_ps", "_pq")
    )


def peer_rows(encounters_in_order: DataFrame) -> DataFrame:
    return encounters_in_order.where(
        F.col("encounterclass").isNotNull() & F.col("description").isNotNull() & F.col("total_claim_cost").isNotNull()
    ).withColumn("_c", X.cents("total_claim_cost").cast("decimal(38,0)"))


def cost_alerts(
    encounters_in_order: DataFrame, z: float = 3.0, min_baseline: int = 10, state: DataFrame | None = None
) -> DataFrame:
    """Encounters whose cost is ``z`` or more deviations from earlier encounters of the same class and type."""
    scored = running_peer_moments(peer_rows(encounters_in_order), state)
    spread, flag, score = X.exact_deviation_test(F.col("_c"), F.col("_n"), F.col("_s"), F.col("_q"), z)
    return scored.where((F.col("_n") >= min_baseline) & spread & flag).select(
        X.lower_id("id").alias("encounter_id"),
        F.col("encounterclass").alias("encounter_class"),
        F.col("description").alias("encounter_type"),
        "total_claim_cost",
        F.col("_n").cast("bigint").alias("baseline_count"),
        X.round_div(F.col("_s"), F.col("_n") * F.lit(100), 2).alias("baseline_mean"),
        score.alias("z_score"),
    )


def peer_state_update(encounters_in_order: DataFrame, state: DataFrame | None) -> DataFrame:
    """Per-group cost moments after this batch: earlier state plus the batch's totals."""
    batch = peer_rows(encounters_in_order).groupBy(*PEER).agg(
        F.count(F.lit(1)).alias("b_n"),
        F.sum("_c").cast("decimal(38,0)").alias("b_s"),
        F.sum(F.col("_c") * F.col("_c")).cast("decimal(38,0)").alias("b_q"),
    )
    if state is None:
        return batch.select(*PEER, F.col("b_n").alias("state_n"), F.col("b_s").alias("state_s"), F.col("b_q").alias("state_q"))
    merged = state.join(batch, PEER, "full")
    zero = F.lit(0)
    return merged.select(
        *PEER,
        (F.coalesce("state_n", zero) + F.coalesce("b_n", zero)).cast("bigint").alias("state_n"),
        (F.coalesce("state_s", zero) + F.coalesce("b_s", zero)).cast("decimal(38,0)").alias("state_s"),
        (F.coalesce("state_q", zero) + F.coalesce("b_q", zero)).cast("decimal(38,0)").alias("state_q"),
    )


def run_late_encounter_audit(spark: SparkSession, data_dir: str, allowed_days: float = DEFAULT_LATENESS_DAYS) -> DataFrame:
    return late_encounter_audit(read_in_file_order(spark, f"{data_dir}/encounters.parquet"), allowed_days)


def run_restate_monthly_counts_for_late_rows(
    spark: SparkSession, data_dir: str, allowed_days: float = DEFAULT_LATENESS_DAYS
) -> DataFrame:
    return restate_monthly_counts(read_in_file_order(spark, f"{data_dir}/encounters.parquet"), allowed_days)
