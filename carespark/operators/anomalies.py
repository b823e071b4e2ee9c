"""Cost and volume anomaly scoring.

Cost: every encounter is scored against its peer group (same class and type).
Group moments (count, sum and sum of squares of costs in cents) are aggregated
with map-side partial aggregation, so a hot peer group never lands in a single
task, and then joined back to the rows. The statistics table has one row per
peer group; it is broadcast after a size check, so scoring does not shuffle the
encounters at all.

Volume: encounters are first counted per class and month (a small table), then
each month is scored against up to six earlier observed months of its class
with a row-based window.

Flags are decided on exact integer moments (see
``carespark.functions.expr.exact_deviation_test``); doubles are used only for
the displayed deviation and score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.functions import expr as X
from carespark.operators.joins import materialized_small, size_checked
from carespark.operators.marts import patient_bands
from carespark.operators.staging import Staged, stage_encounters
from carespark.sources.tables import RawTables

COST_Z = 3.0
MIN_PEERS = 10
VOLUME_Z = 2.0
LOOKBACK = 6

PEER_KEYS = ["encounter_class", "description"]


def _moments(cost_col: str) -> list:
    c = X.cents(cost_col)
    return [
        F.count(F.col(cost_col)).alias("_n"),
        F.sum(c).cast("decimal(38,0)").alias("_s"),
        F.sum(c * c).cast("decimal(38,0)").alias("_q"),
    ]


def peer_cost_moments(stg_encounters: DataFrame) -> DataFrame:
    """Per peer group (non-NULL class and type): row count, exact cost moments, mean, min, max."""
    return (
        stg_encounters.where(F.col("encounter_class").isNotNull() & F.col("description").isNotNull())
        .groupBy(*PEER_KEYS)
        .agg(
            F.count(F.lit(1)).alias("peer_encounter_count"),
            *_moments("total_claim_cost"),
            X.exact_mean("total_claim_cost", 2).alias("peer_avg_cost"),
            F.min("total_claim_cost").alias("min_cost"),
            F.max("total_claim_cost").alias("max_cost"),
        )
    )


def cost_peer_statistics(stg_encounters: DataFrame) -> DataFrame:
    """The baseline the cost scoring uses, one row per peer group."""
    m = peer_cost_moments(stg_encounters)
    return m.select(
        "encounter_class",
        F.col("description").alias("encounter_type"),
        "peer_encounter_count",
        F.col("_n").alias("cost_count"),
        "peer_avg_cost",
        (X.sample_sd(F.col("_n"), F.col("_s"), F.col("_q")) / F.lit(100.0)).alias("peer_stddev_cost"),
        "min_cost",
        "max_cost",
    )


def encounter_cost_anomalies(
    stg_encounters: DataFrame, bands: DataFrame | None = None, z: float = COST_Z, min_peers: int = MIN_PEERS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Score every encounter's claim cost against its peer group.

    ``bands`` adds each patient's age band, gender and state; without it these are NULL.
    ``keep`` names further columns of the encounters to return.

    Score 0 when the class or type is NULL or the peer deviation is NULL or 0;
    NULL when the cost is NULL; the flag needs a positive deviation, at least
    ``min_peers`` peer rows and ``|score| >= z`` exactly.
    """
    stats = materialized_small(peer_cost_moments(stg_encounters).drop("min_cost", "max_cost"))
    if bands is None:
        rows = stg_encounters.withColumns({c: F.lit(None).cast("string") for c in ("age_band", "gender", "state")})
    else:
        ids = ["encounter_id", "patient_id", "provider_id"]
        packed = stg_encounters.withColumns({c: X.id_key(c) for c in ids})
        people = bands.drop("race").withColumn("patient_id", X.id_key("patient_id"))
        rows = packed.join(people, "patient_id", "left").withColumns({c: X.id_text(c) for c in ids})
    rows = rows.join(stats, PEER_KEYS, "left")
    x = X.cents("total_claim_cost").cast("decimal(38,0)")
    spread, flag, score = X.exact_deviation_test(x, F.col("_n"), F.col("_s"), F.col("_q"), z)
    has_sd = (F.col("_n") >= 2) & spread
    big_enough = F.col("peer_encounter_count") >= min_peers
    sd = X.sample_sd(F.col("_n"), F.col("_s"), F.col("_q"))
    cost_null = F.col("total_claim_cost").isNull()
    return rows.select(
        "encounter_id", "patient_id", "age_band", "gender", "state", "provider_id",
        "encounter_class", F.col("description").alias("encounter_type"), "start_time",
        "encounter_year", "encounter_month", "total_claim_cost", "payer_coverage", "patient_oop",
        "duration_hours",
        "peer_avg_cost",
        X.round_half_up(sd / F.lit(100.0), 2).alias("peer_stddev_cost"),
        F.col("peer_encounter_count"),
        F.when(~F.coalesce(has_sd, F.lit(False)), F.lit(0).cast("decimal(38,2)"))
        .when(cost_null, F.lit(None).cast("decimal(38,2)"))
        .otherwise(X.round_half_up(score, 2))
        .alias("cost_z_score"),
        F.when(F.coalesce(has_sd & big_enough, F.lit(False)), F.when(~cost_null, flag))
        .otherwise(F.lit(False))
        .alias("is_cost_anomaly"),
        *(keep or []),
    )


def monthly_counts(stg_encounters: DataFrame) -> DataFrame:
    """Encounters, distinct patients and claim cost per class and month (the series to score)."""
    return stg_encounters.groupBy("encounter_class", "encounter_month").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_distinct(X.id_key("patient_id")).alias("unique_patients"),
        X.round_half_up(F.sum("total_claim_cost"), 2).alias("total_claim_cost"),
        X.exact_mean("total_claim_cost", 2).alias("avg_claim_cost"),
    )


def score_monthly_counts(monthly: DataFrame, z: float = VOLUME_Z, lookback: int = LOOKBACK) -> DataFrame:
    """Score each class-month count against up to ``lookback`` earlier rows of its class."""
    w = Window.partitionBy("encounter_class").orderBy("encounter_month").rowsBetween(-lookback, -1)
    c = F.col("encounter_count").cast("decimal(38,0)")
    scored = monthly.select(
        "*",
        F.count(c).over(w).alias("_n"),
        F.sum(c).over(w).cast("decimal(38,0)").alias("_s"),
        F.sum(c * c).over(w).cast("decimal(38,0)").alias("_q"),
    )
    spread, flag, score = X.exact_deviation_test(c, F.col("_n"), F.col("_s"), F.col("_q"), z)
    sd = X.sample_sd(F.col("_n"), F.col("_s"), F.col("_q"))
    has_sd = (F.col("_n") >= 2) & spread
    return scored.select(
        "encounter_class",
        F.year("encounter_month").alias("encounter_year"),
        "encounter_month", "encounter_count", "unique_patients", "total_claim_cost", "avg_claim_cost",
        X.round_div(F.col("_s"), F.col("_n"), 2).alias("rolling_avg_count"),
        X.round_half_up(sd, 2).alias("rolling_stddev_count"),
        F.when(has_sd, X.round_half_up(score, 2)).alias("volume_z_score"),
        F.coalesce(has_sd & flag, F.lit(False)).alias("is_volume_anomaly"),
    )


def monthly_volume_anomalies(
    stg_encounters: DataFrame, z: float = VOLUME_Z, lookback: int = LOOKBACK
) -> DataFrame:
    """Score each class-month count against up to ``lookback`` earlier observed months.

    Months without encounters have no row, so they are skipped rather than
    counted as zero. A NULL class is a series of its own. The window runs over
    the small per-month table, never over encounters.
    """
    return score_monthly_counts(monthly_counts(stg_encounters), z, lookback)


def iterative_cost_outliers(
    encounters: DataFrame, z: float = COST_Z, min_peers: int = MIN_PEERS, max_rounds: int = 20
) -> DataFrame:
    """Flag cost outliers against peer statistics recomputed without earlier flags.

    Round r scores the unflagged rows of each peer group against the moments of
    the group's unflagged rows; rounds repeat until nothing new is flagged or
    ``max_rounds`` is reached. Only groups that gained a flag in a round can
    change in the next, so later rounds read only those groups. The number of
    peer groups is checked once: it bounds every round's statistics and
    active-group tables, which are therefore broadcast without further checks.
    Each round's new flags are checkpointed, which keeps the lineage short.
    """
    from carespark.operators.joins import BROADCAST_MAX_ROWS

    base = (
        encounters.where(
            F.col("encounterclass").isNotNull()
            & F.col("description").isNotNull()
            & F.col("total_claim_cost").isNotNull()
        )
        .select(
            F.monotonically_increasing_id().alias("_rid"),
            X.lower_id("id").alias("encounter_id"),
            F.col("encounterclass").alias("encounter_class"),
            F.col("description").alias("encounter_type"),
            "total_claim_cost",
            X.cents("total_claim_cost").cast("decimal(38,0)").alias("_c"),
        )
        .checkpoint(eager=True)
    )
    keys = ["encounter_class", "encounter_type"]
    groups_are_few = base.select(*keys).distinct().limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if groups_are_few else df

    pieces: list[DataFrame] = []
    active: DataFrame | None = None
    for r in range(1, max_rounds + 1):
        pool = base
        if active is not None:
            pool = pool.join(small(active), keys, "left_semi")
        if pieces:
            flagged_ids = reduce(DataFrame.unionByName, [p.select("_rid") for p in pieces])
            pool = pool.join(size_checked(flagged_ids), "_rid", "left_anti")
        stats = pool.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_c").cast("decimal(38,0)").alias("_s"),
            F.sum(F.col("_c") * F.col("_c")).cast("decimal(38,0)").alias("_q"),
        ).where(F.col("_n") >= min_peers)
        spread, flag, _ = X.exact_deviation_test(F.col("_c"), F.col("_n"), F.col("_s"), F.col("_q"), z)
        new = (
            pool.join(small(stats), keys)
            .where(spread & flag)
            .select("_rid", *keys, "encounter_id", "total_claim_cost", F.lit(r).alias("flagged_round"))
            .checkpoint(eager=True)
        )
        if new.isEmpty():
            break
        pieces.append(new)
        active = new.select(*keys).distinct()
    if not pieces:
        return base.limit(0).select(
            "encounter_id", "encounter_class", "encounter_type", "total_claim_cost",
            F.lit(None).cast("int").alias("flagged_round"),
        )
    return reduce(DataFrame.unionByName, pieces).select(
        "encounter_id", "encounter_class", "encounter_type", "total_claim_cost",
        F.col("flagged_round").cast("int"),
    )


def run_encounter_cost_anomalies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    st = Staged(RawTables(spark, data_dir), as_of)
    return encounter_cost_anomalies(st.encounters, patient_bands(st.patients))


def run_monthly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume_anomalies(stage_encounters(RawTables(spark, data_dir).encounters))


def run_cost_peer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_peer_statistics(stage_encounters(RawTables(spark, data_dir).encounters))


def run_iterative_cost_outlier_trimming(spark: SparkSession, data_dir: str, max_rounds: int = 20) -> DataFrame:
    return iterative_cost_outliers(RawTables(spark, data_dir).encounters, max_rounds=max_rounds)
