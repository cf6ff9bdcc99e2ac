"""Live tables derived from race results: current results, horse form and strike rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfcast.operators.folds import get_date_range
from turfcast.operators.strike_rates import unpivot_people
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import OUTCOME_COLUMNS, RUNNER_KEY
from turfcast.sources.stored_table import StoredTable
from turfcast.stores.results import get_latest_updates
from turfcast.streaming.live_table import LiveTable

# Spark's watermark starts at the Unix epoch and would drop pre-1970 results, so event time is shifted forward.
EVENT_TIME_OFFSET_DAYS = 720_000


class LiveResults(LiveTable):
    """Results table maintained from a streaming change feed.

    Updates can arrive arbitrarily late, so the state store retains each runner's latest update by ``update_id``
    indefinitely. A micro-batch therefore contains only the latest versions and is upserted directly.
    """

    key = RUNNER_KEY
    output_mode = "update"

    def changes(self, updates: DataFrame) -> DataFrame:
        return get_latest_updates(updates)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read().filter(~F.col("voided")).drop("voided")


class LiveHorseForm(LiveTable):
    """Career totals and recent form for each horse, for use in its next race.

    Each row retains only the horse's latest ``n_starts`` starts. An evicted start can never re-enter
    that window, so this is enough to merge arbitrarily late results.
    """

    key = ("horse_id",)
    looked_up_by = "horse_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_starts: int = FeatureSettings.recent_starts,
    ) -> None:
        super().__init__(spark, path)
        self.n_starts = n_starts

    def changes(self, results: DataFrame) -> DataFrame:
        return results.select(
            *RUNNER_KEY, "race_date", *OUTCOME_COLUMNS
        ).dropDuplicates(RUNNER_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark also applies the rank limit before the shuffle, so no task receives a horse's full history.
        newest_first = Window.partitionBy("horse_id").orderBy(
            F.desc("race_date"), F.desc("race_id")
        )
        latest_starts = (
            batch.withColumn("age", F.row_number().over(newest_first))
            .filter(F.col("age") <= self.n_starts)
            .groupBy("horse_id")
            .agg(
                F.collect_list(
                    F.struct("race_date", "race_id", *OUTCOME_COLUMNS)
                ).alias("latest")
            )
        )
        totals = batch.groupBy("horse_id").agg(
            F.count("*").alias("starts"), F.sum("win").alias("wins")
        )
        self.table.upsert(
            self.with_stored_totals(
                totals.join(latest_starts, "horse_id"), batch, batch_id
            )
            .groupBy("horse_id")
            .agg(
                F.sum("starts").alias("starts"),
                F.sum("wins").alias("wins"),
                F.slice(
                    F.sort_array(F.flatten(F.collect_list("latest")), asc=False),
                    1,
                    self.n_starts,
                ).alias("latest"),
                F.max("batch_id").alias("batch_id"),
            )
        )

    def read(self) -> DataFrame:
        def mean(outcome_col: str) -> Column:
            non_null_values = F.array_compact(F.col("latest")[outcome_col])
            return F.try_divide(
                F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
                F.size(non_null_values),
            )

        return self.table.read().select(
            "horse_id",
            "starts",
            "wins",
            F.col("latest")[0]["race_date"].alias("last_race_date"),
            F.col("latest")[0]["race_id"].alias("last_race_id"),
            mean("win").alias("win_rate_last10"),
            mean("place").alias("place_rate_last10"),
            mean("finish_position").alias("avg_finish_last10"),
        )


class LiveStrikeRates(LiveTable):
    """Jockey and trainer strike rates as of the day after the latest result.

    The trailing window only moves forward, so results older than the window can never contribute. A watermark
    delay slightly longer than the window therefore bounds streaming state without dropping relevant
    rows. Stored daily totals are pruned to the window on every micro-batch.
    """

    key = ("entity", "entity_id")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = FeatureSettings.strike_rate_days,
    ) -> None:
        super().__init__(spark, path)
        self.days = days
        self._daily = StoredTable(spark, f"{path}/daily", [*self.key, "race_date"])

    def changes(self, results: DataFrame) -> DataFrame:
        shifted_day = F.unix_date("race_date").cast("bigint") + EVENT_TIME_OFFSET_DAYS
        runs = (
            results.select(*RUNNER_KEY, "race_date", "jockey_id", "trainer_id", "win")
            .withColumn("run_at", F.timestamp_seconds(shifted_day * 86_400))
            .withWatermark("run_at", f"{self.days + 1} days")
            .dropDuplicates([*RUNNER_KEY, "run_at"])
        )
        return (
            unpivot_people(runs, "run_at", "race_date", "win")
            .groupBy(*self.key, "run_at", "race_date")
            .agg(F.count("*").alias("runs"), F.sum("win").alias("wins"))
            .drop("run_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        combined_totals = (
            batch.unionByName(self._daily.read()) if self._daily.exists() else batch
        )
        # Daily totals never decrease, so the maximum is the latest value.
        daily_totals = combined_totals.groupBy(self._daily.key).agg(
            F.max("runs").alias("runs"), F.max("wins").alias("wins")
        )
        _, max_date = get_date_range(combined_totals)
        as_of = F.lit(max_date and max_date + timedelta(1)).cast("date")
        self._daily.replace(
            daily_totals.filter(F.col("race_date") >= F.date_sub(as_of, self.days))
        )
        self.table.replace(
            self._daily.read()
            .dropna(subset=["entity_id"])
            .groupBy(*self.key)
            .agg(
                as_of.alias("as_of"),
                F.sum("runs").alias("runs_90d"),
                F.sum("wins").alias("wins_90d"),
                (F.sum("wins") / F.sum("runs")).alias("strike_rate"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
