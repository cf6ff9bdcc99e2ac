"""Jobs that convert between prices, scores and probabilities, and analyse the betting market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfcast.operators import market_studies, markets
from turfcast.operators.early_prices import accuracy_by_lead_time
from turfcast.operators.forecasts import price_forecasts
from turfcast.operators.positions import position_probabilities
from turfcast.operators.power_margin import remove_margin_by_power
from turfcast.sources.tables import read_table


def market_implied_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each race's starting prices to implied win probabilities with the bookmaker's margin removed."""
    return markets.margin_removal(read_table(spark, data_dir, "runners"))


def power_margin_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the margin with the power method, which adjusts long shots more than proportional scaling does."""
    return remove_margin_by_power(read_table(spark, data_dir, "runners"))


def rank_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each race's finishing order, winner and placed horses from a handicapper's scores."""
    return markets.outcomes_from_scores(read_table(spark, data_dir, "ratings"))


def group_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a handicapper's scores into win probabilities that sum to one per race."""
    return markets.probabilities_from_scores(read_table(spark, data_dir, "ratings"))


def margin_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forecast to fair odds and to odds that include a bookmaker's margin."""
    return price_forecasts(read_table(spark, data_dir, "forecasts"))


def favourite_longshot_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and market-expected wins across price bands, from favourites to long shots."""
    return market_studies.bias_by_price(read_table(spark, data_dir, "runners"))


def barrier_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and market-expected wins for each starting stall at each track and distance."""
    return market_studies.bias_by_barrier(read_table(spark, data_dir, "runners"))


def book_overround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bookmakers' overround by month and number of runners."""
    return market_studies.overround_by_month(read_table(spark, data_dir, "runners"))


def strike_rate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each quarter's top ten jockeys and trainers, with their market-expected wins."""
    return market_studies.quarterly_leaders(read_table(spark, data_dir, "runners"))


def early_price_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate prices quoted up to a day before the close against starting prices, which are known too late to use."""
    return accuracy_by_lead_time(
        read_table(spark, data_dir, "odds_quotes"),
        read_table(spark, data_dir, "runners"),
    )


def finishing_position_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's win probabilities into probabilities of finishing first, second, third and placed."""
    return position_probabilities(read_table(spark, data_dir, "forecasts"))
