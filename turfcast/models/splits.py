"""Train/validation split for a single fold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import nan_to_null
from turfcast.operators.folds import Fold, assign_folds, get_non_empty_folds
from turfcast.settings import FoldSettings, ModelSettings
from turfcast.sources.schemas import RUNNER_KEY, require_columns

HOLDOUT_DAYS = 90


def no_fold_error(settings: FoldSettings) -> ValueError:
    """Build the error to raise when no fold has validation rows."""
    return ValueError(
        f"no fold can be scored: the results must cover {settings.train_months} months of training, "
        f"a gap of {settings.gap_days} days and {settings.fold_months} months with races to validate on"
    )


@dataclass(frozen=True)
class FoldSplit:
    """A feature table split by one fold. The table is read repeatedly, so it should be materialized."""

    features: DataFrame
    fold: Fold

    @classmethod
    def latest(
        cls, features: DataFrame, settings: FoldSettings = FoldSettings()
    ) -> FoldSplit:
        """Return the split for the latest fold with validation rows, or raise ``ValueError`` if there is none."""
        folds = get_non_empty_folds(features, settings)
        if not folds:
            raise no_fold_error(settings)
        return cls(features, folds[-1])

    @property
    def train(self) -> DataFrame:
        """All rows before the training cutoff."""
        return self.features.filter(self.fold.trains())

    @property
    def validation(self) -> DataFrame:
        """All rows in the validation period."""
        return self.features.filter(self.fold.validates())

    def before_holdout(self, days: int) -> Column:
        """Return a predicate for rows dated before the last ``days`` days of the training period."""
        return F.col("race_date") < self.fold.train_cutoff - timedelta(days)

    def hold_out(self, days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame]:
        """Split the training set into earlier rows and a holdout set covering the last ``days`` days."""
        return self.train.filter(self.before_holdout(days)), self.train.filter(
            ~self.before_holdout(days)
        )


def build_model_matrix(
    features: DataFrame,
    folds: Sequence[Fold],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Select the runner key, ``split_name``, inputs cast to double and label for the rows of the last fold."""
    require_columns(features, [*settings.inputs, settings.label])
    input_cols = (
        nan_to_null(F.col(name).cast("double")).alias(name) for name in settings.inputs
    )
    return assign_folds(features, folds[-1:]).select(
        *RUNNER_KEY, "split_name", *input_cols, settings.label
    )
