"""Settings and defaults for the feature, fold and model stages."""

from __future__ import annotations

from dataclasses import dataclass, field, fields

# Feature columns of the win model, in input order.
MODEL_INPUTS = (
    "horse_win_rate_last10",
    "horse_place_rate_last10",
    "horse_avg_finish_last10",
    "horse_starts_count",
    "horse_distance_win_rate",
    "horse_track_win_rate",
    "jockey_strike_rate_90d",
    "trainer_strike_rate_90d",
    "days_since_last_run",
    "weight_carried",
    "barrier",
    "field_size",
    "age",
    "race_class",
    "distance_f",
    "market_implied_prob",
)


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")


@dataclass(frozen=True)
class FeatureSettings:
    """Lookback windows for the history features, and default values for horses with no history.

    Feature names keep their ``_last10`` and ``_90d`` suffixes regardless of window size, so that
    saved models and downstream tables keep working when a window is tuned.

    ``debut_avg_finish=None`` uses half the mean field size of the input table. That value
    changes as results are added; pass a number to pin it.
    """

    recent_starts: int = 10
    strike_rate_days: int = 90
    debut_rest_days: float = 90.0
    debut_avg_finish: float | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "recent_starts", "strike_rate_days")


@dataclass(frozen=True)
class FoldSettings:
    """Lengths of the initial training window, the validation window and the gap between them."""

    train_months: int = 12
    fold_months: int = 3
    gap_days: int = 7

    def __post_init__(self) -> None:
        _require_positive(self, "train_months", "fold_months")
        if self.gap_days < 0:
            raise ValueError(f"gap_days must not be negative, got {self.gap_days}")


@dataclass(frozen=True)
class ModelSettings:
    """Features, label and hyperparameters of the gradient-boosted tree model.

    Each boosting round fits one tree to the residuals of the previous trees. Training stops early after
    ``patience`` consecutive rounds without an improvement in validation loss, or else at ``max_rounds``.
    A model trained on all rows has no validation set and runs for ``unwatched_rounds`` rounds.
    """

    inputs: tuple[str, ...] = MODEL_INPUTS
    label: str = "win"
    max_rounds: int = 300
    patience: int = 30
    unwatched_rounds: int = 60
    learning_rate: float = 0.05
    leaves: int = 31
    row_fraction: float = 0.8
    input_fraction: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        object.__setattr__(self, "inputs", tuple(self.inputs))
        _require_positive(
            self, "max_rounds", "patience", "unwatched_rounds", "min_leaf_rows"
        )
        for name in ("learning_rate", "row_fraction", "input_fraction"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie in (0, 1], got {getattr(self, name)}"
                )
        if self.leaves < 2 or self.max_bins < 2:
            raise ValueError("leaves and max_bins must be at least 2")
        if not self.inputs or self.label in self.inputs:
            raise ValueError("inputs must name at least one column, and not the label")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run."""

    features: FeatureSettings = field(default_factory=FeatureSettings)
    folds: FoldSettings = field(default_factory=FoldSettings)
    model: ModelSettings = field(default_factory=ModelSettings)

    @classmethod
    def from_dict(cls, sections: dict[str, dict]) -> Settings:
        """Build settings from a nested dict, such as parsed JSON. Omitted settings keep their defaults."""
        section_classes = {
            "features": FeatureSettings,
            "folds": FoldSettings,
            "model": ModelSettings,
        }
        known_keys = {
            f"{name}.{setting.name}"
            for name, section_cls in section_classes.items()
            for setting in fields(section_cls)
        }
        provided_keys = {
            f"{name}.{setting}"
            for name, values in sections.items()
            for setting in values
        }
        if provided_keys - known_keys:
            raise ValueError(
                f"unknown settings: {', '.join(sorted(provided_keys - known_keys))}"
            )
        return cls(
            **{
                name: section_cls(**sections.get(name, {}))
                for name, section_cls in section_classes.items()
            }
        )
