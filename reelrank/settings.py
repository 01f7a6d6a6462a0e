"""Pipeline settings. The defaults configure a full-size run."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

# Values of k at which ranking metrics are evaluated.
CUTOFFS = (10, 20, 50, 100, 200, 500, 1000)

TERM_COUNT = 50

MODEL_NAMES = ("classifier", "regressor")

# Optional environment variable with JSON overrides for the default settings.
SETTINGS_ENV_VAR = "REELRANK_SETTINGS"

# Sampling fractions for the training and test logs in a low-cost run.
LOW_COST_TRAIN_FRACTION = 0.2
LOW_COST_TEST_FRACTION = 0.4
LOW_COST_OVERRIDES = {
    "train_fraction": LOW_COST_TRAIN_FRACTION,
    "test_fraction": LOW_COST_TEST_FRACTION,
}


@dataclass(frozen=True)
class FactorSettings:
    """Implicit-feedback ALS settings. Spark scales regularisation by each ID's number of pairs.

    Initial factors are seeded per block, so the block count depends only on ``min_blocks`` and
    the data, never on the cluster size.
    """

    factor_count: int = 64
    regularisation: float = 0.1
    iterations: int = 20
    seed: int = 42
    min_blocks: int = 8


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree settings. Depth 5 is the maximum that keeps a tree within 41 leaves.

    Levels of a categorical feature with fewer than ``min_level_rows`` rows outside the holdouts
    are merged into a single level.
    """

    models: tuple[str, ...] = MODEL_NAMES
    round_budget: int = 1000
    patience: int = 100
    learning_rate: float = 0.03
    max_depth: int = 5
    feature_fraction: float = 0.7
    min_leaf_rows: int = 100
    min_level_rows: int = 5
    max_bins: int = 128
    holdout_fraction: float = 0.15
    classifier_seed: int = 42
    regressor_seed: int = 123

    def __post_init__(self) -> None:
        if not self.models or not set(self.models) <= set(MODEL_NAMES):
            raise ValueError(
                f"models must be some of {MODEL_NAMES}, not {self.models}."
            )
        if not 1 <= self.round_budget <= 1000:
            raise ValueError(
                f"round_budget must lie in 1..1000, not {self.round_budget}."
            )
        if self.patience < 1:
            raise ValueError(f"patience must be positive, not {self.patience}.")
        if not 0 < self.holdout_fraction < 1:
            raise ValueError(
                f"holdout_fraction must lie in (0, 1), not {self.holdout_fraction}."
            )


@dataclass(frozen=True)
class FeedSettings:
    """Feed generation settings: request time, candidates scored per user and feed length."""

    request_time: str = "2024-06-03 20:00:00"
    candidates: int = 100
    length: int = 10


@dataclass(frozen=True)
class Settings:
    """All settings that affect a run's results. A fraction below 1 downsamples that log first."""

    train_fraction: float = 1.0
    test_fraction: float = 1.0
    sample_seed: int = 42
    term_count: int = TERM_COUNT
    cutoffs: tuple[int, ...] = CUTOFFS
    top_features: int = 15
    factors: FactorSettings = FactorSettings()
    trees: TreeSettings = TreeSettings()
    feeds: FeedSettings = FeedSettings()

    def __post_init__(self) -> None:
        if not (0 < self.train_fraction <= 1 and 0 < self.test_fraction <= 1):
            raise ValueError("train_fraction and test_fraction must lie in (0, 1].")
        if min(self.cutoffs, default=0) < 1 or len(set(self.cutoffs)) < len(
            self.cutoffs
        ):
            raise ValueError(
                f"cutoffs must be distinct positive numbers, not {self.cutoffs}."
            )

    def changed(self, overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with nested overrides applied, e.g. ``{"trees": {"round_budget": 50}}``."""
        return _apply_overrides(self, overrides)


def load_default_settings() -> Settings:
    """Return the default settings with any overrides from the environment applied."""
    return Settings().changed(json.loads(os.environ.get(SETTINGS_ENV_VAR) or "{}"))


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    field_values = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(settings, name, None)):
            value = _apply_overrides(getattr(settings, name), value)
        field_values[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **field_values)
