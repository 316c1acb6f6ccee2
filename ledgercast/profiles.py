"""The basic and full modelling profiles, which define dataset features and training settings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from ledgercast.errors import ConfigurationError
from ledgercast.functions.names import level_to_percent

PUBLICATION_LAG_DAYS = 45
ROWS_PER_YEAR = 4
SESSIONS_PER_MONTH = 21
LABEL_HORIZON = 252
LABEL = "y_12m"
LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)

# Price features and their lookback windows, in trading sessions.
MOMENTUM_SPANS = {"mom_3m": 63, "mom_6m": 126, "mom_12m": 252}
VOLATILITY_SPANS = {"vol_3m": 63, "vol_6m": 126}
PRICE_FEATURES = (*MOMENTUM_SPANS, *VOLATILITY_SPANS)

# Ratios whose rolling mean and standard deviation are also features.
ROLLING_RATIOS = (
    "grossMargin",
    "operatingMargin",
    "netMargin",
    "ROA",
    "fcfMargin",
    "assetTurnover",
    "debtToAssets",
    "debtToEquity",
)
ROLLING_FEATURES = tuple(
    f"{ratio}_roll8_{statistic}"
    for ratio in ROLLING_RATIOS
    for statistic in ("mean", "std")
)

# The statement features of each profile, in dataset column order.
BASIC_FEATURES = (
    "totalRevenue",
    "grossProfit",
    "operatingIncome",
    "netIncome",
    "grossMargin",
    "operatingMargin",
    "netMargin",
    "currentRatio",
    "debtToAssets",
    "freeCashFlow",
    "fcfMargin",
    "cashPctAssets",
    "revYoY",
    "netIncomeYoY",
    "opMarginYoY",
    "netMarginYoY",
)
FULL_STATEMENT_FEATURES = (
    "totalRevenue",
    "grossProfit",
    "operatingIncome",
    "netIncome",
    "totalAssets",
    "longTermDebt",
    "logRevenue",
    "logAssets",
    "grossMargin",
    "operatingMargin",
    "netMargin",
    "currentRatio",
    "debtToAssets",
    "debtToEquity",
    "freeCashFlow",
    "fcfMargin",
    "cashPctAssets",
    "assetTurnover",
    "ROA",
    "OCFtoNI",
    "AccrualsTA",
    "AssetGrowthYoY",
    "DebtChangeYoY",
    "revYoY",
    "netIncomeYoY",
    "opMarginYoY",
    "netMarginYoY",
    "grossMarginYoY",
    "ROA_YoY",
    *ROLLING_FEATURES,
    "fiscalQuarter",
    "fiscalYear",
)

# Features that the full profile winsorizes before training.
HEAVY_TAILED_FEATURES = (
    "ROA",
    "AccrualsTA",
    "AssetGrowthYoY",
    "DebtChangeYoY",
    "fcfMargin",
    "currentRatio",
    "debtToAssets",
    "debtToEquity",
    *PRICE_FEATURES,
)


def get_label_column(horizon: int) -> str:
    """Return the label column name for ``horizon`` trading sessions: ``y_12m`` for 252, ``y_10d`` for 10."""
    months, remainder = divmod(horizon, SESSIONS_PER_MONTH)
    return f"y_{horizon}d" if remainder else f"y_{months}m"


def validate_quantile_levels(levels: Sequence[float]) -> None:
    """Raise unless ``levels`` is a non-empty, strictly ascending sequence of whole percentages in (0, 1)."""
    percents = [level_to_percent(level) for level in levels]
    all_valid = all(
        0 < level < 1 and math.isclose(level_to_percent(level), 100 * level)
        for level in levels
    )
    if not (percents and all_valid and percents == sorted(set(percents))):
        raise ConfigurationError(
            "levels must be whole percents between 0.01 and 0.99, in ascending order"
        )


@dataclass(frozen=True)
class TreeBatchSettings:
    """Settings for training multiple trees of an ensemble in one pass over the data.

    Each pass starts ``first`` trees, or the fraction ``growth`` of those started so far. Batches begin small because
    early trees change the residuals most. ``widest`` caps both the trees started and the trees assigned leaf values in
    a pass. If set, ``max_growing`` caps the number of unfinished trees, and ``splits_per_pass`` limits each tree to
    that many of its best splits per pass.
    """

    first: int = 4
    growth: float = 0.25
    widest: int = 20
    max_growing: int | None = None
    splits_per_pass: int | None = None

    def __post_init__(self) -> None:
        counts = self.first, self.widest, self.max_growing, self.splits_per_pass
        if self.growth < 0 or any(count is not None and count < 1 for count in counts):
            raise ConfigurationError(
                "the counts of a wave must be positive, and its growth cannot be negative"
            )


# Classic boosting: each tree fits the residuals of all earlier trees and grows best-first. Requires one pass per leaf.
SEQUENTIAL_GROWTH = TreeBatchSettings(max_growing=1, splits_per_pass=1)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the trees of a quantile ensemble."""

    learning_rate: float = 0.05
    max_leaves: int = 31
    min_leaf_rows: int = 50
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    l1: float = 0.0
    l2: float = 0.0
    seed: int = 42
    waves: TreeBatchSettings = TreeBatchSettings()

    def __post_init__(self) -> None:
        if not all(
            0 < fraction <= 1
            for fraction in (
                self.learning_rate,
                self.row_fraction,
                self.feature_fraction,
            )
        ):
            raise ConfigurationError(
                "learning_rate, row_fraction and feature_fraction must lie in (0, 1]"
            )
        if not 2 <= self.max_leaves <= 1024:
            raise ConfigurationError("max_leaves must lie between 2 and 1024")
        if self.min_leaf_rows < 1 or min(self.l1, self.l2) < 0:
            raise ConfigurationError(
                "min_leaf_rows must be positive, and penalties cannot be negative"
            )


@dataclass(frozen=True)
class Profile:
    """Feature and training configuration for a forecast pipeline. Derive variants with :func:`dataclasses.replace`.

    - ``refit_rounds`` is the number of boosting rounds used to refit the saved models on all rows; ``None`` uses the
      best iteration from validation.
    - ``embargo_days`` excludes training rows dated up to that many days before a validation or test period, since
      their labels overlap it. It should cover the horizon in calendar days.
    - ``full_reports`` adds the dataset, coverage and importance reports to a job's output.
    - ``rows_per_year``, ``fill_gaps`` and ``abs_capex`` configure the feature operators; ``rows_per_year=1`` gives
      year-over-year trends for annual data.
    """

    name: str
    statement_features: tuple[str, ...]
    boosting: BoostingSettings
    validation_rounds: int
    patience: int
    refit_rounds: int | None = None
    min_validation_rows: int = 1
    embargo_days: int = 0
    price_features: bool = False
    clipped_features: tuple[str, ...] = ()
    full_reports: bool = False
    levels: tuple[float, ...] = LEVELS
    horizon: int = LABEL_HORIZON
    lag_days: int = PUBLICATION_LAG_DAYS
    rows_per_year: int = ROWS_PER_YEAR
    fill_gaps: bool = True
    abs_capex: bool = False

    def __post_init__(self) -> None:
        validate_quantile_levels(self.levels)
        if (
            min(self.horizon, self.rows_per_year, self.patience) < 1
            or min(self.lag_days, self.embargo_days) < 0
        ):
            raise ConfigurationError(
                "horizon, rows_per_year and patience must be positive, and no delay negative"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns of the profile's datasets, in order."""
        return self.statement_features + (PRICE_FEATURES if self.price_features else ())

    @property
    def label(self) -> str:
        return get_label_column(self.horizon)


BASIC = Profile(
    name="basic",
    statement_features=BASIC_FEATURES,
    boosting=BoostingSettings(),
    validation_rounds=1800,
    patience=200,
    refit_rounds=1200,
    min_validation_rows=20,
)
FULL = Profile(
    name="full",
    statement_features=FULL_STATEMENT_FEATURES,
    boosting=BoostingSettings(max_leaves=127, min_leaf_rows=128, l1=1.0, l2=5.0),
    validation_rounds=5000,
    patience=300,
    price_features=True,
    clipped_features=HEAVY_TAILED_FEATURES,
    full_reports=True,
)
PROFILES = {profile.name: profile for profile in (BASIC, FULL)}
