"""Immutable forecast configuration: dates, weights and factors."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date, timedelta
from fractions import Fraction


@dataclass(frozen=True)
class Frame:
    """A window of weekly history used to compute features.

    Weeks count backwards from the anchor, so lag k of the frame is week `offset + k`.
    `week_factors` multiply the units of each lag, `decay_weights` weight the smoothed lags, and
    listing age is measured on `as_of`. A frame with a `label_week` can be used for training.
    """

    name: str
    offset: int
    as_of: date
    week_factors: tuple[float, ...]
    decay_weights: tuple[float, ...]
    label_week: int | None = None

    def __post_init__(self) -> None:
        if self.offset < 0:
            raise ValueError(f"frame {self.name}: the offset must not be negative")
        if len(self.week_factors) != len(self.decay_weights):
            raise ValueError(
                f"frame {self.name}: give one factor and one decay weight per lag"
            )
        if sum(self.decay_weights) <= 0:
            raise ValueError(
                f"frame {self.name}: the decay weights must have a positive sum"
            )
        if self.label_week is not None and not 0 <= self.label_week < self.offset:
            raise ValueError(
                f"frame {self.name}: the label must be newer than the history"
            )

    @property
    def weeks(self) -> range:
        """Week indices of the frame, in lag order."""
        return range(self.offset, self.offset + len(self.week_factors))


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the gradient-boosted tree regressor.

    Each tree after the first corrects a `learning_rate` fraction of the residual. Inputs above 1
    are quantised to `steps_per_doubling` values per doubling before binning.
    """

    trees: int = 70
    depth: int = 3
    learning_rate: float = 0.1
    bins: int = 128
    steps_per_doubling: int = 4
    seed: int = 666


@dataclass(frozen=True)
class InputRules:
    """Options for reading input files.

    strict: jobs that stage, load or finish fail on invalid dates and unparseable prices, instead
        of counting them and continuing with nulls.
    multiline: quoted CSV values may contain line breaks. Such files are not splittable (one task
        each), so enable this only for exports with many part files.
    numbered_activity: activity rows include `row_seq`, their position in the export. Without it, a
        product's earliest row is treated as its first.
    file_names: per-table file or directory name, overriding `<table>.parquet` or `<table>.csv`.
    """

    strict: bool = False
    multiline: bool = False
    numbered_activity: bool = True
    file_names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ForecastConfig:
    """Calendar settings and business constants for a forecast run."""

    # Last day of week 0.
    anchor: date = date(2018, 3, 16)
    # Training and scoring windows, with their per-week sales factors and recency weights.
    train: Frame = Frame(
        name="train",
        offset=7,
        as_of=date(2018, 3, 16),
        week_factors=(1, 1.1, 1.2, 1, 0.6, 0.7, 0.8, 0.9),
        decay_weights=(13, 7, 6, 5, 4, 5, 0, 1),
        label_week=0,
    )
    score: Frame = Frame(
        name="score",
        offset=0,
        as_of=date(2018, 5, 7),
        week_factors=(1, 1, 1, 1, 1, 1, 1, 1),
        decay_weights=(13, 7, 6, 5, 4, 3, 2, 1),
    )
    # Demand factors for spring, summer, autumn and winter products; other seasons default to 1.
    season_factors: Mapping[int, float] = field(
        default_factory=lambda: {1: 0.9, 2: 0.9, 3: 0.9, 4: 0.5}
    )
    # Multiplier applied to the predicted weekly demand for each forecast week.
    horizon_factors: tuple[float, ...] = (1, 1.3, 1.7, 2.23125, 0.74375)
    # File format of staged facts: 'csv' (gzipped) or 'parquet' (smaller and faster).
    staging_format: str = "csv"
    model: TreeSettings = TreeSettings()
    inputs: InputRules = field(default_factory=InputRules)

    def __post_init__(self) -> None:
        if len(self.train.weeks) != len(self.score.weeks):
            raise ValueError("the training and the scoring frame must be equally long")
        if self.train.label_week is None:
            raise ValueError("the training frame needs a label week")
        if self.score.label_week is not None:
            raise ValueError("the scoring frame takes no label week")
        if self.staging_format not in ("csv", "parquet"):
            raise ValueError("the staging format is 'csv' or 'parquet'")

    @property
    def frames(self) -> tuple[Frame, Frame]:
        return (self.train, self.score)

    @property
    def lags(self) -> int:
        """Number of weeks in a frame."""
        return len(self.score.weeks)

    @property
    def series_weeks(self) -> int:
        """Length of the weekly series that covers both frames."""
        return max(frame.weeks.stop for frame in self.frames)

    @property
    def lead_weeks(self) -> int:
        """Lead time in weeks from the latest history week to the predicted week."""
        return self.train.offset - self.train.label_week

    @property
    def unit_scale(self) -> int:
        """Smallest multiplier that makes reweighted units integers, so sums and ties are exact."""
        factors = (factor for frame in self.frames for factor in frame.week_factors)
        return math.lcm(*(Fraction(str(factor)).denominator for factor in factors))

    @property
    def horizons(self) -> range:
        """The forecast weeks, numbered from 1."""
        return range(1, len(self.horizon_factors) + 1)

    @property
    def horizon_columns(self) -> list[str]:
        return [f"week{horizon}" for horizon in self.horizons]

    def lead_of(self, horizon: int) -> int:
        """Return the lead time in weeks from the latest history week to `horizon`."""
        return self.lead_weeks + horizon - 1

    def week_end(self, week: int) -> date:
        return self.anchor - timedelta(weeks=week)

    def week_start(self, week: int) -> date:
        return self.week_end(week) - timedelta(days=6)

    def moved_to(self, anchor: date) -> ForecastConfig:
        """Return a copy with a new anchor, shifting both `as_of` dates by the same amount."""
        shift = anchor - self.anchor
        return replace(
            self,
            anchor=anchor,
            train=replace(self.train, as_of=self.train.as_of + shift),
            score=replace(self.score, as_of=self.score.as_of + shift),
        )

    @classmethod
    def from_toml(cls, text: str) -> ForecastConfig:
        """Build a config from the defaults and TOML overrides keyed by field name."""
        overrides = tomllib.loads(text)
        if "season_factors" in overrides:
            factors = overrides["season_factors"]
            overrides["season_factors"] = {
                int(season): factors[season] for season in factors
            }
        return _apply_overrides(
            cls().moved_to(overrides.get("anchor", cls.anchor)), overrides
        )


def _apply_overrides(defaults, overrides: Mapping):
    changes = {}
    for name, value in overrides.items():
        if name not in defaults.__dataclass_fields__:
            raise ValueError(f"unknown setting: {name}")
        if is_dataclass(getattr(defaults, name)):
            changes[name] = _apply_overrides(getattr(defaults, name), value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)


DEFAULTS = ForecastConfig()
