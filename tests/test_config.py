"""Tests for configuration defaults, TOML overrides and validation."""

from dataclasses import replace
from datetime import date

import pytest

from shelfcast import ForecastConfig
from shelfcast.config import DEFAULTS


def test_derived_calendar():
    assert (DEFAULTS.lags, DEFAULTS.series_weeks, DEFAULTS.lead_weeks) == (8, 15, 7)
    assert DEFAULTS.unit_scale == 10
    assert DEFAULTS.week_start(14) == date(2017, 12, 2)
    assert DEFAULTS.week_end(-7) == date(2018, 5, 4)


def test_toml_overrides_only_specified_keys():
    config = ForecastConfig.from_toml("""
        anchor = 2018-03-23
        horizon_factors = [1, 2]
        season_factors = { 4 = 0.25 }
        train.decay_weights = [13, 7, 6, 5, 4, 3, 2, 1]
        model.trees = 5
        inputs.file_names = { goods_sale = "sales.csv.gz" }
        """)
    assert (config.train.as_of, config.score.as_of) == (
        date(2018, 3, 23),
        date(2018, 5, 14),
    )
    assert config.horizon_columns == ["week1", "week2"]
    assert config.season_factors == {4: 0.25}
    assert config.train.decay_weights == DEFAULTS.score.decay_weights
    assert config.model == replace(DEFAULTS.model, trees=5)
    assert config.inputs.file_names == {"goods_sale": "sales.csv.gz"}
    assert ForecastConfig.from_toml("") == DEFAULTS


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("anchr = 2018-01-01", "unknown setting"),
        ("train.decay_weights = [1, 2]", "per lag"),
        ("train.label_week = 7", "newer than the history"),
        ("staging_format = 'xlsx'", "staging format"),
        ("score.offset = -1", "negative"),
        ("score.decay_weights = [0, 0, 0, 0, 0, 0, 0, 0]", "positive sum"),
        ("score = { week_factors = [1], decay_weights = [1] }", "equally long"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        ForecastConfig.from_toml(text)
