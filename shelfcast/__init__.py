"""Retail demand analytics and forecasting on Spark."""

from shelfcast.config import ForecastConfig, Frame, InputRules, TreeSettings
from shelfcast.errors import InputError
from shelfcast.shop import Shop

__all__ = [
    "ForecastConfig",
    "Frame",
    "InputError",
    "InputRules",
    "Shop",
    "TreeSettings",
]
