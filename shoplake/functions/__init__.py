"""Column expressions shared by the warehouse operators."""

from shoplake.functions.columns import (
    BUSINESS_TIME_FALLBACK,
    END_OF_TIME,
    START_OF_TIME,
    business_time,
    calendar_features,
    id_text,
    iso_utc_text,
    percent_change,
    surrogate_key,
    utc_time,
)

__all__ = [
    "BUSINESS_TIME_FALLBACK",
    "END_OF_TIME",
    "START_OF_TIME",
    "business_time",
    "calendar_features",
    "id_text",
    "iso_utc_text",
    "percent_change",
    "surrogate_key",
    "utc_time",
]
