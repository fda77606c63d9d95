"""Column builders: dates and durations, distances, exact ratios, normal tails."""

from cohortix.functions.dates import (
    completed_years,
    date_literal,
    duration_micros,
    duration_seconds,
    ntz_literal,
    seconds_field,
)
from cohortix.functions.geo import EARTH_RADIUS_KM, haversine_km
from cohortix.functions.numeric import (
    half_up_mean_hundredths,
    hundredths_to_decimal,
    int_div,
    safe_div,
    weight_scale,
)
from cohortix.functions.stats import Z_975, two_sided_normal_p

__all__ = [
    "EARTH_RADIUS_KM",
    "Z_975",
    "completed_years",
    "date_literal",
    "duration_micros",
    "duration_seconds",
    "half_up_mean_hundredths",
    "haversine_km",
    "hundredths_to_decimal",
    "int_div",
    "ntz_literal",
    "safe_div",
    "seconds_field",
    "two_sided_normal_p",
    "weight_scale",
]
