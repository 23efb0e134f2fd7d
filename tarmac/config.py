"""Fixed vocabularies and default thresholds of the risk rules.

Operators take these as parameters; the values here are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five delay causes in their fixed order: (position, key, display name).
CAUSES = (
    (1, "carrier", "Airline operations"),
    (2, "weather", "Weather"),
    (3, "nas", "Air traffic system"),
    (4, "security", "Security"),
    (5, "late_aircraft", "Late inbound aircraft"),
)
CAUSE_KEYS = tuple(key for _, key, _ in CAUSES)

# The three risk labels, most severe first.
HIGH_RISK = "High Delay Risk"
ELEVATED_RISK = "Elevated Delay Risk"
LOWER_RISK = "Lower Delay Risk"

# Three-letter English month abbreviations, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Present-weather codes that mark winter precipitation and thunder; they match
# as substrings of the whole upper-cased report text.
WINTER_CODES = ("SN", "FZRA", "FZDZ", "PL")
THUNDER_CODE = "TS"

# Cloud covers that form a ceiling.
CEILING_COVERS = ("BKN", "OVC", "VV")

# The year the flight records and the weather archive describe.
REFERENCE_YEAR = 2024


@dataclass(frozen=True)
class BlendRules:
    """Base weights of the four evidence layers, in their fixed order."""

    model_weight: float = 0.47
    historical_weight: float = 0.25
    flight_weight: float = 0.18
    weather_weight: float = 0.10
    high_at: float = 0.60
    elevated_at: float = 0.40


DEFAULT_BLEND = BlendRules()
