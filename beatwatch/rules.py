"""Business rules for deriving an incident's severity and risk score."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

# Offences above the lowest severity tier. Matching is exact and case-sensitive.
SEVERITY_TIERS = {
    3: ("HOMICIDE", "CRIMINAL SEXUAL ASSAULT", "ROBBERY"),
    2: ("AGGRAVATED ASSAULT", "BURGLARY", "MOTOR VEHICLE THEFT"),
}
LOWEST_TIER = 1
HIGHEST_TIER = 3

# Time-of-day buckets, keyed by start hour.
TIME_BUCKETS = {0: "Late Night", 6: "Morning", 12: "Afternoon", 18: "Evening"}

# Risk is computed in integer points so that sums and means stay exact at any data volume.
POINTS_PER_RISK_UNIT = 1000


@dataclass(frozen=True)
class RiskRules:
    """Severity and risk scoring settings that can be overridden per city.

    An incident scores ``points_per_tier`` for each severity tier, ``night_points`` if it
    occurred during ``high_risk_hours``, one point per incident in its district, and one
    point per incident in its community area.

    ``weekend_days`` uses ISO numbering (Monday = 1). It defaults to Friday and Saturday to
    capture weekend nightlife.
    """

    severity_tiers: Mapping[int, tuple[str, ...]] = field(
        default_factory=SEVERITY_TIERS.copy, hash=False
    )
    high_severity_from: int = 2
    time_buckets: Mapping[int, str] = field(
        default_factory=TIME_BUCKETS.copy, hash=False
    )
    true_words: tuple[str, ...] = ("true", "True")
    weekend_days: tuple[int, ...] = (5, 6)
    high_risk_hours: tuple[int, ...] = (20, 21, 22, 23, 0, 1, 2, 3, 4)
    points_per_tier: int = 500
    night_points: int = 1000

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "RiskRules":
        """Build rules from parsed JSON with lists and string keys. Omitted fields use defaults."""

        def convert(value: Any) -> Any:
            if isinstance(value, Mapping):
                return {int(key): convert(item) for key, item in value.items()}
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: convert(value) for name, value in config.items()})


DEFAULT_RULES = RiskRules()
