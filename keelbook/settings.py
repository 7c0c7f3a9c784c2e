"""Configurable business rules and their default values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

# US dollars per unit of each currency that port agents bill in.
USD_RATES = {"USD": 1.0, "EUR": 1.07, "AED": 0.27, "SGD": 0.74}

# The chartering desk's vessel abbreviations, plus one common misspelling. Case-sensitive.
VESSEL_ALIASES = {
    "STR": "Star",
    "POL": "Polaris",
    "HRZ": "Horizon",
    "APX": "Apex",
    "Merdian": "Meridian",
}

# Check names for the cleaning gate, followed by those for the staging and mart gates.
CLEANING_CHECKS = {
    "blank_discharge",
    "blank_call_port",
    "blank_laytime_amount",
    "unreferenced_positions",
}
COUNT_CHECKS = {
    "flat_rate_rows",
    "message_rows",
    "claim_rows",
    "budget_rows",
    "repeated_invoices",
    "repeated_statements",
    "vessel_rows",
    "charterer_rows",
    "cargo_rows",
    "port_rows",
    "date_rows",
    "leg_rows",
    "bad_suffixes",
    "freight_mismatches",
    "bunker_mismatches",
    "port_cost_mismatches",
}


@dataclass(frozen=True)
class FleetNaming:
    """The fleet's vessel naming convention and the chartering desk's abbreviations.

    An initial matches the prefix only when followed by a dot, hyphen or space (`T.Apex`).
    An abbreviation needs no separator before the name (`TNAPEX`).
    """

    prefix: str = "Tarn"
    initials: Sequence[str] = ("T",)
    abbreviations: Sequence[str] = ("Tn",)
    aliases: Mapping[str, str] = field(default_factory=VESSEL_ALIASES.copy)


@dataclass(frozen=True)
class MatchRule:
    """Field weights and thresholds for scoring a voyage against a tracker row."""

    vessel: int = 25
    charterer: int = 25
    load_port: int = 15
    discharge_port: int = 15
    grade: int = 10
    quantity: int = 10
    quantity_tolerance: float = 0.02
    threshold: int = 85

    def __post_init__(self) -> None:
        if not 0 < self.quantity_tolerance <= 0.5:
            raise ValueError("quantity_tolerance must be above 0 and at most 0.5")


@dataclass(frozen=True)
class GateLimits:
    """Thresholds for the pipeline's data quality gates.

    `allowed_violations` and `expected_counts` are keyed by check name. An unlisted cleaning check
    allows no violations. A listed staging or mart check must match the given count exactly.
    Two amounts that differ by at most `tolerance_usd` are treated as equal.
    """

    allowed_violations: Mapping[str, int] = field(
        default_factory=lambda: {"unreferenced_positions": 42}
    )
    expected_counts: Mapping[str, int] = field(default_factory=dict)
    tolerance_usd: float = 1.0

    def __post_init__(self) -> None:
        unknown_checks = self.allowed_violations.keys() - CLEANING_CHECKS
        unknown_checks |= self.expected_counts.keys() - COUNT_CHECKS
        if unknown_checks:
            raise ValueError(
                f"there is no such check: {', '.join(sorted(unknown_checks))}"
            )


@dataclass(frozen=True)
class Settings:
    """All business rules for one operator's voyage accounting.

    `claim_recovery_rate` is the share of an unsettled demurrage claim that is expected to be paid.
    """

    usd_rates: Mapping[str, float] = field(default_factory=USD_RATES.copy)
    claim_recovery_rate: float = 0.72
    fleet: FleetNaming = field(default_factory=FleetNaming)
    match: MatchRule = field(default_factory=MatchRule)
    gates: GateLimits = field(default_factory=GateLimits)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a nested mapping, such as a parsed JSON file."""
        section_classes = {
            "fleet": FleetNaming,
            "match": MatchRule,
            "gates": GateLimits,
        }
        sections = {
            name: section_cls(**config[name])
            for name, section_cls in section_classes.items()
            if name in config
        }
        return cls(**{**config, **sections})


DEFAULTS = Settings()
