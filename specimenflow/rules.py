"""Laboratory business rules for stock availability and pull eligibility."""

from __future__ import annotations

from dataclasses import dataclass

from specimenflow.functions.parsing import date_format_to_regex

# Values of ``specimens.activity_status_id``.
ACTIVE = 1
CLOSED = 2

# Label prefix of containers that hold previously pulled specimens.
PULLED_PREFIX = "SS"

# Containers from previous pulls that remain eligible for request pulls.
REUSABLE_LABELS = (
    "SSBH08",
    "SSBH09",
    "SSBH10",
    "SSBH11",
    "SSBH12",
    "SSBH13",
    "SSBH14",
    "SSBH15",
    "SSBJ01",
    "SSBJ02",
    "SSBJ03",
    "SSBJ04",
    "SSBJ05",
    "SSBJ06",
)

# Short names of the study used for request pulls and of the specimen types for each pull.
REQUEST_STUDY = "KDCS"
SERUM_TYPES = (
    "Serum B",
    "SerumB100",
    "SerumB300",
    "SerumG100",
    "SerumG300",
    "SerumG400",
)
PLASMA_TYPES = ("Plasma",)
COHORT_TYPES = ("PlasmaL1000",)


@dataclass(frozen=True)
class StockRules:
    """Base criteria for specimen availability."""

    active_status: int = ACTIVE
    excluded_prefix: str = PULLED_PREFIX


@dataclass(frozen=True)
class RequestRules(StockRules):
    """Criteria for matching specimens to a request by patient and approximate date.

    ``date_styles`` lists the accepted date formats in priority order; empty means yyyy-M-d only.
    """

    study: str = REQUEST_STUDY
    tolerance_days: int = 5
    allowed_labels: tuple[str, ...] = REUSABLE_LABELS
    date_styles: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for date_format in self.date_styles:
            date_format_to_regex(date_format)
        if self.tolerance_days < 0:
            raise ValueError(
                f"tolerance_days must not be negative: {self.tolerance_days}"
            )


@dataclass(frozen=True)
class PullMode:
    """A request pull's specimen types and whether it is capped at the requested count."""

    name: str
    types: tuple[str, ...]
    capped: bool


SERUM = PullMode("serum", SERUM_TYPES, capped=False)
PLASMA = PullMode("plasma", PLASMA_TYPES, capped=True)
BOTH_MODES = (SERUM, PLASMA)


def resolve_pull_mode(mode: PullMode | str) -> PullMode:
    """Look up a built-in mode by name, or return a ``PullMode`` unchanged."""
    if isinstance(mode, PullMode):
        return mode
    modes_by_name = {pull_mode.name: pull_mode for pull_mode in BOTH_MODES}
    if mode not in modes_by_name:
        raise ValueError(
            f"unknown pull mode {mode!r}; expected one of {', '.join(modes_by_name)}"
        )
    return modes_by_name[mode]
