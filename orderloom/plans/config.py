"""Configuration for a load."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

from orderloom.operators.validation import ORDER_RULES
from orderloom.plans.layouts import AUDIT, LAYOUTS, QUARANTINE, Layout, QualityGate
from orderloom.plans.monitoring import MAX_LAG_MINUTES
from orderloom.sources.schemas import MAX_NEW_FIELDS
from orderloom.streaming.ingest import SCHEMA_MODES

_CHOICES = {
    "layout": LAYOUTS,
    "mode": ("triggered", "continuous"),
    "schema_mode": SCHEMA_MODES,
    "on_violation": ("drop", "fail"),
}


@dataclass(frozen=True)
class LoadConfig:
    """Source and target paths, table layout and trigger settings for a load.

    A ``triggered`` load stops once all available files are processed. A ``continuous`` load polls
    for new files every ``interval``, recomputes the affected date partitions every
    ``view_interval``, and recomputes the all-time views every ``roll_up_minutes``.

    ``source_options`` are passed to Spark's file source. The load fails if more than
    ``max_new_fields`` new columns appear at once. ``rules`` extend or override the default quality
    rules by name. ``retention_days`` sets the retention periods for purging quarantine and the
    audit log. ``clock`` pins the timestamp written to rows, which makes a load reproducible. If
    ``auto_recover`` is disabled, a failed load needs manual recovery. ``max_lag_minutes`` is the
    table freshness threshold.
    """

    landing: str
    target: str
    name: str = "orders"
    layout: str = "standard"
    mode: str = "triggered"
    interval: str = "5 seconds"
    view_interval: str | None = None
    roll_up_minutes: float = 15
    schema_mode: str = "fixed"
    max_new_fields: int = MAX_NEW_FIELDS
    source_options: Mapping[str, object] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)
    on_violation: str = "drop"
    complete_quarantine: bool = False
    retention_days: Mapping[str, float] = field(default_factory=dict)
    clock: datetime | None = None
    auto_recover: bool = True
    max_lag_minutes: int = MAX_LAG_MINUTES

    def __post_init__(self) -> None:
        for setting, choices in _CHOICES.items():
            if getattr(self, setting) not in choices:
                raise ValueError(f"{setting} must be one of {', '.join(choices)}")
        for table, days in self.retention_days.items():
            if table not in (QUARANTINE, AUDIT) or days <= 0:
                raise ValueError(
                    f"retention_days takes positive days for {QUARANTINE} or {AUDIT}"
                )
        if f"{self.target}/".startswith(f"{self.landing.rstrip('/')}/"):
            raise ValueError(
                "target must lie outside landing, or the load would read its tables"
            )

    @classmethod
    def from_file(cls, path: str) -> LoadConfig:
        """Read the configuration from a JSON file; ``clock`` is an ISO 8601 timestamp."""
        settings = json.loads(Path(path).read_text())
        if settings.get("clock"):
            settings["clock"] = datetime.fromisoformat(settings["clock"])
        return cls(**settings)

    @property
    def all_rules(self) -> dict[str, str]:
        return {**ORDER_RULES, **self.rules}

    def build_layout(self) -> Layout:
        gate = QualityGate(
            self.clock,
            self.all_rules,
            fail=self.on_violation == "fail",
            complete=self.complete_quarantine,
        )
        return LAYOUTS[self.layout](gate, as_of=self.clock)
