"""Business rules shared by all analyses."""

import json
from dataclasses import dataclass, fields
from datetime import timedelta
from enum import IntEnum
from typing import Self


class Stage(IntEnum):
    """Booking funnel stages, in the order a guest normally completes them."""

    FIRST_VISIT = 1
    PLAN_SELECTION = 2
    BOOKING_INPUT = 3
    PERSONAL_INFO = 4
    COMPLETION = 5

    @property
    def previous(self) -> "Stage":
        return Stage(self - 1)

    @property
    def label(self) -> str:
        return self.name.lower().replace("_", " ")

    @property
    def flag_column(self) -> str:
        return f"stage_{self.value}_{self.name.lower()}"

    @property
    def count_column(self) -> str:
        return f"{self.name.lower()}_users"


# Event names sent by the sites' tracking tags for each stage, in funnel order.
STAGE_EVENTS = (
    ("first_visit", "first_open"),
    ("プラン選択", "view_item"),
    ("予約内容入力", "begin_checkout"),
    ("個人情報入力", "add_payment_info"),
    ("予約完了", "purchase"),
)


def _coerce_to_default_type(default: object, value: object) -> object:
    """Coerce a JSON value to the type of the rule's default."""
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_to_default_type(default[0], item) for item in value)
    if isinstance(default, timedelta) and isinstance(value, dict):
        return timedelta(**value)
    if isinstance(value, (int, float) if isinstance(default, float) else type(default)):
        return value
    raise ValueError(f"{value!r} cannot stand for a rule such as {default!r}")


@dataclass(frozen=True)
class Rules:
    """Configurable definitions of purchases, funnel stages, ad traffic, sessions and conversion rate tiers.

    Attributes:
        purchase_events: Event names that identify a user as a purchaser.
        stage_events: Event names for each `Stage`. First-stage events also mark acquisition.
        page_view_event: The event name of a page view.
        ad_marker: Case-sensitive substring of an acquisition medium that identifies display advertising.
        low_cvr: Conversion rates below this are in the "Low" tier.
        high_cvr: Conversion rates above this are in the "High" tier.
        session_gap: Maximum inactivity gap within a session.
        conversion_window: Attribution window from a touchpoint or first visit to a booking.
        utc_offset: UTC offset that defines the sites' day boundaries.
    """

    purchase_events: tuple[str, ...] = ("purchase",)
    stage_events: tuple[tuple[str, ...], ...] = STAGE_EVENTS
    page_view_event: str = "page_view"
    ad_marker: str = "cpm"
    low_cvr: float = 0.02
    high_cvr: float = 0.05
    session_gap: timedelta = timedelta(minutes=30)
    conversion_window: timedelta = timedelta(days=30)
    utc_offset: timedelta = timedelta(hours=9)

    def __post_init__(self) -> None:
        if len(self.stage_events) != len(Stage):
            raise ValueError(
                f"stage_events needs one group of names for each of the {len(Stage)} stages"
            )
        event_names = self.events_of(*Stage)
        if len(set(event_names)) < len(event_names):
            raise ValueError("an event name can belong to one stage only")
        if self.low_cvr > self.high_cvr:
            raise ValueError("low_cvr must not exceed high_cvr")
        if self.session_gap <= timedelta(0):
            raise ValueError("session_gap must be positive")

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse rules from a JSON object of attribute overrides. Durations use the form {"minutes": 20}."""
        overrides = json.loads(text)
        defaults = {field.name: field.default for field in fields(cls)}
        if not isinstance(overrides, dict) or not overrides.keys() <= defaults.keys():
            raise ValueError(
                f"rules must be a JSON object with any of these keys: {', '.join(defaults)}"
            )
        return cls(
            **{
                name: _coerce_to_default_type(defaults[name], value)
                for name, value in overrides.items()
            }
        )

    def events_of(self, *stages: Stage) -> tuple[str, ...]:
        """Return all event names for the given stages."""
        return tuple(name for stage in stages for name in self.stage_events[stage - 1])


DEFAULT_RULES = Rules()
