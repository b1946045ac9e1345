"""Business constants of the trip model, gathered in one frozen object.

Every operator that applies a threshold takes a ``TripRules`` argument whose
defaults are the published cleaning rules, so a team can tighten or relax a
rule for one run without touching the code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Zone ids counted as airports at either end of a trip: Newark-style field
# airport 1 and the two large airports 132 and 138.
AIRPORT_ZONE_IDS: tuple[int, ...] = (1, 132, 138)

# Payment codes of the meter feed and their dashboard labels; any other code,
# NULL included, is labelled OTHER_PAYMENT_LABEL.
PAYMENT_LABELS: dict[int, str] = {1: "Card", 2: "Cash", 3: "No charge", 4: "Dispute"}
OTHER_PAYMENT_LABEL = "Other"
CARD_PAYMENT_CODE = 1


@dataclass(frozen=True)
class TripRules:
    """Thresholds of the five cleaning rules.

    F1 keeps pickups in ``[period_start, period_end)``; F2 distances in
    ``(0, max_miles)``; F3 trips whose fare and total are both positive; F4
    unrounded minutes in ``[min_minutes, max_minutes]``; F5 unrounded speed in
    ``(0, max_mph]``.
    """

    period_start: dt.datetime = dt.datetime(2023, 1, 1)
    period_end: dt.datetime = dt.datetime(2024, 1, 1)
    max_miles: float = 100.0
    min_minutes: float = 1.0
    max_minutes: float = 180.0
    max_mph: float = 80.0
    airport_ids: tuple[int, ...] = field(default=AIRPORT_ZONE_IDS)


DEFAULT_RULES = TripRules()

# The distance report keeps trips up to this many miles and drops longer ones.
DISTANCE_REPORT_MAX_MILES = 30.0

# A zone lookup larger than this is never broadcast; joins fall back to a
# shuffle join chosen by the optimizer.
MAX_BROADCAST_ZONE_ROWS = 100_000

# The same for tables with one row per pair of zones.
MAX_BROADCAST_ROUTE_ROWS = 200_000
