"""Business rules of the market watch, with their default values.

All constants that decide results live here so that a job can be run with other
rules (another league, a stricter deal rule) without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MarketRules:
    # Accepted currencies and their rate to the base currency (chaos), in the
    # order they are tried: the first currency named in a note sets the rate.
    # Each entry is (token, operation, factor); "mul" multiplies, "div" divides.
    currencies: tuple = (
        ("chaos", "mul", 1.0),
        ("exa", "mul", 83.0),
        ("jeweller", "div", 12.0),
        ("fusing", "div", 2.9),
        ("alchemy", "div", 2.5),
    )
    # Marker a note must contain to be a buyout price.
    buyout_marker: str = "~b/o"
    # Price codes for unusable notes.
    code_unknown_currency: float = -1.0
    code_not_buyout: float = -2.0
    code_bad_amount: float = -3.0
    # League filter: substring, case-sensitive.
    league_token: str = "Standard"
    # Dedup: a listing identity is passed once per slot of this many seconds.
    dedup_slot_seconds: int = 300
    # Number of slots one dedup window spans (20 minutes / 5 minutes).
    dedup_window_slots: int = 4
    # Sliding statistics windows: size and slide, in hours.
    stats_window_hours: int = 6
    stats_slide_hours: int = 1
    # Alert price band, both bounds strict.
    band_low: float = 0.0
    band_high: float = 999.0
    # Deal rule: price <= mean - k * std + tolerance.
    deal_deviations: float = 1.0
    stored_threshold_deviations: float = 2.0
    tie_tolerance: float = 1e-9
    min_samples: int = 1
    # Tick of trailing statistics: the running value over rows is computed per (key, tick),
    # so a burst of one name is spread over many tasks.
    tick_seconds: int = 5
    # Alert feed length per client.
    feed_length: int = 9
    identity: tuple = field(default=("accountName", "id", "note"))

    @property
    def stats_window_seconds(self) -> int:
        return self.stats_window_hours * 3600

    @property
    def trailing_hours_back(self) -> int:
        """Whole hours before a listing's own hour that its trailing window covers."""
        return self.stats_window_hours // self.stats_slide_hours - 1


DEFAULT_RULES = MarketRules()
