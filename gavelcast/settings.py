"""Business rules and default job settings."""

from dataclasses import dataclass
from datetime import date

SEED = 42

# Cut-off days are offsets from the auction date: -2 means that the forecast is made two days before it.
DEFAULT_CUTOFF_DAY = -2
CUTOFF_DAYS = (-2, -3, -4)

# Library calls default to a fixed as-of date for reproducibility; the CLI uses the current date.
DEFAULT_AS_OF = date(2026, 6, 30)

# Validation split: train on auctions before this one, and predict this and later auctions.
VALIDATION_AUCTION = 1432
VALIDATION_DATE = date(2025, 12, 11)

VEHICLE_AUCTION_KIND = 3
CONFIRMED_STATE = "CONFIRMADO"


@dataclass(frozen=True)
class Eligibility:
    """Criteria for selecting training auctions: past vehicle auctions, excluding test auctions."""

    as_of: date = DEFAULT_AS_OF
    before_auction: int | None = None
    first_auction: int = 1219
    excluded_auctions: tuple[int, ...] = (1366, 1370, 1373)
    first_date: date = date(2022, 1, 1)
    auction_kind: int = VEHICLE_AUCTION_KIND
    trial_words: tuple[str, ...] = ("FICTICIO", "PRUEBA")
