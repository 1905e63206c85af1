"""Business rules and defaults for the two weekly signals."""

import os
from datetime import UTC, date, datetime

# Environment variables that let a scheduler set defaults for all jobs in a run.
RUN_DATE_ENV_VAR = "FRIDAYRANK_RUN_DATE"
TICKER_ENV_VAR = "FRIDAYRANK_TICKER"

# Values of the data_type column.
TRAIN = "train"
VALIDATION = "validation"
LIVE = "live"
SPLITS = (TRAIN, VALIDATION)

# Default signal for a ticker with no model prediction.
NEUTRAL_SIGNAL = 0.5

# Price signal.
HISTORY_START = date(2005, 12, 1)
SYMBOLS_PER_REQUEST = 1000
RSI_INTERVAL = 14
SMA_WINDOW = 10
QUINTILES = 5
MAX_LAG = 5
INDICATORS = ("rsi", "sma_10")
FEATURES = tuple(
    f"{name}_quintile_lag_{lag}" for name in INDICATORS for lag in range(MAX_LAG + 1)
)
ERA_SIZE_THRESHOLD = 200

# Trend signal.
TREND_MONTHS = 12
TREND_WINDOW = 13
FETCH_ATTEMPTS = 5
FETCH_PAUSE_SECONDS = 2.0
# Search words that are never fetched, in addition to those in the denylist table.
DENIED_SEARCH_WORDS = ("NASDAQ:CZR",)

# Reports.
ROLLING_ERAS = 10
HISTOGRAM_BINS = {VALIDATION: 30, LIVE: 10}
LATE_AFTER_DAYS = 3


def get_default_run_date() -> date:
    """Return the date in ``FRIDAYRANK_RUN_DATE`` (YYYY-MM-DD), defaulting to today in UTC."""
    env_value = os.environ.get(RUN_DATE_ENV_VAR)
    return date.fromisoformat(env_value) if env_value else datetime.now(UTC).date()


def get_default_ticker() -> str:
    """Return the ticker in ``FRIDAYRANK_TICKER``, raising if it is unset."""
    if TICKER_ENV_VAR not in os.environ:
        raise ValueError(f"Pass a ticker or set {TICKER_ENV_VAR}")
    return os.environ[TICKER_ENV_VAR]
