"""Strategy parameters and their defaults."""

from dataclasses import dataclass

TRADING_DAYS_PER_YEAR = 252
DAYS_IN_52_WEEKS = 364

# A stock whose last bar is older than this is treated as no longer trading.
MAX_BAR_AGE_DAYS = 31


@dataclass(frozen=True)
class ScreenRules:
    """Parameters for screening stocks near their 52-week high.

    Stocks priced strictly between ``min_price`` and ``max_price`` are eligible. The screen selects
    up to ``size`` eligible stocks within ``max_gap_percent`` of their high.
    """

    size: int = 20
    max_gap_percent: float = 5
    min_price: float = 20
    max_price: float = 50_000

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("size must be at least 1")
        if not 0 <= self.min_price < self.max_price:
            raise ValueError("prices must satisfy 0 <= min_price < max_price")


@dataclass(frozen=True)
class MomentumRules:
    """Parameters for a monthly portfolio of the top ``size`` stocks by ``lookback``-bar return.

    ``vol_adjusted`` divides the return by the volatility over the same window. ``split_adjusted``
    adjusts closes first, so that a stock split is not treated as a loss.
    """

    size: int = 30
    lookback: int = 250
    vol_adjusted: bool = False
    split_adjusted: bool = False

    def __post_init__(self) -> None:
        if self.size < 1 or self.lookback < 1:
            raise ValueError("size and lookback must be at least 1")


NEAR_HIGH = ScreenRules()
TEN_STOCK = ScreenRules(size=10)
NAIVE = MomentumRules()
VOL_ADJUSTED = MomentumRules(vol_adjusted=True)
