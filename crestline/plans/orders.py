"""Whole-share orders that rebalance an account to the monthly portfolio."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, element_at, lag
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestline.operators.merge import collect_histories
from crestline.plans.bars import BAR_KEY
from crestline.plans.monthly import MONTH_KEY, rebalance
from crestline.rules import NAIVE, MomentumRules
from crestline.storage.scratch import materialize

_ORDER_SCHEMA = (
    "rebalance_date date, symbol string, price decimal(19,2), shares_before bigint, "
    "shares_after bigint, order_shares bigint, trade_cost decimal(19,2), "
    "account_value decimal(19,2), cash_left decimal(19,2)"
)


@dataclass(frozen=True)
class Account:
    """Account settings: starting capital, transaction cost rate and fraction of value to invest."""

    capital: float = 1_000_000
    cost_rate: float = 0.001
    invested_share: float = 0.99

    def __post_init__(self) -> None:
        if min(self.capital, self.cost_rate, self.invested_share) < 0:
            raise ValueError("capital, cost_rate and invested_share cannot be negative")
        if self.invested_share + 2 * self.cost_rate > 1:
            raise ValueError(
                "the uninvested share must cover selling and buying everything"
            )


def build_rebalance_orders(
    bars: DataFrame, account: Account = Account(), rules: MomentumRules = NAIVE
) -> DataFrame:
    """Build one order per month and held or exited stock, with the account's value and cash.

    Each month's orders depend on the previous month's cash, so a single task processes them in
    order. It receives at most twice the portfolio size in rows per month, regardless of market size.
    """
    schema = StructType.fromDDL(_ORDER_SCHEMA)

    def simulate_account(trades: pa.Table) -> pa.Table:
        orders = _simulate_orders(trades.sort_by("rebalance_date").to_pylist(), account)
        return pa.Table.from_pylist(orders, to_arrow_schema(schema))

    trades = materialize(rebalance(bars, rules).select(*MONTH_KEY, "trade_action"))
    return (
        _with_trade_prices(trades, bars)
        .groupBy()
        .applyInArrow(simulate_account, schema)
    )


def _with_trade_prices(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the as-of ``close_price`` and the ``splits`` since the stock's previous trade was priced."""
    traded_stock_bars = bars.join(broadcast(trades), "symbol", "left_semi")
    histories = collect_histories(
        traded_stock_bars.select(*BAR_KEY, "close_price", "split_ratio")
    )
    eligible_bars = F.filter(
        "history",
        lambda bar: (bar.trade_date <= col("rebalance_date")) & (bar.close_price > 0),
    )
    previous_bar_date = lag("bar.trade_date").over(
        Window.partitionBy("symbol").orderBy("rebalance_date")
    )
    date_range = date_add("previous", 1), col("bar.trade_date")
    splits = F.filter(
        "history",
        lambda bar: bar.trade_date.between(*date_range) & (bar.split_ratio > 0),
    )
    return (
        trades.join(histories, "symbol")
        .withColumn("bar", element_at(eligible_bars, -1))
        .withColumn("previous", previous_bar_date)
        .select(*trades.columns, "bar.close_price", splits.split_ratio.alias("splits"))
    )


def _simulate_orders(trades: list[dict], account: Account) -> list[dict]:
    """Simulate orders month by month, tracking amounts in integer cents."""
    cost_rate = Fraction(str(account.cost_rate))
    invested_share = Fraction(str(account.invested_share))
    cash, shares, orders = round(Fraction(str(account.capital)) * 100), {}, []
    for rebalance_date, rows in groupby(trades, itemgetter("rebalance_date")):
        month_trades = {row["symbol"]: row for row in rows}
        prices = {
            symbol: int(row["close_price"] * 100)
            for symbol, row in month_trades.items()
        }
        split_factors = {
            symbol: math.prod(row["splits"]) for symbol, row in month_trades.items()
        }
        shares_before = {
            symbol: shares.get(symbol, 0) * split_factors[symbol]
            for symbol in month_trades
        }
        account_value = cash + sum(
            shares_before[symbol] * prices[symbol] for symbol in month_trades
        )

        holdings = [
            symbol
            for symbol, row in month_trades.items()
            if row["trade_action"] != "sell"
        ]
        shares = dict.fromkeys(month_trades, 0)
        shares |= {
            symbol: invested_share * account_value // (len(holdings) * prices[symbol])
            for symbol in holdings
        }
        notionals = {
            symbol: abs(shares[symbol] - shares_before[symbol]) * prices[symbol]
            for symbol in month_trades
        }
        costs = {
            symbol: int(cost_rate * notionals[symbol] + Fraction(1, 2))
            for symbol in month_trades
        }
        cash = account_value - sum(
            shares[symbol] * prices[symbol] + costs[symbol] for symbol in month_trades
        )
        orders += [
            {
                "rebalance_date": rebalance_date,
                "symbol": symbol,
                "price": _cents_to_decimal(prices[symbol]),
                "shares_before": shares_before[symbol],
                "shares_after": shares[symbol],
                "order_shares": shares[symbol] - shares_before[symbol],
                "trade_cost": _cents_to_decimal(costs[symbol]),
                "account_value": _cents_to_decimal(account_value),
                "cash_left": _cents_to_decimal(cash),
            }
            for symbol in month_trades
        ]
    return orders


def _cents_to_decimal(cents: int) -> Decimal:
    return Decimal(cents).scaleb(-2)
