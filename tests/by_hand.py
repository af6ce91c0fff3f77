"""Row-by-row Python reference implementations of queries that cannot be expressed in SQL.

They use the standard library's parsers and run stateful strategies one date at a time.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from operator import itemgetter

import numpy as np
import pandas as pd

from crestline.queries import equivalent_sql, expand_sql
from tests.compare import run_sql
from tests.markets import read_rows

RANK_COLUMNS = ("symbol", "company", "ltp", "yearlyhigh", "updatedat")


def round_to_cents(value: object) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def get_latest_by_key(rows: Iterable[dict], key: Callable, *order_by: str) -> dict:
    return {key(row): row for row in sorted(rows, key=itemgetter(*order_by))}


def group_by_date(
    rows: Iterable[dict], column: str = "updatedat"
) -> dict[date, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(sorted(groups.items()))


def gap(row: dict) -> Decimal:
    return row["yearlyhigh"] - row["ltp"]


class _PageParser(HTMLParser):
    """Parse HTML into a tree of ``(tag, children)`` pairs, with text nodes as plain strings."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.open = [("", [])]
        self.with_id = defaultdict(list)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while (self.open[-1][0], tag) in (("td", "td"), ("td", "tr"), ("tr", "tr")):
            self.open.pop()
        element = (tag, [])
        self.open[-1][1].append(element)
        self.with_id[dict(attrs).get("id")].append(element)
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = [depth for depth, element in enumerate(self.open) if element[0] == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data: str) -> None:
        self.open[-1][1].append(data)

    def text(self, element: tuple | str) -> str:
        return (
            element if isinstance(element, str) else "".join(map(self.text, element[1]))
        )

    def find(self, element_id: str, *steps: tuple[str, int | None]) -> str | None:
        matches = self.with_id[element_id]
        for tag, position in steps:
            sibling_groups = [
                [c for c in e[1] if isinstance(c, tuple) and c[0] == tag]
                for e in matches
            ]
            matches = [
                e
                for group in sibling_groups
                for e in (group[position - 1 : position] if position else group)
            ]
        return self.text(matches[0]) if matches else None


def _price(text: str) -> Decimal | None:
    text = text.replace(",", "").strip()
    return (
        round_to_cents(text) if re.fullmatch(r"[0-9]{1,15}(\.[0-9]+)?", text) else None
    )


def parse_page(html: str | None) -> tuple:
    if html is None:
        return None, None, "no_page"
    page = _PageParser(html)
    price_text = page.find(
        "quote-header-info", ("div", 3), ("div", 1), ("div", None), ("span", 1)
    )
    range_text = page.find(
        "quote-summary",
        ("div", 1),
        ("table", None),
        ("tbody", None),
        ("tr", 6),
        ("td", 2),
    )
    if price_text is None:
        return None, None, "no_price"
    if _price(price_text) is None:
        return None, None, "bad_price"
    if range_text is None:
        return None, None, "no_range"
    yearly_high = _price((range_text + "-").split("-")[1])
    return (
        (None, None, "bad_range")
        if yearly_high is None
        else (_price(price_text), yearly_high, None)
    )


def _load_parsed_pages(data_dir: str) -> list[dict]:
    return [
        row | dict(zip(("ltp", "yearlyhigh", "error"), parse_page(row["html"])))
        for row in read_rows(data_dir, "quote_pages")
    ]


def _get_latest_pages(pages: Iterable[dict]) -> dict:
    return get_latest_by_key(
        pages, itemgetter("run_date", "provider_symbol"), "fetched_at", "page_id"
    )


def quote_page_extract(data_dir: str) -> list[dict]:
    columns = ("page_id", "provider_symbol", "run_date", "ltp", "yearlyhigh", "error")
    return [select_columns(row, *columns) for row in _load_parsed_pages(data_dir)]


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def stream_provider_cross_check(data_dir: str) -> list[dict]:
    pages = [row for row in _load_parsed_pages(data_dir) if not row["error"]]
    matches = []
    for quote in read_rows(data_dir, "exchange_quotes"):
        price = (parse_json_object(quote["payload"]) or {}).get("lastPrice")
        if type(price) not in (int, float) or not 0.01 <= price <= 1e9:
            continue
        matches += [
            {
                "page_id": page["page_id"],
                **select_columns(quote, "quote_id", "symbol"),
                "page_price": page["ltp"],
                "exchange_price": round_to_cents(price),
                "disagrees": abs(page["ltp"] - round_to_cents(price)) * 100
                > round_to_cents(price),
            }
            for page in pages
            if page["provider_symbol"] == quote["symbol"] + ".NS"
            if abs(page["fetched_at"] - quote["fetched_at"]) <= timedelta(hours=1)
        ]
    return matches


def read_instant(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def validate_message(line: str) -> tuple[list[str], dict | None]:
    """Return a message's schema violations and its parsed record (``None`` unless accepted)."""
    message = parse_json_object(line)
    if message is None:
        return ["not_json"], None
    record = message.get("record")
    if (message.get("type"), message.get("stream")) != (
        "RECORD",
        "quotes",
    ) or record is None:
        return [], None
    if not isinstance(record, dict):
        return ["bad_record"], None
    schema = dict.fromkeys(("timestamp", "company", "symbol"), (str,))
    schema |= dict.fromkeys(("ltp", "yearlyhigh"), (int, float))
    fields = {name: record.get(name) for name in schema}
    timestamp = fields["timestamp"]
    checks = {
        "unknown_field": record.keys() - schema.keys(),
        "wrong_type": any(
            v is not None and type(v) not in schema[n] for n, v in fields.items()
        ),
        "bad_time": isinstance(timestamp, str) and not read_instant(timestamp),
    }
    violations = [name for name, failed in checks.items() if failed]
    return violations, (
        None
        if violations
        else fields | {"quoted_at": timestamp and read_instant(timestamp)}
    )


def feed_record_schema_check(data_dir: str) -> list[dict]:
    return [
        select_columns(row, "message_id", "sync_id") | {"violation": violation}
        for row in read_rows(data_dir, "feed_messages")
        for violation in validate_message(row["json_line"])[0]
    ]


def _load_feed_quotes(data_dir: str) -> list[dict]:
    return [
        {
            **select_columns(record, "symbol", "company"),
            "ltp": round_to_cents(record["ltp"]),
            "yearlyhigh": round_to_cents(record["yearlyhigh"]),
            "quoted_at": record["quoted_at"],
            "updatedat": record["quoted_at"].astimezone(UTC).date(),
            "message_id": row["message_id"],
        }
        for row in read_rows(data_dir, "feed_messages")
        if (record := validate_message(row["json_line"])[1])
        if record["symbol"] is not None and record["quoted_at"]
    ]


def quote_feed_load(data_dir: str) -> list[dict]:
    latest_quotes = get_latest_by_key(
        _load_feed_quotes(data_dir), itemgetter("symbol"), "quoted_at", "message_id"
    )
    return list(latest_quotes.values())


def stream_message_routing(data_dir: str) -> list[dict]:
    sync_counts = []
    for sync_id, rows in group_by_date(
        read_rows(data_dir, "feed_messages"), "sync_id"
    ).items():
        results = [validate_message(row["json_line"]) for row in rows]
        accepted_timestamps = [record["quoted_at"] for _, record in results if record]
        rejected_count = sum(bool(violations) for violations, _ in results)
        sync_counts.append(
            {
                "sync_id": sync_id,
                "accepted_count": len(accepted_timestamps),
                "rejected_count": rejected_count,
                "ignored_count": len(rows) - len(accepted_timestamps) - rejected_count,
                "bookmark": max(filter(None, accepted_timestamps), default=None),
            }
        )
    return sync_counts


def _rank_near_high(snapshot: list[dict]) -> list[dict]:
    priced_rows = (
        row for row in snapshot if None not in (row["ltp"], row["yearlyhigh"])
    )
    eligible_rows = [
        row for row in priced_rows if 20 < row["ltp"] < 50_000 and gap(row) > 0
    ]
    return [
        select_columns(row, *RANK_COLUMNS)
        | {
            "diff_rank": 1 + sum(gap(other) < gap(row) for other in eligible_rows),
            "buyorsell": "buy",
        }
        for row in sorted(eligible_rows, key=lambda row: (gap(row), row["symbol"]))
        if gap(row) * 100 <= 5 * row["ltp"]
    ]


def feed_to_weekly_lists(data_dir: str) -> list[dict]:
    weekly_quotes = (
        row
        | {
            "updatedat": row["updatedat"]
            + timedelta((5 - row["updatedat"].weekday()) % 7)
        }
        for row in _load_feed_quotes(data_dir)
        if None not in (row["ltp"], row["yearlyhigh"])
    )
    latest_quotes = get_latest_by_key(
        weekly_quotes, itemgetter("symbol", "updatedat"), "quoted_at", "message_id"
    )
    weekly_snapshots = group_by_date(latest_quotes.values()).values()
    return [
        row for snapshot in weekly_snapshots for row in _rank_near_high(snapshot)[:20]
    ]


def weekly_list(
    snapshots: Iterable[dict], existing_entries: Iterable[dict] = ()
) -> list[dict]:
    entries, current_list = {
        (row["symbol"], row["updatedat"]): row for row in existing_entries
    }, []
    for snapshot in group_by_date(snapshots).values():
        current_list = (_rank_near_high(snapshot) + current_list)[:20]
        listed_symbols = {row["symbol"] for row in current_list}
        held_symbols = {
            row["symbol"] for row in entries.values() if row["buyorsell"] == "buy"
        }
        dropped_keys = [key for key in entries if key[0] not in listed_symbols]
        entries |= {key: entries[key] | {"buyorsell": "sell"} for key in dropped_keys}
        entries |= {
            (r["symbol"], r["updatedat"]): r
            for r in current_list
            if r["symbol"] not in held_symbols
        }
    return list(entries.values())


def _generate_ten_stock_signals(
    snapshots: Iterable[dict], holdings: set[str]
) -> list[dict]:
    signals = []
    for snapshot_date, snapshot in group_by_date(snapshots).items():
        rows = {row["symbol"]: row for row in snapshot}
        priced_rows = (
            row for row in rows.values() if None not in (row["ltp"], row["yearlyhigh"])
        )
        ranked = sorted(
            (gap(row), row["symbol"]) for row in priced_rows if 20 < row["ltp"] < 50_000
        )
        near_high = {
            s
            for price_gap, s in ranked[:10]
            if price_gap * 100 < 5 * rows[s]["yearlyhigh"]
        }
        added = [symbol for _, symbol in ranked if symbol not in holdings][
            : 10 - len(holdings & near_high)
        ]
        reasons = {
            symbol: "retained" if symbol in near_high else "dropped"
            for symbol in holdings
        }
        signals += [
            {
                "company": rows.get(symbol, {}).get("company"),
                "symbol": symbol,
                "ltp": rows.get(symbol, {}).get("ltp"),
                "buyorsell": "sell" if reason == "dropped" else "buy",
                "updatedat": snapshot_date,
                "reason": reason,
            }
            for symbol, reason in (reasons | dict.fromkeys(added, "added")).items()
        ]
        holdings = holdings & near_high | set(added)
    return signals


def retain_and_top_up_replay(data_dir: str) -> list[dict]:
    return _generate_ten_stock_signals(read_rows(data_dir, "company_snapshots"), set())


def _compute_monthly_scores(data_dir: str) -> dict[date, list[dict]]:
    def run_subquery(subquery: str) -> list[dict]:
        return run_sql(expand_sql("WITH bars AS {{bars}} FROM " + subquery), data_dir)

    scores = group_by_date(run_subquery("{{monthly_scores}}"), "rebalance_date")
    return {
        day: scores.get(day, [])
        for day in group_by_date(run_subquery("{{months}}"), "rebalance_date")
    }


def buffered_monthly_rebalance(data_dir: str) -> list[dict]:
    trades, holdings = [], []
    for rebalance_date, scores in _compute_monthly_scores(data_dir).items():
        ranks = {row["symbol"]: row["naive_position"] for row in scores}
        retained = [symbol for symbol in holdings if ranks.get(symbol, 46) <= 45]
        added = sorted(ranks.keys() - set(holdings), key=ranks.get)[
            : 30 - len(retained)
        ]
        actions = {
            symbol: "hold" if symbol in retained else "sell" for symbol in holdings
        }
        holdings = retained + added
        trades += [
            {
                "rebalance_date": rebalance_date,
                "symbol": symbol,
                "trade_action": action,
                "momentum_position": ranks.get(symbol),
                "weight": 0.0 if action == "sell" else 1 / len(holdings),
            }
            for symbol, action in (actions | dict.fromkeys(added, "buy")).items()
        ]
    return trades


def rebalance_orders(data_dir: str) -> list[dict]:
    sorted_bars = run_sql(
        "SELECT DISTINCT * FROM daily_bars ORDER BY trade_date", data_dir
    )
    bars_by_symbol = group_by_date(sorted_bars, "symbol")
    trades = run_sql(equivalent_sql()["monthly_rebalance_naive"], data_dir)
    cash = Decimal(1_000_000)
    holdings = {}
    orders = []
    for rebalance_date, monthly_trades in group_by_date(
        trades, "rebalance_date"
    ).items():
        priced_trades = []
        for trade in monthly_trades:
            history = [
                bar
                for bar in bars_by_symbol[trade["symbol"]]
                if bar["trade_date"] <= rebalance_date
            ]
            *_, latest_bar = (bar for bar in history if (bar["close_price"] or 0) > 0)
            shares, previous_price_date = holdings.get(
                trade["symbol"], (0, rebalance_date)
            )
            for bar in history:
                if previous_price_date < bar["trade_date"] <= latest_bar["trade_date"]:
                    shares *= max(bar["split_ratio"] or 1, 1)
            priced_trades.append(
                (trade, latest_bar["close_price"], latest_bar["trade_date"], shares)
            )
        cash = account_value = cash + sum(
            shares * price for _, price, _, shares in priced_trades
        )
        position_count = sum(
            trade["trade_action"] != "sell" for trade in monthly_trades
        )
        for trade, price, price_date, shares_before in priced_trades:
            is_held = trade["trade_action"] != "sell"
            shares_after = (
                int(99 * account_value // (100 * position_count * price))
                if is_held
                else 0
            )
            trade_cost = round_to_cents(
                abs(shares_after - shares_before) * price / 1000
            )
            cash -= shares_after * price + trade_cost
            holdings[trade["symbol"]] = shares_after, price_date
            order = select_columns(trade, "rebalance_date", "symbol")
            order.update(
                price=price, shares_before=shares_before, shares_after=shares_after
            )
            order.update(order_shares=shares_after - shares_before)
            orders.append(
                order | {"trade_cost": trade_cost, "account_value": account_value}
            )
        for order in orders[-len(priced_trades) :]:
            order["cash_left"] = cash
    return orders


def learned_forward_return(data_dir: str) -> list[dict]:
    def build_design_matrix(rows: list[dict]) -> np.ndarray:
        return np.array(
            [[1, row["momentum"], row["volatility"]] for row in rows]
        ).reshape(-1, 3)

    predictions, training_rows = [], []
    for scores in _compute_monthly_scores(data_dir).values():
        if (
            len(training_rows) >= 30
            and np.linalg.matrix_rank(build_design_matrix(training_rows)) == 3
        ):
            coefficients = np.linalg.lstsq(
                build_design_matrix(training_rows),
                [row["forward_return"] for row in training_rows],
            )[0]
            predictions += [
                {
                    **select_columns(row, "rebalance_date", "symbol"),
                    "predicted_return": float(predicted),
                    "forward_return": row["forward_return"],
                    "training_rows": len(training_rows),
                }
                for row, predicted in zip(
                    scores, build_design_matrix(scores) @ coefficients
                )
            ]
        training_rows += scores
    return predictions


def year_returns(data_dir: str) -> pd.DataFrame:
    """Return the last twelve months' log returns, with a row per date and a column per symbol."""
    rows = run_sql(
        expand_sql("FROM {{year_returns}} WHERE log_return IS NOT NULL"), data_dir
    )
    returns = pd.DataFrame(rows, columns=["trade_date", "symbol", "log_return"])
    return returns.pivot(index="trade_date", columns="symbol", values="log_return")


def compute_pair_correlations(
    data_dir: str, min_days: int
) -> dict[tuple[str, str], tuple[int, float]]:
    returns = year_returns(data_dir)
    return {
        (a, b): (
            int((returns[a].notna() & returns[b].notna()).sum()),
            float(correlation),
        )
        for a, column in returns.corr(min_periods=min_days).items()
        for b, correlation in column[column >= 0.8].items()
        if a < b
    }


def comovement_groups(data_dir: str) -> list[dict]:
    snapshots = group_by_date(read_rows(data_dir, "company_snapshots"))
    industries = {
        row["symbol"]: row["industry"]
        for row in snapshots.get(max(snapshots, default=None), [])
    }
    components, link_counts = {symbol: {symbol} for symbol in industries}, Counter()
    for a, b in compute_pair_correlations(data_dir, 120):
        if industries.get(a) is not None and industries.get(a) == industries.get(b):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        {
            "symbol": symbol,
            "industry": industries[symbol],
            "group_symbol": min(component),
            "group_size": len(component),
            "link_count": link_counts[symbol],
        }
        for symbol, component in components.items()
    ]
