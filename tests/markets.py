"""Small market datasets for tests. All companies, prices, pages and malformed lines are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crestline.sources.schemas import SCHEMAS_BY_DATASET

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(19,2)": pa.decimal128(19, 2),
}

# Symbols that differ only in case or padding, or that sort differently in UTF-16.
SYMBOLS = ["AAA", "aaa", "AAA ", "M&X", "9-Z", "É", "\U0001f600", "\uffee"]
SYMBOLS += [f"S{number:02d}" for number in range(56)]
RUN_DATES = [date(2023, 7, 1) + timedelta(weeks=week) for week in range(5)]


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _coerce_value(value: object, data_type: str) -> object:
    if data_type == "decimal(19,2)":
        return money(value)
    if isinstance(value, str) and data_type in ("date", "timestamp"):
        return (
            date.fromisoformat(value)
            if data_type == "date"
            else parse_utc_timestamp(value)
        )
    return value


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a table from tuples in schema order. Decimals, dates and timestamps may be strings."""
    rows = list(rows)
    fields = (field.split(" ") for field in schema.split(", "))
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row[index], data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_market(data_dir: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write each dataset as Parquet and return the directory. Omitted datasets are written empty."""
    for name, schema in SCHEMAS_BY_DATASET.items():
        write_rows(data_dir / f"{name}.parquet", schema, datasets.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, dataset: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{dataset}.parquet").to_pylist()


def make_quote_page(
    price: object = "1,234.50", span: object = "900.00 - 1,250.75"
) -> str:
    return (
        "<html><body><div id='quote-header-info'><div><img src=a></div><div><br></div>"
        f"<div><div><div><span>{price}</span><span>+1.2%</span></div></div></div></div>"
        f"<div id='quote-summary'><div><table><tbody>{'<tr><td>a</td><td>1 - 2</td></tr>' * 5}"
        f"<tr><td>Year</td><td>{span}</td></tr></tbody></table></div></div></body></html>"
    )


def make_record_line(**record: object) -> str:
    return json.dumps({"type": "RECORD", "stream": "quotes", "record": record})


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_price_and_high(
    rng: random.Random, near_probability: float = 0.6
) -> tuple:
    """Sample a price and high from a few values so that ties and boundary cases are common."""
    ltp = money(rng.choice(["20", "20.20", "40", "100", "200", "3000", "50000"]))
    near_gaps = [-1, 0, 0.01, 0.5, 1, 1, 2, ltp / 50, ltp / 20]
    far_gaps = [ltp / 20 + money("0.01"), ltp / 10, ltp / 3]
    return ltp, ltp + money(
        rng.choice(near_gaps if rng.random() < near_probability else far_gaps)
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = (
        rows + rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _generate_bars(rng: random.Random) -> list[tuple]:
    days = [date(2021, 11, 1) + timedelta(days=offset) for offset in range(632)]
    weekend_sessions = (date(2023, 1, 14), date(2022, 10, 23), date(2023, 4, 1))
    closed_days = {day for day in days if date(2023, 2, 25) <= day < date(2023, 4, 1)}
    days = sorted(
        {day for day in days if day.weekday() < 5} - closed_days | set(weekend_sessions)
    )
    factor_returns = [[rng.gauss(0, 0.02) for _ in days] for _ in range(4)]
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS[:-1]):
        price = rng.choice([0.5, 25, 100, 45_000])
        noise_stddev = rng.choice([0.005, 0.01, 0.03])
        start, end = {
            9: (-1, None),
            10: (-3, None),
            11: (0, 60),
            12: (0, 300),
            13: (90, None),
        }.get(symbol_index, (0, None))
        halt_start = rng.randrange(len(days)) if symbol_index % 5 == 0 else len(days)
        for day_index, day in list(enumerate(days))[start:end]:
            if symbol_index not in (14, 15):
                price *= math.exp(
                    factor_returns[symbol_index % 4][day_index]
                    + rng.gauss(0, noise_stddev)
                )
            if halt_start <= day_index < halt_start + 30 or rng.random() < 0.01:
                continue
            edge_case_closes = (
                (None, 0, -1, price * 10) if symbol_index % 7 == 2 else (None, 0, -1)
            )
            rows.append(
                (
                    symbol,
                    day,
                    _maybe_edge_case(rng, price, *edge_case_closes, share=0.01),
                    (
                        None
                        if symbol_index == 16
                        else _maybe_edge_case(rng, price * 1.01, None, price * 0.9)
                    ),
                    _maybe_edge_case(
                        rng, price * 0.99, None, 0, price * 1.1, share=0.01
                    ),
                    _maybe_edge_case(rng, None, 2, 5, 0, -2, share=0.004),
                )
            )
    cloned_rows = [(SYMBOLS[-1], *row[1:]) for row in rows if row[0] == SYMBOLS[3]]
    return rows + cloned_rows


def _generate_updates(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    keys = [row[:2] for row in rng.sample(bars, 40)]
    keys += [
        (symbol, day) for symbol in SYMBOLS[::2] for day in ("2023-05-01", "2023-08-01")
    ]
    keys += [("NEW", "2023-03-15"), ("AAA", "2021-10-01")]
    return [
        (
            update_id,
            *rng.choice(keys),
            _maybe_edge_case(rng, rng.uniform(20, 200), None, 0, share=0.2),
            _maybe_edge_case(rng, 210, None),
            19,
            _maybe_edge_case(rng, None, 2),
            f"2023-08-0{rng.randint(1, 3)} 12:00",
        )
        for update_id in range(300)
    ]


def _get_snapshot_dates() -> list[date]:
    return [
        date(2023, 1, 7) + timedelta(weeks=week)
        for week in range(22)
        if week not in (4, 5)
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    for week, day in enumerate(_get_snapshot_dates()):
        near_probability = (
            0.1 if week in (0, 3, 4, 12, 18, 19) else 0 if week == 5 else 0.7
        )
        for symbol_index, symbol in enumerate([*SYMBOLS, "NO-BARS", "X" * 21]):
            ltp, high = _generate_price_and_high(rng, near_probability)
            company = (
                "\U0001f600" * 200
                if symbol_index == 6
                else f'{symbol} "O\'Neil", Ltd. '
            )
            if rng.random() < 0.9:
                rows.append(
                    (
                        _maybe_edge_case(rng, company, None, "", "Renamed", "c" * 201),
                        _maybe_edge_case(
                            rng, f"Industry {symbol_index % 2}", None, "ALL", "UNKNOWN"
                        ),
                        symbol,
                        None if week == 9 else _maybe_edge_case(rng, ltp, None, 0, -5),
                        _maybe_edge_case(rng, high, None),
                        day,
                    )
                )
    return rows


def _generate_list_entries(rng: random.Random) -> list[tuple]:
    days = _get_snapshot_dates()
    keys = {(rng.choice(SYMBOLS), rng.choice([days[0], *days[-3:]])) for _ in range(90)}
    sides = ["buy", "buy", "sell", "sell", "hold", "BUY", "buy ", None]
    return [
        (symbol, company, ltp, 2, day, 3, rng.choice(sides))
        for symbol, day in sorted(keys)
        for company, ltp in [
            (_maybe_edge_case(rng, "Old", None), _maybe_edge_case(rng, 1, None))
        ]
    ]


def _generate_signal_log(rng: random.Random) -> list[tuple]:
    price_texts = [
        "$1,234.50",
        " -$5 ",
        "7.1",
        "$-5",
        "1.234",
        "n/a",
        "",
        "1" * 16,
        "٣",
        "5\n",
        None,
    ]
    return [
        (symbol, _maybe_edge_case(rng, "Old", None), rng.choice(price_texts), side, day)
        for day in _get_snapshot_dates()[-3:]
        for symbol in rng.sample([*SYMBOLS, "GONE"], 50)
        for side in [_maybe_edge_case(rng, "buy", "sell", "BUY", None, share=0.3)]
    ]


def _generate_member_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id, day in enumerate(RUN_DATES):
        lines = ["\ufeffCompany,Industry,Symbol,Series,ISIN"]
        lines += ["", "a,b", '"open,b,C,d,e', 'a"b,c,D,e,f']
        member_symbols = (
            []
            if file_id == 2
            else [*rng.sample(SYMBOLS, 58), *SYMBOLS[:6], "", "X" * 21]
        )
        for symbol in member_symbols:
            company = _maybe_edge_case(
                rng, f'{symbol} "{rng.randint(0, 9)}", Ltd.', "", "c" * 201
            )
            line = io.StringIO()
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            fields = [
                company,
                _maybe_edge_case(rng, "OIL & GAS", "", "i" * 101),
                symbol,
                "EQ",
                "",
            ]
            csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
            lines.append(line.getvalue() + _maybe_edge_case(rng, "", ",extra"))
        rows += [
            (len(rows) + index, file_id, day, index + 1, line)
            for index, line in enumerate(lines)
        ]
    return rows


def _generate_fetches(rng: random.Random) -> list[tuple]:
    """Generate requests around midnight UTC, including retries, in random ingestion order."""
    fetches = [
        (symbol, day, datetime.combine(day, time(23), UTC) + timedelta(minutes=minutes))
        for day in RUN_DATES
        for symbol in [*SYMBOLS, "OTHER", "X" * 21]
        for minutes in rng.choices(
            [0, 30, 60, 60.001, 120], k=rng.choice([0, 1, 1, 1, 2, 3])
        )
    ]
    rng.shuffle(fetches)
    return [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]


def _generate_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for page_id, symbol, day, fetched_at in _generate_fetches(rng):
        ltp, high = _generate_price_and_high(rng, 0.2 if day == RUN_DATES[3] else 0.8)
        valid_html = make_quote_page(f"{ltp:,}", f"1 - {high:,}")
        variants = [
            valid_html.replace("div", "DIV").replace("'", ""),
            f"<!-- {make_quote_page(1, '1-2')} --><script>w({make_quote_page(3, '3-4')!r})</script>{valid_html}",
            make_quote_page(f"&nbsp;<b>{ltp}</b>5 ", f"1 &#45; {high}4 - 7"),
            valid_html.replace("</td>", "").replace("</tr>", ""),
            valid_html[: valid_html.index("<tr>")],
            make_quote_page("N/A"),
            make_quote_page("1" * 16),
            make_quote_page(span="12"),
            make_quote_page(span="1 - 2."),
            "<html><p>Try again later",
            "",
            None,
        ]
        html = _maybe_edge_case(rng, valid_html, *variants, share=0.35)
        rows.append(
            (
                page_id,
                symbol + _maybe_edge_case(rng, ".NS", ".BO"),
                day,
                fetched_at,
                html,
            )
        )
    return rows


def _generate_exchange_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch in _generate_fetches(rng):
        body = {
            "old": {"dayHigh": 1, "low52": 1},
            "dayHigh": _maybe_edge_case(
                rng, rng.choice([110, 120.5, 2e2]), None, "110", True
            ),
            "low52": _maybe_edge_case(rng, rng.choice([55, 100.0]), 0, -1, "-", [1]),
            "lastPrice": _maybe_edge_case(
                rng, rng.choice([20, 100, 99.005, 40.4]), 0.001, 2e9, "20"
            ),
        }
        valid_json = json.dumps(body, indent=rng.choice([None, 1]))
        edge_cases = [
            None,
            "",
            "null",
            "{}",
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json + "x",
            valid_json.replace('"', "'"),
        ]
        rows.append(
            (
                *fetch,
                _maybe_edge_case(
                    rng, valid_json, *edge_cases, valid_json.lower(), share=0.2
                ),
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    invalid_timestamps = ["2023-02-30T10:00:00Z", "2023-07-01"]
    invalid_timestamps += ["2023-07-01T10:00:00", "2023-07-01T24:00:00Z"]
    rows = []
    for message_id in range(700):
        event_time = parse_utc_timestamp("2023-07-01 23:00") + timedelta(
            hours=rng.choice([0, 1, 1.5, 170, 200])
        )
        event_time += timedelta(microseconds=rng.choice([0, 0, 1, 500_000]))
        zone = timezone(timedelta(minutes=rng.choice([0, 330, -480, 1200])))
        ltp, high = _generate_price_and_high(rng, 0.8)
        record = {
            "timestamp": event_time.astimezone(zone).isoformat().replace("+00:00", "Z"),
            "company": "Ünion",
            "symbol": rng.choice(SYMBOLS),
            "ltp": float(ltp) - _maybe_edge_case(rng, 0, 0.005, 0.0001),
            "yearlyhigh": float(high),
        }
        record["timestamp"] = _maybe_edge_case(
            rng, record["timestamp"], *invalid_timestamps
        )
        if rng.random() < 0.2:
            record[rng.choice([*record, "LTP"])] = rng.choice(
                [None, None, "1", 1, True, [], {}]
            )
        if rng.random() < 0.05:
            del record[rng.choice(list(record))]
        valid_json = make_record_line(**record)
        envelope = '{"type": "RECORD", "stream": "quotes"'
        edge_cases = [
            "",
            "INFO done",
            "[]",
            "null",
            valid_json[:60],
            valid_json + "}",
            valid_json + valid_json,
            envelope + "}",
        ]
        edge_cases += [
            f'{envelope}, "record": {value}}}'
            for value in ("null", "[1]", '""', '"{}"', "{}")
        ]
        edge_cases += [
            valid_json.replace("quotes", "trades"),
            '{"type": "STATE", "record": 1}',
            '{"type": 1}',
        ]
        rows.append(
            (
                message_id,
                message_id // 150,
                _maybe_edge_case(rng, valid_json, *edge_cases, share=0.15),
            )
        )
    return rows


def _generate_records(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(2400):
        received_at = parse_utc_timestamp("2023-07-24 20:00") + timedelta(
            minutes=5 * index
        )
        delay_seconds = _maybe_edge_case(
            rng, 0, 60, 60.001, 300, 1800, 86_400, 250_000, -30, share=0.3
        )
        ltp, high = map(float, _generate_price_and_high(rng))
        symbol = _maybe_edge_case(
            rng, rng.choice(["AAA", *rng.sample(SYMBOLS, 2)]), None, "OTHER"
        )
        event_time = _maybe_edge_case(
            rng, received_at - timedelta(seconds=delay_seconds), None
        )
        ltp = _maybe_edge_case(
            rng, ltp, None, 0.0, -1.0, 0.004, 0.005, 1.005, ltp + 4e-5, share=0.1
        )
        company = _maybe_edge_case(rng, "Co", None)
        high = _maybe_edge_case(rng, high, None)
        row = (event_time, received_at, company, symbol, ltp, high)
        if rows and rng.random() < 0.08:
            earlier_row = rng.choice(rows)
            row = (
                earlier_row[1],
                received_at,
                *earlier_row[3:5],
                rng.choice([earlier_row[5], ltp]),
                earlier_row[6],
            )
        rows.append((3 * index, *row))
    return rows


def generate_edge_case_market(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all datasets with ties, boundary values, nulls, gaps, malformed data and many duplicates."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    return {
        "daily_bars": _add_duplicates(rng, bars),
        "bar_updates": _add_duplicates(rng, _generate_updates(rng, bars)),
        "company_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "list_entries": _generate_list_entries(rng),
        "signal_log": _generate_signal_log(rng),
        "member_lines": _generate_member_lines(rng),
        "quote_pages": _generate_pages(rng),
        "exchange_quotes": _generate_exchange_quotes(rng),
        "feed_messages": _generate_messages(rng),
        "quote_records": _add_duplicates(rng, _generate_records(rng)),
    }
