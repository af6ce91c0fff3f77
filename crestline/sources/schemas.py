"""Explicit schemas for the landed datasets. Schema inference is never used."""

MEMBER_LINES = (
    "line_id bigint, file_id bigint, run_date date, line_no int, line_text string"
)

QUOTE_PAGES = "page_id bigint, provider_symbol string, run_date date, fetched_at timestamp, html string"

EXCHANGE_QUOTES = "quote_id bigint, symbol string, run_date date, fetched_at timestamp, payload string"

DAILY_BARS = (
    "symbol string, trade_date date, close_price decimal(19,2), high_price decimal(19,2), "
    "low_price decimal(19,2), split_ratio int"
)

BAR_UPDATES = f"update_id bigint, {DAILY_BARS}, issued_at timestamp"

COMPANY_SNAPSHOTS = (
    "company string, industry string, symbol string, ltp decimal(19,2), "
    "yearlyhigh decimal(19,2), updatedat date"
)
# Maximum lengths, in characters, of the snapshot table's string columns.
MAX_LENGTHS = {"company": 200, "industry": 100, "symbol": 20}

LIST_ENTRIES = (
    "symbol string, company string, ltp decimal(19,2), yearlyhigh decimal(19,2), "
    "updatedat date, diff_rank bigint, buyorsell string"
)

SIGNAL_LOG = (
    "symbol string, company string, ltp_text string, buyorsell string, updatedat date"
)

FEED_MESSAGES = "message_id bigint, sync_id bigint, json_line string"

QUOTE_RECORDS = (
    "record_id bigint, quoted_at timestamp, received_at timestamp, company string, "
    "symbol string, ltp double, yearlyhigh double"
)

# HTML and JSON compress so well that one small file split can take minutes to parse.
PARSE_HEAVY_SCHEMAS = (QUOTE_PAGES, EXCHANGE_QUOTES, FEED_MESSAGES)

SCHEMAS_BY_DATASET = {
    "member_lines": MEMBER_LINES,
    "quote_pages": QUOTE_PAGES,
    "exchange_quotes": EXCHANGE_QUOTES,
    "daily_bars": DAILY_BARS,
    "bar_updates": BAR_UPDATES,
    "company_snapshots": COMPANY_SNAPSHOTS,
    "list_entries": LIST_ENTRIES,
    "signal_log": SIGNAL_LOG,
    "feed_messages": FEED_MESSAGES,
    "quote_records": QUOTE_RECORDS,
}
