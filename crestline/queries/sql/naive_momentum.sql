SELECT run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY return_from_low DESC, symbol)
        AS list_position,
    symbol, day_high, low52, return_from_low AS score
FROM {{member_quotes}}
QUALIFY list_position <= 20
