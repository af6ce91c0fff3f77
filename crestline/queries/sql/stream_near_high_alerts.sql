SELECT record_id, symbol, if(is_near, 'entered', 'left') AS alert, quoted_at, ltp, yearlyhigh
FROM (
    FROM {{quotes}} WHERE ltp > 0
    QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY symbol ORDER BY record_id)
)
QUALIFY is_near <> lag(is_near, 1, false) OVER (PARTITION BY symbol ORDER BY record_id)
