SELECT * EXCLUDE (fetched_at) FROM {{payloads}}
