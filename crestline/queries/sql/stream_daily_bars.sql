SELECT * FROM {{feed_bars}}
