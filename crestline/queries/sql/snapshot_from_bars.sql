SELECT * FROM {{weekend_snapshots}}
