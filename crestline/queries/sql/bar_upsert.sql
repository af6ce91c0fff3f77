SELECT * FROM {{merged_history}}
