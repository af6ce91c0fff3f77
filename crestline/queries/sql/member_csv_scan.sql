SELECT * FROM {{members}}
