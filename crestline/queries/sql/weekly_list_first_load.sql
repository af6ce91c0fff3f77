SELECT * FROM {{current_list}}
