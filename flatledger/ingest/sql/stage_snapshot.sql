SELECT main_row.* FROM staged WHERE feed = 'today'
