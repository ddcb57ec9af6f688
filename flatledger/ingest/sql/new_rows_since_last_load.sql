SELECT main_row.* FROM main_of_snapshots WHERE feed = 'today'
