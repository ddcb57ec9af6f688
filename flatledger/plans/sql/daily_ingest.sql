SELECT main_row.* FROM main_of_downloads
