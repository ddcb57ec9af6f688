SELECT DISTINCT unique_id, row_md5sum, row_counter FROM numbered WHERE feed = 'archive'
