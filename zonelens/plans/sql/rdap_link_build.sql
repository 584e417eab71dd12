SELECT * EXCLUDE (entry_no) FROM ({{linked_entries}})
