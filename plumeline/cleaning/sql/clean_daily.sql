SELECT * EXCLUDE (is_complete) FROM ${cleaning/typed_lines} WHERE is_complete
