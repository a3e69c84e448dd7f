SELECT * FROM ${parts/readable_records} WHERE line_no > 0 AND ticker IS NOT NULL
