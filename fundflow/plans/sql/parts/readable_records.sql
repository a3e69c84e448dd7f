-- The records of readable files, header included, with their six fields.
SELECT file_id, line_no, etf_id, dt,
       nullif(fields[list_position(header, 'Ticker')], '') AS ticker,
       nullif(fields[list_position(header, 'Name')], '') AS name,
       nullif(fields[list_position(header, 'Shares')], '') AS shares,
       nullif(fields[list_position(header, 'Weight (%)')], '') AS weight_pct,
       nullif(fields[list_position(header, 'Market Value')], '') AS market_value,
       nullif(fields[list_position(header, 'Price')], '') AS price
FROM ${parts/file_records}
WHERE list_has_all(header, ['Ticker', 'Name', 'Shares', 'Weight (%)', 'Market Value', 'Price'])
QUALIFY max(len(fields)) OVER (PARTITION BY file_id) = len(header)
