SELECT * EXCLUDE (file_id) FROM ${stream_ingest_holdings}
