SELECT base_url, csv_url FROM ${parts/visited_paths} WHERE csv_url IS NOT NULL
