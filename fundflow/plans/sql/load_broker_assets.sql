SELECT * EXCLUDE (source) FROM ${parts/added_per_source} WHERE source = 'broker'
