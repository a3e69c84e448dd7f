SELECT * EXCLUDE (content), strlen(content) AS n_bytes, sha256(content) AS sha256 FROM ${parts/downloads}
