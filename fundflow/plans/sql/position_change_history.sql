SELECT * EXCLUDE (previous_shares), shares_change::DOUBLE / nullif(abs(previous_shares), 0)::DOUBLE AS relative_change
FROM ${parts/daily_changes} WHERE shares_change <> 0
