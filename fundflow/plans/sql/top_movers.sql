-- A change is shown if fewer than five of the fund's changes are null or greater.
WITH changes AS ${holding_changes}
SELECT * FROM changes c
WHERE shares_change <> 0 AND 5 > (
    SELECT count(*) FROM changes ahead
    WHERE ahead.etf_id = c.etf_id AND (ahead.shares_change IS NULL OR ahead.shares_change > c.shares_change)
)
