-- However the loads are cut, the stream ends with the movers of the whole history.
SELECT * FROM ${top_movers}
