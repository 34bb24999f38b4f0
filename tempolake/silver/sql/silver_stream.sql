-- Every play row, unchanged.
SELECT * FROM fact_stream
