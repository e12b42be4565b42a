-- uses: current_stored_bars
SELECT *
FROM current_stored_bars
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0
