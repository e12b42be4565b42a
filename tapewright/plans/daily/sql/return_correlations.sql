-- uses: clean_daily_bars
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INTEGER
           AS peer_rank,
       peer, correlation, common_dates
FROM (
    SELECT own.symbol, other.symbol AS peer, corr(own.step - 1, other.step - 1) AS correlation,
           count(*) AS common_dates
    FROM clean_daily_bars AS own
    JOIN clean_daily_bars AS other USING (date)
    WHERE own.symbol != other.symbol AND own.step IS NOT NULL AND other.step IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 60 AND min(own.step) < max(own.step) AND min(other.step) < max(other.step)
)
QUALIFY peer_rank <= 5
