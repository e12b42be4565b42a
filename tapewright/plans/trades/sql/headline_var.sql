-- uses: clean_trades
SELECT var_type, totals[1 + len(totals) * tail_per_mille // 1000]::DOUBLE AS value
FROM (
    VALUES ('VaR 95% per trade', 'trade', 50),
           ('VaR 97.5% per trade', 'trade', 25),
           ('VaR 95% across all trades', 'date', 50),
           ('VaR 99% per book', 'book', 10)
) AS figures(var_type, grouped_by, tail_per_mille)
LEFT JOIN (
    SELECT grouped_by, list_sort(list(coalesce(total, 0))) AS totals
    FROM (
        SELECT 'trade' AS grouped_by, sum(pnl) AS total FROM clean_trades GROUP BY trade_id
        UNION ALL
        SELECT 'date', sum(pnl) FROM clean_trades GROUP BY business_day
        UNION ALL
        SELECT 'book', sum(pnl) FROM clean_trades GROUP BY portfolio_id
    )
    GROUP BY grouped_by
) USING (grouped_by)
