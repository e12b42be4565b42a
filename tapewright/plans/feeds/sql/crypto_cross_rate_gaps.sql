-- uses: crypto_usd_valuation
SELECT base, quoted_in AS quote, price,
       bought.usd_value / paid.usd_value AS implied_price,
       10000 * (price / implied_price - 1) AS gap_bps
FROM latest_coin_pairs
JOIN crypto_usd_valuation AS bought ON bought.coin = base
JOIN crypto_usd_valuation AS paid ON paid.coin = quoted_in
WHERE bought.via != quoted_in AND paid.via != base
