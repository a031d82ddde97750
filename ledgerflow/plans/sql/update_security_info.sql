WITH answers AS (
    SELECT lower(strip_accents(ticker)) AS folded, quote_type, exchange
    FROM market_feed
    WHERE error IS NULL AND quote_type IS NOT NULL AND folded <> 'undefined' AND folded IN (
        SELECT lower(strip_accents(ticker)) FROM securities
        WHERE lower(strip_accents(type)) = 'undefined' OR market IS NULL)
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT isin, ticker, name, coalesce(quote_type, s.type) AS type, currency_id,
    CASE WHEN folded IS NULL THEN s.market ELSE exchange END AS market,
    folded IS NOT NULL AND (quote_type <> s.type OR exchange IS DISTINCT FROM s.market) AS changed
FROM securities s LEFT JOIN answers ON folded = lower(strip_accents(ticker))
