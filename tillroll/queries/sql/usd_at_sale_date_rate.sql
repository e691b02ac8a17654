WITH quotes AS (
    SELECT currency_code, currency_updated_date AS rate_date, max(exchange_rate) AS exchange_rate
    FROM rate_history WHERE exchange_rate > 0 AND currency_updated_date IS NOT NULL GROUP BY 1, 2
)
SELECT sale_id, product_id, sale_date, sale_currency, sale_amount, exchange_rate, rate_date,
       (sale_amount / exchange_rate)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS amount_usd
FROM priced ASOF LEFT JOIN quotes ON currency_code = sale_currency AND sale_date >= rate_date
