WITH amounts AS (
    SELECT
        cat_level1_id,
        unnest(['goods_price', 'discount']) AS measure,
        unnest([goods_price, orginal_shop_price::DECIMAL(19, 4) - goods_price]) AS amount
    FROM sales JOIN catalog USING (sku_id)
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY cat_level1_id, measure ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY cat_level1_id, measure) AS value_rows
    FROM amounts
    WHERE amount IS NOT NULL
)
SELECT cat_level1_id, measure, pct, value_rows, min(amount)::DOUBLE AS amount
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM placed)
WHERE place * 100 >= value_rows * pct
GROUP BY ALL
