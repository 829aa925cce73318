SELECT
    sku_id,
    goods_id,
    sum(decay_score) OVER goods AS goods_score,
    if(sum(units) OVER goods > 0, units / sum(units) OVER goods, 1 / count(*) OVER goods) AS share,
    goods_score * share AS weekly_units
FROM scored_targets
JOIN (SELECT sku_id, sum(units) AS units FROM dense_sales WHERE own_week <= 7 GROUP BY ALL) USING (sku_id)
WHERE goods_id IS NOT NULL
WINDOW goods AS (PARTITION BY goods_id)
