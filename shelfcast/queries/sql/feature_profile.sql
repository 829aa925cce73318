WITH inputs AS (
    SELECT
        frame,
        label,
        unnest(['decay_score', 'mean_sale', 'median_sale', 'goods_price', 'discount', 'onsale']) AS feature,
        unnest([decay_score, mean_sale, median_sale, goods_price, discount, onsale]) AS value
    FROM features
    UNION ALL
    SELECT
        frame,
        label,
        unnest(['sales_win_', 'goods_share_', 'path_share_']) || win,
        unnest([sales_win[win], goods_share[win], path_share[win]])
    FROM (SELECT *, unnest(range(1, 9)) AS win FROM features)
)
SELECT
    frame,
    feature,
    count(value) AS filled_rows,
    count(*) - count(value) AS null_rows,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    CASE WHEN count(DISTINCT value) FILTER (label IS NOT NULL) > 1
        AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
        THEN corr(value, label) END AS label_corr
FROM inputs
GROUP BY ALL
