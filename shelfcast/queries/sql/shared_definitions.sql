-- Definitions that the other statements share. They favour plainness over speed: one row per week,
-- window functions, and the textbook forward and backward passes of the smoother.
WITH RECURSIVE
sales AS (
    SELECT *, floor((DATE '2018-03-16' - data_date) / 7)::INT AS own_week
    FROM (
        SELECT
            s.data_date AS raw_date,
            CASE WHEN s.data_date BETWEEN 10000000 AND 99999999
                THEN try_strptime(s.data_date::VARCHAR, '%Y%m%d')::DATE END AS data_date,
            sku_id,
            goods_num,
            s.goods_price AS price_text,
            s.orginal_shop_price AS list_price_text,
            CASE WHEN trim(replace(price_text, ',', ''), ' ') SIMILAR TO '-?[0-9]{1,14}(\.[0-9]{1,4})?'
                THEN replace(price_text, ',', '')::DECIMAL(18, 4) END AS goods_price,
            CASE WHEN trim(replace(list_price_text, ',', ''), ' ') SIMILAR TO '-?[0-9]{1,14}(\.[0-9]{1,4})?'
                THEN replace(list_price_text, ',', '')::DECIMAL(18, 4) END AS orginal_shop_price
        FROM goods_sale s
    )
),
activity AS (
    SELECT
        *,
        floor((DATE '2018-03-16' - data_date) / 7)::INT AS own_week,
        data_date - onsale_days AS open_date
    FROM (
        SELECT * REPLACE (
            CASE WHEN data_date BETWEEN 10000000 AND 99999999
                THEN try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE END AS data_date)
        FROM goods_daily
    )
),
catalog AS (
    SELECT
        sku_id, goods_id, cat_level1_id, cat_level2_id, cat_level3_id, cat_level4_id, cat_level5_id,
        brand_id, goods_season,
        concat_ws('_',
            coalesce(cat_level1_id::VARCHAR, 'nan'), coalesce(cat_level2_id::VARCHAR, 'nan'),
            coalesce(cat_level3_id::VARCHAR, 'nan'), coalesce(cat_level4_id::VARCHAR, 'nan'),
            coalesce(cat_level5_id::VARCHAR, 'nan')) AS cat_path
    FROM goods_sku_relation JOIN goods_info USING (goods_id)
),
targets AS (
    SELECT * REPLACE (coalesce(cat_path, 'nan_nan_nan_nan_nan') AS cat_path)
    FROM forecast_targets LEFT JOIN catalog USING (sku_id)
),
sales_weeks AS (
    SELECT sku_id, own_week, coalesce(sum(goods_num), 0)::BIGINT AS units, count(*) AS sale_rows
    FROM sales
    WHERE sku_id IS NOT NULL AND own_week IS NOT NULL
    GROUP BY ALL
),
activity_weeks AS (
    SELECT
        goods_id,
        own_week,
        coalesce(sum(goods_click), 0)::BIGINT AS goods_click,
        coalesce(sum(cart_click), 0)::BIGINT AS cart_click,
        coalesce(sum(favorites_click), 0)::BIGINT AS favorites_click,
        coalesce(sum(sales_uv), 0)::BIGINT AS sales_uv
    FROM activity
    WHERE goods_id IS NOT NULL AND own_week IS NOT NULL
    GROUP BY ALL
),
sold_skus AS (
    SELECT sku_id, max(own_week) AS oldest_week FROM sales_weeks GROUP BY ALL
),
-- Weeks 0 to 59 of every SKU with a dated sale, and 0 to 14 of every product with dated activity.
dense_sales AS (
    SELECT sku_id, own_week, oldest_week, coalesce(units, 0) AS units
    FROM (SELECT *, unnest(range(60))::INT AS own_week FROM sold_skus)
    LEFT JOIN sales_weeks USING (sku_id, own_week)
),
dense_activity AS (
    SELECT
        goods_id,
        own_week,
        coalesce(goods_click, 0) AS goods_click,
        coalesce(cart_click, 0) AS cart_click,
        coalesce(favorites_click, 0) AS favorites_click,
        coalesce(sales_uv, 0) AS sales_uv
    FROM (SELECT *, unnest(range(15))::INT AS own_week FROM (SELECT DISTINCT goods_id FROM activity_weeks))
    LEFT JOIN activity_weeks USING (goods_id, own_week)
),
prices AS (
    SELECT
        sku_id,
        avg(s.orginal_shop_price) AS orginal_shop_price,
        avg(s.goods_price) AS goods_price,
        (sum(s.orginal_shop_price) * count(s.goods_price) - sum(s.goods_price) * count(s.orginal_shop_price))
            / (count(s.goods_price) * count(s.orginal_shop_price)) AS discount
    FROM sales s
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
),
listings AS (
    SELECT
        goods_id,
        row_seq,
        open_date,
        (DATE '2018-03-16' - open_date)::INT AS onsale_train,
        (DATE '2018-05-07' - open_date)::INT AS onsale_test
    FROM activity
    WHERE goods_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY row_seq) = 1
),
-- The smoother is linear, so its response to one unit in each raw week gives that week's weights.
filtered(raw_week, own_week, level, variance) AS (
    SELECT range::INT, 0, (range = 0)::DOUBLE, 0.5::DOUBLE FROM range(15)
    UNION ALL
    SELECT
        raw_week,
        own_week + 1,
        level + (variance + 1) / (variance + 2) * ((raw_week = own_week + 1)::DOUBLE - level),
        (variance + 1) / (variance + 2)
    FROM filtered
    WHERE own_week < 14
),
smoother(raw_week, own_week, weight) AS (
    SELECT raw_week, own_week, level FROM filtered WHERE own_week = 14
    UNION ALL
    SELECT f.raw_week, f.own_week, f.level + f.variance / (f.variance + 1) * (s.weight - f.level)
    FROM smoother s JOIN filtered f ON f.raw_week = s.raw_week AND f.own_week = s.own_week - 1
),
smoothed AS (
    SELECT sku_id, smoother.own_week, sum(weight * units) AS sales_smo
    FROM dense_sales JOIN forecast_targets USING (sku_id) JOIN smoother ON raw_week = dense_sales.own_week
    GROUP BY ALL
),
frame_lags AS (
    SELECT
        frame,
        unnest(range(8))::INT AS lag,
        unnest(range(first_week, first_week + 8))::INT AS own_week,
        unnest(tenths) AS tenths,
        unnest(decay) AS decay
    FROM (VALUES
        ('train', 7, [10, 11, 12, 10, 6, 7, 8, 9], [13, 7, 6, 5, 4, 5, 0, 1]),
        ('score', 0, [10, 10, 10, 10, 10, 10, 10, 10], [13, 7, 6, 5, 4, 3, 2, 1])
    ) f(frame, first_week, tenths, decay)
),
-- One row per target, frame and lag. Window `win` ends at that lag.
sales_lags AS (
    SELECT
        sku_id, frame, lag, lag + 1 AS win, own_week, decay, sales_smo,
        units * tenths / 10 AS sales,
        sum(units * tenths) OVER (PARTITION BY sku_id, frame ORDER BY lag) AS win_tenths,
        win_tenths / 10 AS sales_win
    FROM (SELECT *, unnest(range(15))::INT AS own_week FROM forecast_targets)
    JOIN frame_lags USING (own_week)
    LEFT JOIN dense_sales USING (sku_id, own_week)
    LEFT JOIN smoothed USING (sku_id, own_week)
),
frame_summaries AS (
    SELECT
        sku_id,
        frame,
        sum(decay * sales_smo) / 41 AS decay_score,
        avg(sales) AS mean_sale,
        median(sales) AS median_sale
    FROM sales_lags
    GROUP BY ALL
),
group_lags AS (
    SELECT
        *,
        if(goods_id IS NULL, NULL, coalesce(sum(win_tenths) OVER goods, 0) / 10) AS goods_total,
        if(cat_level1_id IS NULL, NULL, coalesce(sum(win_tenths) OVER cat1, 0) / 10) AS cat1_total,
        coalesce(sum(win_tenths) OVER path, 0) / 10 AS path_total,
        if(brand_id IS NULL, NULL, coalesce(sum(win_tenths) OVER brand, 0) / 10) AS brand_total,
        sales_win / nullif(goods_total, 0) AS goods_share,
        sales_win / nullif(cat1_total, 0) AS cat1_share,
        sales_win / nullif(path_total, 0) AS path_share,
        sales_win / nullif(brand_total, 0) AS brand_share,
        avg(win_tenths) OVER path / 10 AS path_mean,
        sales_win - path_mean AS path_deviation,
        if(win_tenths IS NULL, NULL, (rank() OVER ranked + count(*) OVER ranked) / 2) AS path_rank
    FROM sales_lags JOIN targets USING (sku_id)
    WINDOW
        goods AS (PARTITION BY frame, win, goods_id),
        cat1 AS (PARTITION BY frame, win, cat_level1_id),
        path AS (PARTITION BY frame, win, cat_path),
        brand AS (PARTITION BY frame, win, brand_id),
        ranked AS (PARTITION BY frame, win, cat_path ORDER BY win_tenths NULLS LAST)
),
all_lags AS (
    SELECT
        *,
        (sum(cart_click) OVER recent)::BIGINT AS cart_win,
        (sum(favorites_click) OVER recent)::BIGINT AS favorites_win,
        (sum(sales_uv) OVER recent)::BIGINT AS uv_win,
        goods_click AS click_win,
        if(goods_id IS NULL, NULL, coalesce(sum(goods_click) OVER goods, 0))::BIGINT AS goods_click_win,
        sales_win / nullif(goods_click, 0) AS sales_per_click,
        goods_click / nullif(goods_click_win, 0) AS click_share
    FROM group_lags LEFT JOIN dense_activity USING (goods_id, own_week)
    WINDOW recent AS (PARTITION BY sku_id, frame ORDER BY lag), goods AS (PARTITION BY frame, win, goods_id)
),
feature_arrays AS (
    SELECT sku_id, frame, list(COLUMNS([
        'sales', 'sales_smo', 'goods_click', 'cart_click', 'favorites_click', 'sales_uv',
        'sales_win', 'cart_win', 'favorites_win', 'uv_win', 'click_win', 'goods_click_win',
        'sales_per_click', 'goods_total', 'cat1_total', 'path_total', 'brand_total',
        'goods_share', 'cat1_share', 'path_share', 'brand_share', 'click_share',
        'path_mean', 'path_deviation', 'path_rank']) ORDER BY lag)
    FROM all_lags
    GROUP BY sku_id, frame
),
features AS (
    SELECT
        frame, sku_id, goods_id, brand_id, goods_season, cat_level1_id, cat_path,
        orginal_shop_price, goods_price, discount,
        if(frame = 'train', onsale_train, onsale_test) AS onsale,
        if(frame = 'train', units, NULL)::DOUBLE AS label,
        sales, sales_smo, goods_click, cart_click, favorites_click, sales_uv,
        decay_score, mean_sale, median_sale,
        sales_win, cart_win, favorites_win, uv_win, click_win, goods_click_win, sales_per_click,
        goods_total AS goods_sales_win, cat1_total AS cat1_sales_win,
        path_total AS path_sales_win, brand_total AS brand_sales_win,
        goods_share, cat1_share, path_share, brand_share, click_share,
        path_mean, path_deviation, path_rank
    FROM feature_arrays
    JOIN frame_summaries USING (sku_id, frame)
    JOIN targets USING (sku_id)
    LEFT JOIN prices USING (sku_id)
    LEFT JOIN listings USING (goods_id)
    LEFT JOIN (SELECT sku_id, units FROM dense_sales WHERE own_week = 0) USING (sku_id)
),
horizons AS (
    SELECT horizon, factor::DOUBLE AS horizon_factor
    FROM (VALUES (1, 1), (2, 1.3), (3, 1.7), (4, 2.23125), (5, 0.74375)) h(horizon, factor)
),
scored_targets AS (
    SELECT
        targets.*,
        decay_score,
        CASE WHEN goods_season = 4 THEN 0.5 WHEN goods_season IN (1, 2, 3) THEN 0.9 ELSE 1 END AS season_factor,
        decay_score * season_factor AS week1,
        week1 * 1.3 AS week2,
        week1 * 1.7 AS week3,
        week1 * 2.23125 AS week4,
        week1 * 0.74375 AS week5
    FROM targets JOIN frame_summaries USING (sku_id)
    WHERE frame = 'score'
),
score_weights AS (
    SELECT raw_week, sum(decay * weight) / 41 AS weight
    FROM smoother JOIN frame_lags USING (own_week)
    WHERE frame = 'score'
    GROUP BY ALL
),
past_scores AS (
    SELECT
        past.sku_id,
        origin_week,
        coalesce(sum(weight * units), 0) * season_factor AS score,
        coalesce(max(units) FILTER (raw_week = 0), 0) AS naive
    FROM (SELECT sku_id, unnest(range(11, oldest_week + 1))::INT AS origin_week FROM sold_skus) past
    JOIN scored_targets USING (sku_id)
    JOIN score_weights ON true
    LEFT JOIN sales_weeks s ON s.sku_id = past.sku_id AND own_week = origin_week + raw_week
    GROUP BY past.sku_id, origin_week, season_factor
),
-- The rule forecast from each past week, beside the units that then sold.
all_replays AS (
    SELECT origin_week, horizon, score * horizon_factor AS forecast, naive, coalesce(units, 0) AS actual
    FROM (SELECT *, unnest(range(1, 6))::INT AS horizon FROM past_scores) past
    JOIN horizons USING (horizon)
    LEFT JOIN sales_weeks s ON s.sku_id = past.sku_id AND own_week = origin_week - 6 - horizon
),
replays AS (
    FROM all_replays WHERE origin_week <= 45
)
