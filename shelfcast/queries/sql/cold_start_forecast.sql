WITH members AS (
    SELECT
        sku_id,
        decay_score,
        unnest(range(4)) AS nearness,
        unnest(['goods', 'path', 'cat1', 'all']) AS source,
        unnest([goods_id, if(cat_path LIKE '%nan%', NULL, cat_path), cat_level1_id::VARCHAR, 'all']) AS member
    FROM scored_targets
),
candidates AS (
    SELECT *, count(decay_score) OVER relatives AS peers, avg(decay_score) OVER relatives AS weekly_units
    FROM members
    WHERE member IS NOT NULL
    WINDOW relatives AS (PARTITION BY source, member)
)
SELECT sku_id, source, peers, weekly_units
FROM candidates
WHERE decay_score IS NULL AND (peers > 0 OR source = 'all')
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY nearness) = 1
