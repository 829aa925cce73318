WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT
        past.sku_id,
        start_week,
        week,
        greatest(coalesce(max(units) FILTER (raw_week = 0), 0), 0) AS demand,
        greatest(7 * coalesce(sum(weight * units), 0), 0) AS level
    FROM (
        SELECT sku_id, oldest_week AS start_week, unnest(range(oldest_week + 1)) AS week
        FROM sold_skus JOIN forecast_targets USING (sku_id)
    ) past
    JOIN score_weights ON true
    LEFT JOIN sales_weeks s ON s.sku_id = past.sku_id AND own_week = week + raw_week
    GROUP BY ALL
),
replay AS (
    SELECT
        sku_id, start_week, week, level AS opening_stock, level AS stock, 0::DOUBLE AS served,
        0::DOUBLE AS missed, 0::DOUBLE AS ordered, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS due
    FROM weeks
    WHERE week = start_week
    UNION ALL
    SELECT
        sku_id, start_week, week, opening_stock, available - sold, sold,
        demand - sold, wanted, list_append(due[2:], wanted)
    FROM (
        SELECT
            weeks.*, opening_stock, due,
            stock + due[1] AS available,
            least(available, demand) AS sold,
            greatest(level - (available - sold) - list_sum(due[2:]), 0) AS wanted
        FROM replay JOIN weeks ON weeks.sku_id = replay.sku_id AND weeks.week = replay.week - 1
    )
)
SELECT
    sku_id, start_week, opening_stock,
    sum(ordered) AS ordered_units,
    sum(served) AS served_units,
    sum(missed) AS missed_units,
    avg(stock) FILTER (week < start_week) AS mean_stock,
    max(stock) FILTER (week = 0) AS closing_stock,
    max(list_sum(due)) FILTER (week = 0) AS on_order
FROM replay
GROUP BY sku_id, start_week, opening_stock
