WITH judged AS (
    SELECT
        sku_id, own_week, units,
        median(units) OVER (
            PARTITION BY sku_id ORDER BY own_week ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS usual,
        abs(units - usual) / sqrt(abs(usual) + 1) <= 4.5 AS trusted
    FROM dense_sales JOIN forecast_targets USING (sku_id)
    WHERE own_week < 15
)
SELECT *, (units - expected_units) / sqrt(abs(expected_units) + 1) AS surprise
FROM (
    SELECT
        odd.sku_id, odd.own_week, odd.units,
        coalesce(
            sum(weight * other.units) FILTER (other.trusted) / sum(weight) FILTER (other.trusted),
            any_value(odd.usual)) AS expected_units
    FROM judged odd
    JOIN smoother USING (own_week)
    JOIN judged other ON other.sku_id = odd.sku_id AND other.own_week = raw_week
    WHERE NOT odd.trusted
    GROUP BY ALL
)
WHERE abs(surprise) > 4.5
