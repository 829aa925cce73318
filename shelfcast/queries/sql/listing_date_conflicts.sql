SELECT
    goods_id,
    count(*) AS listing_dates,
    min(implied) AS earliest_date,
    max(implied) AS latest_date,
    any_value(listings.open_date) AS used_date,
    first(implied ORDER BY votes DESC, implied) AS usual_date
FROM (SELECT goods_id, open_date AS implied, count(*) AS votes FROM activity GROUP BY ALL)
JOIN listings USING (goods_id)
WHERE implied IS NOT NULL
GROUP BY ALL
HAVING listing_dates > 1
