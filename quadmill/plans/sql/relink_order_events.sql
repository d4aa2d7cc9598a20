-- Planning events of EUR orders with a fixed date: moved to the order when the
-- offer was ordered.
WITH parsed AS (
    SELECT
        o.offer_id,
        o.ordered,
        o.order_currency,
        coalesce(
            CASE WHEN regexp_matches(o.fixed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(o.fixed_date AS DATE) END,
            CASE WHEN x.d <> '' AND x.s1 = x.s2 THEN
                TRY_CAST(
                    CASE
                        WHEN length(x.y) = 4 THEN x.y
                        WHEN TRY_CAST(x.y AS INTEGER) >= 69 THEN '19' || x.y
                        ELSE '20' || x.y
                    END || '-' || lpad(x.m, 2, '0') || '-' || lpad(x.d, 2, '0') AS DATE)
            END
        ) AS date
    FROM (
        SELECT *, regexp_extract(fixed_date, '^([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{2}|[0-9]{4})$',
                                 ['d', 's1', 'm', 's2', 'y']) AS x
        FROM offers
    ) o
)
SELECT offer_id, coalesce(ordered, false) AS relinked
FROM parsed
WHERE order_currency = 'EUR' AND date IS NOT NULL
