-- Hand-typed day-first dates: d/m/y or d-m-y with one separator throughout and a
-- two- or four-digit year (69-99 is 19xx, 00-68 is 20xx); anything else is NULL.
WITH fields AS (
    SELECT offer_id, 'expected_date' AS field, expected_date AS raw FROM offers
    UNION ALL SELECT offer_id, 'required_date', required_date FROM offers
    UNION ALL SELECT offer_id, 'fixed_date', fixed_date FROM offers
),
parts AS (
    SELECT
        *,
        regexp_extract(raw, '^([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{2}|[0-9]{4})$', ['d', 's1', 'm', 's2', 'y']) AS x
    FROM fields
)
SELECT
    offer_id,
    field,
    raw,
    CASE WHEN x.d <> '' AND x.s1 = x.s2 THEN
        TRY_CAST(
            CASE
                WHEN length(x.y) = 4 THEN x.y
                WHEN TRY_CAST(x.y AS INTEGER) >= 69 THEN '19' || x.y
                ELSE '20' || x.y
            END || '-' || lpad(x.m, 2, '0') || '-' || lpad(x.d, 2, '0') AS DATE)
    END AS parsed
FROM parts
