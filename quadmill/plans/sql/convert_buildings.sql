-- Building parties with position and parent number, names, cleaned VAT number,
-- language tag, street block and print flags.
SELECT
    data_id,
    number AS position,
    parent_number,
    prefix AS given_name,
    name AS family_name,
    suffix AS honorific_suffix,
    regexp_replace(vat_number, '[^A-Za-z0-9_]', '', 'g') AS vat_id,
    url,
    remark AS note,
    registered_at AS created,
    CASE language_id WHEN 1 THEN 'nl' WHEN 2 THEN 'fr' WHEN 4 THEN 'du' WHEN 5 THEN 'en' END AS language,
    concat_ws(chr(10), address1, address2, address3) AS street,
    postcode,
    town,
    country_id,
    coalesce(print_prefix, false) AS print_prefix,
    coalesce(print_suffix, false) AS print_suffix,
    coalesce(print_before, false) AS print_in_front
FROM parties
WHERE kind = 'GEB'
