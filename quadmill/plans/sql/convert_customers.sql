-- Customer parties as cards: names, cleaned VAT number, language tag, street
-- block, print flags and the distinct ';'-split keyword pieces.
SELECT
    data_id,
    number AS uid,
    CASE WHEN is_company THEN 'organization' ELSE 'individual' END AS kind,
    prefix AS given_name,
    name AS family_name,
    suffix AS honorific_suffix,
    regexp_replace(vat_number, '[^A-Za-z0-9_]', '', 'g') AS vat_id,
    url,
    remark AS note,
    memo,
    registered_at AS created,
    CASE language_id WHEN 1 THEN 'nl' WHEN 2 THEN 'fr' WHEN 4 THEN 'du' WHEN 5 THEN 'en' END AS language,
    concat_ws(chr(10), address1, address2, address3) AS street,
    postcode,
    town,
    country_id,
    coalesce(print_prefix, false) AS print_prefix,
    coalesce(print_suffix, false) AS print_suffix,
    coalesce(print_before, false) AS print_in_front,
    coalesce(list_sort(list_distinct(flatten(list_transform(
        list_filter(keywords, lambda k: k IS NOT NULL),
        lambda k: CASE WHEN regexp_replace(k, ';+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(k, ';+$', ''), ';') END
    )))), []::VARCHAR[]) AS keywords
FROM parties
WHERE kind = 'KLA'
