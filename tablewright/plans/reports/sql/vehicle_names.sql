WITH entries AS (
    SELECT entry_id, 'company' AS field, company.raw, company.canonical, NULL AS brand FROM lookups
    UNION ALL
    SELECT entry_id, 'brand', l.brand.raw, l.brand.canonical, NULL FROM lookups l
    UNION ALL
    SELECT entry_id, 'model', regexp_replace(replace(master.former_model, '  ', ' '), '^\s+|\s+$', '', 'g'),
           regexp_replace(replace(master.model, '  ', ' '), '^\s+|\s+$', '', 'g'), master.brand
    FROM lookups
),
translations AS (
    SELECT field, raw AS name, canonical FROM entries WHERE raw IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY field, raw)
),
canonicals AS (
    SELECT field, canonical AS name, bool_or(brand = 'Velmora') AS sub_brand FROM entries
    WHERE canonical IS NOT NULL GROUP BY ALL
)
SELECT field, name, t.name IS NOT NULL AS is_raw, if(t.name IS NULL, name, canonical) AS canonical, sub_brand
FROM translations t FULL JOIN canonicals USING (field, name)
