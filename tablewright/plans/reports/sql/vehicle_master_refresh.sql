SELECT entry_id, coalesce(regexp_replace(replace(COLUMNS(* EXCLUDE entry_id), '  ', ' '), '^\s+|\s+$', '', 'g'), '-')
FROM (SELECT entry_id, unnest(master) FROM lookups WHERE master IS NOT NULL)
