SELECT key, size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN NOT ends_with(key, '.csv') THEN 'not_csv'
            WHEN NOT regexp_matches(key, '^\d{4}-\d{2}-\d{2}/') THEN 'misplaced'
            ELSE 'unread' END AS kind
FROM source_objects o
WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.source_key = o.key)
