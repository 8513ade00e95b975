-- Per request: list length, blank elements, repeated non-blank elements, accepted.
SELECT request_id,
       CAST(len(table_names) AS INTEGER) AS n_names,
       CAST(len(list_filter(table_names, lambda x: x IS NULL OR trim(x, ' ') = '')) AS INTEGER) AS n_blank,
       CAST(len(list_filter(table_names, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''))
            - len(list_distinct(list_filter(table_names, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''))) AS INTEGER) AS n_repeated,
       len(table_names) > 0 AS accepted
FROM count_requests
