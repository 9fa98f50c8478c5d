SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       lower(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS suffix,
       max(file_bytes) AS size_bytes, max(modified_at) AS modified_at
FROM landing_lines GROUP BY file_path
