-- Every commit-log line with the kind and the fields of its action.
WITH parsed AS (SELECT *, if(json_valid(line_text), line_text, NULL)::json AS j FROM commit_log),
kinds AS (SELECT *, json_keys(j)[1] AS kind, json_extract(j, '$.*')[1] AS body FROM parsed)
SELECT tile, commit_no, line_no, kind,
       if(kind IN ('add', 'remove') AND json_type(body, 'path') = 'VARCHAR', body ->> 'path', NULL) AS file_path,
       try_cast(body ->> 'size' AS bigint) AS size_bytes,
       try_cast(try_cast(body ->> 'stats' AS json) ->> '$.minValues.cell_idx' AS bigint) AS min_cell,
       try_cast(try_cast(body ->> 'stats' AS json) ->> '$.maxValues.cell_idx' AS bigint) AS max_cell,
       body ->> 'operation' AS operation
FROM kinds
