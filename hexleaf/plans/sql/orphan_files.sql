-- uses: live_files, commit_actions
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT object_key, tile, size_bytes, modified_at,
       if(object_key IN (SELECT 'silver/tile=' || tile || '/' || file_path FROM commit_actions WHERE kind = 'add'),
          'removed', 'uncommitted') AS reason
FROM objects JOIN (SELECT DISTINCT tile FROM commit_log) ON starts_with(object_key, 'silver/tile=' || tile || '/')
WHERE ends_with(object_key, '.parquet') AND modified_at < '2026-10-01T00:00:00Z'
  AND object_key NOT IN (SELECT 'silver/tile=' || tile || '/' || file_path FROM live_files)
