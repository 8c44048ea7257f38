"""DuckDB SQL for the export file listing and run log reports."""

_WITH_FILES = r"""
WITH files AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name, if(path LIKE '%/%/%', 'stage1', 'base') AS folder,
           string_split(name, '_stage1_') AS parts,
           if(len(parts) > 1, parts[1], replace(name, '.parquet', '')) AS collection_name
    FROM export_files WHERE regexp_full_match(path, 'parquet_exports/(stage1/)?[^./][^/]*\.parquet')
), reconciled AS (
    SELECT collection_name,
           CASE WHEN count(path) = 0 THEN 'missing' WHEN count(list_order) = 0 THEN 'extra' ELSE 'processed' END
             AS state,
           count(path) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           first(path ORDER BY modified_at DESC, path DESC) AS latest_path
    FROM store_collections FULL JOIN (SELECT * FROM files WHERE folder = 'stage1') USING (collection_name)
    GROUP BY collection_name
)"""

EXPORT_FILE_INVENTORY = f"""{_WITH_FILES}, stamped AS (SELECT *, replace(parts[2], '.parquet', '') AS raw FROM files)
SELECT path, folder, collection_name,
       coalesce(if(length(raw) = 15, try_strptime(raw, '%Y%m%d_%H%M%S')::VARCHAR, NULL), raw, 'Simple naming') AS stamp,
       size_bytes / 1048576 AS size_mb, modified_at, row_number() OVER (ORDER BY path) AS file_order
FROM stamped
"""

SQL_VIEW_NAMES = f"""{_WITH_FILES}, views AS (
    SELECT path, regexp_replace(replace(name, '.parquet', ''), '[- ]', '_', 'g') AS view_name
    FROM files WHERE folder = 'stage1'
)
SELECT *, count(*) OVER w AS files_with_name, path = min(path) OVER w AS registered
FROM views WINDOW w AS (PARTITION BY lower(view_name))
"""

RECONCILE_COLLECTIONS_FILES = f"{_WITH_FILES} SELECT * FROM reconciled"

EXPORT_COMPLETION_SUMMARY = rf"""{_WITH_FILES},
logs AS (SELECT * FROM export_files WHERE regexp_full_match(path, 'logs/[^/]*\.log'))
SELECT (SELECT count(*) FROM store_collections) AS collections, coalesce(sum(files), 0)::BIGINT AS files,
       count(latest_path) AS processed, count(*) FILTER (WHERE state = 'missing') AS missing,
       count(*) FILTER (WHERE state = 'extra') AS extra, coalesce(sum(total_bytes), 0) / 1048576 AS total_mb,
       100 * count(latest_path) / (SELECT nullif(count(*), 0) FROM store_collections) AS completion_rate,
       (SELECT count(*) FROM logs) AS log_files, (SELECT coalesce(sum(size_bytes), 0) / 1024 FROM logs) AS log_kb
FROM reconciled
"""

# Deduplicated log lines with their trimmed text and classification.
WITH_LINES = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
           CASE WHEN line LIKE '%INFO%' THEN 'info' WHEN line LIKE '%SUCCESS%' OR line LIKE '%Completed%' THEN 'success'
                WHEN line LIKE '%WARNING%' THEN 'warning' WHEN line LIKE '%ERROR%' THEN 'error'
                WHEN line LIKE '%Starting%' THEN 'start' ELSE 'plain' END AS line_class,
           row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC) AS from_end
    FROM (SELECT DISTINCT * FROM run_log)
)"""

MONITOR_RUN_LOGS = f"""{WITH_LINES}
SELECT log_id, count(*) AS lines_read, count(*) FILTER (WHERE line LIKE '%INFO%') AS info_count,
       count(*) FILTER (WHERE line LIKE '%SUCCESS%' OR line LIKE '%Completed%') AS success_count,
       count(*) FILTER (WHERE line LIKE '%WARNING%') AS warning_count,
       count(*) FILTER (WHERE line LIKE '%ERROR%') AS error_count,
       count(*) FILTER (WHERE line LIKE '%Stage1 processing complete%') > 0 AS complete
FROM lines WHERE from_end <= 500 GROUP BY log_id
"""

LOG_TAIL_CLASSIFIED = f"""{WITH_LINES}
SELECT log_id, line_no, trimmed AS line, line_class FROM lines WHERE from_end <= 500 AND trimmed <> ''
"""

_RECORD_PATTERN = (
    r"(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - ([^ ]+) - (.*)$"
)
_COMPLETION_PATTERN = r"(?s)^Completed Stage1 for collection: (.*) - ([\d,]+) records processed - (\d+(?:\.\d+)?) MB$"

_WITH_ATTEMPTS = f"""{WITH_LINES}, parsed AS (
    SELECT *, regexp_extract(line, '{_RECORD_PATTERN}', ['time', 'logger', 'level', 'message']) AS part,
           try_strptime(part['time'], '%Y-%m-%d %H:%M:%S,%g') AS logged_at
    FROM lines
), events AS (
    SELECT log_id, line_no, logged_at, part.logger AS logger, part.level AS log_level, part.message AS message,
           from_end - lead(from_end, 1, 0) OVER (PARTITION BY log_id ORDER BY line_no) - 1 AS extra_lines
    FROM parsed WHERE logged_at IS NOT NULL
), starts AS (
    SELECT *, message[length('Starting Stage1 for collection: ') + 1:] AS name,
           'Error in Stage1 for collection: ' || name || ': ' AS error_head,
           lead(line_no, 1, 9223372036854775807) OVER (PARTITION BY log_id ORDER BY line_no) AS next_start
    FROM events WHERE starts_with(message, 'Starting Stage1 for collection: ')
), ends AS (
    SELECT s.log_id, s.line_no, date_diff('millisecond', s.logged_at, e.logged_at) AS duration_ms,
           regexp_extract(e.message, '{_COMPLETION_PATTERN}', ['name', 'records', 'size']) AS done,
           CASE WHEN starts_with(e.message, error_head) THEN e.message[length(error_head) + 1:] END AS error_text
    FROM starts s JOIN (SELECT * FROM events WHERE regexp_matches(message, '^(Completed|Error)')) e
      ON e.log_id = s.log_id AND e.line_no > s.line_no AND e.line_no < next_start
    WHERE error_text IS NOT NULL OR (done['records'] <> '' AND done['name'] = s.name)
    QUALIFY row_number() OVER (PARTITION BY s.log_id, s.line_no ORDER BY e.line_no) = 1
), attempts AS (
    SELECT log_id, line_no, name AS collection_name,
           CASE WHEN duration_ms IS NULL THEN 'unfinished' WHEN error_text IS NULL THEN 'completed' ELSE 'failed' END
             AS outcome,
           try_cast(replace(done.records, ',', '') AS BIGINT) AS records, try_cast(done.size AS DOUBLE) AS size_mb,
           duration_ms, error_text
    FROM starts LEFT JOIN ends USING (log_id, line_no)
    UNION ALL
    SELECT log_id, line_no, regexp_extract(message, '(?s)''(.*)''', 1), 'not_found', NULL, NULL, NULL, NULL
    FROM events WHERE message LIKE 'Collection ''%'' not found in database'
)"""

LOG_RECORDS_TABLE = f"{_WITH_ATTEMPTS} SELECT * FROM events"

LOG_COLLECTION_ATTEMPTS = f"{_WITH_ATTEMPTS} SELECT * FROM attempts"

LOG_COLLECTION_HEALTH = f"""{_WITH_ATTEMPTS}
SELECT collection_name, count(*) FILTER (WHERE outcome = 'completed') AS completed,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'unfinished') AS unfinished,
       count(*) FILTER (WHERE outcome = 'not_found') AS not_found, coalesce(sum(records), 0)::BIGINT AS records,
       median(duration_ms) FILTER (WHERE outcome = 'completed') AS median_duration_ms,
       first(error_text ORDER BY alike DESC, error_text) FILTER (WHERE outcome = 'failed') AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY collection_name, error_text) AS alike FROM attempts)
GROUP BY collection_name
"""
