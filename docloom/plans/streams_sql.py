"""DuckDB SQL for the expected results of the streaming jobs once all available input is processed."""

from docloom.plans.documents_sql import WITH_LATEST_CHANGES
from docloom.plans.monitoring_sql import WITH_LINES

STREAM_APPLY_CHANGES = f"""{WITH_LATEST_CHANGES}
SELECT collection_name, doc_key, change_id, changed_at, op = 'delete' AS deleted, if(deleted, NULL, doc) AS doc
FROM latest
"""

STREAM_LOG_CLASSES = f"""{WITH_LINES}
SELECT line_class, count(*) AS line_count FROM lines WHERE trimmed <> '' GROUP BY line_class
"""

STREAM_RUN_PROGRESS = f"""{WITH_LINES}, marked AS (
    SELECT *, line LIKE '%Starting Stage1 for collection%' AS opens, line LIKE '%Stage1 processing complete%' AS closes
    FROM lines
)
SELECT log_id, count(*) FILTER (WHERE opens) AS started,
       count(*) FILTER (WHERE line LIKE '%Completed Stage1 for collection%') AS completed,
       count(*) FILTER (WHERE line LIKE '%Error in Stage1 for collection%') AS failed, max(line_no) AS last_line_no,
       coalesce(arg_max(closes, line_no) FILTER (WHERE opens OR closes), false) AS finished
FROM marked GROUP BY log_id
"""
