"""DuckDB SQL for key and relationship discovery, using plain joins on column values."""

from docloom.plans.inputs import ANALYSED_TABLES
from docloom.plans.profiles_sql import WITH_CELLS

_WITH_ROLES = f"""{WITH_CELLS}, roles AS (
    SELECT *, column_name = '_id' AS is_primary_key,
           column_name <> '_id' AND id_like_cells > non_null_count / 2 AS is_foreign_key,
           regexp_matches(column_name, '(_id|Id|Ref|Reference)$') AS is_reference_field
    FROM profile
), counts AS (
    SELECT table_name, table_order, column_name, column_order, cell, count(*) AS n, min(row_id) AS first_row
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL
), refs AS (
    SELECT counts.* FROM counts JOIN roles USING (table_name, column_name)
    WHERE (is_foreign_key OR is_reference_field) AND cell <> ''
), edges AS (
    SELECT DISTINCT a.table_name AS from_table, a.column_name AS from_column, b.table_name AS to_table,
           b.column_name AS to_column, 'foreign_key' AS relationship_type, 'high' AS confidence,
           [a.table_order, b.table_order, 0, a.column_order] AS place
    FROM refs a JOIN counts b ON a.cell = b.cell AND a.table_order < b.table_order AND b.column_name = '_id'
    UNION
    SELECT a.table_name, a.column_name, b.table_name, b.column_name, 'common_field', 'medium',
           [a.table_order, b.table_order, 1, a.column_order]
    FROM counts a JOIN counts b
      ON a.cell = b.cell AND a.table_order < b.table_order AND lower(a.column_name) = lower(b.column_name)
    WHERE a.column_name <> '_id'
)"""

KEY_COLUMN_ROLES = f"""{_WITH_ROLES}
SELECT table_name, column_name, id_like_cells, is_primary_key, is_foreign_key, is_reference_field,
       CASE WHEN is_primary_key THEN 'Primary Key, Reference Field'
            WHEN is_foreign_key AND is_reference_field THEN 'Foreign Key, Reference Field'
            WHEN is_foreign_key THEN 'Foreign Key' WHEN is_reference_field THEN 'Reference Field'
            ELSE 'Regular Field' END AS characteristics
FROM roles
"""

DISCOVER_RELATIONSHIPS = f"{_WITH_ROLES} SELECT * EXCLUDE (place) FROM edges"

_ALL_FOREIGN_KEYS = """
SELECT DISTINCT a.table_name AS from_table, a.column_name AS from_column, b.table_name AS to_table
FROM refs a JOIN counts b ON a.cell = b.cell AND a.table_name <> b.table_name AND b.column_name = '_id'
"""

RELATIONSHIPS_BOTH_WAYS = f"""{DISCOVER_RELATIONSHIPS}
UNION SELECT *, '_id', 'foreign_key', 'high' FROM ({_ALL_FOREIGN_KEYS})
"""

ORPHANED_REFERENCES = f"""{_WITH_ROLES}
SELECT from_table, from_column, string_agg(to_table, ', ' ORDER BY to_table) AS to_tables, r.cell, r.n AS row_count
FROM ({_ALL_FOREIGN_KEYS}) k
JOIN refs r ON r.table_name = from_table AND r.column_name = from_column
LEFT JOIN counts c ON c.table_name = to_table AND c.column_name = '_id' AND c.cell = r.cell
GROUP BY from_table, from_column, r.cell, r.n HAVING count(c.cell) = 0
"""

RELATIONSHIP_SUMMARY = f"""{_WITH_ROLES}, outgoing AS (
    SELECT from_table AS table_name, from_column AS column_name, count(*) AS total,
           count_if(relationship_type = 'foreign_key') AS keyed
    FROM edges GROUP BY ALL
)
SELECT coalesce(table_name, 'TOTAL') AS table_name, count(DISTINCT table_name) AS table_count, count(*) AS column_count,
       count_if(is_primary_key)::BIGINT AS primary_keys, count_if(is_foreign_key)::BIGINT AS foreign_keys,
       coalesce(sum(keyed), 0)::BIGINT AS foreign_key_relationships,
       coalesce(sum(total - keyed), 0)::BIGINT AS common_field_relationships,
       coalesce(sum(total), 0)::BIGINT AS total_relationships
FROM roles LEFT JOIN outgoing USING (table_name, column_name) GROUP BY ROLLUP (table_name)
"""

REDRAW_SAVED_DIAGRAM = f"""{_WITH_ROLES}, lines AS (
    SELECT [0] AS place, 'erDiagram' AS line
    UNION SELECT [1, table_order, 0], '    ' || table_name || ' {{' FROM roles
    UNION SELECT [1, table_order, if(is_primary_key, 1, 2), column_order],
          '        ' || column_type || ' ' || column_name || if(is_primary_key, ' PK', if(is_foreign_key, ' FK', ''))
          FROM roles
    UNION SELECT [1, table_order, 3], '    }}' FROM roles
    UNION SELECT [1, table_order, 4], '' FROM roles
    UNION SELECT [2] || place, printf('    %s ||--o{{ %s : "%s -> %s"', from_table, to_table, from_column, to_column)
          FROM edges
)
SELECT (row_number() OVER (ORDER BY place))::INT AS line_no, line FROM lines
"""

_SAMPLED_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * FROM {table} ORDER BY ALL NULLS FIRST LIMIT 100)) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))"""
    for table in ANALYSED_TABLES
)

QUICK_FOREIGN_KEY_PROBE = f"""{_WITH_ROLES}, candidates AS (
    SELECT table_name, column_name FROM roles WHERE is_reference_field
    UNION
    SELECT table_name, column_name FROM ({_SAMPLED_CELLS})
    GROUP BY ALL HAVING avg(regexp_full_match(cell, '[0-9a-fA-F]{{24}}')::INT) > 0.5
), probes AS (
    SELECT table_name, column_name, cell FROM counts
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY first_row, cell) <= 10
), asked AS (
    SELECT * FROM candidates JOIN cols USING (table_name, column_name) LEFT JOIN probes USING (table_name, column_name)
)
SELECT a.table_name AS from_table, a.column_name AS from_column, b.table_name AS to_table,
       count(a.cell) AS probed, count(ids.cell) AS hits, count(ids.cell) > 0 AS linked
FROM asked a JOIN cols b ON a.table_order < b.table_order AND b.column_name = '_id'
LEFT JOIN refs ids ON ids.table_name = b.table_name AND ids.column_name = '_id' AND ids.cell = a.cell
GROUP BY ALL
"""

FOREIGN_KEY_COVERAGE = f"""{_WITH_ROLES}, sized AS (
    SELECT *, count(*) OVER w AS distinct_values, sum(n) OVER w AS all_rows FROM refs
    WINDOW w AS (PARTITION BY table_name, column_name)
)
SELECT a.table_name AS from_table, a.column_name AS from_column, b.table_name AS to_table, distinct_values,
       count(*) AS matched_values, count(*) / max(distinct_values) AS coverage,
       (max(all_rows) - sum(a.n))::BIGINT AS orphan_rows
FROM sized a JOIN counts b ON a.cell = b.cell AND a.table_name <> b.table_name AND b.column_name = '_id' GROUP BY ALL
"""

COMMON_FIELD_OVERLAP = f"""{_WITH_ROLES}
SELECT a.table_name AS from_table, b.table_name AS to_table, lower(a.column_name) AS column_name,
       a.distinct_count AS from_values, b.distinct_count AS to_values,
       count(y.cell) AS shared_values, coalesce(sum(x.n * y.n), 0)::BIGINT AS join_rows
FROM profile a JOIN profile b ON a.table_order < b.table_order AND lower(a.column_name) = lower(b.column_name)
LEFT JOIN counts x ON x.table_name = a.table_name AND x.column_name = a.column_name
LEFT JOIN counts y ON y.table_name = b.table_name AND y.column_name = b.column_name AND y.cell = x.cell
WHERE a.column_name <> '_id' GROUP BY ALL
"""
