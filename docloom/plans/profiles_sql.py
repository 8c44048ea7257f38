"""DuckDB SQL for the exact profiling and search queries."""

from docloom.plans.inputs import ANALYSED_TABLES, BILLING_TABLES
from docloom.plans.profiles import MATCH_COUNT_PATTERNS, INVOICE_SEARCH_PATTERN


def _union_all_tables(template: str) -> str:
    return " UNION ALL ".join(template.format(table=table) for table in ANALYSED_TABLES)


_TABLE_CELLS_TEMPLATE = """
    SELECT '{table}' AS table_name, * FROM (SELECT _id AS row_id, COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))"""

# CTEs over the analysed tables: "cols" holds column metadata and "cells" holds every value, unpivoted as a string.
WITH_CELLS = f"""
WITH cols AS (
    SELECT table_name, list_position({list(ANALYSED_TABLES)}, table_name) AS table_order,
           column_name, ordinal_position::INT AS column_order, data_type AS column_type
    FROM information_schema.columns WHERE table_name IN {ANALYSED_TABLES}
), cells AS (
    SELECT cols.*, row_id,
           CASE WHEN column_type <> 'DOUBLE' THEN text WHEN text = '-0.0' THEN '0.0'
                WHEN text NOT LIKE '%nan' THEN text END AS cell
    FROM ({_union_all_tables(_TABLE_CELLS_TEMPLATE)}) JOIN cols USING (table_name, column_name)
), profile AS (
    SELECT cols.*, count(row_id) AS row_count, count(cell) AS non_null_count, row_count - non_null_count AS null_count,
           count(DISTINCT cell) AS distinct_count,
           count(*) FILTER (WHERE regexp_full_match(cell, '[0-9a-fA-F]{{24}}')) AS id_like_cells
    FROM cols LEFT JOIN cells USING (table_name, column_name)
    GROUP BY cols.table_name, cols.table_order, cols.column_name, cols.column_order, cols.column_type
)"""

_DISTINCT_ROWS_TEMPLATE = "SELECT '{table}' AS table_name, count(*) AS different FROM (SELECT DISTINCT * FROM {table})"

EXPLORE_TABLES = f"""{WITH_CELLS}
SELECT table_name, row_count, count(*)::INT AS column_count, count_if(column_type = 'VARCHAR')::INT AS string_columns,
       count_if(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE'))::INT AS numeric_columns,
       sum(row_count)::BIGINT AS total_cells, sum(null_count)::BIGINT AS null_cells,
       if(total_cells = 0, 0, 100 * null_cells / total_cells) AS null_pct, row_count - different AS duplicate_rows
FROM profile JOIN ({_union_all_tables(_DISTINCT_ROWS_TEMPLATE)}) USING (table_name) GROUP BY table_name, row_count, different
"""

TABLE_SCHEMA_LISTING = f"""{WITH_CELLS}
SELECT * EXCLUDE (table_order), count(*) OVER (PARTITION BY table_name, column_type) AS columns_of_type FROM cols
"""

PREVIEW_TABLE_ROWS = """
SELECT (row_number() OVER (ORDER BY _id))::INT AS row_no,
       _id, tier, country, active, name, email, parent_id, created_at, credit_limit, tags
FROM flat_accounts ORDER BY _id LIMIT 100
"""

COLUMN_PROFILE = f"""{WITH_CELLS}
SELECT table_name, column_name, non_null_count, null_count, 100 * null_count / nullif(row_count, 0) AS null_pct,
       distinct_count
FROM profile
"""

DUPLICATE_ROWS = (
    "SELECT *, count(*) AS copies FROM flat_invoices GROUP BY ALL HAVING count(*) > 1"
)

NUMERIC_DESCRIBE = f"""{WITH_CELLS}
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cols LEFT JOIN (SELECT table_name, column_name, try_cast(cell AS DOUBLE) AS x FROM cells)
  USING (table_name, column_name)
WHERE table_name = 'meter_readings' AND column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') GROUP BY column_name
"""

TOP_VALUES = f"""{WITH_CELLS}, leading_texts AS (
    SELECT table_name, column_name, distinct_count FROM profile WHERE column_type = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY column_order) <= 5 AND distinct_count <= 20
)
SELECT table_name, column_name, cell, count(*) AS row_count,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell))::INT AS value_rank,
       distinct_count
FROM cells JOIN leading_texts USING (table_name, column_name) WHERE cell IS NOT NULL
GROUP BY table_name, column_name, cell, distinct_count QUALIFY value_rank <= 10
"""


def _any_match(columns: str, pattern: str) -> str:
    return f"list_bool_or([regexp_matches(coalesce(c, 'None'), '{pattern}', 'i') FOR c IN list_value({columns})])"


_DISPLAY_COLUMNS = "_id, status, currency, account_id, country, issued_at, memo, entries, product_id, quantity"

SEARCH_ROWS = f"SELECT {_DISPLAY_COLUMNS} FROM flat_invoices WHERE {_any_match(_DISPLAY_COLUMNS, INVOICE_SEARCH_PATTERN)}"

_TEXT_COLUMNS = dict.fromkeys(ANALYSED_TABLES, "*COLUMNS(*)") | {
    "meter_readings": "_id, unit, quality, firmware, account_id",
    "documents": "text, lang, source",
}

SEARCH_MATCH_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{pattern}' AS pattern, count(*) FILTER (WHERE found) AS matching_rows,
    count(*) AS total_rows FROM (SELECT {_any_match(columns, pattern)} AS found FROM {table})"""
    for table, columns in _TEXT_COLUMNS.items()
    for pattern in MATCH_COUNT_PATTERNS
)

CONVERT_EXPORT_TYPES = rf"""{WITH_CELLS}, tested AS (
    SELECT table_name, column_name, nullif(nullif(cell, ''), 'None') AS value,
           value IN ('True', 'False') AS is_boolean,
           if(regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]{{1,6}})?'), value, NULL)::DECIMAL(24, 6) AS n,
           if(contains(value, '.'), NULL, n) AS whole,
           if(regexp_full_match(value, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{6}})?')
              AND value >= '0001', try_cast(value AS TIMESTAMP), NULL) AS moment
    FROM cells
), judged AS (
    SELECT table_name, column_name, row_count, null_count AS nulls, count(value) AS value_count,
           list_filter([
               {{name: 'BOOLEAN', fit: count(*) FILTER (is_boolean), total: NULL}},
               {{name: 'BIGINT', fit: count(whole), total: sum(whole)}},
               {{name: 'DECIMAL(24,6)', fit: count(n), total: sum(n)}},
               {{name: 'TIMESTAMP', fit: count(moment), total: NULL}}
           ], lambda t: t.fit > 0 AND t.fit >= 0.95 * count(value) AND column_name <> '_id')[1] AS chosen,
           min(moment) AS first_time, max(moment) AS last_time
    FROM profile LEFT JOIN tested USING (table_name, column_name) WHERE table_name IN {BILLING_TABLES}
    GROUP BY table_name, column_name, row_count, null_count
)
SELECT table_name, column_name, coalesce(chosen.name, 'VARCHAR') AS column_type, value_count,
       coalesce(value_count - chosen.fit, 0) AS rejected_cells, coalesce(row_count - chosen.fit, nulls) AS null_count,
       chosen.total AS number_total, if(column_type = 'TIMESTAMP', first_time, NULL) AS earliest,
       if(column_type = 'TIMESTAMP', last_time, NULL) AS latest
FROM judged
"""
