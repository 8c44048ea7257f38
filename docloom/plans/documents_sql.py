"""DuckDB SQL equivalents of the top-level field queries. Flattening has none; the tests use a Python reference."""

from docloom.plans.documents import NAME_SEARCHES

_JSON_OBJECT_EXPR = (
    "CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END"
)

# The "latest" CTE selects the most recent valid change for each document.
WITH_LATEST_CHANGES = f"""
WITH latest AS (
    SELECT * FROM store_changes WHERE op = 'delete' OR (op IN ('insert', 'replace') AND {_JSON_OBJECT_EXPR} IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY collection_name, doc_key ORDER BY change_id DESC) = 1
)"""

_WITH_DOCUMENTS = f"""{WITH_LATEST_CHANGES}, docs AS (
    SELECT collection_name, doc_seq, body, json_keys(body) AS fields, json_extract(body, '$.*') AS members,
           row_number() OVER (PARTITION BY collection_name ORDER BY doc_seq) AS place,
           count(*) OVER (PARTITION BY collection_name) AS total
    FROM (SELECT *, {_JSON_OBJECT_EXPR} AS body FROM store_docs) WHERE body IS NOT NULL
), discovered AS (
    SELECT collection_name, coalesce(total, 0) AS document_count, coalesce(len(fields), 0)::INT AS field_count,
           coalesce(list_has_any([json_type(m) FOR m IN members], ['OBJECT', 'ARRAY']), false) AS has_nested_data,
           coalesce(array_to_string(fields[:10], ', '), '') AS first_fields
    FROM store_collections LEFT JOIN (SELECT * FROM docs WHERE place = 1) USING (collection_name)
)"""

DISCOVER_COLLECTIONS = f"{_WITH_DOCUMENTS} SELECT * FROM discovered"

FILTER_COLLECTIONS = f"""{_WITH_DOCUMENTS}, labelled AS (
    SELECT *, unnest(['all', if(has_nested_data, 'nested', 'simple'),
        CASE WHEN document_count > 10000 THEN 'large' WHEN document_count < 1000 THEN 'small' END]) AS filter_name
    FROM (SELECT *, unnest({list(NAME_SEARCHES)}) AS search_term FROM discovered)
)
SELECT search_term, filter_name, collection_name, document_count FROM labelled
WHERE filter_name IS NOT NULL AND collection_name ILIKE '%' || search_term || '%'
"""

CLASSIFY_COLLECTIONS = f"""{_WITH_DOCUMENTS}, judged AS (
    SELECT *, list_bool_or([
        len(json_keys(m)) > 0 OR list_contains(json_type(m, '$[*]'), 'OBJECT') FOR m IN members]) AS nested
    FROM docs
)
SELECT collection_name, count(place) AS documents, count(*) FILTER (WHERE place <= 100) AS sampled,
       count(*) FILTER (WHERE place <= 100 AND nested) AS nested_sampled,
       if(nested_sampled * 10 > sampled, 'nested', 'simple') AS route, count(*) FILTER (WHERE nested) AS nested_total,
       if(nested_total * 10 > documents, 'nested', 'simple') AS full_route
FROM store_collections LEFT JOIN judged USING (collection_name) GROUP BY collection_name
"""

FIELD_KIND_CENSUS = f"""{_WITH_DOCUMENTS}
SELECT collection_name, field_name,
       CASE json_type(member) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS documents, count(*) / max(total) AS share
FROM (SELECT collection_name, total, unnest(fields) AS field_name, unnest(members) AS member FROM docs) GROUP BY ALL
"""

MERGE_DOCUMENT_CHANGES = f"""{_WITH_DOCUMENTS}, dumped AS (
    SELECT collection_name, json_extract_string(body, '$._id') AS doc_key, arg_max(body, doc_seq) AS body
    FROM docs WHERE json_type(body, '$._id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') GROUP BY ALL
)
SELECT collection_name, doc_key,
       CASE WHEN op IS NULL THEN 'dump' WHEN body IS NULL THEN 'inserted' ELSE 'replaced' END AS origin,
       coalesce(doc, body) AS doc
FROM dumped FULL JOIN latest USING (collection_name, doc_key) WHERE op IS DISTINCT FROM 'delete'
"""
