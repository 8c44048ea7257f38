"""DuckDB SQL equivalents of the flat typed table exports. DuckDB already formats doubles in the canonical form."""


def _format_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS {column}"


def _cast_to_varchar(*columns: str) -> str:
    return ", ".join(f"{column}::VARCHAR AS {column}" for column in columns)


EXPORT_TYPED_FLAT = f"""
SELECT _id, unit, quality, firmware, account_id, {_format_timestamp("taken_at")},
       {_cast_to_varchar("serviced_on", "reading", "drift", "joules", "pulses", "battery", "tariff")},
       CASE WHEN calibrated THEN 'True' WHEN NOT calibrated THEN 'False' END AS calibrated
FROM meter_readings
"""

FLATTEN_JSON_COLUMN = f"""
SELECT {_cast_to_varchar("event_id")}, {_format_timestamp("ts")}, {_cast_to_varchar("user_id", "event_type", "value")},
       CASE WHEN json_valid(props) THEN
           if(json_type(props, '$.k') = 'NULL', 'None', json_extract_string(props, '$.k')) END AS props_k
FROM events
"""

VECTOR_LIST_TEXT = f"""
SELECT {_cast_to_varchar("vec_id")}, replace(embedding::DOUBLE[]::VARCHAR, 'NULL', 'None') AS embedding, {_cast_to_varchar("label")}
FROM embeddings
"""
