"""The queries over inferred and declared schemas as DuckDB SQL."""

from freshet.plans.sql import JSON_OBJECTS, json_field, topic

TOPIC_FIELDS = f"""
WITH objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_rows FROM {JSON_OBJECTS}),
kinds AS (
    SELECT topic, topic_rows, f.key AS field_name,
        CASE WHEN f.type IN ('BIGINT', 'UBIGINT') THEN 'bigint'
            WHEN f.type = 'DOUBLE' THEN 'decimal'
            WHEN {json_field("json_object('v', f.value)", "v", "TIMESTAMPTZ")} IS NOT NULL
                THEN 'timestamp'
            WHEN f.type = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(f.type), 'null') END AS written
    FROM objects, json_each(body) f),
widened AS (
    SELECT *, if(written = 'bigint' AND bool_or(written = 'decimal') OVER field, 'decimal', written)
        AS kind
    FROM kinds WINDOW field AS (PARTITION BY topic, field_name)),
judged AS (
    SELECT *,
        first(kind) OVER (PARTITION BY topic, field_name ORDER BY uses DESC, kind) AS commonest
    FROM (SELECT *, count(kind) OVER (PARTITION BY topic, field_name, kind) AS uses FROM widened))
SELECT topic, field_name, coalesce(commonest, 'string') AS inferred_type, count(*) AS present_count,
    count(*) FILTER (kind IS NULL) AS null_count,
    count(*) FILTER (kind <> commonest) AS mismatch_count, topic_rows
FROM judged GROUP BY ALL"""

_PURCHASE_FIELDS = """order_id VARCHAR, customer_id VARCHAR, prod VARCHAR, quant_in INTEGER,
    tot_amnt_in DOUBLE, ts TIMESTAMPTZ, retry BOOLEAN, lag DOUBLE"""

LANDED_TOPIC = f"SELECT * FROM {topic('purchase_constant', _PURCHASE_FIELDS)}"

MIRRORED_TABLES = """
SELECT table_name, username, email, city, NULL::BIGINT AS meter_id, NULL::BIGINT AS row_id,
    NULL::VARCHAR AS price_plan, seq AS last_seq
FROM db_changes WHERE table_name = 'users' AND username IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY username ORDER BY seq DESC) = 1 AND op <> 'delete'
UNION ALL
SELECT table_name, NULL, NULL, NULL, meter_id, row_id, price_plan, seq
FROM db_changes WHERE table_name = 'customers' AND meter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, row_id ORDER BY seq DESC) = 1
    AND op <> 'delete'"""
