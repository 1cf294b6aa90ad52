"""DuckDB reference query for :mod:`aerolake.streaming.routing`. Omits document text, which DuckDB reserializes."""

from aerolake.plans.shared_sql import ITEMS, MESSAGE_PAGES, category, json_value_sql

DOCUMENT_ROUTES = f"""
    SELECT msg_partition, msg_offset, item_pos, {category(json_value_sql("item", "$.type", "INT"))} AS route,
           {json_value_sql("item", "$._id", "VARCHAR")} AS airport_id
    FROM ({ITEMS}) WHERE json_type(item) = 'OBJECT'
    UNION ALL
    SELECT msg_partition, msg_offset, -1, 'rejected', NULL FROM ({MESSAGE_PAGES}) WHERE items IS NULL"""
