"""DuckDB reference queries for the :mod:`aerolake.plans.collector` jobs whose output can be compared exactly."""

from aerolake.plans.shared_sql import (
    CLASSIFIED_RESPONSES,
    category,
    normalize_code_sql,
    json_value_sql,
)

PAGED_SOURCE = f"""
    WITH answers AS (
        SELECT *, row_number() OVER (PARTITION BY poll_id, page_no ORDER BY fetched_at, request_id) AS attempt
        FROM ({CLASSIFIED_RESPONSES})),
    tried AS (
        SELECT poll_id, page_no, coalesce(min(attempt) FILTER (usable), count(*)) AS attempt
        FROM answers GROUP BY ALL),
    pages AS (SELECT * FROM tried LEFT JOIN (FROM answers WHERE usable) USING (poll_id, page_no, attempt)),
    polls AS (
        SELECT poll_id, coalesce(max(total_pages) FILTER (page_no = 1 AND total_pages > 0), 1) AS last_page
        FROM pages GROUP BY ALL)
    SELECT poll_id, page_no, coalesce(attempt, 0) AS attempts, request_id, body
    FROM (SELECT poll_id, unnest(generate_series(1, last_page))::INT AS page_no FROM polls)
    LEFT JOIN pages USING (poll_id, page_no)"""

JSON_PATH_EXTRACT = f"""
    SELECT request_id, root ->> '$.page' AS page, root ->> '$.totalCount' AS total_count,
           root ->> '$.nextPage' AS next_page, root ->> '$.message' AS error_message,
           root ->> '$.items[0]._id' AS first_id, root ->> '$.items[0].name' AS first_name,
           root ->> '$.items[0].private' AS first_private, root ->> '$.items[0].runways[0].designator' AS first_runway,
           {json_value_sql("root", "$.items[0].geometry.coordinates[1]", "DOUBLE")} AS first_latitude
    FROM ({CLASSIFIED_RESPONSES})"""

RECORDS_TO_JSON = """
    SELECT row_id,
           json_merge_patch('{}', to_json(struct_pack(
               airport_id, name, icao, iata, country, airport_type, runway_count, is_private)))::VARCHAR AS json
    FROM airport_batches"""

ENRICH_WITH_COUNTRY = f"""
    SELECT row_id, airport_id, {normalize_code_sql("b.country")} AS country_code, country_name, world_region,
           {category("airport_type")} AS category
    FROM airport_batches b LEFT JOIN countries c ON c.country = {normalize_code_sql("b.country")}
    WHERE airport_id IS NOT NULL"""

PUBLISH_BACKLOG = f"""
    SELECT request_id, 'airports' AS topic, page_limit, total_count, total_pages, page, len(items)::INT AS item_count
    FROM ({CLASSIFIED_RESPONSES}) ANTI JOIN airport_messages USING (request_id) WHERE usable"""
