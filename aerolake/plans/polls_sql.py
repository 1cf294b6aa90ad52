"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.polls`."""

from aerolake.plans.shared_sql import CLASSIFIED_RESPONSES, json_value_sql, to_utc_sql

POLLS = f"""
    responses AS ({CLASSIFIED_RESPONSES}),
    counted AS (
        FROM responses WHERE usable
        QUALIFY row_number() OVER (
            PARTITION BY feed_url, poll_id, page_no ORDER BY fetched_at DESC, request_id DESC) = 1),
    listings AS (
        SELECT feed_url, poll_id, {json_value_sql("item", "$._id", "VARCHAR")} AS airport_id,
               max({json_value_sql("item", "$.__v", "INT")}) AS v
        FROM (SELECT feed_url, poll_id, unnest(items) AS item FROM counted)
        WHERE airport_id IS NOT NULL GROUP BY ALL),
    stated AS (
        SELECT feed_url, poll_id, max(total_pages) AS total_pages, max(total_count) AS total_count,
               sum(len(items)) AS items, list(page_no) AS present
        FROM counted GROUP BY ALL),
    polls AS (
        SELECT *, len([n FOR n IN generate_series(1, total_pages) IF n NOT IN present])::INT AS missing_pages
        FROM (SELECT feed_url, poll_id, count(*) AS requests, count(*) FILTER (NOT usable) AS failed_requests,
                     {to_utc_sql("min(fetched_at)")} AS started_at
              FROM responses GROUP BY ALL)
        LEFT JOIN stated USING (feed_url, poll_id)),
    complete AS (FROM polls WHERE missing_pages = 0)"""

POLL_COMPLETENESS = f"""
    WITH {POLLS}
    SELECT feed_url, poll_id, requests, failed_requests, total_pages, total_count, missing_pages,
           coalesce(items, 0)::BIGINT AS items,
           (SELECT count(*) FROM listings l WHERE l.feed_url = p.feed_url AND l.poll_id = p.poll_id) AS distinct_ids,
           coalesce(missing_pages = 0, false) AS complete
    FROM polls p"""

POLL_DIFF = f"""
    WITH {POLLS},
    steps AS (
        SELECT feed_url, poll_id,
               lag(poll_id) OVER (PARTITION BY feed_url ORDER BY started_at, poll_id) AS previous_poll_id
        FROM complete QUALIFY previous_poll_id IS NOT NULL),
    later AS (SELECT s.*, airport_id, v FROM steps s JOIN listings l USING (feed_url, poll_id)),
    earlier AS (
        SELECT s.*, airport_id, v
        FROM steps s JOIN listings l ON l.feed_url = s.feed_url AND l.poll_id = s.previous_poll_id)
    SELECT feed_url, poll_id, previous_poll_id, airport_id,
           CASE WHEN earlier.airport_id IS NULL THEN 'added' WHEN later.airport_id IS NULL THEN 'removed'
                WHEN later.v IS DISTINCT FROM earlier.v THEN 'changed' END AS change
    FROM later FULL JOIN earlier USING (feed_url, poll_id, previous_poll_id, airport_id)
    WHERE change IS NOT NULL"""

API_HEALTH = f"""
    WITH answers AS (
        SELECT *, min(fetched_at) OVER same_page AS asked, min(fetched_at) FILTER (usable) OVER same_page AS answered,
               min(request_id) OVER same_page AS page_key
        FROM ({CLASSIFIED_RESPONSES}) WINDOW same_page AS (PARTITION BY feed_url, poll_id, page_no))
    SELECT date_trunc('hour', {to_utc_sql("asked")}) AS hour, count(DISTINCT page_key) AS pages, count(*) AS requests,
           requests - count(status_code) AS timeouts, count(*) FILTER (status_code = 429) AS throttled,
           count(*) FILTER (status_code != 200) - throttled AS errors,
           count(*) FILTER (NOT usable) - timeouts - throttled - errors AS bad_bodies,
           count(DISTINCT page_key) FILTER (answered IS NULL) AS lost_pages,
           max(epoch_us(answered) - epoch_us(asked)) AS longest_wait_micros
    FROM answers GROUP BY hour"""
