"""DuckDB SQL equivalents of the queries in ``crawl``."""

PENDING_LINKS = """
    SELECT url, count(*) AS listings, count(DISTINCT batch_id) AS batches, min(listed_at) AS first_listed_at,
        first(batch_id ORDER BY listed_at, batch_id, row_idx) AS first_batch_id,
        first(row_idx ORDER BY listed_at, batch_id, row_idx) AS first_row_idx
    FROM link_rows ANTI JOIN past_events USING (url) WHERE url <> '' GROUP BY url"""

FETCH_WITH_RETRY = """
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS number,
            count(*) OVER (PARTITION BY url) AS responses,
            if(status IN (301, 302, 303, 307, 308), redirect_to, NULL) AS target
        FROM (SELECT DISTINCT * FROM fetch_log)),
    served AS (FROM numbered JOIN (VALUES (1), (2), (3)) AS three(attempt) ON number = least(attempt, responses)),
    walks AS (
        SELECT url, attempt, [url] AS visited, target, fetch_id, status, elapsed_s, number FROM served
        UNION ALL
        SELECT walks.url, walks.attempt, list_append(visited, served.url), served.target, served.fetch_id,
            served.status, served.elapsed_s, served.number
        FROM walks JOIN served ON served.url = walks.target AND served.attempt = walks.attempt
        WHERE NOT list_contains(visited, served.url)),
    tries AS (
        SELECT url, attempt, fetch_id, status, status IS NULL OR target IS NOT NULL AS failed,
            sum(elapsed_s) OVER whole AS seconds
        FROM walks WINDOW whole AS (PARTITION BY url, attempt)
        QUALIFY len(visited) = count(*) OVER whole AND bool_or(number = attempt) OVER whole),
    totals AS (
        SELECT url, count(*) AS attempts, count(*) FILTER (failed AND attempt <= 2) AS waits, sum(seconds) AS total_s,
            last(fetch_id ORDER BY attempt) AS fetch_id
        FROM tries AS this
        WHERE NOT EXISTS (FROM tries WHERE url = this.url AND status = 200 AND attempt < this.attempt)
        GROUP BY url)
    SELECT batch_id, row_idx, url, coalesce(attempts, 0)::INT AS attempts, coalesce(waits, 0)::INT AS waits,
        fetch_id, status, error, html, coalesce(total_s, 0) AS elapsed_s
    FROM link_rows LEFT JOIN totals USING (url)
        LEFT JOIN (SELECT fetch_id, status, error, html FROM numbered) USING (fetch_id)"""

# Each recursive step runs the next attempt for every host and passes on its remaining queue as a sorted list.
SCHEDULE_HOST_RETRIES = """
    WITH RECURSIVE recorded AS MATERIALIZED (
        SELECT host, url, list_sort(list(struct_pack(time := epoch_us(fetched_at), fetch_id, status))) AS responses
        FROM fetch_log GROUP BY host, url),
    steps AS (
        SELECT host, list_sort(list(struct_pack(due := responses[1].time, url, attempt := 1))) AS queue, 0 AS failures,
            NULL::BIGINT AS paused_until, queue[0] AS entry, NULL::BIGINT AS tried, min(responses[0]) AS response
        FROM recorded GROUP BY host
        UNION ALL
        SELECT host, list_sort(queue[2:] || if(failed AND entry.attempt < 3,
                [struct_pack(due := tried + 3600000000, url := entry.url, attempt := entry.attempt + 1)], [])),
            if(failed, failures + 1, 0), if(failed AND failures >= 2, tried + 21600000000, paused_until),
            entry, tried, response
        FROM (
            SELECT *, coalesce(response.status IN (403, 429) OR response.status >= 500, true) AS failed
            FROM (
                SELECT *, coalesce([one FOR one IN responses IF one.time >= tried][1], responses[-1]) AS response
                FROM (
                    SELECT steps.host, queue, failures, paused_until, responses, queue[1] AS entry,
                        greatest(queue[1].due, paused_until) AS tried
                    FROM steps JOIN recorded ON recorded.host = steps.host AND recorded.url = queue[1].url))))
    SELECT host, entry.url, entry.attempt, make_timestamptz(entry.due) AS due_at, make_timestamptz(tried) AS tried_at,
        response.fetch_id, response.status
    FROM steps WHERE tried IS NOT NULL"""

MERGE_PAGE_STORE = """
    SELECT url, count(DISTINCT fetch_id) AS fetches, max(fetched_at) AS last_fetched_at,
        last(status ORDER BY fetched_at, fetch_id) AS last_status,
        last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (status = 200 AND html <> '') AS page_fetch_id,
        last(html ORDER BY fetched_at, fetch_id) FILTER (status = 200 AND html <> '') AS html
    FROM fetch_log GROUP BY url"""

FETCH_PAGES = f"""
    SELECT batch_id, row_idx, url, page_fetch_id AS fetch_id, html
    FROM link_rows LEFT JOIN ({MERGE_PAGE_STORE}) USING (url)"""

RESOLVE_REDIRECTS = """
    WITH RECURSIVE newest AS (
        FROM fetch_log QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
    moves AS (
        SELECT url, redirect_to FROM newest WHERE status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL),
    walks AS (
        SELECT url, [url] AS visited, redirect_to AS target FROM moves
        UNION ALL
        SELECT walks.url, list_append(visited, target), redirect_to
        FROM walks JOIN moves ON moves.url = target WHERE NOT list_contains(visited, target)),
    ends AS (
        SELECT url, target, len(visited)::INT AS hops, newest_url, status
        FROM walks LEFT JOIN (SELECT url AS newest_url, status FROM newest) ON newest_url = target
        WHERE target NOT IN (SELECT url FROM moves))
    SELECT url, CASE WHEN target IS NULL THEN 'loop' WHEN newest_url IS NULL THEN 'unfetched' ELSE 'resolved' END
        AS outcome, target AS final_url, hops, status AS final_status
    FROM moves LEFT JOIN ends USING (url)"""

HOST_FETCH_HEALTH = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY host, url ORDER BY fetched_at, fetch_id) AS attempt
        FROM (SELECT DISTINCT * FROM fetch_log)),
    judged AS (SELECT *, min(attempt) FILTER (status = 200) OVER (PARTITION BY host, url) AS needed FROM numbered)
    SELECT host, count(*) AS responses, count(*) FILTER (status = 200) AS ok,
        count(*) FILTER (status IS NULL) AS exceptions, responses - ok - exceptions AS other_status,
        avg(elapsed_s) AS mean_s, count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (needed = 1) AS first_try,
        count(DISTINCT url) FILTER (needed IN (2, 3)) AS rescued, urls - first_try - rescued AS lost
    FROM judged GROUP BY host"""
