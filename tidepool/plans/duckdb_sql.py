"""Independent DuckDB formulations of the jobs' results.

Each constant computes, in DuckDB's SQL over the lake tables registered as
views under their own names, exactly what the job of the same name returns
with its default parameters.  The test suite runs both and compares them.
They are written from the rules, not from the Spark plans: the JSON is read
with DuckDB's own parser, and text patterns use RE2 without look-behind.
"""

# Reusable pieces ------------------------------------------------------------

_PAGE_STRUCTURE = (
    '{"data":[{"id":"VARCHAR","text":"VARCHAR","created_at":"VARCHAR","author_id":"VARCHAR",'
    '"conversation_id":"VARCHAR","in_reply_to_user_id":"VARCHAR",'
    '"public_metrics":{"like_count":"BIGINT","quote_count":"BIGINT","reply_count":"BIGINT",'
    '"retweet_count":"BIGINT"}}],'
    '"includes":{"users":[{"id":"VARCHAR","name":"VARCHAR","username":"VARCHAR","created_at":"VARCHAR"}]},'
    '"meta":{"next_token":"VARCHAR","result_count":"BIGINT"}}'
)

_READABLE = "(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT')"

_PAGES = f"""
pages AS (
  SELECT exported_date, file_name, line_no, body, {_READABLE} AS ok,
         CASE WHEN {_READABLE} THEN from_json(body, '{_PAGE_STRUCTURE}') END AS p
  FROM feed_pages
)"""

_BRONZE_POSTS = _PAGES + """,
bronze_el AS (SELECT exported_date, unnest(p.data) AS d FROM pages WHERE ok),
bronze_posts AS (
  SELECT d.author_id AS author_id, d.conversation_id AS conversation_id, d.created_at AS created_at,
         d.id AS id, d.in_reply_to_user_id AS in_reply_to_user_id,
         d.public_metrics.like_count AS like_count, d.public_metrics.quote_count AS quote_count,
         d.public_metrics.reply_count AS reply_count, d.text AS text, exported_date AS processed_at
  FROM bronze_el
)"""

_BRONZE_USERS = _PAGES + """,
bronze_uel AS (SELECT exported_date, unnest(p.includes.users) AS u FROM pages WHERE ok),
bronze_users AS (
  SELECT u.created_at AS created_at, u.id AS id, u.name AS name, u.username AS username,
         exported_date AS processed_at
  FROM bronze_uel
)"""

_STAGED_POSTS = "WITH " + _BRONZE_POSTS + """,
staged AS (
  SELECT author_id, conversation_id, created_at, id, in_reply_to_user_id, like_count, quote_count,
         reply_count, text, processed_at FROM silver_posts
  UNION ALL SELECT * FROM bronze_posts
),
valid AS (SELECT * FROM staged WHERE regexp_full_match(processed_at, '[0-9]{8}T[0-9]{6}'))"""

_STAGED_USERS = "WITH " + _BRONZE_USERS + """,
staged AS (
  SELECT created_at, id, name, username, processed_at FROM silver_users
  UNION ALL SELECT * FROM bronze_users
),
valid AS (SELECT * FROM staged WHERE regexp_full_match(processed_at, '[0-9]{8}T[0-9]{6}'))"""

_POST_ORDER = ("like_count DESC NULLS LAST, quote_count DESC NULLS LAST, reply_count DESC NULLS LAST, "
               "text ASC NULLS LAST, created_at ASC NULLS LAST, author_id ASC NULLS LAST, "
               "conversation_id ASC NULLS LAST, in_reply_to_user_id ASC NULLS LAST")
_USER_ORDER = "username ASC NULLS LAST, name ASC NULLS LAST, created_at ASC NULLS LAST"


def _parse(c: str) -> str:
    return f"strptime(replace(substr({c}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"


_TERM = r"'(?i)(^|[^\p{L}\p{N}_])covid($|[^\p{L}\p{N}_])'"
_HASHTAGS = (r"list_distinct(list_transform(regexp_extract_all(text, '(^|[^\p{L}\p{N}_])#([\p{L}\p{M}\p{N}_]+)', 2),"
             r" lambda x: lower(nfc_normalize(x))))")
_WS = r"'[\t\n\x{0B}\f\r\x{85}\p{Z}]+'"

_LATEST_POSTS = _STAGED_POSTS + f""",
latest AS (
  SELECT id, text, {_parse('created_at')} AS created_at, author_id, conversation_id, in_reply_to_user_id,
         like_count, quote_count, reply_count, processed_at
  FROM valid WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY processed_at DESC NULLS LAST, {_POST_ORDER}) = 1
)"""

# Curated analytics -----------------------------------------------------------

HASHTAG_DAILY_COUNTS = f"""
WITH t AS (SELECT CAST(created_at AS DATE) AS day, author_id, like_count, unnest({_HASHTAGS}) AS hashtag
           FROM curated_posts WHERE created_at IS NOT NULL)
SELECT day, hashtag, count(*) AS posts, count(DISTINCT author_id) AS authors,
       CAST(sum(coalesce(like_count, 0)) AS BIGINT) AS likes
FROM t GROUP BY day, hashtag
"""

TOP_HASHTAGS_DAILY = f"""
WITH t AS (SELECT CAST(created_at AS DATE) AS day, unnest({_HASHTAGS}) AS hashtag
           FROM curated_posts WHERE created_at IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS posts FROM t GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS rank FROM c)
WHERE rank <= 10
"""

KEYWORD_DAILY_VOLUME = f"""
WITH d AS (SELECT CAST(created_at AS DATE) AS day, *, coalesce(regexp_matches(text, {_TERM}), false) AS m
           FROM curated_posts WHERE created_at IS NOT NULL)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE m) AS matching,
       count(DISTINCT author_id) FILTER (WHERE m) AS matching_authors,
       CAST(coalesce(sum(coalesce(like_count, 0)) FILTER (WHERE m), 0) AS BIGINT) AS matching_likes,
       count(*) FILTER (WHERE m AND in_reply_to_user_id IS NOT NULL) AS replies
FROM d GROUP BY day
"""

AUTHOR_ACTIVITY = """
SELECT p.author_id, u.username, count(*) AS posts, count(p.in_reply_to_user_id) AS replies,
       count(*) FILTER (WHERE p.in_reply_to_user_id = p.author_id) AS self_replies,
       CAST(sum(coalesce(p.like_count, 0)) AS BIGINT) AS likes,
       min(p.created_at) AS first_created_at, max(p.created_at) AS last_created_at
FROM curated_posts p LEFT JOIN curated_users u ON u.id = p.author_id
WHERE p.author_id IS NOT NULL GROUP BY p.author_id, u.username
"""

TOP_POSTS_BY_ENGAGEMENT = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day, id, author_id,
                  CAST(coalesce(like_count,0) + coalesce(quote_count,0) + coalesce(reply_count,0) AS BIGINT)
                  AS engagement
           FROM curated_posts WHERE created_at IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, id, author_id, engagement FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY engagement DESC, id) AS rank FROM d)
WHERE rank <= 10
"""

CONVERSATION_SIZES = """
SELECT conversation_id, count(*) AS posts, count(DISTINCT author_id) AS authors,
       count(in_reply_to_user_id) AS replies, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       EXISTS (SELECT 1 FROM curated_posts r WHERE r.id = c.conversation_id) AS root_present
FROM curated_posts c WHERE conversation_id IS NOT NULL GROUP BY conversation_id
"""

REPLY_EDGES = """
SELECT author_id AS from_user, in_reply_to_user_id AS to_user, count(*) AS replies,
       count(DISTINCT conversation_id) AS conversations, max(created_at) AS last_created_at
FROM curated_posts
WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL AND author_id <> in_reply_to_user_id
GROUP BY ALL
"""

AUTHOR_REPLY_LATENCY = """
WITH answers AS (
    SELECT p.id, p.author_id, p.created_at AS posted, r.created_at AS replied
    FROM curated_posts r JOIN curated_posts p
      ON p.conversation_id = r.conversation_id AND p.author_id = r.in_reply_to_user_id AND p.created_at <= r.created_at
    WHERE r.author_id <> r.in_reply_to_user_id
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.created_at DESC, p.id DESC) = 1
), latencies AS (
    SELECT id, author_id, epoch(min(replied) - any_value(posted)) AS seconds FROM answers GROUP BY id, author_id
), answered AS (
    SELECT author_id, count(*) AS n, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
    FROM latencies GROUP BY author_id
), authors AS (
    SELECT author_id, count(*) AS posts FROM curated_posts WHERE author_id IS NOT NULL GROUP BY author_id
)
SELECT author_id, posts, coalesce(n, 0) AS answered_posts, mean_seconds, median_seconds
FROM authors LEFT JOIN answered USING (author_id)
"""

MENTION_COUNTS = r"""
WITH m AS (
  SELECT CAST(created_at AS DATE) AS day, in_reply_to_user_id,
         unnest(list_distinct(list_transform(list_filter(
            regexp_extract_all(text, '(^|[^\p{L}\p{N}_])@([A-Za-z0-9_]+)', 2), lambda h: length(h) <= 15),
            lambda h: lower(h)))) AS handle
  FROM curated_posts WHERE created_at IS NOT NULL)
SELECT day, handle, count(*) AS posts, count(in_reply_to_user_id) AS replies FROM m GROUP BY day, handle
"""

EXACT_DUPLICATE_TEXTS = f"""
WITH n AS (SELECT trim(regexp_replace(lower(nfc_normalize(text)), {_WS}, ' ', 'g'), ' ') AS norm_text, *
           FROM curated_posts WHERE text IS NOT NULL)
SELECT norm_text, count(*) AS posts, count(DISTINCT author_id) AS authors, min(id) AS first_id,
       min(created_at) AS first_created_at
FROM n GROUP BY norm_text HAVING count(*) >= 2
"""

POSTS_WITH_AUTHORS = """
SELECT p.id, p.created_at, p.author_id, p.text, p.like_count, a.name AS author_name,
       a.username AS author_username, r.username AS reply_to_username
FROM curated_posts p
LEFT JOIN curated_users a ON a.id = p.author_id
LEFT JOIN curated_users r ON r.id = p.in_reply_to_user_id
"""

HASHTAG_COOCCURRENCE = f"""
WITH t AS (SELECT id, unnest({_HASHTAGS}) AS tag FROM curated_posts)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag
GROUP BY ALL
"""

_DAILY_MATCHING = f"""
WITH c AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS matching FROM curated_posts
           WHERE created_at IS NOT NULL AND regexp_matches(text, {_TERM}) GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
s AS (SELECT cal.day, CAST(coalesce(c.matching, 0) AS BIGINT) AS matching FROM cal LEFT JOIN c USING (day))
"""

ROLLING_VOLUME_7D = _DAILY_MATCHING + """
SELECT day, matching,
       CAST(sum(matching) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_7d,
       sum(matching) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM s
"""

VOLUME_SPIKES = _DAILY_MATCHING + """
, b AS (SELECT day, matching,
        count(matching) OVER w AS n_before, avg(matching) OVER w AS baseline_mean,
        stddev_pop(matching) OVER w AS baseline_sd
        FROM s WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, matching, baseline_mean, baseline_sd FROM b
WHERE n_before >= 7 AND matching > baseline_mean + 3 * baseline_sd AND matching > baseline_mean
"""

AUTHOR_BURSTS = """
WITH p AS (SELECT author_id, created_at,
                  lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at) AS prev
           FROM curated_posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY author_id ORDER BY created_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM p)
SELECT author_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS posts
FROM s GROUP BY author_id, burst
"""

TOP_TERMS_DAILY = r"""
WITH t AS (SELECT CAST(created_at AS DATE) AS day,
                  regexp_replace(lower(nfc_normalize(text)), 'https?://[^\t\n\x{0B}\f\r\x{85}\p{Z}]*', '', 'g')
                  AS clean
           FROM curated_posts WHERE created_at IS NOT NULL),
w AS (SELECT day, unnest(list_distinct(list_filter(
          regexp_extract_all(clean, '(^|[^#@\p{L}\p{M}])([\p{L}\p{M}]+)', 2), lambda x: length(x) >= 3))) AS word
      FROM t),
c AS (SELECT day, word, count(*) AS posts FROM w GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, word, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, word) AS rank FROM c)
WHERE rank <= 20
"""

LABEL_AGREEMENT = """
WITH l AS (SELECT DISTINCT post_id, annotator, relevant, sentiment FROM post_labels),
x AS (
  SELECT a.annotator, a.post_id,
         EXISTS (SELECT 1 FROM l o WHERE o.post_id = a.post_id AND o.annotator <> a.annotator) AS paired,
         NOT EXISTS (SELECT 1 FROM l o WHERE o.post_id = a.post_id AND o.annotator <> a.annotator
                     AND o.relevant IS DISTINCT FROM a.relevant) AS rel_agree,
         NOT EXISTS (SELECT 1 FROM l o WHERE o.post_id = a.post_id AND o.sentiment IS NULL) AS sent_ok,
         NOT EXISTS (SELECT 1 FROM l o WHERE o.post_id = a.post_id AND o.annotator <> a.annotator
                     AND o.sentiment IS DISTINCT FROM a.sentiment) AS sent_agree
  FROM l a)
SELECT annotator, count(*) AS labels, count(*) FILTER (WHERE paired) AS paired,
       (count(*) FILTER (WHERE paired AND rel_agree)) / nullif(count(*) FILTER (WHERE paired), 0)
         AS relevant_agree,
       (count(*) FILTER (WHERE paired AND sent_ok AND sent_agree))
         / nullif(count(*) FILTER (WHERE paired AND sent_ok), 0) AS sentiment_agree
FROM x GROUP BY annotator
"""

USER_PROFILE_SUMMARY = """
SELECT u.id, u.username,
       (SELECT count(*) FROM curated_posts p WHERE p.author_id = u.id) AS posts,
       (SELECT CAST(coalesce(sum(coalesce(like_count, 0)), 0) AS BIGINT) FROM curated_posts p
        WHERE p.author_id = u.id) AS likes,
       (SELECT count(*) FROM curated_posts p WHERE p.in_reply_to_user_id = u.id
        AND p.author_id IS DISTINCT FROM u.id) AS replies_received,
       (SELECT count(DISTINCT author_id) FROM curated_posts p WHERE p.in_reply_to_user_id = u.id
        AND p.author_id IS DISTINCT FROM u.id) AS repliers
FROM curated_users u
"""

DAILY_NEW_AUTHORS = """
WITH d AS (SELECT DISTINCT author_id, CAST(created_at AS DATE) AS day FROM curated_posts
           WHERE created_at IS NOT NULL AND author_id IS NOT NULL),
f AS (SELECT author_id, min(day) AS first_day FROM d GROUP BY ALL),
days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM curated_posts WHERE created_at IS NOT NULL)
SELECT day, count(author_id) AS authors, count(author_id) FILTER (WHERE day = first_day) AS new_authors,
       (count(author_id) FILTER (WHERE day = first_day)) / nullif(count(author_id), 0) AS new_share
FROM days LEFT JOIN (SELECT * FROM d JOIN f USING (author_id)) USING (day) GROUP BY day
"""

ORPHAN_AUTHORS = """
SELECT author_id, count(*) AS posts, max(created_at) AS last_created_at FROM curated_posts p
WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM curated_users u WHERE u.id = p.author_id)
GROUP BY author_id
"""

KEYWORD_SEARCH = f"SELECT * FROM curated_posts WHERE regexp_matches(text, {_TERM})"

TIME_RANGE_FILTER = """
SELECT * FROM curated_posts
WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2024-02-01 00:00:00'
"""

EXPAND_AUTHORS = f"""
SELECT * FROM curated_users u WHERE EXISTS (
  SELECT 1 FROM curated_posts p WHERE p.author_id = u.id AND regexp_matches(p.text, {_TERM}))
"""

PREVIEW = "SELECT * FROM curated_posts ORDER BY id LIMIT 10"

ASSIGN_WINDOWS = """
WITH p AS (SELECT id, CAST(CAST(created_at + INTERVAL 20 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS later
           FROM curated_posts WHERE created_at IS NOT NULL)
SELECT id, strftime(later, '%Y%m%dT%H%M%S') AS batch_id FROM p
UNION ALL
SELECT id, strftime(later - INTERVAL 1 DAY, '%Y%m%dT%H%M%S') FROM p
"""

CHECK_KEYS = """
WITH t AS (SELECT 'posts' AS tbl, id, updated_at FROM curated_posts
           UNION ALL SELECT 'users', id, updated_at FROM curated_users)
SELECT tbl, 'null_id' AS problem, NULL AS id, count(*) AS n_rows FROM t WHERE id IS NULL
GROUP BY tbl HAVING count(*) > 0
UNION ALL
SELECT tbl, 'duplicate_id', id, count(*) FROM t WHERE id IS NOT NULL GROUP BY tbl, id HAVING count(*) > 1
UNION ALL
SELECT tbl, 'null_updated_at', id, count(*) FROM t WHERE updated_at IS NULL GROUP BY tbl, id
"""

CHECK_LENGTHS = """
WITH c AS (
  SELECT 'posts' AS tbl, id, unnest([
    {'col': 'id', 'v': id, 'lim': 20}, {'col': 'author_id', 'v': author_id, 'lim': 20},
    {'col': 'conversation_id', 'v': conversation_id, 'lim': 20},
    {'col': 'in_reply_to_user_id', 'v': in_reply_to_user_id, 'lim': 20},
    {'col': 'text', 'v': text, 'lim': 10000}, {'col': 'processed_at', 'v': processed_at, 'lim': 30}]) AS c
  FROM curated_posts
  UNION ALL
  SELECT 'users', id, unnest([
    {'col': 'id', 'v': id, 'lim': 20}, {'col': 'name', 'v': name, 'lim': 50},
    {'col': 'username', 'v': username, 'lim': 15}, {'col': 'processed_at', 'v': processed_at, 'lim': 30}])
  FROM curated_users)
SELECT tbl, id, c.col AS col, CAST(length(rtrim(c.v, ' ')) AS BIGINT) AS length FROM c
WHERE length(rtrim(c.v, ' ')) > c.lim
"""

RUN_RANGES = """
SELECT DISTINCT execution_date, strftime(execution_date, '%Y%m%dT%H%M%S') AS batch_id,
       strftime(execution_date, '%Y%m%d') AS day_label,
       'exported_date=' || strftime(execution_date, '%Y%m%dT%H%M%S') AS partition,
       strftime(execution_date - INTERVAL 27 HOUR, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS range_start,
       strftime(execution_date + INTERVAL 21 HOUR, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS range_end
FROM run_log WHERE execution_date IS NOT NULL
"""

BATCHES_TO_BACKFILL = """
WITH last AS (SELECT * FROM run_log
              QUALIFY row_number() OVER (PARTITION BY execution_date, task_id
                                         ORDER BY try_number DESC NULLS LAST) = 1),
r AS (SELECT execution_date,
             max(state) FILTER (WHERE task_id = 'search_posts') AS search_state,
             max(state) FILTER (WHERE task_id = 'merge_posts') AS merge_posts_state,
             max(state) FILTER (WHERE task_id = 'merge_users') AS merge_users_state
      FROM last GROUP BY execution_date)
SELECT strftime(execution_date, '%Y%m%dT%H%M%S') AS batch_id, search_state, merge_posts_state,
       merge_users_state,
       (SELECT count(*) FROM feed_pages f WHERE f.exported_date = strftime(execution_date, '%Y%m%dT%H%M%S'))
         AS bronze_lines
FROM r
WHERE merge_posts_state IS DISTINCT FROM 'success' OR merge_users_state IS DISTINCT FROM 'success'
"""

# Landed pages and staged rows ---------------------------------------------------

EXTRACT_POSTS = "WITH " + _BRONZE_POSTS + " SELECT * FROM bronze_posts"

EXTRACT_USERS = "WITH " + _BRONZE_USERS + " SELECT * FROM bronze_users"

PAGE_AUDIT = "WITH " + _PAGES + """
SELECT exported_date, count(*) FILTER (WHERE ok) AS pages,
       CAST(coalesce(sum(coalesce(len(p.data), 0)) FILTER (WHERE ok), 0) AS BIGINT) AS posts,
       count(*) FILTER (WHERE NOT ok) AS corrupt_lines,
       count(*) FILTER (WHERE ok AND p.meta.next_token IS NULL) AS last_pages,
       (count(*) FILTER (WHERE NOT ok) = 0 AND count(*) FILTER (WHERE ok AND p.meta.next_token IS NULL) = 1)
         AS complete
FROM pages GROUP BY exported_date
"""

QUARANTINE_CORRUPT_LINES = "WITH " + _PAGES + """
SELECT exported_date, file_name, line_no, body FROM pages WHERE NOT ok
"""

LATEST_POSTS = _LATEST_POSTS + " SELECT * FROM latest"

LATEST_MATCHING_POSTS = _LATEST_POSTS + f" SELECT * FROM latest WHERE regexp_matches(text, {_TERM})"

LATEST_USERS = _STAGED_USERS + f"""
SELECT id, name, username, {_parse('created_at')} AS created_at, processed_at
FROM valid WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY processed_at DESC NULLS LAST, {_USER_ORDER}) = 1
"""

CURATED_LAG = _LATEST_POSTS + """
SELECT l.id, c.processed_at AS curated_processed_at, l.processed_at AS latest_processed_at,
       c.like_count AS curated_like_count, l.like_count AS latest_like_count,
       CASE WHEN c.id IS NULL THEN 'missing' ELSE 'behind' END AS status
FROM latest l LEFT JOIN curated_posts c ON c.id = l.id
WHERE c.id IS NULL OR c.processed_at IS NULL OR c.processed_at < l.processed_at
"""

COUNTER_DELTAS = _STAGED_POSTS + f""",
best AS (SELECT * FROM valid WHERE id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id, processed_at ORDER BY {_POST_ORDER}) = 1),
n AS (SELECT id, processed_at AS from_batch,
             lead(processed_at) OVER w AS to_batch,
             lead(like_count) OVER w - like_count AS like_delta,
             lead(quote_count) OVER w - quote_count AS quote_delta,
             lead(reply_count) OVER w - reply_count AS reply_delta
      FROM best WINDOW w AS (PARTITION BY id ORDER BY processed_at))
SELECT * FROM n WHERE to_batch IS NOT NULL
"""

DUPLICATE_SIGHTINGS = _STAGED_POSTS + """
SELECT processed_at AS batch_id, id, count(*) AS copies,
       count(DISTINCT (author_id, conversation_id, created_at, id, in_reply_to_user_id, like_count,
                       quote_count, reply_count, text, processed_at)) AS distinct_versions,
       max(like_count) - min(like_count) AS like_spread
FROM staged GROUP BY processed_at, id HAVING count(*) > 1
"""

BATCH_OVERLAP_REPORT = _STAGED_POSTS + """,
ib AS (SELECT DISTINCT id, processed_at AS batch_id FROM valid WHERE id IS NOT NULL)
SELECT batch_id, count(*) AS posts,
       count(*) FILTER (WHERE EXISTS (
          SELECT 1 FROM ib p WHERE p.id = ib.id AND p.batch_id = strftime(
             strptime(ib.batch_id, '%Y%m%dT%H%M%S') - INTERVAL 1 DAY, '%Y%m%dT%H%M%S'))) AS seen_before,
       count(*) FILTER (WHERE NOT EXISTS (
          SELECT 1 FROM ib p WHERE p.id = ib.id AND p.batch_id < ib.batch_id)) AS first_seen
FROM ib GROUP BY batch_id
"""

LATE_SIGHTINGS = _STAGED_POSTS + f""",
r AS (SELECT DISTINCT id, processed_at AS batch_id, {_parse('created_at')} AS created_at,
             strptime(processed_at, '%Y%m%dT%H%M%S') AS run
      FROM valid WHERE created_at IS NOT NULL)
SELECT id, batch_id, created_at,
       CASE WHEN created_at < run - INTERVAL 27 HOUR
            THEN epoch_us(run - INTERVAL 27 HOUR) - epoch_us(created_at)
            ELSE -(epoch_us(created_at) - epoch_us(run + INTERVAL 21 HOUR)) END / 3.6e9 AS hours_outside
FROM r WHERE created_at < run - INTERVAL 27 HOUR OR created_at >= run + INTERVAL 21 HOUR
"""

_USER_VERSIONS = _STAGED_USERS + f""",
best AS (SELECT * FROM valid WHERE id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id, processed_at ORDER BY {_USER_ORDER}) = 1),
m AS (SELECT *, lag(processed_at) OVER w AS prev_batch,
             lag(name) OVER w IS NOT DISTINCT FROM name AND lag(username) OVER w IS NOT DISTINCT FROM username
               AS same
      FROM best WINDOW w AS (PARTITION BY id ORDER BY processed_at)),
v AS (SELECT id, name, username, processed_at AS valid_from,
             lead(processed_at) OVER (PARTITION BY id ORDER BY processed_at) AS valid_to
      FROM m WHERE prev_batch IS NULL OR NOT same)"""

USER_VERSIONS = _USER_VERSIONS + " SELECT * FROM v"

USER_RENAMES = _USER_VERSIONS + """
SELECT id, batch_id, old_name, new_name, old_username, new_username FROM (
  SELECT id, valid_from AS batch_id, lag(name) OVER w AS old_name, name AS new_name,
         lag(username) OVER w AS old_username, username AS new_username, lag(valid_from) OVER w AS prev
  FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from))
WHERE prev IS NOT NULL
"""

PARSE_TIMESTAMP = f"""
SELECT DISTINCT created_at AS created_at_text, {_parse('created_at')} AS created_at FROM (
  SELECT created_at FROM silver_posts UNION ALL SELECT created_at FROM silver_users)
WHERE created_at IS NOT NULL
"""

STALE_ROWS = _STAGED_POSTS + """,
b AS (SELECT max(x) AS batch FROM (SELECT processed_at AS x FROM silver_posts UNION ALL
                                   SELECT exported_date FROM feed_pages)
       WHERE regexp_full_match(x, '[0-9]{8}T[0-9]{6}'))
SELECT s.id, count(*) AS staged_rows, max(c.processed_at) AS target_processed_at
FROM staged s JOIN b ON s.processed_at = b.batch JOIN curated_posts c ON c.id = s.id
WHERE c.processed_at > b.batch
GROUP BY s.id
"""

PURGE_BATCH = """
SELECT * FROM silver_posts
WHERE processed_at IS DISTINCT FROM (SELECT max(processed_at) FROM silver_posts
                                     WHERE regexp_full_match(processed_at, '[0-9]{8}T[0-9]{6}'))
"""

HASHTAG_TRENDS = f"""
WITH t AS (SELECT CAST(created_at AS DATE) AS day, unnest({_HASHTAGS}) AS hashtag
           FROM curated_posts WHERE created_at IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS posts FROM t GROUP BY ALL),
s AS (SELECT c.day, c.hashtag, c.posts,
             coalesce((SELECT sum(p.posts) FROM c p WHERE p.hashtag = c.hashtag
                       AND p.day >= c.day - 7 AND p.day < c.day), 0) / 7.0 AS baseline
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts, baseline, growth FROM (
  SELECT *, posts / (baseline + 1.0) AS growth,
         row_number() OVER (PARTITION BY day ORDER BY posts / (baseline + 1.0) DESC, posts DESC, hashtag)
           AS rank
  FROM s)
WHERE rank <= 10
"""

CREATED_AT_UTC = f"WITH bronze_posts AS ({EXTRACT_POSTS}), bronze_users AS ({EXTRACT_USERS})" + r""",
t AS (SELECT DISTINCT created_at AS c FROM (
        SELECT created_at FROM silver_posts UNION ALL SELECT created_at FROM silver_users
        UNION ALL SELECT created_at FROM bronze_posts UNION ALL SELECT created_at FROM bronze_users)
      WHERE created_at IS NOT NULL),
m AS (SELECT c, try_strptime(replace(substr(c, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS merged_at,
             regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-5][0-9])?')
               AS full_form,
             regexp_extract(c, '([+-][0-9]{2}:[0-9]{2})$') AS zone
      FROM t),
s AS (SELECT *, CASE WHEN zone = '' THEN 0 ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                     * (try_cast(zone[2:3] AS BIGINT) * 3600 + try_cast(zone[5:6] AS BIGINT) * 60) END AS seconds FROM m)
SELECT c AS created_at_text,
       CASE WHEN full_form AND abs(seconds) <= 64800 THEN merged_at - to_seconds(seconds) END AS utc_at, merged_at,
       CASE WHEN full_form AND abs(seconds) <= 64800 AND merged_at IS NOT NULL THEN seconds END AS shift_seconds
FROM s
"""

SEARCH_COVERAGE = _LATEST_POSTS + """,
r AS (SELECT execution_date AS e, bool_or(task_id = 'search_posts' AND state = 'success') AS ok
      FROM run_log WHERE execution_date IS NOT NULL GROUP BY 1),
b AS (SELECT e - INTERVAL 27 HOUR AS edge FROM r UNION SELECT e + INTERVAL 21 HOUR FROM r),
p AS (SELECT edge AS range_start, lead(edge) OVER (ORDER BY edge) AS range_end FROM b),
c AS (SELECT range_start, range_end, count(*) AS runs, count(*) FILTER (ok) AS succeeded
      FROM p JOIN r ON e - INTERVAL 27 HOUR <= range_start AND range_end <= e + INTERVAL 21 HOUR GROUP BY ALL)
SELECT range_start, range_end, runs, succeeded,
       (SELECT count(*) FROM latest WHERE created_at >= range_start AND created_at < range_end) AS posts
FROM c
"""

BUILD_STAR_SCHEMA = _STAGED_POSTS + f""",
versions AS ({USER_VERSIONS}),
best AS (SELECT * FROM valid WHERE id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id, processed_at ORDER BY {_POST_ORDER}) = 1)
SELECT id, processed_at AS batch_id, {_parse('created_at')}::DATE AS day, author_id,
       (SELECT max(valid_from) FROM versions v WHERE v.id = best.author_id AND v.valid_from <= best.processed_at)
         AS author_valid_from,
       coalesce(len({_HASHTAGS}), 0) AS hashtags, like_count, quote_count, reply_count
FROM best
"""

LABELING_SAMPLE = _LATEST_POSTS + """,
d AS (SELECT processed_at AS batch_id, id, text, sha256('1:' || id) AS draw FROM latest
      WHERE text IS NOT NULL AND id NOT IN (SELECT post_id FROM post_labels WHERE post_id IS NOT NULL))
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY draw) AS rank, id, text FROM d QUALIFY rank <= 20
"""

WATCHLIST_SEARCH = rf"""
WITH t AS (SELECT DISTINCT unnest({_HASHTAGS}) AS term FROM curated_posts),
p AS (SELECT id, ' ' || regexp_replace(lower(text), '[^\p{{L}}\p{{N}}_]', ' ', 'g') || ' ' AS parts FROM curated_posts)
SELECT term, id FROM t JOIN p ON contains(parts, ' ' || term || ' ')
"""

ALL = {
    "hashtag_trends": HASHTAG_TRENDS,
    "hashtag_daily_counts": HASHTAG_DAILY_COUNTS,
    "top_hashtags_daily": TOP_HASHTAGS_DAILY,
    "keyword_daily_volume": KEYWORD_DAILY_VOLUME,
    "author_activity": AUTHOR_ACTIVITY,
    "top_posts_by_engagement": TOP_POSTS_BY_ENGAGEMENT,
    "conversation_sizes": CONVERSATION_SIZES,
    "reply_edges": REPLY_EDGES,
    "author_reply_latency": AUTHOR_REPLY_LATENCY,
    "mention_counts": MENTION_COUNTS,
    "exact_duplicate_texts": EXACT_DUPLICATE_TEXTS,
    "posts_with_authors": POSTS_WITH_AUTHORS,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE,
    "rolling_volume_7d": ROLLING_VOLUME_7D,
    "volume_spikes": VOLUME_SPIKES,
    "author_bursts": AUTHOR_BURSTS,
    "top_terms_daily": TOP_TERMS_DAILY,
    "label_agreement": LABEL_AGREEMENT,
    "user_profile_summary": USER_PROFILE_SUMMARY,
    "daily_new_authors": DAILY_NEW_AUTHORS,
    "orphan_authors": ORPHAN_AUTHORS,
    "keyword_search": KEYWORD_SEARCH,
    "time_range_filter": TIME_RANGE_FILTER,
    "expand_authors": EXPAND_AUTHORS,
    "preview": PREVIEW,
    "assign_windows": ASSIGN_WINDOWS,
    "check_keys": CHECK_KEYS,
    "check_lengths": CHECK_LENGTHS,
    "run_ranges": RUN_RANGES,
    "batches_to_backfill": BATCHES_TO_BACKFILL,
    "extract_posts": EXTRACT_POSTS,
    "extract_users": EXTRACT_USERS,
    "page_audit": PAGE_AUDIT,
    "quarantine_corrupt_lines": QUARANTINE_CORRUPT_LINES,
    "latest_posts": LATEST_POSTS,
    "latest_matching_posts": LATEST_MATCHING_POSTS,
    "latest_users": LATEST_USERS,
    "curated_lag": CURATED_LAG,
    "counter_deltas": COUNTER_DELTAS,
    "duplicate_sightings": DUPLICATE_SIGHTINGS,
    "batch_overlap_report": BATCH_OVERLAP_REPORT,
    "late_sightings": LATE_SIGHTINGS,
    "user_versions": USER_VERSIONS,
    "user_renames": USER_RENAMES,
    "parse_timestamp": PARSE_TIMESTAMP,
    "stale_rows": STALE_ROWS,
    "purge_batch": PURGE_BATCH,
    "created_at_utc": CREATED_AT_UTC,
    "search_coverage": SEARCH_COVERAGE,
    "build_star_schema": BUILD_STAR_SCHEMA,
    "labeling_sample": LABELING_SAMPLE,
    "watchlist_search": WATCHLIST_SEARCH,
}
