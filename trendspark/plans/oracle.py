"""DuckDB statements of what the jobs return, used as independent checks.

Each statement runs over the tables registered as views under their names
and must give the same rows as the job of the same name.  They compute from
the raw columns with DuckDB's own JSON, string and window functions, so they
check the Spark plans independently.
"""

from __future__ import annotations


def _lower(x: str) -> str:
    # Full lower-case mapping as Spark applies it: dotted capital I becomes i + U+0307
    # and a capital sigma at the end of a word becomes the final sigma.
    return (f"regexp_replace(lower(replace({x}, 'İ', 'i' || chr(775))), "
            r"'(\p{L})σ(\P{L}|$)', '\1ς\2', 'g')")


def _names(doc: str, path: str, field: str, sigil: str) -> str:
    arr = f"coalesce(json_extract_string({doc}, '{path}[*].{field}'), [])"
    return f"list_transform(list_filter({arr}, lambda x: x IS NOT NULL), lambda x: '{sigil}' || {_lower('x')})"


def _entities(doc: str, quoted: bool = True) -> str:
    own = (f"list_concat({_names(doc, '$.entities.user_mentions', 'screen_name', '@')}, "
           f"{_names(doc, '$.entities.hashtags', 'text', '#')})")
    if not quoted:
        return own
    q = (f"list_concat({_names(doc, '$.quoted_status.entities.user_mentions', 'screen_name', '@')}, "
         f"{_names(doc, '$.quoted_status.entities.hashtags', 'text', '#')})")
    return f"list_concat({own}, {q})"


def _is_post(doc: str) -> str:
    return (f"(json_valid({doc}) AND json_type({doc}) = 'OBJECT' "
            f"AND json_type({doc}, '$.id') IN ('BIGINT', 'UBIGINT') "
            f"AND regexp_full_match(json_extract_string({doc}, '$.timestamp_ms'), '-?[0-9]+'))")


def _post_cols(doc: str) -> str:
    return (f"CAST(json_extract_string({doc}, '$.id') AS BIGINT) AS id, "
            f"make_timestamp(CAST(json_extract_string({doc}, '$.timestamp_ms') AS BIGINT) * 1000) AS event_time")


def _utc(col: str) -> str:
    return f"make_timestamp(epoch_us({col}))"


def _fmt(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S.%gZ')"


ARCHIVE_POSTS = f"""archive_posts AS (
  SELECT {_post_cols('json')}, json AS doc FROM post_archive WHERE {_is_post('json')}
)"""

ARCHIVE_ENTITIES = f"""{ARCHIVE_POSTS},
archive_entities AS (
  SELECT id, event_time, unnest({_entities('doc')}) AS entity FROM archive_posts
)"""

STREAM_POSTS = f"""stream_posts AS (
  SELECT stream_partition, stream_offset, {_utc('arrival_time')} AS arrival_time, value,
         {_post_cols('value')}, value AS doc
  FROM post_stream WHERE value IS NOT NULL AND {_is_post('value')}
)"""

DENY_TERMS = """deny_terms AS (
  SELECT DISTINCT lower(t) AS term
  FROM (SELECT unnest(string_split(terms, ',')) AS t FROM filter_lists WHERE list_name = '{name}')
  WHERE t <> ''
)"""

# Sliding window ends of an event time in epoch ms: 60 ends of 600 s windows every 10 s.
SLIDING = "range(1, 61)"


def _sliding(src: str, extra: str = "") -> str:
    return f"""SELECT make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) AS window_end,
           entity, count(*) AS count
    FROM {src}, (SELECT unnest({SLIDING}) AS i) w {extra}
    GROUP BY ALL"""


def _top(counts: str) -> str:
    return f"""SELECT window_end, rank, entity, count FROM (
      SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, entity) AS INTEGER)
             AS rank, entity, count FROM ({counts}))
    WHERE rank <= 10"""


ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["entity_totals"] = f"""WITH {ARCHIVE_ENTITIES}
SELECT entity, count(*) AS count FROM archive_entities GROUP BY entity"""

ORACLE_SQL["sliding_counts"] = f"""WITH {ARCHIVE_ENTITIES}
{_sliding('archive_entities')}"""

ORACLE_SQL["tumbling_counts"] = f"""WITH {ARCHIVE_ENTITIES}
SELECT make_timestamp(((epoch_ms(event_time) // 10000) + 1) * 10000 * 1000) AS window_end, entity, count(*) AS count
FROM archive_entities GROUP BY ALL"""

ORACLE_SQL["total_counts"] = f"""WITH {ARCHIVE_ENTITIES}
SELECT entity, count(*) AS count, max(event_time) AS as_of FROM archive_entities GROUP BY entity
UNION ALL
SELECT 'total_tweets', count(*), max(event_time) FROM archive_posts"""

ORACLE_SQL["post_marker_union"] = f"""WITH {ARCHIVE_ENTITIES}
SELECT id, event_time, entity FROM archive_entities
UNION ALL SELECT id, event_time, 'total_tweets' FROM archive_posts"""

ORACLE_SQL["deny_filter"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='top_exclude')}
SELECT entity, count(*) AS count FROM archive_entities
WHERE lower(entity) NOT IN (SELECT term FROM deny_terms) GROUP BY entity"""

ORACLE_SQL["allow_filter"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='fashion_only')}
SELECT entity, count(*) AS count FROM archive_entities
WHERE lower(entity) IN (SELECT term FROM deny_terms)
   OR (SELECT terms FROM filter_lists WHERE list_name = 'fashion_only') IS NULL
GROUP BY entity"""

ORACLE_SQL["scan_archive"] = f"""SELECT json, CASE WHEN regexp_full_match(json_extract_string(json, '$.timestamp_ms'), '-?[0-9]+')
  THEN make_timestamp(CAST(json_extract_string(json, '$.timestamp_ms') AS BIGINT) * 1000) END AS event_time
FROM post_archive
WHERE created_at > TIMESTAMPTZ '2025-03-02 20:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-03 04:00:00+00'"""

_RANGE_ENTITIES = """range_posts AS (
  SELECT {cols}, json AS doc FROM post_archive
  WHERE created_at > TIMESTAMPTZ '{start}+00' AND created_at < TIMESTAMPTZ '{stop}+00' AND {ok}
),
range_entities AS (SELECT event_time, unnest({ents}) AS entity FROM range_posts)"""


def _range_entities(start: str, stop: str) -> str:
    return _RANGE_ENTITIES.format(cols=_post_cols("json"), start=start, stop=stop, ok=_is_post("json"),
                                  ents=_entities("doc"))


ORACLE_SQL["counts_from_cutoff"] = f"""WITH {_range_entities('2025-03-03 00:00:00', '2025-03-03 01:00:00')}
SELECT * FROM ({_sliding('range_entities')}) WHERE window_end >= TIMESTAMP '2025-03-03 00:10:00'"""

ORACLE_SQL["top_entities"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='top_exclude')}
{_top(_sliding('archive_entities', 'WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)'))}"""

ORACLE_SQL["format_top_lines"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='top_exclude')},
tops AS ({_top(_sliding('archive_entities', 'WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)'))})
SELECT window_end, {_fmt('window_end')} || string_agg(',' || entity || ',' || count, '' ORDER BY rank) AS line
FROM tops GROUP BY window_end"""

ORACLE_SQL["format_count_lines"] = f"""SELECT count_key, {_fmt(_utc('timestamp'))} || ',' || entity || ',' || frequency AS line
FROM entity_counts"""

_INT = r"'\s*[+-]?[0-9]+\s*'"

COUNT_LINES = f"""count_lines AS (
  SELECT message_id, string_split(line, ',') AS f FROM published_lines WHERE topic = 'counts'
),
parsed_counts AS (
  SELECT message_id, f[2] AS entity,
         try_strptime(f[1][1:length(f[1]) - 5], '%Y-%m-%dT%H:%M:%S') AS timestamp,
         CASE WHEN regexp_full_match(f[3], {_INT}) THEN CAST(trim(f[3], ' \t\r\n') AS BIGINT) ELSE 0 END AS frequency
  FROM count_lines WHERE len(f) = 3
)"""

ORACLE_SQL["parse_count_lines"] = f"""WITH {COUNT_LINES}
SELECT message_id, entity, timestamp, frequency FROM parsed_counts WHERE timestamp IS NOT NULL"""

ORACLE_SQL["dedupe_count_table"] = """SELECT entity, make_timestamp(epoch_us(timestamp)) AS timestamp, max(frequency) AS frequency,
  CAST(count(*) AS INTEGER) AS rows FROM entity_counts GROUP BY entity, timestamp"""

ORACLE_SQL["count_loader_replace"] = f"""WITH {COUNT_LINES},
upd AS (SELECT entity, timestamp, arg_max(frequency, message_id) AS frequency
        FROM parsed_counts WHERE timestamp IS NOT NULL GROUP BY entity, timestamp)
SELECT entity, make_timestamp(epoch_us(timestamp)) AS timestamp, frequency FROM entity_counts e
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.entity = e.entity AND u.timestamp = make_timestamp(epoch_us(e.timestamp)))
UNION ALL SELECT entity, timestamp, frequency FROM upd"""

_TEXT_LINES = r"""text_lines AS (
  SELECT id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM post_archive WHERE text IS NOT NULL
)"""

ORACLE_SQL["extract_words"] = f"""WITH {_TEXT_LINES}
SELECT id, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM text_lines"""

ORACLE_SQL["word_counts"] = f"""WITH {_TEXT_LINES}
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM text_lines)
GROUP BY word"""

ORACLE_SQL["word_count_job"] = f"""WITH {_TEXT_LINES}
SELECT word, count(*) AS count, word || ': ' || count(*) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM text_lines) GROUP BY word"""

ORACLE_SQL["blank_line_count"] = f"""WITH {_TEXT_LINES}
SELECT count(*) FILTER (WHERE regexp_full_match(line, '[\\x00-\\x20]*')) AS blank_lines FROM text_lines"""

ORACLE_SQL["extract_entities"] = f"""WITH {ARCHIVE_POSTS}
SELECT id, event_time, unnest({_entities('doc', quoted=False)}) AS entity FROM archive_posts"""

ORACLE_SQL["extract_entities_quoted"] = f"""WITH {ARCHIVE_POSTS}
SELECT id, event_time, unnest({_entities('doc', quoted=False)}) AS entity, 'post' AS source FROM archive_posts
UNION ALL
SELECT id, event_time, unnest(list_concat({_names('doc', '$.quoted_status.entities.user_mentions', 'screen_name', '@')},
  {_names('doc', '$.quoted_status.entities.hashtags', 'text', '#')})) AS entity, 'quoted' FROM archive_posts"""

ORACLE_SQL["tracked_posts"] = f"""WITH {DENY_TERMS.format(name='track_main')}
SELECT id, {_utc('created_at')} AS created_at, author_name FROM post_archive
WHERE {_is_post('json')}
  AND list_has_any(list_transform({_entities('json')}, lambda e: lower(e)),
                    coalesce((SELECT list(term) FROM deny_terms), []))"""

ORACLE_SQL["parse_posts"] = f"""WITH {STREAM_POSTS}
SELECT stream_partition, stream_offset, id, event_time, json_extract_string(doc, '$.user.screen_name') AS screen_name,
       value FROM stream_posts"""

ORACLE_SQL["original_posts"] = f"""WITH {STREAM_POSTS}
SELECT stream_partition, stream_offset, id FROM stream_posts
WHERE json_type(doc, '$.retweeted_status') IS NULL OR json_type(doc, '$.retweeted_status') = 'NULL'"""

ORACLE_SQL["archive_rows"] = f"""WITH {STREAM_POSTS}
SELECT stream_partition, stream_offset, id, event_time AS created_at,
  coalesce(json_extract_string(doc, '$.user.screen_name'), '') AS author_name,
  coalesce(json_extract_string(doc, '$.in_reply_to_status_id') NOT IN ('0', ''), false) AS is_reply,
  coalesce(json_type(doc, '$.retweeted_status') = 'OBJECT' AND json_extract_string(doc, '$.retweeted_status') <> '{{}}', false)
    AS is_retweet,
  json_extract_string(doc, '$.text') AS text, value AS json
FROM stream_posts"""

ORACLE_SQL["entity_count_lines"] = f"""WITH {STREAM_POSTS}
SELECT entity, count(*) AS count, entity || ',' || count(*) AS line
FROM (SELECT unnest({_entities('doc')}) AS entity FROM stream_posts) GROUP BY entity"""

ORACLE_SQL["stream_totals"] = f"""WITH {STREAM_POSTS}
SELECT entity, count(*) AS count, max(event_time) AS as_of
FROM (SELECT event_time, unnest({_entities('doc')}) AS entity FROM stream_posts) GROUP BY entity
UNION ALL SELECT 'total_tweets', count(*), max(event_time) FROM stream_posts"""

ORACLE_SQL["format_total_lines"] = f"""WITH {ARCHIVE_ENTITIES},
totals AS (
  SELECT entity, count(*) AS count, max(event_time) AS as_of FROM archive_entities GROUP BY entity
  UNION ALL SELECT 'total_tweets', count(*), max(event_time) FROM archive_posts)
SELECT entity, {_fmt('as_of')} || ',' || entity || ',' || count AS line FROM totals"""

ORACLE_SQL["archive_recovery"] = f"""WITH {_range_entities('2025-03-03 00:00:00', '2025-03-03 01:00:00')},
fresh AS (SELECT * FROM ({_sliding('range_entities')}) WHERE window_end >= TIMESTAMP '2025-03-03 00:10:00')
SELECT entity, {_utc('timestamp')} AS timestamp, frequency FROM entity_counts e
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.entity = e.entity AND f.window_end = {_utc('e.timestamp')})
UNION ALL SELECT entity, window_end, count FROM fresh"""

ORACLE_SQL["recount_diff"] = f"""WITH {_range_entities('2025-03-02 20:00:00', '2025-03-03 04:00:00')},
fresh AS (SELECT * FROM ({_sliding('range_entities')})
          WHERE window_end - INTERVAL 600 SECOND > TIMESTAMP '2025-03-02 20:00:00'
            AND window_end <= TIMESTAMP '2025-03-03 04:00:00'),
stored AS (SELECT entity, {_utc('timestamp')} AS window_end, count(*) AS n, max(frequency) AS m FROM entity_counts
           WHERE {_utc('timestamp')} - INTERVAL 600 SECOND > TIMESTAMP '2025-03-02 20:00:00'
             AND {_utc('timestamp')} <= TIMESTAMP '2025-03-03 04:00:00' GROUP BY ALL)
SELECT coalesce(f.entity, s.entity) AS entity, coalesce(f.window_end, s.window_end) AS window_end,
       coalesce(f.count, 0) AS recount, CAST(coalesce(s.n, 0) AS INTEGER) AS stored_rows, s.m AS stored_max
FROM fresh f FULL OUTER JOIN stored s ON f.entity = s.entity AND f.window_end = s.window_end
WHERE coalesce(s.n, 0) <> 1 OR s.m IS DISTINCT FROM coalesce(f.count, 0)"""

ORACLE_SQL["dedupe_archive"] = f"""SELECT DISTINCT id, {_utc('created_at')} AS created_at, author_name, is_reply, is_retweet, text, json
FROM post_archive"""

ORACLE_SQL["create_archive"] = f"""SELECT id, {_utc('created_at')} AS created_at, author_name, is_reply, is_retweet, text, json
FROM post_archive"""

ORACLE_SQL["encode_messages"] = f"""SELECT id, translate(to_base64(encode(json)), '+/', '-_') AS data,
  map {{'timestamp_ms': CAST(epoch_ms(created_at) AS VARCHAR)}} AS attributes FROM post_archive"""

_SERIES_PARAM = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"

REQUESTS = f"""reqs AS (
  SELECT request_id, {_utc('requested_at')} AS requested_at, entities,
    (start_param IS NULL OR start_param = '') AS a_missing, (stop_param IS NULL OR stop_param = '') AS b_missing,
    CASE WHEN regexp_full_match(start_param, {_SERIES_PARAM}) THEN try_strptime(start_param, '%Y-%m-%dT%H:%M:%SZ') END AS a_t,
    CASE WHEN regexp_full_match(stop_param, {_SERIES_PARAM}) THEN try_strptime(stop_param, '%Y-%m-%dT%H:%M:%SZ') END AS b_t
  FROM series_requests
),
checked AS (
  SELECT request_id, entities,
    CASE WHEN a_missing <> b_missing THEN 'Please provide both start and stop'
         WHEN len(entities) > 10 THEN 'Too many entities requested'
         WHEN NOT a_missing AND (a_t IS NULL OR b_t IS NULL) THEN 'Time in format YYYY-mm-ddTHH:MM:SSZ' END AS error,
    CASE WHEN a_missing THEN least(requested_at - INTERVAL 1 HOUR, TIMESTAMP '2025-03-02 22:00:00') ELSE a_t END AS start,
    CASE WHEN b_missing THEN requested_at ELSE b_t END AS stop
  FROM reqs
),
names AS (
  SELECT DISTINCT request_id, name, start, stop
  FROM (SELECT request_id, unnest(entities) AS name, start, stop FROM checked WHERE error IS NULL)
  WHERE name IS NOT NULL
),
points AS (
  SELECT n.request_id, n.name, {_utc('c.timestamp')} AS time, c.frequency AS count
  FROM names n JOIN entity_counts c ON c.entity = n.name
   AND {_utc('c.timestamp')} > n.start AND {_utc('c.timestamp')} <= n.stop
)"""

_DASH = ("TIMESTAMP '2025-03-02 22:00:00'", "TIMESTAMP '2025-03-03 06:00:00'")

_WATERMARKED = f"""{STREAM_POSTS},
wm AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_time, stream_partition, stream_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM stream_posts),
occ AS (SELECT stream_partition, stream_offset, event_time, watermark, unnest({_entities('doc')}) AS entity FROM wm)"""


def _late_counts(size_slots: int) -> str:
    return f"""SELECT make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) AS window_end,
           entity, count(*) AS count
    FROM occ, (SELECT unnest(range(1, {size_slots + 1})) AS i) w
    WHERE watermark IS NULL
       OR make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) > watermark
    GROUP BY ALL"""


ORACLE_SQL["stream_window_counts"] = f"""WITH {_WATERMARKED}
{_late_counts(60)}"""

ORACLE_SQL["kafka_tumbling_counts"] = f"""WITH {_WATERMARKED}
SELECT window_end, entity, count, entity || ',' || count AS line FROM ({_late_counts(1)})"""

ORACLE_SQL["stream_top"] = f"""WITH {_WATERMARKED}, {DENY_TERMS.format(name='top_exclude')}
{_top(f"SELECT * FROM ({_late_counts(60)}) WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)")}"""

ORACLE_SQL["late_row_report"] = f"""WITH {_WATERMARKED}
SELECT * FROM (
  SELECT stream_partition, stream_offset, entity, event_time, watermark,
    CAST(len(list_filter(range(1, 61),
      lambda i: make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) <= watermark)) AS INTEGER)
      AS windows_dropped
  FROM occ WHERE watermark IS NOT NULL)
WHERE windows_dropped >= 1"""

TOP_LINES = f"""top_fields AS (
  SELECT message_id, string_split(line, ',') AS f FROM published_lines WHERE topic = 'tops'
),
top_pairs AS (
  SELECT message_id, try_strptime(f[1][1:length(f[1]) - 5], '%Y-%m-%dT%H:%M:%S') AS window_end,
         list_transform(range(1, (len(f) - 1) // 2 + 1), lambda j: {{'entity': f[2 * j], 'count': f[2 * j + 1]}}) AS pairs
  FROM top_fields
),
parsed_tops AS (
  SELECT message_id, window_end,
         list_transform(pairs, lambda p: {{'entity': p.entity, 'count': CAST(trim(p.count, ' \t\r\n') AS BIGINT)}}) AS top
  FROM top_pairs
  WHERE window_end IS NOT NULL
    AND coalesce(list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p.count, {_INT}))), true)
),
snapshot AS (SELECT window_end, top FROM parsed_tops ORDER BY window_end DESC, message_id LIMIT 1)"""

ORACLE_SQL["parse_top_lines"] = f"""WITH {TOP_LINES}
SELECT message_id, window_end, top FROM parsed_tops"""

ORACLE_SQL["top_snapshot_receiver"] = f"""WITH {TOP_LINES}
SELECT window_end, top FROM snapshot"""

ORACLE_SQL["stream_latest_top"] = ORACLE_SQL["top_snapshot_receiver"]

ORACLE_SQL["top_names"] = f"""WITH {TOP_LINES}
SELECT CAST(i AS INTEGER) AS rank, top[i].entity AS entity, window_end AS snapshot_time
FROM snapshot, (SELECT unnest(range(1, 11)) AS i) r WHERE i <= len(top)"""

ORACLE_SQL["top_api"] = f"""WITH {TOP_LINES}
SELECT coalesce((SELECT CASE WHEN len(top) = 0 THEN '{{"entities":[]}}'
   ELSE '{{"entities":' || to_json(list_transform(top, lambda p: p.entity)) || ',"time":"'
        || strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') || '"}}' END FROM snapshot), '{{"entities":[]}}') AS document"""

_B64 = r"'[A-Za-z0-9+/_-]*={0,2}'"

MESSAGES = f"""decoded AS (
  SELECT message_id, {_utc('publish_time')} AS publish_time, TRY_CAST(message_id AS DECIMAL(38, 0)) AS message_num,
    CASE WHEN regexp_full_match(regexp_replace(data, '[\\r\\n]', '', 'g'), {_B64})
          AND length(regexp_replace(regexp_replace(data, '[\\r\\n]', '', 'g'), '=+$', '')) % 4 <> 1
      THEN try(decode(from_base64(rpad(translate(regexp_replace(regexp_replace(data, '[\\r\\n]', '', 'g'), '=+$', ''),
             '-_', '+/'), CAST(ceil(length(regexp_replace(regexp_replace(data, '[\\r\\n]', '', 'g'), '=+$', '')) / 4)
             AS INTEGER) * 4, '=')))) END AS payload,
    CASE WHEN regexp_full_match(trim(attributes['timestamp_ms']), '-?[0-9]+')
      THEN make_timestamp(CAST(trim(attributes['timestamp_ms']) AS BIGINT) * 1000) END AS attr_time
  FROM post_envelopes
)"""

ORACLE_SQL["decode_messages"] = f"""WITH {MESSAGES}
SELECT message_id, publish_time, payload, attr_time AS event_time FROM decoded"""

MESSAGE_POSTS = f"""{MESSAGES},
message_posts AS (
  SELECT message_id, publish_time, message_num, payload, attr_time, {_post_cols('payload')},
    coalesce(json_extract_string(payload, '$.user.screen_name'), '') AS author_name,
    coalesce(json_extract_string(payload, '$.in_reply_to_status_id') NOT IN ('0', ''), false) AS is_reply,
    coalesce(json_type(payload, '$.retweeted_status') = 'OBJECT'
             AND json_extract_string(payload, '$.retweeted_status') <> '{{}}', false) AS is_retweet,
    json_extract_string(payload, '$.text') AS text
  FROM decoded WHERE payload IS NOT NULL AND {_is_post('payload')}
),
first_posts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY publish_time, message_num, message_id) AS k
                 FROM message_posts) WHERE k = 1 AND id NOT IN (SELECT id FROM post_archive)
)"""

ORACLE_SQL["archive_loader"] = f"""WITH {MESSAGE_POSTS}
SELECT id, event_time AS created_at, author_name, is_reply, is_retweet, text, payload AS json FROM first_posts"""

ORACLE_SQL["load_audit"] = f"""WITH {MESSAGE_POSTS},
received AS (SELECT date_trunc('hour', publish_time) AS load_start, count(*) AS received FROM decoded GROUP BY 1),
parsed AS (SELECT date_trunc('hour', publish_time) AS load_start, count(*) AS parsed FROM message_posts GROUP BY 1),
inserted AS (SELECT date_trunc('hour', publish_time) AS load_start, count(*) AS inserted FROM first_posts GROUP BY 1)
SELECT r.load_start, r.received, coalesce(p.parsed, 0) AS parsed, coalesce(i.inserted, 0) AS inserted,
       r.received = coalesce(i.inserted, 0) AS ok
FROM received r LEFT JOIN parsed p USING (load_start) LEFT JOIN inserted i USING (load_start)"""

LIVE = f"""{MESSAGES},
live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_time) AS k FROM decoded)
  WHERE k = 1 AND attr_time IS NOT NULL AND payload IS NOT NULL AND {_is_post('payload')}
),
live_wm AS (
  SELECT *, max(attr_time) OVER (ORDER BY publish_time, message_num, message_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM live
),
occ AS (SELECT attr_time AS event_time, watermark, unnest({_entities('payload')}) AS entity FROM live_wm)"""

ORACLE_SQL["live_window_counts"] = f"""WITH {LIVE}
{_late_counts(60)}"""

ORACLE_SQL["live_top10"] = f"""WITH {LIVE}, {DENY_TERMS.format(name='top_exclude')}
{_top(f"SELECT * FROM ({_late_counts(60)}) WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)")}"""

ORACLE_SQL["live_trends"] = f"""WITH {LIVE}, {DENY_TERMS.format(name='top_exclude')},
counts AS ({_late_counts(60)}),
tops AS ({_top("SELECT * FROM counts WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)")}),
totals AS (
  SELECT entity, count(*) AS count, max(event_time) AS as_of FROM occ GROUP BY entity
  UNION ALL SELECT 'total_tweets', count(*), max(attr_time) FROM live)
SELECT 'counts' AS topic, {_fmt('window_end')} || ',' || entity || ',' || count AS line FROM counts
UNION ALL
SELECT 'tops', {_fmt('window_end')} || string_agg(',' || entity || ',' || count, '' ORDER BY rank) FROM tops
GROUP BY window_end
UNION ALL
SELECT 'totals', {_fmt('as_of')} || ',' || entity || ',' || count FROM totals"""



def _early_counts(posts: str) -> str:
    return f"""WITH occ AS (SELECT arrival_time, event_time, unnest({_entities('doc')}) AS entity FROM {posts}),
win AS (
  SELECT make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) AS window_end, entity, arrival_time
  FROM occ, (SELECT unnest(range(1, 61)) AS i) w),
firsts AS (SELECT *, min(arrival_time) OVER (PARTITION BY window_end, entity) AS f FROM win)
SELECT window_end, entity, count(*) AS count, {_fmt('window_end')} || ',' || entity || ',' || count(*) AS line
FROM firsts WHERE arrival_time < f + INTERVAL 60 SECOND GROUP BY window_end, entity"""


ORACLE_SQL["kafka_early_counts"] = f"WITH {STREAM_POSTS} SELECT * FROM ({_early_counts('stream_posts')})"

_TRACKED_STREAM = f"""{STREAM_POSTS}, {DENY_TERMS.format(name='track_main')},
tracked AS (
  SELECT * FROM stream_posts
  WHERE list_has_any(list_transform({_entities('doc')}, lambda e: lower(e)),
                     coalesce((SELECT list(term) FROM deny_terms), [])))"""

ORACLE_SQL["publish_tracked_messages"] = f"""WITH {_TRACKED_STREAM}
SELECT stream_partition, stream_offset, id, translate(to_base64(encode(value)), '+/', '-_') AS data,
       map {{'timestamp_ms': CAST(epoch_ms(event_time) AS VARCHAR)}} AS attributes FROM tracked"""

ORACLE_SQL["stream_archiver"] = f"""WITH {_TRACKED_STREAM},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_time, stream_partition, stream_offset) AS k
                 FROM tracked) WHERE k = 1 AND id NOT IN (SELECT id FROM post_archive))
SELECT id, event_time AS created_at, coalesce(json_extract_string(doc, '$.user.screen_name'), '') AS author_name,
  coalesce(json_extract_string(doc, '$.in_reply_to_status_id') NOT IN ('0', ''), false) AS is_reply,
  coalesce(json_type(doc, '$.retweeted_status') = 'OBJECT' AND json_extract_string(doc, '$.retweeted_status') <> '{{}}', false)
    AS is_retweet,
  json_extract_string(doc, '$.text') AS text, value AS json
FROM firsts"""

ORACLE_SQL["archive_replay"] = f"""WITH {_range_entities('2025-03-02 20:00:00', '2025-03-03 04:00:00')},
{DENY_TERMS.format(name='top_exclude')},
counts AS ({_sliding('range_entities')}),
tops AS ({_top("SELECT * FROM counts WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)")})
SELECT 'counts' AS file, {_fmt('window_end')} || ',' || entity || ',' || count AS line FROM counts
UNION ALL
SELECT 'top', {_fmt('window_end')} || string_agg(',' || entity || ',' || count, '' ORDER BY rank) FROM tops
GROUP BY window_end"""

_POINT_LISTS = """lists AS (
  SELECT {by}, n.{name} AS name,
         coalesce(list({{'time': strftime(p.time, '%Y-%m-%dT%H:%M:%S.000Z'), 'count': p.count}} ORDER BY p.time, p.count)
                  FILTER (WHERE p.time IS NOT NULL), []) AS points
  FROM {keys} n LEFT JOIN {points} p ON {on}
  GROUP BY ALL
)"""

ORACLE_SQL["count_line_rejects"] = f"""WITH {COUNT_LINES.split('parsed_counts AS')[0].rstrip().rstrip(',')}
SELECT c.message_id, p.line, CASE WHEN len(c.f) <> 3 THEN 'field count' ELSE 'bad time' END AS reason
FROM count_lines c JOIN published_lines p ON p.message_id = c.message_id
WHERE len(c.f) <> 3 OR try_strptime(c.f[1][1:length(c.f[1]) - 5], '%Y-%m-%dT%H:%M:%S') IS NULL"""

ORACLE_SQL["hourly_top_changes"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='top_exclude')},
hourly AS (
  SELECT date_trunc('hour', event_time) AS hour_start, entity, count(*) AS count FROM archive_entities
  WHERE lower(entity) NOT IN (SELECT term FROM deny_terms) GROUP BY ALL),
tops AS (
  SELECT * FROM (SELECT hour_start, entity,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, entity) AS INTEGER) AS rank FROM hourly)
  WHERE rank <= 10),
prev AS (SELECT hour_start + INTERVAL 1 HOUR AS hour_start, entity, rank AS prev_rank FROM tops)
SELECT coalesce(c.hour_start, p.hour_start) AS hour_start, coalesce(c.entity, p.entity) AS entity, c.rank, p.prev_rank,
  CASE WHEN p.prev_rank IS NULL THEN 'entered' WHEN c.rank IS NULL THEN 'exited' ELSE 'stayed' END AS change
FROM tops c FULL OUTER JOIN prev p ON c.hour_start = p.hour_start AND c.entity = p.entity
WHERE coalesce(c.hour_start, p.hour_start) IN (SELECT hour_start FROM tops)"""

ORACLE_SQL["rising_entities"] = f"""WITH {ARCHIVE_ENTITIES}, {DENY_TERMS.format(name='top_exclude')},
counts AS ({_sliding('archive_entities', 'WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)')}),
rises AS (
  SELECT c.window_end, c.entity, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.entity = c.entity AND p.window_end = c.window_end - INTERVAL 600 SECOND)
SELECT window_end, rank, entity, count, previous, rise FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY rise DESC, entity) AS INTEGER) AS rank
  FROM rises WHERE rise > 0)
WHERE rank <= 10"""

ORACLE_SQL["count_loader_append"] = f"""WITH {COUNT_LINES},
ok AS (SELECT * FROM parsed_counts WHERE timestamp IS NOT NULL)
SELECT coalesce((SELECT max(count_key) FROM entity_counts), 0) + 1 + message_id - (SELECT min(message_id) FROM ok)
         AS count_key, entity, timestamp, frequency
FROM ok"""

ORACLE_SQL["post_parse_rejects"] = f"""WITH typed AS (
  SELECT stream_partition, stream_offset, arrival_time, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS doc_type,
         CASE WHEN json_valid(value) THEN coalesce(json_type(value, '$.id'), 'NULL') END AS id_type,
         CASE WHEN json_valid(value) THEN coalesce(json_type(value, '$.timestamp_ms'), 'NULL') END AS ts_type,
         CASE WHEN json_valid(value) THEN regexp_full_match(coalesce(json_extract_string(value, '$.timestamp_ms'), ''),
                                                            '-?[0-9]+') END AS ts_ok
  FROM post_stream)
SELECT stream_partition, stream_offset, {_utc('arrival_time')} AS arrival_time, value,
  CASE WHEN value IS NULL THEN 'null record'
       WHEN trim(value) = '' THEN 'empty text'
       WHEN doc_type IS NULL OR doc_type <> 'OBJECT' OR id_type NOT IN ('BIGINT', 'UBIGINT', 'NULL')
         THEN 'malformed or not an object'
       WHEN id_type = 'NULL' THEN 'no integer id (notice or other object)'
       WHEN ts_type = 'NULL' THEN 'no timestamp_ms'
       ELSE 'timestamp_ms not an integer' END AS reason
FROM typed
WHERE value IS NULL OR doc_type IS NULL OR doc_type <> 'OBJECT' OR id_type NOT IN ('BIGINT', 'UBIGINT') OR NOT ts_ok"""

ORACLE_SQL["related_entities"] = f"""WITH {ARCHIVE_POSTS},
held AS (SELECT DISTINCT id, unnest({_entities('doc')}) AS entity FROM archive_posts),
sizes AS (SELECT entity, count(*) AS posts FROM held GROUP BY entity),
pairs AS (SELECT a.entity, b.entity AS related, count(*) AS shared
          FROM held a JOIN held b ON a.id = b.id AND a.entity <> b.entity GROUP BY ALL),
rated AS (SELECT p.*, CAST(shared AS DOUBLE) / (s.posts + r.posts - shared) AS overlap
          FROM pairs p JOIN sizes s USING (entity) JOIN sizes r ON r.entity = p.related)
SELECT * FROM (SELECT entity, CAST(row_number() OVER (
  PARTITION BY entity ORDER BY overlap DESC, shared DESC, related) AS INTEGER) AS rank, related, shared, overlap FROM rated)
WHERE rank <= 10"""

ORACLE_SQL["stream_early_state_release"] = f"""WITH {STREAM_POSTS},
occ AS (SELECT arrival_time, event_time, unnest({_entities('doc')}) AS entity FROM stream_posts),
firsts AS (SELECT (epoch_ms(event_time) // 10000) + i AS w, entity, min(arrival_time) AS f
           FROM occ, (SELECT unnest({SLIDING}) AS i) x GROUP BY ALL),
steps AS (SELECT epoch_ms(f) // 10000 AS b, 1 AS o, 0 AS r FROM firsts
          UNION ALL SELECT epoch_ms(f + INTERVAL 60 SECOND) // 10000, 0, 1 FROM firsts),
batches AS (SELECT b, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(r) AS BIGINT) AS released FROM steps GROUP BY b)
SELECT make_timestamp(b * 10000000) AS batch_start, opened, released,
  CAST(sum(opened - released) OVER (ORDER BY b) AS BIGINT) AS held, CAST(sum(released) OVER (ORDER BY b) AS BIGINT) AS marks
FROM batches"""

ORACLE_SQL["outage_repair"] = f"""WITH {STREAM_POSTS}, {MESSAGE_POSTS},
feed AS (SELECT id, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_time, stream_partition, stream_offset) AS n FROM stream_posts)
  WHERE n = 1 AND id NOT IN (SELECT id FROM post_archive)),
added_posts AS (SELECT doc FROM feed
  UNION ALL SELECT payload FROM first_posts WHERE id NOT IN (SELECT id FROM feed)),
added_occ AS (SELECT {_post_cols('doc')}, unnest({_entities('doc')}) AS entity FROM added_posts),
{ARCHIVE_ENTITIES},
added AS ({_sliding('added_occ')}),
old AS ({_sliding('archive_entities')})
SELECT a.entity, a.window_end AS timestamp, a.count AS added, a.count + coalesce(o.count, 0) AS frequency,
  (SELECT count(*) FROM entity_counts c WHERE c.entity = a.entity AND {_utc('c.timestamp')} = a.window_end) AS deleted
FROM added a LEFT JOIN old o ON o.entity = a.entity AND o.window_end = a.window_end"""

ORACLE_SQL["serving_loader"] = f"""WITH {COUNT_LINES}, {TOP_LINES},
loads AS (
  SELECT message_id, topic, make_timestamp((epoch_us(publish_time) // 10000000) * 10000000) AS load_start
  FROM published_lines WHERE topic IN ('counts', 'tops')),
updates AS (
  SELECT DISTINCT load_start, entity, timestamp FROM parsed_counts JOIN loads USING (message_id) WHERE timestamp IS NOT NULL),
stored AS (SELECT entity, make_timestamp(epoch_us(timestamp)) AS timestamp, count(*) AS n FROM entity_counts GROUP BY ALL),
changes AS (
  SELECT u.load_start, CASE WHEN row_number() OVER (PARTITION BY entity, timestamp ORDER BY u.load_start) > 1 THEN 1
                            ELSE coalesce(s.n, 0) END AS deleted
  FROM updates u LEFT JOIN stored s USING (entity, timestamp)),
sums AS (SELECT load_start, CAST(sum(deleted) AS BIGINT) AS deleted, count(*) AS inserted FROM changes GROUP BY load_start),
received AS (SELECT load_start, count(*) FILTER (topic = 'counts') AS received FROM loads GROUP BY load_start),
held AS (
  SELECT r.load_start, first({{'window_end': t.window_end, 'top': t.top}} ORDER BY t.window_end DESC, l.load_start, t.message_id) AS h
  FROM received r JOIN loads l ON l.load_start <= r.load_start JOIN parsed_tops t ON t.message_id = l.message_id
  GROUP BY r.load_start)
SELECT load_start, received, coalesce(deleted, 0) AS deleted, coalesce(inserted, 0) AS inserted,
       received = coalesce(inserted, 0) AS ok, h.window_end AS snapshot_end, h.top AS top
FROM received LEFT JOIN sums USING (load_start) LEFT JOIN held USING (load_start)"""

ORACLE_SQL["broker_trends"] = f"""WITH {_TRACKED_STREAM},
published AS ({_early_counts('tracked')})
SELECT 'posts' AS topic, value FROM tracked UNION ALL SELECT 'counts', line FROM published"""


def _tradeoff() -> str:
    end = "make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000)"
    slots = "occ, (SELECT unnest(range(1, 61)) AS i) w"
    kept = [("watermark", d, f"""SELECT {end} AS window_end, entity, count(*) AS count FROM {slots}
      WHERE watermark IS NULL OR {end} > watermark - INTERVAL {d} SECOND GROUP BY ALL""") for d in (0, 60, 600, 3600)]
    kept.append(("early", 60, f"SELECT window_end, entity, count FROM ({ORACLE_SQL['kafka_early_counts']})"))

    def tops(counts: str) -> str:
        allowed = f"SELECT * FROM {counts} WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)"
        return f"SELECT window_end, list(entity ORDER BY rank) AS names FROM ({_top(allowed)}) GROUP BY window_end"

    tables = "".join(f", kept{i} AS ({sql}), tops{i} AS ({tops(f'kept{i}')})" for i, (_, _, sql) in enumerate(kept))
    rows = [f"""SELECT '{rule}' AS rule, CAST({delay} AS INTEGER) AS delay_s,
      CAST(coalesce((SELECT sum(count) FROM kept{i}), 0) AS BIGINT) AS counted,
      CAST(coalesce((SELECT sum(count) FROM complete), 0) - coalesce((SELECT sum(count) FROM kept{i}), 0) AS BIGINT) AS lost,
      (SELECT count(*) FROM complete) - (SELECT count(*) FROM kept{i}) AS pairs_missing,
      (SELECT count(*) FROM complete_tops c LEFT JOIN tops{i} t USING (window_end) WHERE c.names IS DISTINCT FROM t.names) AS tops_changed"""
            for i, (rule, delay, _) in enumerate(kept)]
    return f"""WITH {_WATERMARKED}, {DENY_TERMS.format(name='top_exclude')},
      complete AS (SELECT {end} AS window_end, entity, count(*) AS count FROM {slots} GROUP BY ALL),
      complete_tops AS ({tops('complete')}){tables} {' UNION ALL '.join(rows)}"""


ORACLE_SQL["trigger_tradeoff"] = _tradeoff()

ORACLE_SQL["site_labels"] = r"""WITH hosted AS (
  SELECT page_id, lower(trim(regexp_replace(regexp_replace(trim(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '^.*@', '', 's'), ':[0-9]+$', ''))) AS host
  FROM pages),
votes AS (
  SELECT h.host, r.reporter, arg_max(lower(trim(r.verdict)), (r.reported_at, r.report_id)) AS verdict
  FROM (SELECT DISTINCT host FROM hosted WHERE host <> '') h
  JOIN site_reports r ON h.host = lower(trim(r.site)) OR ends_with(h.host, '.' || lower(trim(r.site)))
  WHERE r.reporter IS NOT NULL AND trim(r.site) <> '' AND lower(trim(r.verdict)) IN ('spam', 'ok')
  GROUP BY ALL),
sums AS (
  SELECT host, count(*) FILTER (verdict = 'spam') AS spam_votes, count(*) FILTER (verdict = 'ok') AS ok_votes
  FROM votes GROUP BY host)
SELECT page_id, host, spam_votes > ok_votes AS spam, spam_votes, ok_votes
FROM hosted JOIN sums USING (host) WHERE spam_votes <> ok_votes"""


ORACLE_SQL["pushed_entities"] = f"""WITH {DENY_TERMS.format(name='top_exclude')},
occurrences AS (
  SELECT event_time, author, entity FROM (
    SELECT {_post_cols('json')}, {_lower('author_name')} AS author, unnest({_entities('json')}) AS entity
    FROM post_archive WHERE {_is_post('json')})
  WHERE lower(entity) NOT IN (SELECT term FROM deny_terms)),
used AS (
  SELECT make_timestamp(((epoch_ms(event_time) // 10000) + i) * 10000 * 1000) AS window_end, entity, author, count(*) AS n
  FROM occurrences, (SELECT unnest({SLIDING}) AS i) w GROUP BY ALL),
places AS (
  SELECT window_end, entity, CAST(sum(n) AS BIGINT) AS count, count(*) AS authors,
         first(author ORDER BY n DESC, author) AS top_author, max(n) AS top_count
  FROM used GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, entity) AS INTEGER) AS rank,
         rank() OVER (PARTITION BY window_end ORDER BY authors DESC) - 1 AS wider
  FROM places)
SELECT window_end, rank, entity, count, authors, top_author, top_count FROM ranked WHERE rank <= 10 AND wider >= 10"""
