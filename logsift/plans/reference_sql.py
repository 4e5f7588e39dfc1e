"""DuckDB SQL stating what the reports return, for testing them.

Each constant is a complete query over the raw tables registered as views
under their own names (``access_lines``, ``ip_lookup_lines``, ``net_blocks``,
``geo_locations``, ``article_lines``, ``prose_lines``, ``count_shards``).
They restate the rules independently of the Spark code: a different regular
expression engine (RE2), ``strptime`` for times and range joins for blocks.

Two DuckDB differences are bridged explicitly: its ``strptime`` accepts a
one-digit day or a three-digit year, so the time layout is checked by a
pattern first; and its ``lower`` maps U+0130 to a bare ``i`` where Spark
(like Java and Python) gives ``i`` followed by U+0307.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Parsed access log: every row of access_lines with the typed fields.
LOGS = r"""
WITH raw AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_matches(line, '(?s)^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) "([^"]*)" "([^"]*)".*$')
              THEN regexp_extract(line, '(?s)^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) "([^"]*)" "([^"]*)".*$',
                   ['ip', 'identity', 'usr', 'time_raw', 'request', 'status_raw', 'size_raw', 'referrer', 'agent'])
         END AS g
  FROM access_lines
),
timed AS (
  SELECT *,
         CASE WHEN regexp_matches(g.time_raw, '^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$')
              THEN try_strptime(g.time_raw, '%d/%b/%Y:%H:%M:%S %z') END AS tz_ts
  FROM raw
),
split AS (
  SELECT *, tz_ts IS NOT NULL AS is_valid, string_split(g.request, ' ') AS toks FROM timed
),
logs AS (
  SELECT file, line_no, line, is_valid,
         CASE WHEN is_valid THEN g.ip END AS ip,
         CASE WHEN is_valid THEN g.identity END AS identity,
         CASE WHEN is_valid THEN g.usr END AS "user",
         CASE WHEN is_valid THEN g.time_raw END AS time_raw,
         CASE WHEN is_valid THEN g.request END AS request,
         CASE WHEN is_valid THEN toks[1] END AS method,
         CASE WHEN is_valid THEN (CASE WHEN len(toks) >= 3 THEN toks[2] ELSE '' END) END AS url,
         CASE WHEN is_valid AND len(toks) >= 3 THEN toks[3] END AS protocol,
         CASE WHEN is_valid THEN TRY_CAST(nullif(g.status_raw, '-') AS INTEGER) END AS status,
         CASE WHEN is_valid THEN TRY_CAST(nullif(g.size_raw, '-') AS BIGINT) END AS size,
         CASE WHEN is_valid THEN g.referrer END AS referrer,
         CASE WHEN is_valid THEN g.agent END AS agent,
         CASE WHEN is_valid THEN timezone('UTC', tz_ts) END AS ts,
         CASE WHEN is_valid THEN CAST(strptime(split_part(g.time_raw, ':', 1), '%d/%b/%Y') AS DATE) END AS log_date,
         CASE WHEN is_valid THEN regexp_extract(g.time_raw, ':(\d\d:\d\d:\d\d) ', 1) END AS log_time,
         CASE WHEN is_valid THEN nullif(regexp_extract(CASE WHEN len(toks) >= 3 THEN toks[2] ELSE '' END,
                                                       '(?:/wiki/|index\.php\?title=)([^ &]*)', 1), '') END AS wikipage
  FROM split
),
hits AS (SELECT * FROM logs WHERE is_valid)
"""

# One country per address from the lookup lines.
LOOKUP = rf"""
, lookup_parts AS (
  SELECT string_split(line, chr(9)) AS p FROM ip_lookup_lines
),
lookup AS (
  SELECT ip, max(country) AS country FROM (
    SELECT trim(p[1], {_WS}) AS ip, trim(p[2], {_WS}) AS country FROM lookup_parts WHERE len(p) = 2
  ) WHERE ip <> '' AND country <> '' GROUP BY ip
)
"""

# Network blocks with numeric ranges and country names.
BLOCKS = r"""
, blk AS (
  SELECT network, geoname_id,
         regexp_extract(network, '^(\d+)\.(\d+)\.(\d+)\.(\d+)/(\d+)$', ['a', 'b', 'c', 'd', 'p']) AS x
  FROM net_blocks
),
blk_num AS (
  SELECT network, geoname_id, CAST(x.p AS INTEGER) AS prefix,
         CAST(x.a AS BIGINT) * 16777216 + CAST(x.b AS BIGINT) * 65536 + CAST(x.c AS BIGINT) * 256 + CAST(x.d AS BIGINT) AS addr
  FROM blk
),
blocks AS (
  SELECT network, prefix,
         (addr // (2::BIGINT ** (32 - prefix))::BIGINT) * (2::BIGINT ** (32 - prefix))::BIGINT AS start_ip,
         (addr // (2::BIGINT ** (32 - prefix))::BIGINT) * (2::BIGINT ** (32 - prefix))::BIGINT + (2::BIGINT ** (32 - prefix))::BIGINT - 1 AS end_ip,
         gl.country_name AS country
  FROM blk_num LEFT JOIN geo_locations gl USING (geoname_id)
)
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Longest-prefix block of every distinct IPv4 hit address.
ADDRESS_BLOCKS = rf"""
, hit_addr AS (
  SELECT ip, x FROM (
    SELECT DISTINCT ip, regexp_extract(ip, '^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$', ['a', 'b', 'c', 'd']) AS x
    FROM hits WHERE regexp_matches(ip, '^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$')
  )
),
hit_num AS (
  SELECT ip, CAST(x.a AS BIGINT) * 16777216 + CAST(x.b AS BIGINT) * 65536 + CAST(x.c AS BIGINT) * 256 + CAST(x.d AS BIGINT) AS addr
  FROM hit_addr
),
best AS (
  SELECT ip, arg_max({{'network': network, 'country': country}}, prefix) AS b
  FROM hit_num JOIN blocks ON addr BETWEEN start_ip AND end_ip
  GROUP BY ip
),
addr_block AS (SELECT ip, b.network AS network, b.country AS country FROM best)
"""

# IPv6 blocks and distinct hit addresses as 128 binary digits.  An address is
# written out group by group: "::" becomes the zero groups that are missing.
_V6_BITS = r"""
  SELECT DISTINCT src, list_aggregate(list_transform(
      CASE WHEN len(h) = 2
           THEN list_concat(l, list_transform(range(8 - len(l) - len(r)), lambda x: '0'), r) ELSE l END,
      lambda g: bin(('0x' || g)::INTEGER + 65536)[2:]), 'string_agg', '') AS bits
  FROM (SELECT *, list_filter(string_split(h[1], ':'), lambda x: x <> '') AS l, list_filter(string_split(coalesce(h[2], ''), ':'), lambda x: x <> '') AS r
        FROM (SELECT src, string_split(txt, '::') AS h FROM (
          SELECT src, CASE WHEN q IS NULL THEN lower(src)
                           ELSE lower(regexp_extract(src, '^(.*:)[0-9.]+$', 1)) || to_hex(q[1] * 256 + q[2]) || ':' || to_hex(q[3] * 256 + q[4]) END AS txt
          FROM (SELECT src, CASE WHEN contains(src, '.') THEN string_split(regexp_extract(src, '([0-9.]+)$', 1), '.')::INTEGER[] END AS q FROM src))))
  WHERE len(h) = 2 AND len(l) + len(r) < 8 OR len(h) = 1 AND len(l) = 8
"""
_V6_TEXT = rf"(?i)^([0-9a-f]{{1,4}}(:[0-9a-f]{{1,4}})*)?(::([0-9a-f]{{1,4}}(:[0-9a-f]{{1,4}})*)?)?((^|:|::){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET})?$"
ADDRESS_BLOCKS_V6 = rf"""
, addr6 AS (WITH src AS (SELECT DISTINCT ip AS src FROM hits WHERE contains(ip, ':') AND regexp_matches(ip, '{_V6_TEXT}')) {_V6_BITS}),
net6 AS (WITH src AS (SELECT split_part(network, '/', 1) AS src FROM net_blocks_v6) {_V6_BITS}),
blocks6 AS (
  SELECT network, split_part(network, '/', 2)::INTEGER AS prefix, bits, country_name AS country
  FROM net_blocks_v6 JOIN net6 ON src = split_part(network, '/', 1) LEFT JOIN geo_locations USING (geoname_id)
),
addr_block6 AS (
  SELECT a.src AS ip, arg_max({{'country': country}}, prefix).country AS country
  FROM addr6 a JOIN blocks6 b ON left(a.bits, prefix) = left(b.bits, prefix) GROUP BY a.src
)
"""

COUNTRY_HITS_BY_NETWORK_V6 = LOGS + ADDRESS_BLOCKS_V6 + (
    "SELECT country, count(*) AS hits FROM hits JOIN addr_block6 USING (ip) WHERE country IS NOT NULL GROUP BY country"
)

ENRICHED_HITS = LOGS + LOOKUP + BLOCKS + ADDRESS_BLOCKS + ADDRESS_BLOCKS_V6 + """
, by_block AS (SELECT ip, country FROM addr_block UNION ALL SELECT ip, country FROM addr_block6)
SELECT file, line_no, ip, ts, log_date, url, wikipage, status, size,
       CASE WHEN contains(lower(agent), 'windows') THEN 'windows' WHEN contains(lower(agent), 'mac') THEN 'mac'
            WHEN contains(lower(agent), 'linux') THEN 'linux' ELSE '' END AS os,
       contains(lower(agent), 'bot') AS bot, coalesce(l.country, b.country) AS country,
       CASE WHEN l.country IS NOT NULL THEN 'lookup' WHEN b.country IS NOT NULL THEN 'block' ELSE 'none' END AS located_by
FROM hits LEFT JOIN lookup l USING (ip) LEFT JOIN by_block b USING (ip)
"""

DAILY_HITS = LOGS + "SELECT log_date, count(*) AS hits FROM hits GROUP BY log_date"

DAILY_HITS_NO_SPECIAL = LOGS + (
    "SELECT log_date, count(*) AS hits FROM hits WHERE NOT contains(url, 'Special') GROUP BY log_date"
)

DAILY_HITS_SORTED = LOGS + (
    "SELECT log_date, count(*) AS hits FROM hits WHERE starts_with(CAST(log_date AS VARCHAR), '2') "
    "GROUP BY log_date ORDER BY log_date"
)

PAGE_HITS = LOGS + "SELECT wikipage, count(*) AS hits FROM hits GROUP BY wikipage"

TOP_PAGES = LOGS + (
    "SELECT count(*) AS hits, wikipage FROM hits GROUP BY wikipage "
    "ORDER BY hits DESC, wikipage DESC NULLS LAST LIMIT 10"
)

TOP_URLS_IN_YEAR = LOGS + (
    "SELECT url, count(*) AS hits FROM hits WHERE regexp_full_match(CAST(log_date AS VARCHAR), '2012-.*') "
    "GROUP BY url ORDER BY hits DESC, url ASC LIMIT 20"
)

FIRST_MAIN_PAGE_HITS = LOGS + (
    "SELECT ts, line FROM hits WHERE wikipage = 'Main_Page' ORDER BY ts, line LIMIT 50"
)

HOURLY_HITS_UTC = LOGS + (
    "SELECT date_trunc('hour', ts) AS hour, count(*) AS hits, sum(size) AS bytes FROM hits GROUP BY 1"
)

STATUS_DAILY = LOGS + "SELECT log_date, status, count(*) AS hits FROM hits GROUP BY log_date, status"

BYTES_BY_PAGE = LOGS + (
    "SELECT wikipage, count(*) AS hits, coalesce(sum(size), 0)::BIGINT AS bytes, "
    "count(*) FILTER (WHERE size IS NULL) AS dash_sizes FROM hits GROUP BY wikipage"
)

PAGE_FIRST_SEEN = LOGS + (
    "SELECT wikipage, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits "
    "FROM hits WHERE wikipage IS NOT NULL GROUP BY wikipage"
)

TOP_REFERRER_HOSTS = LOGS + (
    "SELECT host, count(*) AS hits FROM ("
    "  SELECT lower(regexp_extract(referrer, '^https?://([^/:?]*)', 1)) AS host FROM hits"
    "  WHERE regexp_matches(referrer, '^https?://')"
    ") GROUP BY host ORDER BY hits DESC, host ASC LIMIT 20"
)

MONTH_FOLDER_DAILY_HITS = LOGS + (
    "SELECT log_date, count(*) AS hits FROM hits WHERE starts_with(file, 'logs/2012/12/') GROUP BY log_date"
)

LATE_LINES_BY_DAY = LOGS + r"""
, dated AS (
  SELECT *, CAST(strptime(regexp_extract(file, 'access\.log-(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date FROM hits
)
SELECT file_date, count(*) AS lines,
       count(*) FILTER (WHERE NOT coalesce(
           (log_date = file_date - 1 AND log_time >= '06:25:00') OR (log_date = file_date AND log_time < '06:25:00'),
           false)) AS late
FROM dated GROUP BY file_date
"""

REPLAYED_LINES = """
SELECT file, line_no, count(*) AS copies, min(line) AS line
FROM access_lines GROUP BY file, line_no HAVING count(*) > 1
"""

ACCESS_LOG_REJECTS = LOGS + "SELECT file, line_no, line FROM logs WHERE NOT is_valid"

PARSE_ACCESS_LOG = LOGS + "SELECT * FROM logs"

INGEST_ACCESS_LOGS = LOGS + (
    "SELECT * EXCLUDE (line, is_valid), strftime(log_date, '%Y-%m') AS month FROM hits"
)

IP_LOOKUP_CLEAN = "WITH x AS (SELECT 1)" + LOOKUP + "SELECT ip, country FROM lookup"

HITS_GEOLOCATED = LOGS + LOOKUP + "SELECT ip, country, url FROM hits JOIN lookup USING (ip)"

COUNTRY_URLS = LOGS + LOOKUP + "SELECT country, url FROM hits JOIN lookup USING (ip)"

COUNTRY_HITS = LOGS + LOOKUP + "SELECT country, count(*) AS hits FROM hits JOIN lookup USING (ip) GROUP BY country"

TOP_COUNTRIES = LOGS + LOOKUP + (
    "SELECT count(*) AS hits, country FROM hits JOIN lookup USING (ip) GROUP BY country "
    "ORDER BY hits DESC, country DESC LIMIT 10"
)

FIRST_MAIN_PAGE_HITS_GEOLOCATED = LOGS + LOOKUP + (
    "SELECT log_date, country, line FROM hits JOIN lookup USING (ip) WHERE wikipage = 'Main_Page' "
    "ORDER BY log_date, country, line LIMIT 50"
)

MAIN_PAGE_HITS_BY_COUNTRY = LOGS + LOOKUP + (
    "SELECT country, count(*) AS hits FROM hits JOIN lookup USING (ip) WHERE wikipage = 'Main_Page' "
    "GROUP BY country ORDER BY country"
)

UNLOCATED_HITS = LOGS + LOOKUP + (
    "SELECT ip, log_date, url, line FROM hits WHERE ip NOT IN (SELECT ip FROM lookup)"
)

UNLOCATED_TOP_ADDRESSES = LOGS + LOOKUP + (
    "SELECT ip, count(*) AS hits FROM hits WHERE ip NOT IN (SELECT ip FROM lookup) "
    "GROUP BY ip ORDER BY hits DESC, ip ASC LIMIT 20"
)

DAILY_HITS_BY_COUNTRY = LOGS + LOOKUP + (
    "SELECT log_date, country, count(*) AS hits FROM hits JOIN lookup USING (ip) GROUP BY log_date, country"
)

INGEST_AUDIT = LOGS + LOOKUP + """
SELECT (SELECT count(*) FROM ip_lookup_lines) AS lookup_rows,
       count(*) AS log_rows,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_lines,
       count(*) FILTER (WHERE is_valid) AS hits,
       count(*) FILTER (WHERE is_valid AND ip IN (SELECT ip FROM lookup)) AS matched_hits,
       count(*) FILTER (WHERE is_valid AND ip NOT IN (SELECT ip FROM lookup)) AS unmatched_hits
FROM logs
"""

TAGGED_INPUT_COUNTS = """
SELECT CASE WHEN contains(file, 'addr-country') THEN 'lookup' WHEN contains(file, 'access.log') THEN 'log' ELSE 'other' END AS tag,
       file, count(*) AS lines
FROM (SELECT file FROM access_lines UNION ALL SELECT file FROM ip_lookup_lines)
GROUP BY tag, file
"""

BLOCK_COUNTRIES = "WITH x AS (SELECT 1)" + BLOCKS + "SELECT network, start_ip, end_ip, prefix, country FROM blocks"

NETWORK_COUNTRIES = "WITH x AS (SELECT 1)" + BLOCKS + (
    "SELECT network, country FROM blocks WHERE country IS NOT NULL ORDER BY start_ip, prefix LIMIT 40"
)

COUNTRY_HITS_BY_NETWORK = LOGS + BLOCKS + ADDRESS_BLOCKS + (
    "SELECT country, count(*) AS hits FROM hits JOIN addr_block USING (ip) WHERE country IS NOT NULL GROUP BY country"
)

LOOKUP_BLOCK_DISAGREEMENT = LOGS + LOOKUP + BLOCKS + ADDRESS_BLOCKS + """
SELECT ip, l.country AS lookup_country, b.country AS block_country, count(*) AS hits
FROM hits JOIN lookup l USING (ip) JOIN addr_block b USING (ip)
WHERE b.country IS NOT NULL AND l.country <> b.country
GROUP BY ip, l.country, b.country
"""

_OS = """CASE WHEN agent IS NULL THEN NULL
            WHEN contains(lower(agent), 'windows') THEN 'windows'
            WHEN contains(lower(agent), 'mac') THEN 'mac'
            WHEN contains(lower(agent), 'linux') THEN 'linux' ELSE '' END"""

OS_HITS = LOGS + f"SELECT os, count(*) AS hits FROM (SELECT {_OS} AS os FROM logs) WHERE os <> '' GROUP BY os"

UNCLASSIFIED_BOT_AGENTS = LOGS + (
    f"SELECT agent FROM logs WHERE contains(lower(agent), 'bot') AND {_OS} = '' AND length(agent) > 15 "
    "ORDER BY agent LIMIT 5"
)

UNCLASSIFIED_NONBOT_AGENTS = LOGS + (
    f"SELECT agent FROM logs WHERE NOT contains(lower(agent), 'bot') AND {_OS} = '' AND length(agent) > 15 "
    "ORDER BY agent LIMIT 5"
)

BOT_STATS_MONTHLY = LOGS + """
, cleaned AS (
  SELECT strftime(ts, '%Y-%m') AS month, size, coalesce(contains(lower(agent), 'bot'), false) AS bot FROM logs
)
SELECT month, count(*) AS hits,
       count(*) FILTER (WHERE bot) AS bot_hits,
       count(*) FILTER (WHERE NOT bot) AS nonbot_hits,
       sum(size) AS bytes,
       sum(CASE WHEN bot THEN coalesce(size, 0) ELSE 0 END) AS bot_bytes,
       sum(CASE WHEN bot THEN 0 ELSE coalesce(size, 0) END) AS nonbot_bytes
FROM cleaned GROUP BY month
"""

BOT_REPORT = LOGS + """
, cleaned AS (
  SELECT strftime(ts, '%Y-%m') AS month, coalesce(contains(lower(agent), 'bot'), false) AS bot FROM logs
)
SELECT month, count(*) FILTER (WHERE bot) AS bot_hits, count(*) FILTER (WHERE NOT bot) AS nonbot_hits
FROM cleaned WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""

OS_BOT_HITS = LOGS + f"""
SELECT os, bot, count(*) AS hits, count(DISTINCT agent) AS distinct_agents
FROM (SELECT {_OS} AS os, contains(lower(agent), 'bot') AS bot, agent FROM hits)
GROUP BY os, bot
"""

TOP_AGENTS = LOGS + """
SELECT agent, count(*) AS hits, contains(lower(agent), 'bot') AS bot FROM hits
GROUP BY agent ORDER BY hits DESC, agent ASC LIMIT 20
"""

_SIG = "'CHAR(45,113,55,45,90,45)'"

ATTACK_COUNT = f"SELECT count(*) AS hits FROM access_lines WHERE contains(line, {_SIG})"

ATTACK_SOURCES = LOGS + f"SELECT DISTINCT ip FROM logs WHERE contains(line, {_SIG})"

ATTACK_DATES = LOGS + f"SELECT DISTINCT log_date FROM logs WHERE contains(line, {_SIG})"

ATTACK_REQUESTS = LOGS + "SELECT DISTINCT request FROM logs WHERE contains(line, 'CHAR')"

ATTACKER_OTHER_REQUESTS = LOGS + f"""
SELECT DISTINCT ip, request FROM hits
WHERE contains(line, 'CHAR') AND NOT contains(line, {_SIG})
  AND ip IN (SELECT ip FROM logs WHERE contains(line, {_SIG}) AND ip IS NOT NULL)
"""

ATTACK_TIMELINE = LOGS + f"""
SELECT ip, log_date,
       count(*) FILTER (WHERE contains(line, {_SIG})) AS signature_hits,
       count(*) FILTER (WHERE contains(line, 'CHAR') AND NOT contains(line, {_SIG})) AS char_hits,
       count(*) FILTER (WHERE NOT contains(line, 'CHAR')) AS other_hits
FROM hits WHERE ip IN (SELECT ip FROM logs WHERE contains(line, {_SIG}) AND ip IS NOT NULL)
GROUP BY ip, log_date
"""

ATTACKER_COUNTRIES_BY_NETWORK = LOGS + BLOCKS + ADDRESS_BLOCKS + f"""
, sources AS (SELECT DISTINCT ip FROM logs WHERE contains(line, {_SIG}) AND ip IS NOT NULL)
SELECT s.ip, b.network, b.country FROM sources s LEFT JOIN addr_block b USING (ip)
"""

_MONTH = r"""CASE WHEN regexp_matches(coalesce(string_split(line, chr(9))[3], ''), '^[0-9]{4}-[0-9]{2}-')
                  THEN substr(string_split(line, chr(9))[3], 1, 7) END"""

ARTICLES_BY_MONTH = f"""
SELECT month, count(*) AS n FROM (SELECT {_MONTH} AS month FROM article_lines)
WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""

ARTICLE_MONTH_REJECTS = f"""
SELECT file, line, CAST(len(string_split(line, chr(9))) AS INTEGER) AS fields
FROM article_lines WHERE {_MONTH} IS NULL
"""

# Unicode lowercasing as Spark does it (see the module notes).
_LOWER_LINE = "lower(replace(line, chr(304), 'i' || chr(775)))"
_NON_SPACE = r"'[^ \t\n\x0B\f\r]+'"


def _words(tokens_sql: str) -> str:
    return f"WITH toks AS (SELECT unnest({tokens_sql}) AS word FROM prose_lines)\n"


_PUNCT_TOKENS = f"regexp_extract_all(regexp_replace({_LOWER_LINE}, '[!-.:;?\\]]', ' ', 'g'), {_NON_SPACE})"
_WORD_TOKENS = "regexp_extract_all(line, '[A-Za-z0-9_'']+')"
_DELIMS = r"""'[^ ",()*\r\n]+'"""

WORD_COUNT_RANKED = _words(_PUNCT_TOKENS) + "SELECT word, count(*) AS n FROM toks GROUP BY word"

WORD_TOP10_WHITESPACE = _words(f"regexp_extract_all({_LOWER_LINE}, {_NON_SPACE})") + (
    "SELECT count(*) AS n, word FROM toks GROUP BY word ORDER BY n DESC, word DESC LIMIT 10"
)

WORD_TOP10_REGEX = (
    f"WITH toks AS (SELECT lower(unnest({_WORD_TOKENS})) AS word FROM prose_lines)\n"
    "SELECT word, count(*) AS n FROM toks GROUP BY word ORDER BY n DESC, word ASC LIMIT 10"
)

WORD_TOP10_ALPHA = (
    f"WITH raw AS (SELECT unnest(regexp_extract_all({_LOWER_LINE}, {_NON_SPACE})) AS t FROM prose_lines),\n"
    "toks AS (SELECT regexp_replace(t, '[^a-z]', '', 'g') AS word FROM raw)\n"
    "SELECT count(*) AS n, word FROM toks GROUP BY word ORDER BY n DESC, word DESC LIMIT 10"
)

WORD_TOP20_CASED = _words(f"regexp_extract_all(line, {_DELIMS})") + (
    "SELECT word, count(*) AS n FROM toks GROUP BY word ORDER BY n DESC, word ASC LIMIT 20"
)

WORD_TOP20_FOLDED = _words(f"regexp_extract_all({_LOWER_LINE}, {_DELIMS})") + (
    "SELECT word, count(*) AS n FROM toks GROUP BY word ORDER BY n DESC, word ASC LIMIT 20"
)

WORD_TOP20_H_PREFIX = _words(f"regexp_extract_all({_LOWER_LINE}, {_DELIMS})") + (
    "SELECT word, count(*) AS n FROM toks WHERE regexp_full_match(word, '(?s)h.*') "
    "GROUP BY word ORDER BY n DESC, word ASC LIMIT 20"
)

WORD_TOP40_ALNUM = _words(
    f"regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z0-9 \\r\\n]', '', 'g')), {_NON_SPACE})"
) + "SELECT word, count(*) AS n FROM toks GROUP BY word ORDER BY n DESC, word ASC LIMIT 40"

WORD_DOCUMENT_FREQUENCY = (
    f"WITH toks AS (SELECT book, lower(unnest({_WORD_TOKENS})) AS word FROM prose_lines)\n"
    "SELECT word, count(DISTINCT book) AS books, count(*) AS n FROM toks GROUP BY word"
)

BOOK_KEYWORDS = f"""
WITH toks AS (SELECT book, lower(unnest({_WORD_TOKENS})) AS word FROM prose_lines),
per_book AS (SELECT book, word, count(*) AS n FROM toks GROUP BY book, word),
spread AS (SELECT word, count(*) AS books FROM per_book GROUP BY word),
scored AS (
  SELECT book, word, n, books, round(n * ln((SELECT count(DISTINCT book) FROM prose_lines) / books), 6) AS score
  FROM per_book JOIN spread USING (word) WHERE books < (SELECT count(DISTINCT book) FROM prose_lines)
)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY score DESC, word)::INTEGER AS rank, word, n, books, score
FROM scored QUALIFY rank <= 10
"""

MERGE_PARTIAL_COUNTS = rf"""
WITH t AS (SELECT trim(line, {_WS}) AS l FROM count_shards),
pairs AS (
  SELECT l[1:strpos(l, chr(9)) - 1] AS word, trim(l[strpos(l, chr(9)) + 1:], {_WS}) AS c
  FROM t WHERE strpos(l, chr(9)) > 0
)
SELECT sum(CAST(c AS BIGINT)) AS n, word FROM pairs
WHERE regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
GROUP BY word ORDER BY n DESC, word DESC LIMIT 10
"""

DAILY_HITS_TSV_EXPORT = LOGS + (
    "SELECT CAST(log_date AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM hits GROUP BY log_date"
)

KEYED_JSON_READBACK = LOGS + (
    "SELECT wikipage, count(*) AS hits FROM hits GROUP BY wikipage "
    "ORDER BY hits DESC, wikipage DESC NULLS LAST LIMIT 10"
)

STATUS_CLASS_DAILY = LOGS + """
SELECT log_date, count(*) AS hits,
       count(*) FILTER (WHERE status // 100 = 3) AS redirects,
       count(*) FILTER (WHERE status // 100 = 4) AS client_errors,
       count(*) FILTER (WHERE status // 100 = 5) AS server_errors
FROM hits GROUP BY log_date
"""

REFERRER_PAGE_EDGES = LOGS + r"""
, edges AS (
  SELECT nullif(regexp_extract(referrer, '(?:/wiki/|index\.php\?title=)([^ &]*)', 1), '') AS from_page, wikipage AS to_page
  FROM hits
)
SELECT from_page, to_page, count(*) AS hits FROM edges
WHERE from_page IS NOT NULL AND to_page IS NOT NULL
GROUP BY from_page, to_page ORDER BY hits DESC, from_page ASC, to_page ASC LIMIT 20
"""

HUMAN_TOP_PAGES = LOGS + """
SELECT wikipage, count(*) AS hits, count(DISTINCT ip) AS addresses FROM hits
WHERE wikipage IS NOT NULL AND NOT coalesce(contains(lower(agent), 'bot'), false)
GROUP BY wikipage ORDER BY hits DESC, wikipage ASC LIMIT 20
"""

ADDRESS_VISITS = LOGS + """
, timed_hits AS (SELECT ip, ts, epoch(ts) AS s FROM hits),
marked AS (
  SELECT ip, ts, s,
         CASE WHEN lag(s) OVER (PARTITION BY ip ORDER BY s) IS NULL
                OR s - lag(s) OVER (PARTITION BY ip ORDER BY s) > 1800 THEN 1 ELSE 0 END AS new_visit
  FROM timed_hits
),
numbered AS (
  SELECT ip, ts, sum(new_visit) OVER (PARTITION BY ip ORDER BY s, new_visit DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits FROM numbered GROUP BY ip, visit
"""

VISITS_DAILY = ADDRESS_VISITS.replace(
    "SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits FROM numbered GROUP BY ip, visit",
    """, v AS (SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits FROM numbered GROUP BY ip, visit)
SELECT CAST(start_ts AS DATE) AS day, count(*) AS visits, sum(hits) AS hits,
       sum(epoch(end_ts) - epoch(start_ts))::BIGINT AS visit_seconds,
       max(epoch(end_ts) - epoch(start_ts))::BIGINT AS longest_seconds
FROM v GROUP BY 1""",
)

CRAWLER_SHARE_BY_HOUR = LOGS + """
, flagged AS (SELECT date_trunc('hour', ts) AS hour, size, coalesce(contains(lower(agent), 'bot'), false) AS bot FROM hits)
SELECT hour, count(*) AS hits,
       count(*) FILTER (WHERE bot) AS bot_hits,
       count(*) FILTER (WHERE NOT bot) AS nonbot_hits,
       sum(CASE WHEN bot THEN coalesce(size, 0) ELSE 0 END) AS bot_bytes,
       sum(CASE WHEN bot THEN 0 ELSE coalesce(size, 0) END) AS nonbot_bytes
FROM flagged GROUP BY hour
"""

MULTI_LAYOUT_LOG_LOAD = LOGS + r"""
, left_over AS (
  SELECT file, line_no, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) *$',
         ['ip', 'identity', 'usr', 'time_raw', 'request', 'status_raw', 'size_raw']) AS g
  FROM logs WHERE NOT is_valid AND regexp_full_match(line, '(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}|-) (\d+|-) *')
),
common AS (
  SELECT *, try_strptime(g.time_raw, '%d/%b/%Y:%H:%M:%S %z') AS tz_ts, string_split(g.request, ' ') AS toks
  FROM left_over WHERE regexp_matches(g.time_raw, '^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$')
),
typed AS (
  SELECT *, CASE WHEN len(toks) >= 3 THEN toks[2] ELSE '' END AS url FROM common WHERE tz_ts IS NOT NULL
)
SELECT file, line_no, 'combined' AS layout, ip, "user", ts, log_date, method, url, status, size, referrer, agent, wikipage FROM hits
UNION ALL
SELECT file, line_no, 'common', g.ip, g.usr, timezone('UTC', tz_ts), CAST(strptime(split_part(g.time_raw, ':', 1), '%d/%b/%Y') AS DATE), toks[1], url,
       TRY_CAST(nullif(g.status_raw, '-') AS INTEGER), TRY_CAST(nullif(g.size_raw, '-') AS BIGINT), NULL, NULL,
       nullif(regexp_extract(url, '(?:/wiki/|index\.php\?title=)([^ &]*)', 1), '')
FROM typed
"""

# The body is all that follows the sixth tab; a time counts when it exists and is written in one of two ways.
ARTICLE_DUMP_LOAD = r"""
WITH cut AS (
  SELECT line, regexp_extract(line, '(?s)^(-?[0-9]+)\t([^\t]*)\t([^\t]*)\t(-?[0-9]+)\t(-?[0-9]+)\t([01])\t(.*)$',
                              ['page_id', 'title', 'updated', 'namespace', 'length', 'redirect', 'body']) AS g
  FROM article_lines WHERE regexp_matches(line, '(?s)^(-?[0-9]+)\t([^\t]*)\t([^\t]*)\t(-?[0-9]+)\t(-?[0-9]+)\t([01])\t(.*)$')
),
typed AS (
  SELECT line, TRY_CAST(g.page_id AS BIGINT) AS page_id, g.title AS title,
         CASE WHEN regexp_full_match(g.updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(g.updated, '0000') THEN try_strptime(g.updated, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(g.updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND NOT starts_with(g.updated, '0000') THEN try_strptime(g.updated, '%Y-%m-%dT%H:%M:%SZ')
         END AS updated,
         TRY_CAST(g.namespace AS BIGINT) AS namespace, TRY_CAST(g.length AS BIGINT) AS length, g.redirect = '1' AS redirect, g.body AS body
  FROM cut
)
SELECT DISTINCT ON (page_id) page_id, title, updated, namespace, length, redirect, body FROM typed
WHERE page_id IS NOT NULL AND namespace IS NOT NULL AND length IS NOT NULL
ORDER BY page_id, updated DESC NULLS LAST, line DESC
"""

PAGE_UPKEEP_REPORT = LOGS + r"""
, titles AS (
  SELECT p[2] AS title, max(CASE WHEN regexp_full_match(p[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(p[3], '0000')
                                 THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END) AS last_updated
  FROM (SELECT string_split(line, chr(9)) AS p FROM article_lines) WHERE len(p) > 1 GROUP BY p[2]
),
pages AS (SELECT wikipage, count(*) AS hits FROM hits WHERE wikipage IS NOT NULL GROUP BY wikipage)
SELECT wikipage, hits, title IS NOT NULL AS has_article, last_updated FROM pages LEFT JOIN titles ON title = wikipage
"""

DAILY_HITS_STREAMING = DAILY_HITS
BOT_STATS_STREAMING = BOT_STATS_MONTHLY
WORD_COUNT_STREAMING = WORD_COUNT_RANKED
ATTACK_ALERTS_STREAMING = LOGS + f"SELECT file, line_no, ip, ts, request, line FROM logs WHERE contains(line, {_SIG})"

LOG_COMPLETENESS = r"""
WITH places AS (
  SELECT DISTINCT file, line_no, regexp_extract(file, '/([^/]+)/access\.log-(\d{8})$', ['server', 'day']) AS f
  FROM access_lines WHERE line_no >= 1
),
files AS (
  SELECT f.server AS server, CAST(try_strptime(f.day, '%Y%m%d') AS DATE) AS file_date, file,
         count(*) AS lines, max(line_no) - count(*) AS missing
  FROM places WHERE f.server <> '' AND try_strptime(f.day, '%Y%m%d') IS NOT NULL GROUP BY ALL
),
due AS (
  SELECT server, CAST(unnest(generate_series(CAST(min(file_date) AS TIMESTAMP), (SELECT CAST(max(file_date) AS TIMESTAMP) FROM files), INTERVAL 1 DAY)) AS DATE) AS file_date
  FROM files GROUP BY server
)
SELECT server, file_date, count(file) AS files, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(sum(missing) AS BIGINT) AS missing_lines
FROM due LEFT JOIN files USING (server, file_date) GROUP BY server, file_date
"""

DEAD_LINKS = LOGS + """
, answered AS (SELECT url, max(ts) AS answered_ts FROM hits WHERE status IS DISTINCT FROM 404 GROUP BY url)
SELECT url, referrer, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts
FROM hits LEFT JOIN answered USING (url)
WHERE status = 404 AND url <> '' AND referrer NOT IN ('-', '') AND (answered_ts IS NULL OR ts > answered_ts)
GROUP BY url, referrer
"""

RISING_PAGES = LOGS + """
, monthly AS (
  SELECT date_trunc('month', log_date) AS start, wikipage, count(*) AS hits FROM hits
  WHERE wikipage IS NOT NULL AND NOT contains(lower(agent), 'bot') GROUP BY ALL
),
risen AS (
  SELECT m.start, m.wikipage, m.hits, coalesce(p.hits, 0) AS previous_hits, m.hits - coalesce(p.hits, 0) AS rise
  FROM monthly m LEFT JOIN monthly p ON p.wikipage = m.wikipage AND p.start + INTERVAL 1 MONTH = m.start
  WHERE m.start > (SELECT min(start) FROM monthly)
)
SELECT strftime(start, '%Y-%m') AS month, CAST(row_number() OVER (PARTITION BY start ORDER BY rise DESC, wikipage) AS INTEGER) AS rank,
       wikipage, hits, previous_hits, rise
FROM risen WHERE rise > 0 QUALIFY rank <= 10
"""

_LOCATED = LOGS + LOOKUP + f"""
, located AS (
  SELECT hits.*, country, {_OS} AS os, contains(lower(agent), 'bot') AS bot FROM hits LEFT JOIN lookup USING (ip)
)
"""

TRAFFIC_CUBE = _LOCATED + """
SELECT month, country, os, bot, count(*) AS hits, CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes, count(DISTINCT ip) AS addresses
FROM (SELECT strftime(log_date, '%Y-%m') AS month, coalesce(country, '') AS country, os, bot, size, ip FROM located)
GROUP BY CUBE (month, country, os, bot)
"""

# The released log with real addresses in place of pseudonyms, which have no fixed value.
SHAREABLE_LOG = _LOCATED + """
SELECT ip, log_date,
       CASE WHEN wikipage IN (SELECT wikipage FROM hits WHERE wikipage IS NOT NULL GROUP BY wikipage HAVING count(DISTINCT ip) >= 5) THEN wikipage END AS page,
       CASE WHEN country IN (SELECT country FROM located WHERE country IS NOT NULL GROUP BY country HAVING count(DISTINCT ip) >= 5) THEN country END AS country,
       status, size, os, bot
FROM located
"""

WORD_INDEX = (
    f"WITH toks AS (SELECT book, line_no, lower(unnest({_WORD_TOKENS})) AS word FROM prose_lines)\n"
    "SELECT word, book, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM toks GROUP BY word, book"
)

ORACLE_SQL: dict[str, str] = {
    "parse_access_log": PARSE_ACCESS_LOG,
    "ingest_access_logs": INGEST_ACCESS_LOGS,
    "access_log_rejects": ACCESS_LOG_REJECTS,
    "ingest_audit": INGEST_AUDIT,
    "tagged_input_counts": TAGGED_INPUT_COUNTS,
    "month_folder_daily_hits": MONTH_FOLDER_DAILY_HITS,
    "late_lines_by_day": LATE_LINES_BY_DAY,
    "replayed_lines": REPLAYED_LINES,
    "ip_lookup_clean": IP_LOOKUP_CLEAN,
    "daily_hits": DAILY_HITS,
    "daily_hits_no_special": DAILY_HITS_NO_SPECIAL,
    "daily_hits_sorted": DAILY_HITS_SORTED,
    "page_hits": PAGE_HITS,
    "top_pages": TOP_PAGES,
    "top_urls_in_year": TOP_URLS_IN_YEAR,
    "first_main_page_hits": FIRST_MAIN_PAGE_HITS,
    "hourly_hits_utc": HOURLY_HITS_UTC,
    "status_daily": STATUS_DAILY,
    "bytes_by_page": BYTES_BY_PAGE,
    "page_first_seen": PAGE_FIRST_SEEN,
    "top_referrer_hosts": TOP_REFERRER_HOSTS,
    "hits_geolocated": HITS_GEOLOCATED,
    "country_urls": COUNTRY_URLS,
    "country_hits": COUNTRY_HITS,
    "top_countries": TOP_COUNTRIES,
    "first_main_page_hits_geolocated": FIRST_MAIN_PAGE_HITS_GEOLOCATED,
    "main_page_hits_by_country": MAIN_PAGE_HITS_BY_COUNTRY,
    "unlocated_hits": UNLOCATED_HITS,
    "unlocated_top_addresses": UNLOCATED_TOP_ADDRESSES,
    "daily_hits_by_country": DAILY_HITS_BY_COUNTRY,
    "block_countries": BLOCK_COUNTRIES,
    "network_countries": NETWORK_COUNTRIES,
    "country_hits_by_network": COUNTRY_HITS_BY_NETWORK,
    "country_hits_by_network_v6": COUNTRY_HITS_BY_NETWORK_V6,
    "enriched_hits": ENRICHED_HITS,
    "lookup_block_disagreement": LOOKUP_BLOCK_DISAGREEMENT,
    "os_hits": OS_HITS,
    "unclassified_bot_agents": UNCLASSIFIED_BOT_AGENTS,
    "unclassified_nonbot_agents": UNCLASSIFIED_NONBOT_AGENTS,
    "bot_stats_monthly": BOT_STATS_MONTHLY,
    "bot_report": BOT_REPORT,
    "os_bot_hits": OS_BOT_HITS,
    "top_agents": TOP_AGENTS,
    "attack_count": ATTACK_COUNT,
    "attack_sources": ATTACK_SOURCES,
    "attack_dates": ATTACK_DATES,
    "attack_requests": ATTACK_REQUESTS,
    "attacker_other_requests": ATTACKER_OTHER_REQUESTS,
    "attack_timeline": ATTACK_TIMELINE,
    "attacker_countries_by_network": ATTACKER_COUNTRIES_BY_NETWORK,
    "articles_by_month": ARTICLES_BY_MONTH,
    "article_month_rejects": ARTICLE_MONTH_REJECTS,
    "word_count_ranked": WORD_COUNT_RANKED,
    "word_top10_whitespace": WORD_TOP10_WHITESPACE,
    "word_top10_regex": WORD_TOP10_REGEX,
    "word_top10_alpha": WORD_TOP10_ALPHA,
    "word_top20_cased": WORD_TOP20_CASED,
    "word_top20_folded": WORD_TOP20_FOLDED,
    "word_top20_h_prefix": WORD_TOP20_H_PREFIX,
    "word_top40_alnum": WORD_TOP40_ALNUM,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY,
    "merge_partial_counts": MERGE_PARTIAL_COUNTS,
    "book_keywords": BOOK_KEYWORDS,
    "word_index": WORD_INDEX,
    "log_completeness": LOG_COMPLETENESS,
    "dead_links": DEAD_LINKS,
    "rising_pages": RISING_PAGES,
    "traffic_cube": TRAFFIC_CUBE,
    "article_dump_load": ARTICLE_DUMP_LOAD,
    "page_upkeep_report": PAGE_UPKEEP_REPORT,
    "multi_layout_log_load": MULTI_LAYOUT_LOG_LOAD,
    "daily_hits_tsv_export": DAILY_HITS_TSV_EXPORT,
    "keyed_json_readback": KEYED_JSON_READBACK,
    "status_class_daily": STATUS_CLASS_DAILY,
    "referrer_page_edges": REFERRER_PAGE_EDGES,
    "human_top_pages": HUMAN_TOP_PAGES,
    "address_visits": ADDRESS_VISITS,
    "visits_daily": VISITS_DAILY,
    "crawler_share_by_hour": CRAWLER_SHARE_BY_HOUR,
    "daily_hits_streaming": DAILY_HITS_STREAMING,
    "bot_stats_streaming": BOT_STATS_STREAMING,
    "word_count_streaming": WORD_COUNT_STREAMING,
    "attack_alerts_streaming": ATTACK_ALERTS_STREAMING,
}
