"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result directly from the source tables,
registered as views under their table names.  The test suite runs them in
DuckDB and compares with the Spark jobs; they are written for clarity, not
speed, and are not used by the jobs themselves.
"""

from __future__ import annotations

# Lines with one trailing carriage return removed.
_LINES = r"""
lines AS (
  SELECT source_id, file_name,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM corpus_lines
)"""

# Raw tokens: the line split on single spaces, empty tokens kept.
_TOKENS = _LINES + r""",
tokens AS (
  SELECT source_id, file_name, unnest(string_split(line, ' ')) AS token FROM lines
)"""

# Cleaned words: the first ASCII letter/digit run of a token whose neighbours
# are not letters, decimal digits or underscore.
_WORDS = _TOKENS + r""",
words AS (
  SELECT source_id, file_name,
         regexp_extract(token, '(?:^|[^\p{L}\p{Nd}_])([a-zA-Z0-9]+)(?:$|[^\p{L}\p{Nd}_])', 1) AS word
  FROM tokens
)"""

CLEANED_WORD_COUNTS = "WITH" + _WORDS + r"""
SELECT word, count(*)::BIGINT AS "count" FROM words WHERE word <> '' GROUP BY word
"""

TWENTY_MOST_FREQUENT_WORDS = "WITH" + _WORDS + r""",
counts AS (SELECT word, count(*)::BIGINT AS "count" FROM words WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, word ASC) AS INTEGER) AS rank, word, "count"
FROM counts ORDER BY "count" DESC, word ASC LIMIT 20
"""

RAW_TOKEN_COUNTS = "WITH" + _TOKENS + r"""
SELECT token, count(*)::BIGINT AS "count" FROM tokens GROUP BY token
"""

CLEANED_WORD_COUNTS_PER_FILE = "WITH" + _WORDS + r"""
SELECT file_name, word, count(*)::BIGINT AS "count" FROM words WHERE word <> '' GROUP BY file_name, word
"""

WORD_WEIGHTS_PER_FILE = r"""
WITH once AS (SELECT file_name, line_no, min(line) AS line FROM corpus_lines GROUP BY file_name, line_no),
tokens AS (
  SELECT file_name, line_no,
         unnest(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ')) AS token
  FROM once
),
words AS (
  SELECT file_name, line_no,
         regexp_extract(token, '(?:^|[^\p{L}\p{Nd}_])([a-zA-Z0-9]+)(?:$|[^\p{L}\p{Nd}_])', 1) AS word
  FROM tokens
),
counts AS (
  SELECT file_name, word, count(*) AS n, min(line_no) AS first_line
  FROM words WHERE word <> '' GROUP BY file_name, word
),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT file_name, word, n AS "count", first_line, files,
       n * ln((SELECT count(*) FROM (SELECT DISTINCT file_name FROM corpus_lines)) / files) AS weight
FROM counts JOIN spread USING (word)
"""

WORD_PAIRS_BEYOND_CHANCE = "WITH" + _LINES + r""",
line_words AS (
  SELECT list_filter(list_transform(string_split(line, ' '), lambda t:
           regexp_extract(t, '(?:^|[^\p{L}\p{Nd}_])([a-zA-Z0-9]+)(?:$|[^\p{L}\p{Nd}_])', 1)), lambda w: w <> '') AS ws
  FROM lines
),
places AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM line_words),
pairs AS (SELECT ws[i] AS first_word, ws[i + 1] AS second_word FROM places),
counts AS (SELECT first_word, second_word, count(*)::BIGINT AS "count" FROM pairs GROUP BY ALL),
sums AS (
  SELECT *, sum("count") OVER (PARTITION BY first_word)::BIGINT AS first_count,
         sum("count") OVER (PARTITION BY second_word)::BIGINT AS second_count
  FROM counts
)
SELECT *, "count" / (first_count::DOUBLE * second_count / (SELECT count(*) FROM pairs)) AS strength FROM sums
"""

FILE_SIZE_PROFILE = "WITH" + _WORDS + r""",
per_line AS (SELECT file_name, count(*) AS lines, sum(len(string_split(line, ' '))) AS tokens
             FROM lines GROUP BY file_name),
per_word AS (SELECT file_name, count(*) FILTER (WHERE word <> '') AS words,
                    count(DISTINCT word) FILTER (WHERE word <> '') AS distinct_words
             FROM words GROUP BY file_name)
SELECT l.file_name, l.lines::BIGINT AS lines, l.tokens::BIGINT AS tokens,
       coalesce(w.words, 0)::BIGINT AS words, coalesce(w.distinct_words, 0)::BIGINT AS distinct_words
FROM per_line l LEFT JOIN per_word w USING (file_name)
"""

CLEANED_WORD_COUNTS_PER_LANGUAGE = "WITH" + _WORDS + r"""
SELECT s.lang, w.word, count(*)::BIGINT AS "count"
FROM words w JOIN text_sources s USING (source_id)
WHERE w.word <> '' GROUP BY s.lang, w.word
"""

SECOND_FIELD_VALUE_COUNTS = "WITH" + _LINES + r""",
fields AS (SELECT string_split(line, ' ') AS f FROM lines)
SELECT f[2] AS value, count(*)::BIGINT AS "count"
FROM fields WHERE len(f) = 2 AND f[2] <> '' GROUP BY f[2]
"""

SOURCE_STATUS = r"""
SELECT s.source_id, s.url,
       CASE WHEN EXISTS (SELECT 1 FROM corpus_lines c WHERE c.source_id = s.source_id) THEN 200 ELSE 404 END::INTEGER AS status,
       EXISTS (SELECT 1 FROM corpus_lines c WHERE c.source_id = s.source_id) AS available,
       CASE WHEN EXISTS (SELECT 1 FROM corpus_lines c WHERE c.source_id = s.source_id) THEN NULL
            ELSE 'HTTP 404: not found' END AS error
FROM text_sources s
"""

ASCII_INITIAL_TOKEN_COUNTS = "WITH" + _TOKENS + r"""
SELECT token AS word, count(*)::BIGINT AS "count",
       CASE WHEN regexp_full_match(left(token, 1), '[A-Za-z]') THEN upper(left(token, 1)) ELSE 'other' END AS capital
FROM tokens WHERE token <> '' GROUP BY token
"""

# Master list: fields split on single spaces, empty fields null, at most three.
_MANIFEST = r"""
manifest AS (
  SELECT line_no, line, string_split(line, ' ') AS f FROM manifest_lines WHERE line <> ''
),
parsed AS (
  SELECT line_no, nullif(f[1], '') AS id, nullif(f[2], '') AS number, nullif(f[3], '') AS url
  FROM manifest WHERE len(f) <= 3
)"""

PARSED_MASTER_LIST = "WITH" + _MANIFEST + r"""
SELECT line_no, id, number, url FROM parsed
"""

MASTER_LIST_REJECTS = "WITH" + _MANIFEST + r"""
SELECT line_no, line, CAST(len(f) AS INTEGER) AS field_count FROM manifest WHERE len(f) > 3
"""

SELECTED_MENTION_ARCHIVES = "WITH" + _MANIFEST + r""",
named AS (SELECT line_no, url, regexp_extract(url, '[^/]*$') AS file_name FROM parsed WHERE url IS NOT NULL)
SELECT line_no, url AS csv_url, file_name FROM named WHERE suffix(file_name, 'mentions.CSV.zip')
"""

# Mention lines of first landings of *.CSV files, split and typed.
_INT = r"CASE WHEN regexp_full_match({r}, '[+-]?[0-9]+') THEN TRY_CAST({r} AS {t}) END"
_DBL = r"CASE WHEN regexp_full_match({r}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({r} AS DOUBLE) END"
_MENTION_TYPES = [
    ("GLOBALEVENTID", "BIGINT"), ("EventTimeDate", "BIGINT"), ("MentionTimeDate", "BIGINT"),
    ("MentionType", "INTEGER"), ("MentionSourceName", "VARCHAR"), ("MentionIdentifier", "VARCHAR"),
    ("SentenceID", "INTEGER"), ("Actor1CharOffset", "INTEGER"), ("Actor2CharOffset", "INTEGER"),
    ("ActionCharOffset", "INTEGER"), ("InRawText", "INTEGER"), ("Confidence", "INTEGER"),
    ("MentionDocLen", "INTEGER"), ("MentionDocTone", "DOUBLE"), ("MentionDocTranslationInfo", "VARCHAR"),
    ("Extras", "VARCHAR"),
]
_MENTION_COLS = ", ".join(n for n, _ in _MENTION_TYPES)


def _typed_field(i: int, t: str) -> str:
    raw = f"nullif(f[{i}], '')"
    if t == "VARCHAR":
        return raw
    return (_DBL if t == "DOUBLE" else _INT).format(r=raw, t=t)


_TYPED = ",\n         ".join(f"{_typed_field(i + 1, t)} AS {n}" for i, (n, t) in enumerate(_MENTION_TYPES))
_BAD = " OR ".join(
    f"(nullif(f[{i + 1}], '') IS NOT NULL AND {_typed_field(i + 1, t)} IS NULL)"
    for i, (n, t) in enumerate(_MENTION_TYPES)
    if t != "VARCHAR"
)
_PARSED_MENTIONS = r"""
csv AS (SELECT * FROM mention_lines WHERE suffix(file_name, '.CSV')),
firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM csv GROUP BY file_name),
landed AS (SELECT c.* FROM csv c JOIN firsts USING (file_name, landed_at)),
split AS (SELECT file_name, landed_at, line_no, line, string_split(line, chr(9)) AS f FROM landed),
parsed AS (
  SELECT file_name, landed_at, line_no, line,
         CASE WHEN len(f) <> 16 THEN 'field_count'
              WHEN coalesce(f[1], '') = '' THEN 'null_key'
              WHEN """ + _BAD + r""" THEN 'bad_value' END AS reason,
         """ + _TYPED + r"""
  FROM split
),
mentions AS (SELECT * FROM parsed WHERE reason IS NULL)"""

VALID_MENTIONS = "WITH" + _PARSED_MENTIONS + f"""
SELECT file_name, line_no, {_MENTION_COLS} FROM mentions
"""

REJECTED_MENTION_LINES = "WITH" + _PARSED_MENTIONS + r"""
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

_WINNER_ORDER = "MentionTimeDate DESC NULLS LAST, MentionIdentifier DESC NULLS LAST, " + ", ".join(
    f"{n} DESC NULLS LAST" for n, _ in _MENTION_TYPES if n not in ("MentionTimeDate", "MentionIdentifier")
)

LATEST_MENTION_PER_EVENT = "WITH" + _PARSED_MENTIONS + f"""
SELECT {_MENTION_COLS} FROM mentions
QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY {_WINNER_ORDER}) = 1
"""

KEYED_TABLE_AFTER_UPSERT = "WITH" + _PARSED_MENTIONS + f""",
candidates AS (
  SELECT NULL::TIMESTAMPTZ AS batch_at, NULL::VARCHAR AS batch_file, {_MENTION_COLS} FROM mention_index
  UNION ALL
  SELECT landed_at, file_name, {_MENTION_COLS} FROM mentions
)
SELECT {_MENTION_COLS} FROM candidates
QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID
                           ORDER BY batch_at DESC NULLS LAST, batch_file DESC NULLS LAST, {_WINNER_ORDER}) = 1
"""

EVENT_COVERAGE = "WITH" + _PARSED_MENTIONS + r"""
SELECT GLOBALEVENTID, count(*)::BIGINT AS mentions, count(DISTINCT MentionSourceName)::BIGINT AS sources,
       min(MentionTimeDate) AS first_mention, max(MentionTimeDate) AS last_mention,
       avg(MentionDocTone) AS avg_tone
FROM mentions GROUP BY GLOBALEVENTID
"""

REPEATED_EVENT_DOCUMENTS = "WITH" + _PARSED_MENTIONS + r"""
SELECT GLOBALEVENTID, MentionIdentifier, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM mentions WHERE MentionIdentifier IS NOT NULL
GROUP BY GLOBALEVENTID, MentionIdentifier HAVING count(*) > 1
"""

STORED_EVENT_474969244 = f"""
SELECT {_MENTION_COLS} FROM mention_index WHERE GLOBALEVENTID = 474969244
"""

ANSWERED_LOOKUP_REQUESTS = f"""
SELECT r.request_id, r.event_id, GLOBALEVENTID IS NOT NULL AS found, {_MENTION_COLS}
FROM lookup_requests r LEFT JOIN mention_index m
  ON m.GLOBALEVENTID = CASE WHEN regexp_full_match(r.event_id, '-?[0-9]+') THEN TRY_CAST(r.event_id AS BIGINT) END
"""

CHANGED_EVENTS = f"""
WITH changed AS (
  SELECT * FROM ({KEYED_TABLE_AFTER_UPSERT}) EXCEPT SELECT {_MENTION_COLS} FROM mention_index
)
SELECT {_MENTION_COLS},
       CASE WHEN GLOBALEVENTID IN (SELECT GLOBALEVENTID FROM mention_index) THEN 'update' ELSE 'insert' END AS change
FROM changed
"""

DISTINCT_MENTIONS_BY_DAY = "WITH" + _PARSED_MENTIONS + f""",
every AS (SELECT {_MENTION_COLS} FROM mention_index UNION SELECT {_MENTION_COLS} FROM mentions)
SELECT {_MENTION_COLS},
       CASE WHEN regexp_full_match(CAST(MentionTimeDate AS VARCHAR), '[0-9]{{14}}')
            THEN try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S')::DATE END AS day
FROM every
"""

STATES_OF_EACH_EVENT = "WITH" + _PARSED_MENTIONS + f""",
winners AS (
  SELECT landed_at, file_name, {_MENTION_COLS} FROM mentions
  QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID, file_name ORDER BY {_WINNER_ORDER}) = 1
),
states AS (
  SELECT NULL AS landed_at, NULL AS file_name, {_MENTION_COLS} FROM mention_index UNION ALL SELECT * FROM winners
),
followed AS (
  SELECT *, ROW({_MENTION_COLS}) AS r, lag(ROW({_MENTION_COLS})) OVER applied AS before, row_number() OVER applied AS place
  FROM states WINDOW applied AS (PARTITION BY GLOBALEVENTID ORDER BY landed_at NULLS FIRST, file_name)
),
begun AS (SELECT * FROM followed WHERE place = 1 OR r::VARCHAR <> before::VARCHAR)
SELECT GLOBALEVENTID, row_number() OVER v AS version,
       landed_at::TIMESTAMP AS valid_from, lead(landed_at::TIMESTAMP) OVER v AS valid_to,
       {_MENTION_COLS.replace("GLOBALEVENTID, ", "")}
FROM begun WINDOW v AS (PARTITION BY GLOBALEVENTID ORDER BY place)
"""

FIRST_AND_LATE_SOURCES = "WITH" + _PARSED_MENTIONS + r""",
every AS (
  SELECT GLOBALEVENTID, MentionSourceName AS source, MentionTimeDate AS t FROM mention_index
  UNION ALL SELECT GLOBALEVENTID, MentionSourceName, MentionTimeDate FROM mentions
),
timed AS (
  SELECT GLOBALEVENTID, source,
         CASE WHEN regexp_full_match(CAST(t AS VARCHAR), '[0-9]{14}') THEN try_strptime(CAST(t AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
  FROM every
),
reports AS (
  SELECT GLOBALEVENTID, source, min(ts) AS reported FROM timed WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY ALL
),
delays AS (SELECT source, epoch(reported) - epoch(min(reported) OVER (PARTITION BY GLOBALEVENTID)) AS delay FROM reports)
SELECT source, count(*)::BIGINT AS events, count(*) FILTER (delay = 0)::BIGINT AS first_reports, avg(delay) AS avg_delay_s
FROM delays GROUP BY source
"""

MENTION_DELAY_HOURS = "WITH" + _PARSED_MENTIONS + r""",
timed AS (
  SELECT GLOBALEVENTID,
         CASE WHEN regexp_full_match(CAST(MentionTimeDate AS VARCHAR), '[0-9]{14}')
              THEN try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S') END AS mention_ts,
         CASE WHEN regexp_full_match(CAST(EventTimeDate AS VARCHAR), '[0-9]{14}')
              THEN try_strptime(CAST(EventTimeDate AS VARCHAR), '%Y%m%d%H%M%S') END AS event_ts
  FROM mentions
)
SELECT CAST(floor((epoch(mention_ts) - epoch(event_ts)) / 3600) AS BIGINT) AS delay_hours,
       count(*)::BIGINT AS mentions, count(DISTINCT GLOBALEVENTID)::BIGINT AS events
FROM timed WHERE mention_ts IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

# Order messages decoded with DuckDB's JSON type names; a field of the wrong
# type is null, integers must fit a 32-bit quantity.
_ORDER_ITEMS = r"""
texts AS (SELECT msg_offset, decode(value) AS s FROM order_messages),
docs AS (SELECT msg_offset, CASE WHEN json_valid(s) THEN s::JSON END AS j FROM texts),
orders AS (
  SELECT msg_offset,
         CASE WHEN json_type(j, '$.payload.orderId') = 'VARCHAR' THEN json_extract_string(j, '$.payload.orderId') END AS order_id,
         CASE WHEN json_type(j, '$.payload.items') = 'ARRAY' THEN json_extract(j, '$.payload.items[*]') END AS items
  FROM docs WHERE json_type(j) = 'OBJECT'
),
items AS (SELECT msg_offset, order_id, unnest(items) AS it FROM orders WHERE items IS NOT NULL),
typed AS (
  SELECT msg_offset, order_id,
         CASE WHEN json_type(it, '$.title') = 'VARCHAR' THEN json_extract_string(it, '$.title') END AS Title,
         CASE WHEN json_type(it, '$.quantity') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(it, '$.quantity') AS INTEGER) END AS Quantity
  FROM items
)"""

TITLE_TOTALS = "WITH" + _ORDER_ITEMS + r"""
SELECT Title, sum(Quantity)::BIGINT AS quantity, count(*)::BIGINT AS items, count(DISTINCT order_id)::BIGINT AS orders
FROM typed GROUP BY Title
"""

TITLES_SHARING_ORDERS = "WITH" + _ORDER_ITEMS + r""",
firsts AS (SELECT min(msg_offset) AS msg_offset FROM orders WHERE order_id IS NOT NULL GROUP BY order_id),
held AS (SELECT DISTINCT order_id, Title FROM typed JOIN firsts USING (msg_offset) WHERE Title IS NOT NULL),
each AS (SELECT Title, count(*)::BIGINT AS n FROM held GROUP BY Title),
pairs AS (
  SELECT a.Title AS title_a, b.Title AS title_b, count(*)::BIGINT AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.Title < b.Title GROUP BY ALL
)
SELECT title_a, title_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders / (a.n::DOUBLE * b.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs JOIN each a ON title_a = a.Title JOIN each b ON title_b = b.Title
"""

CORRUPT_ORDER_MESSAGES = r"""
WITH texts AS (SELECT msg_offset, decode(value) AS s FROM order_messages),
docs AS (SELECT msg_offset, s, CASE WHEN json_valid(s) THEN s::JSON END AS j FROM texts),
checks AS (
  SELECT msg_offset, s, j,
         coalesce(json_type(j, '$.timestamp'), 'NULL') AS ts_t,
         coalesce(json_type(j, '$.payload'), 'NULL') AS p_t,
         coalesce(json_type(j, '$.payload.orderId'), 'NULL') AS o_t,
         coalesce(json_type(j, '$.payload.items'), 'NULL') AS i_t
  FROM docs
),
bad_items AS (
  SELECT DISTINCT msg_offset FROM (
    SELECT msg_offset, unnest(json_extract(j, '$.payload.items[*]')) AS it FROM checks WHERE i_t = 'ARRAY'
  )
  WHERE json_type(it) NOT IN ('OBJECT', 'NULL')
     OR (json_type(it) = 'OBJECT' AND (coalesce(json_type(it, '$.title'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                                   OR coalesce(json_type(it, '$.quantity'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')))
)
SELECT msg_offset, s AS value FROM checks
WHERE j IS NULL OR json_type(j) <> 'OBJECT'
   OR ts_t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'VARCHAR')
   OR (ts_t = 'VARCHAR' AND NOT regexp_full_match(json_extract_string(j, '$.timestamp'),
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})'))
   OR p_t NOT IN ('NULL', 'OBJECT')
   OR o_t NOT IN ('NULL', 'VARCHAR')
   OR i_t NOT IN ('NULL', 'ARRAY')
   OR msg_offset IN (SELECT msg_offset FROM bad_items)
"""

REFERENCE_SQL: dict[str, str] = {
    "word_count": CLEANED_WORD_COUNTS,
    "source_availability": SOURCE_STATUS,
    "top_words": TWENTY_MOST_FREQUENT_WORDS,
    "raw_token_count": RAW_TOKEN_COUNTS,
    "word_count_by_file": CLEANED_WORD_COUNTS_PER_FILE,
    "word_weights_by_file": WORD_WEIGHTS_PER_FILE,
    "word_collocations": WORD_PAIRS_BEYOND_CHANCE,
    "file_token_totals": FILE_SIZE_PROFILE,
    "words_by_language": CLEANED_WORD_COUNTS_PER_LANGUAGE,
    "delimited_value_counts": SECOND_FIELD_VALUE_COUNTS,
    "word_initials_ascii": ASCII_INITIAL_TOKEN_COUNTS,
    "manifest_parse": PARSED_MASTER_LIST,
    "manifest_rejects": MASTER_LIST_REJECTS,
    "manifest_select": SELECTED_MENTION_ARCHIVES,
    "mentions_parse": VALID_MENTIONS,
    "mentions_rejects": REJECTED_MENTION_LINES,
    "mentions_latest": LATEST_MENTION_PER_EVENT,
    "mentions_upsert": KEYED_TABLE_AFTER_UPSERT,
    "mentions_per_event": EVENT_COVERAGE,
    "duplicate_mentions": REPEATED_EVENT_DOCUMENTS,
    "mentions_lookup_many": ANSWERED_LOOKUP_REQUESTS,
    "mention_change_feed": CHANGED_EVENTS,
    "mention_history": DISTINCT_MENTIONS_BY_DAY,
    "mention_versions": STATES_OF_EACH_EVENT,
    "source_first_reports": FIRST_AND_LATE_SOURCES,
    "mentions_lookup": STORED_EVENT_474969244,
    "mention_delay_histogram": MENTION_DELAY_HOURS,
    "order_title_totals": TITLE_TOTALS,
    "titles_bought_together": TITLES_SHARING_ORDERS,
    "order_corrupt_messages": CORRUPT_ORDER_MESSAGES,
}
