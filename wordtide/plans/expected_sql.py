"""Plain SQL statements of what the feed and series jobs return.

Each constant is DuckDB SQL over the input tables registered as views under
their own names (tweets, metric_points, word_totals, ...). The tests run the
jobs on small tables and compare them with these statements. They state the
result only; they say nothing about how the jobs compute it.

A median is written as the mean of the lower and upper middle values; the
upper middle value is the lower middle value of the negated values.
"""

# Distinct arrivals, each message's words, and its distinct-word count.
_FEED = r"""
WITH a AS (SELECT DISTINCT ON (seq) * FROM tweets),
t AS (SELECT *, regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+') AS w,
             CAST(timezone('UTC', received_at) AS DATE) AS day FROM a),
u AS (SELECT *, CAST(len(list_distinct(w)) AS BIGINT) AS n_unique FROM t),
tok AS (SELECT seq, lang, user_id, day, received_at, unnest(w) AS word FROM t)
"""


def _running(value: str, partition: str = "") -> str:
    over = f"OVER ({partition} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"(quantile_disc({value}, 0.5) {over} - quantile_disc(-{value}, 0.5) {over}) / 2.0"


def _median(value: str) -> str:
    return f"(quantile_disc({value}, 0.5) - quantile_disc(-{value}, 0.5)) / 2.0"


TOKENIZE_SQL = _FEED + r"""
SELECT seq, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM t"""

TOKENIZE_LEGACY_SQL = r"""
WITH a AS (SELECT DISTINCT ON (seq) seq, text FROM tweets WHERE text IS NOT NULL),
p AS (SELECT seq, string_split(CASE WHEN length(text) = 0 THEN '' ELSE left(text, length(text) - 1) END, ' ') AS w FROM a)
SELECT seq, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM p"""

UNIQUE_WORD_COUNT_SQL = _FEED + """
SELECT seq, CAST(len(w) AS BIGINT) AS n_tokens, n_unique FROM u"""

TERM_FREQUENCIES_SQL = _FEED + """
SELECT seq, word, count(*) AS tf FROM tok GROUP BY seq, word"""

WORD_COUNT_SQL = _FEED + """
SELECT word, count(*) AS n FROM tok GROUP BY word"""

WORD_COUNT_LEGACY_SQL = r"""
WITH a AS (SELECT DISTINCT ON (seq) seq, text FROM tweets WHERE text IS NOT NULL),
p AS (SELECT unnest(string_split(CASE WHEN length(text) = 0 THEN '' ELSE left(text, length(text) - 1) END, ' ')) AS word FROM a)
SELECT word, count(*) AS n FROM p GROUP BY word"""

SORT_VOCABULARY_SQL = _FEED + """
SELECT row_number() OVER (ORDER BY word) - 1 AS pos, word, n
FROM (SELECT word, count(*) AS n FROM tok GROUP BY word)"""

WRITE_WORD_COUNTS_SQL = _FEED + """
SELECT row_number() OVER (ORDER BY word) - 1 AS seq, word || '    ' || n AS text
FROM (SELECT word, count(*) AS n FROM tok GROUP BY word)"""

WORD_COUNT_BY_LANG_SQL = _FEED + """
SELECT lang, word, count(*) AS n FROM tok GROUP BY lang, word"""

WORD_COUNT_BY_USER_SQL = _FEED + """
SELECT user_id, word, count(*) AS n FROM tok GROUP BY user_id, word"""

DAILY_WORD_COUNT_SQL = _FEED + """
SELECT day, word, count(*) AS n FROM tok GROUP BY day, word"""

DOCUMENT_FREQUENCY_SQL = _FEED + """
SELECT word, count(DISTINCT seq) AS n_tweets, count(*) AS n FROM tok GROUP BY word"""

TOP_WORDS_SQL = _FEED + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM (SELECT word, count(*) AS n FROM tok GROUP BY word)) WHERE rank <= 100"""

TOP_WORDS_BY_LANG_SQL = _FEED + """
SELECT * FROM (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM (SELECT lang, word, count(*) AS n FROM tok GROUP BY lang, word)) WHERE rank <= 10"""

HASHTAG_MENTION_COUNTS_SQL = _FEED + """
SELECT CASE WHEN left(word, 1) = '#' THEN 'hashtag' ELSE 'mention' END AS kind, word, count(*) AS n
FROM tok WHERE length(word) >= 2 AND left(word, 1) IN ('#', '@') GROUP BY word"""

TOP_HASHTAGS_DAILY_SQL = _FEED + """
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM (SELECT day, word, count(*) AS n FROM tok
        WHERE length(word) >= 2 AND left(word, 1) = '#' GROUP BY day, word)) WHERE rank <= 10"""

NEW_WORDS_PER_DAY_SQL = _FEED + """,
dw AS (SELECT DISTINCT day, word FROM tok),
f AS (SELECT word, min(day) AS day FROM dw WHERE word NOT IN (SELECT word FROM word_totals) GROUP BY word)
SELECT d.day, d.n_words, coalesce(f2.n_new, 0) AS n_new
FROM (SELECT day, count(*) AS n_words FROM dw GROUP BY day) d
LEFT JOIN (SELECT day, count(*) AS n_new FROM f GROUP BY day) f2 USING (day)"""

VOCABULARY_GROWTH_SQL = _FEED + """,
days AS (SELECT DISTINCT day FROM t),
f AS (SELECT day, count(*) AS nw FROM (SELECT word, min(day) AS day FROM tok GROUP BY word) GROUP BY day),
k AS (SELECT day, count(*) AS nt FROM tok GROUP BY day)
SELECT day,
       CAST(sum(coalesce(nw, 0)) OVER (ORDER BY day) AS BIGINT) AS n_words_to_date,
       CAST(sum(coalesce(nt, 0)) OVER (ORDER BY day) AS BIGINT) AS n_tokens_to_date
FROM days LEFT JOIN f USING (day) LEFT JOIN k USING (day)"""

UNIQUE_COUNT_HISTOGRAM_SQL = _FEED + """
SELECT n_unique, count(*) AS n_tweets FROM u GROUP BY n_unique"""

MEDIAN_UNIQUE_WORDS_SQL = _FEED + f"""
SELECT count(*) AS n_tweets, {_median('n_unique')} AS median FROM u"""

MEDIAN_UNIQUE_WORDS_PER_DAY_SQL = _FEED + f"""
SELECT day, count(*) AS n_tweets, {_median('n_unique')} AS median,
       min(n_unique) AS min_unique, max(n_unique) AS max_unique FROM u GROUP BY day"""

UNIQUE_WORDS_SUMMARY_BY_LANG_SQL = _FEED + f"""
SELECT lang, count(*) AS n_tweets, CAST(sum(len(w)) AS BIGINT) AS n_tokens, min(n_unique) AS min_unique,
       {_median('n_unique')} AS median_unique, max(n_unique) AS max_unique FROM u GROUP BY lang"""

RUNNING_MEDIAN_UNIQUE_WORDS_SQL = _FEED + f"""
SELECT seq, n_unique, {_running('n_unique')} AS median FROM u"""

WRITE_MEDIANS_SQL = _FEED + f""",
m AS (SELECT seq, {_running('n_unique')} AS median FROM u)
SELECT row_number() OVER (ORDER BY seq) - 1 AS seq,
       CASE WHEN median = floor(median) THEN CAST(CAST(median AS BIGINT) AS VARCHAR)
            ELSE printf('%.1f', median) END AS text FROM m"""

RUNNING_MEDIAN_UNIQUE_WORDS_BY_LANG_SQL = _FEED + f"""
SELECT lang, seq, n_unique, {_running('n_unique', 'PARTITION BY lang')} AS median FROM u"""

RUNNING_MEDIAN_UNIQUE_WORDS_BY_USER_SQL = _FEED + f"""
SELECT user_id, seq, n_unique, {_running('n_unique', 'PARTITION BY user_id')} AS median FROM u"""

RUNNING_MEDIAN_UNIQUE_WORDS_DAILY_SQL = _FEED + f"""
SELECT day, seq, n_unique, {_running('n_unique', 'PARTITION BY day')} AS median FROM u"""

# First deliveries: the smallest seq of each tweet_id.
_FIRSTS = _FEED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY seq) AS rn,
             count(*) OVER (PARTITION BY tweet_id) AS deliveries FROM u),
f AS (SELECT * FROM r WHERE rn = 1)
"""

DEDUPE_TWEETS_SQL = _FIRSTS + """
SELECT seq, tweet_id, user_id, created_at, received_at, lang, text, deliveries FROM f"""

WORD_COUNT_DEDUPED_SQL = _FIRSTS + """
SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM f) GROUP BY word"""

RUNNING_MEDIAN_UNIQUE_DEDUPED_SQL = _FIRSTS + f"""
SELECT seq, tweet_id, n_unique, {_running('n_unique')} AS median FROM f"""

_REASONS = _FEED + r""",
fr AS (SELECT tweet_id, min(seq) AS first_seq FROM a GROUP BY tweet_id),
c AS (SELECT t.*, fr.first_seq FROM t JOIN fr USING (tweet_id)),
rs AS (
  SELECT seq, tweet_id, day, 'null_text' AS reason FROM c WHERE text IS NULL
  UNION ALL SELECT seq, tweet_id, day, 'blank_text' FROM c WHERE text IS NOT NULL AND len(w) = 0
  UNION ALL SELECT seq, tweet_id, day, 'upper_case' FROM c WHERE regexp_matches(text, '[A-Z]')
  UNION ALL SELECT seq, tweet_id, day, 'non_ascii' FROM c WHERE regexp_matches(text, '[^\x00-\x7F]')
  UNION ALL SELECT seq, tweet_id, day, 'control_char' FROM c WHERE regexp_matches(text, '[\x00-\x1F\x7F]')
  UNION ALL SELECT seq, tweet_id, day, 'too_long' FROM c WHERE length(text) > 140
  UNION ALL SELECT seq, tweet_id, day, 'redelivery' FROM c WHERE first_seq < seq)
"""

VALIDATE_TWEETS_SQL = _REASONS + """
SELECT seq, tweet_id, reason FROM rs"""

CONFORMANCE_SUMMARY_SQL = _REASONS + """
SELECT day, reason, count(*) AS n FROM (
  SELECT day, reason FROM rs
  UNION ALL SELECT day, 'ok' FROM c WHERE seq NOT IN (SELECT seq FROM rs))
GROUP BY day, reason"""

MERGE_WORD_TOTALS_SQL = _FEED + """,
b AS (SELECT word, count(*) AS n, max(received_at) AS last_seen FROM tok GROUP BY word)
SELECT coalesce(o.word, b.word) AS word, coalesce(o.n, 0) + coalesce(b.n, 0) AS n,
       coalesce(b.last_seen, o.last_seen) AS last_seen
FROM word_totals o FULL OUTER JOIN b ON o.word = b.word"""

# Distinct non-null points of each series; -0.0 is the same value as 0.0.
_POINTS = """
WITH p AS (SELECT DISTINCT series, seq, value + 0.0 AS value FROM metric_points WHERE value IS NOT NULL)
"""

VALUE_HISTOGRAM_SQL = _POINTS + """
SELECT series, value, count(*) AS n FROM p GROUP BY series, value"""

HISTOGRAM_MEDIAN_SQL = _POINTS + f"""
SELECT series, count(*) AS n, {_median('value')} AS median FROM p GROUP BY series"""

RUNNING_MEDIAN_SQL = _POINTS + f"""
SELECT series, seq, value, {_running('value', 'PARTITION BY series')} AS median FROM p"""

UPDATED_UNIQUE_COUNT_HISTORY_SQL = _FEED + """,
s AS (SELECT n_unique, count(*) AS n FROM u GROUP BY n_unique)
SELECT coalesce(h.n_unique, s.n_unique) AS n_unique, coalesce(h.n_tweets, 0) + coalesce(s.n, 0) AS n_tweets
FROM unique_count_history h FULL OUTER JOIN s ON h.n_unique = s.n_unique"""

FIRST_DELIVERIES_SQL = _FIRSTS + """
SELECT seq, tweet_id, user_id, created_at, received_at, lang, text FROM f"""

FILE_SUMMARY_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM drop_lines),
w AS (SELECT file_path, line_no, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
c AS (SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n_lines FROM l GROUP BY file_path),
s AS (SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE len(w) = 0) AS n_blank,
             CAST(sum(len(w)) AS BIGINT) AS n_tokens,
             CASE WHEN bool_and(suffix(line, chr(13))) THEN true
                  WHEN NOT bool_or(suffix(line, chr(13))) THEN false END AS crlf
      FROM w GROUP BY file_path),
d AS (SELECT file_path, count(DISTINCT word) AS n_words FROM (SELECT file_path, unnest(w) AS word FROM w) GROUP BY file_path),
m AS (SELECT a.file_path, min(b.file_path) AS same_as FROM c a JOIN c b
      ON a.body = b.body AND a.n_lines = b.n_lines AND a.file_path <> b.file_path GROUP BY a.file_path)
SELECT s.file_path, s.n_lines, s.n_blank, s.n_tokens, coalesce(d.n_words, 0) AS n_words, s.crlf, m.same_as
FROM s LEFT JOIN d USING (file_path) LEFT JOIN m USING (file_path)"""

RUNNING_MEDIAN_LAG_SQL = _FEED + f"""
, l AS (SELECT seq, (epoch_us(received_at) - epoch_us(created_at)) / 1000.0 AS lag_ms FROM a WHERE created_at IS NOT NULL)
SELECT seq, lag_ms, {_running("lag_ms")} AS median FROM l"""

CHARACTERISTIC_WORDS_BY_USER_SQL = _FEED + """
, c AS (SELECT user_id, word, count(*) AS n FROM tok GROUP BY ALL),
s AS (SELECT user_id, word, n, n * ln((SELECT count(DISTINCT user_id) FROM c) / count(*) OVER (PARTITION BY word)) AS score,
             count(*) OVER (PARTITION BY word) AS authors FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank
      FROM s WHERE authors > 1)
SELECT user_id, rank, word, n, score FROM r WHERE rank <= 10"""

TRENDING_WORDS_DAILY_SQL = _FEED + """
, w AS (SELECT day, word, count(*) AS n FROM tok GROUP BY ALL),
d AS (SELECT day, sum(n) AS c FROM w GROUP BY day),
f AS (SELECT x.day, x.c, sum(y.c) AS e FROM d x JOIN d y ON y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY ALL),
b AS (SELECT x.day, x.word, x.n, coalesce(sum(y.n), 0) AS n_before FROM w x
      LEFT JOIN w y ON y.word = x.word AND y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY ALL),
s AS (SELECT day, word, n, n_before, 2 * (n * ln(n / (c * (n + n_before) / (c + e)))
        + CASE WHEN n_before > 0 THEN n_before * ln(n_before / (e * (n + n_before) / (c + e))) ELSE 0 END) AS score
      FROM b JOIN f USING (day) WHERE n * e > n_before * c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank FROM s)
SELECT day, rank, word, n, CAST(n_before AS BIGINT) AS n_before, score FROM r WHERE rank <= 10"""

HASHTAG_COMMUNITIES_SQL = _FEED.replace("WITH a", "WITH RECURSIVE a", 1) + """
, h AS (SELECT DISTINCT seq, word FROM tok WHERE length(word) >= 2 AND starts_with(word, '#')),
n AS (SELECT word, count(*) AS n FROM h GROUP BY word),
p AS (SELECT x.word AS a, y.word AS b, count(*) AS n FROM h x JOIN h y ON x.seq = y.seq AND x.word <> y.word GROUP BY ALL),
l AS (SELECT p.a, p.b FROM p JOIN n na ON na.word = p.a JOIN n nb ON nb.word = p.b
      WHERE p.n >= 3 AND p.n >= 0.05 * (na.n + nb.n - p.n)),
reach AS (SELECT a AS tag, a AS other FROM l UNION SELECT reach.tag, l.b FROM reach JOIN l ON l.a = reach.other)
SELECT tag, min(other) AS community, (SELECT n.n FROM n WHERE n.word = tag) AS n_tweets,
       (SELECT count(*) FROM l WHERE l.a = tag) AS n_links
FROM reach GROUP BY tag"""

ROLLING_MEDIANS_SQL = _FEED + """
, p AS (SELECT seq, n_unique, received_at FROM u)
SELECT seq, n_unique, median(n_unique) OVER (ORDER BY seq ROWS 999 PRECEDING) AS median_last_n, median_last_h
FROM p JOIN (SELECT x.seq, median(y.n_unique) AS median_last_h FROM p x JOIN p y
             ON y.seq <= x.seq AND y.received_at > x.received_at - INTERVAL 24 HOUR GROUP BY x.seq) USING (seq)"""

INGESTED_FILES_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w, line FROM drop_lines),
f AS (SELECT file_path, list(line ORDER BY line_no) AS lines, count(*) AS n_lines, CAST(sum(len(w)) AS BIGINT) AS n_tokens
      FROM l GROUP BY file_path),
c AS (SELECT file_path, n_lines, n_tokens, row_number() OVER (PARTITION BY lines ORDER BY file_path) > 1 AS is_copy FROM f),
o AS (SELECT l.* FROM l JOIN c USING (file_path) WHERE NOT is_copy),
n AS (SELECT file_path, count(*) AS n_new FROM (SELECT word, min(file_path) AS file_path
      FROM (SELECT file_path, unnest(w) AS word FROM o) WHERE word NOT IN (SELECT word FROM word_totals) GROUP BY word) GROUP BY file_path),
h AS (SELECT '' AS file_path, n_unique, n_tweets AS n FROM unique_count_history
      UNION ALL SELECT file_path, len(list_distinct(w)), 1 FROM o),
k AS (SELECT c.file_path, n_unique, sum(n) AS n FROM c JOIN h ON h.file_path <= c.file_path GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY file_path ORDER BY n_unique) AS up_to, sum(n) OVER (PARTITION BY file_path) AS total FROM k),
m AS (SELECT file_path, CAST(max(total) AS BIGINT) AS n_messages, (min(n_unique) FILTER (up_to >= (total + 1) // 2)
             + min(n_unique) FILTER (up_to >= total // 2 + 1)) / 2.0 AS median FROM r GROUP BY file_path)
SELECT file_path, is_copy, n_lines, n_tokens, coalesce(n_new, 0) AS n_new, n_messages, median
FROM c LEFT JOIN n USING (file_path) JOIN m USING (file_path)"""
