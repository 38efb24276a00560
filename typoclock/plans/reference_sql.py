"""Reference SQL (DuckDB dialect) for the study's tables, used to test the Spark jobs.

Each constant is a complete query over the views ``tweets``, ``archive_lines``
and ``word_entries``, named for what it computes. They restate the definitions
independently of the Spark code; tests run them in DuckDB and compare.

Dialect notes: DuckDB's regular expressions (RE2) have no look-behind and an
ASCII-only ``\\s``, so white space is spelled out and the retweet marker is
removed with a capture group in two passes. DuckDB's ``levenshtein`` counts
bytes, so the four accented letters of the word lists are mapped to single
ASCII placeholders and any other non-ASCII character of a token to a sentinel
that no word contains, which keeps every distance in code points. The normal
CDF is a power series (DuckDB has no ``erf``); the exact small-sample p-value
comes from a recursive table of subset-sum counts.
"""

# White space as the study splits on it, in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NWS = WS.replace("[", "[^", 1)
NONWORD = r"[^\pL\pN_]"
PUNCT = r"[!-/:-@\[-`{-~]"


def clean_sql(col: str, mode: str = "span") -> str:
    """SQL expression cleaning ``col`` like the study (span or token mode)."""
    rt = f"regexp_replace({col}, '(^|{NONWORD})RT({NONWORD}|$)', '\\1\\2', 'g')"
    rt = f"regexp_replace({rt}, '(^|{NONWORD})RT({NONWORD}|$)', '\\1\\2', 'g')"
    # Unicode lower case as Java and Python do it: capital dotted I becomes i + U+0307.
    low = f"lower(replace({rt}, 'İ', 'i' || chr(775)))"
    if mode == "span":
        tags = f"regexp_replace({low}, '[#@][^\\n]+{WS}', '', 'g')"
    else:
        tags = f"regexp_replace({low}, 'https?://{NWS}*|(^|{NONWORD})[#@]{NWS}+', '\\1', 'g')"
    return f"regexp_replace({tags}, '{PUNCT}', '', 'g')"


SOURCE_DAY = (
    "CASE WHEN regexp_matches(archive_file, '^[0-9]{4}-[0-9]{2}/[0-9]{2}/') "
    "THEN try_cast(substr(archive_file, 1, 7) || '-' || substr(archive_file, 9, 2) AS DATE) END"
)

FLAT_VIEW = f"""
flat AS (
  SELECT id, text, lang, "user".lang AS user_lang, "user".id AS user_id, "user".name AS username,
         "user".verified AS verified, timestamp_ms, "user".time_zone AS time_zone,
         "user".utc_offset AS utc_offset, {SOURCE_DAY} AS source_day, archive_file
  FROM tweets
)"""

MS = "CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+') THEN try_cast(timestamp_ms AS BIGINT) END"

TIMED_VIEW = f"""
timed0 AS (
  SELECT *, make_timestamp(({MS} + utc_offset * 1000) * 1000) AS ts FROM flat WHERE utc_offset IS NOT NULL
),
timed AS (
  SELECT *, CAST(hour(ts) AS INT) AS hour, CAST(minute(ts) AS INT) AS minute, CAST(second(ts) AS INT) AS second,
         CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) < 6 THEN 'night' WHEN hour(ts) < 12 THEN 'morning'
              WHEN hour(ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket
  FROM timed0
)"""

COHORT_VIEW = """
study AS (
  SELECT * FROM timed WHERE lang IN ('en', 'nl') AND user_id IS NOT NULL AND ts IS NOT NULL
),
active AS (
  SELECT source_day, user_id, CAST(count(DISTINCT time_bucket) AS INT) AS time_window_count
  FROM study GROUP BY source_day, user_id HAVING count(DISTINCT time_bucket) >= 2
),
cohort AS (
  SELECT s.id, s.text, s.lang, s.user_lang, s.user_id, s.username, s.verified, s.timestamp_ms, s.time_zone,
         s.utc_offset, s.source_day, s.archive_file, s.ts, s.hour, s.minute, s.second, a.time_window_count,
         s.time_bucket
  FROM study s JOIN active a ON s.source_day = a.source_day AND s.user_id = a.user_id
)"""


def spelling_views(mode: str = "span") -> str:
    return f"""
dict AS (
  SELECT DISTINCT lang, w AS word FROM (SELECT lang, {clean_sql('entry', mode)} AS w FROM word_entries) WHERE w <> ''
),
cclean AS (SELECT *, {clean_sql('text', mode)} AS clean_text FROM cohort),
tokens AS (
  SELECT source_day, id, user_id, lang, time_bucket, CAST(p AS INT) AS position, tok AS token
  FROM (SELECT source_day, id, user_id, lang, time_bucket,
               unnest(list_filter(regexp_split_to_array(clean_text, '{WS}+'), lambda x: x <> '')) AS tok,
               generate_subscripts(list_filter(regexp_split_to_array(clean_text, '{WS}+'), lambda x: x <> ''), 1) AS p
        FROM cclean WHERE clean_text IS NOT NULL)
),
vocab AS (
  SELECT lang, token, count(*) AS occurrences, count(DISTINCT (source_day, id)) AS n_posts
  FROM tokens WHERE length(token) >= 4 GROUP BY lang, token
),
cands AS (
  SELECT v.lang, v.token, d.word,
         CAST(levenshtein(regexp_replace(translate(v.token, 'èéïë', 'ABCD'), '[^\\x00-\\x7F]', 'Z', 'g'),
                          translate(d.word, 'èéïë', 'ABCD')) AS BIGINT) AS edit_distance
  FROM vocab v JOIN dict d
    ON v.lang = d.lang AND substr(v.token, 1, 1) = substr(d.word, 1, 1)
   AND abs(length(v.token) - length(d.word)) <= 1
),
near AS (
  SELECT token AS tweet_word, lang, list_sort(list(DISTINCT word)) AS correct_words, edit_distance
  FROM (SELECT *, min(edit_distance) OVER (PARTITION BY lang, token) AS m FROM cands WHERE edit_distance <= 3)
  WHERE edit_distance = m GROUP BY lang, token, edit_distance
),
counts AS (
  SELECT t.source_day, t.id, count(*) AS num_words, count(*) FILTER (WHERE n.edit_distance > 0) AS num_mistakes
  FROM tokens t JOIN near n ON t.lang = n.lang AND t.token = n.tweet_word
  GROUP BY t.source_day, t.id
),
scores AS (
  SELECT c.id AS tweet_id, c.source_day, c.user_id, c.lang, c.time_bucket, c.ts, c.hour, c.clean_text,
         k.num_words, k.num_mistakes, k.num_mistakes / k.num_words AS mistake_ratio
  FROM cclean c JOIN counts k ON c.source_day = k.source_day AND c.id = k.id
  WHERE c.id IS NOT NULL
),
means AS (
  SELECT source_day, user_id, time_bucket, avg(mistake_ratio) AS avg_mistake_ratio
  FROM scores GROUP BY source_day, user_id, time_bucket
),
pair_names AS (
  SELECT * FROM (VALUES ('morning', 'afternoon', 1), ('morning', 'evening', 2), ('morning', 'night', 3),
                        ('afternoon', 'evening', 4), ('afternoon', 'night', 5), ('evening', 'night', 6))
           AS t(bucket_1, bucket_2, pair_order)
),
pairs AS (
  SELECT p.bucket_1, p.bucket_2, a.source_day, a.user_id, a.avg_mistake_ratio AS avg_1, b.avg_mistake_ratio AS avg_2,
         a.avg_mistake_ratio - b.avg_mistake_ratio AS diff
  FROM pair_names p
  JOIN means a ON a.time_bucket = p.bucket_1
  JOIN means b ON b.time_bucket = p.bucket_2 AND a.source_day = b.source_day AND a.user_id = b.user_id
)"""


def views(mode: str = "span") -> str:
    return "WITH " + ",".join([FLAT_VIEW, TIMED_VIEW, COHORT_VIEW, spelling_views(mode)])


SIGNED_RANK_TAIL = """,
d AS (SELECT bucket_1, bucket_2, CAST(round(diff * 1e9) AS BIGINT) AS d FROM pairs),
mags AS (
  SELECT bucket_1, bucket_2, abs(d) AS mag, count(*) AS t, count(*) FILTER (WHERE d > 0) AS t_pos
  FROM d WHERE d <> 0 GROUP BY ALL
),
ranked AS (
  SELECT *, sum(t) OVER (PARTITION BY bucket_1, bucket_2 ORDER BY mag) - (t - 1) / 2.0 AS rank FROM mags
),
per AS (
  SELECT bucket_1, bucket_2, sum(rank * t_pos) AS w, sum(t * t * t - t) AS ties, max(t) AS max_t
  FROM ranked GROUP BY ALL
),
subsets AS (
  -- Row k: counts of the subsets of {1..k} by element sum, for k up to 50.
  WITH RECURSIVE dp(k, c) AS (
    SELECT 0, [1::HUGEINT]
    UNION ALL
    SELECT k + 1, list_transform(range(0, (k + 1) * (k + 2) // 2 + 1),
             lambda w: coalesce(c[w + 1], 0) + CASE WHEN w >= k + 1 THEN coalesce(c[w - k], 0) ELSE 0 END)
    FROM dp WHERE k < 50
  )
  SELECT * FROM dp
),
cnt AS (
  SELECT bucket_1, bucket_2, count(*) AS n_pairs, count(*) FILTER (WHERE d <> 0) AS n_nonzero FROM d GROUP BY ALL
),
z AS (
  SELECT p.bucket_1, p.bucket_2, p.pair_order, coalesce(c.n_pairs, 0) AS n_pairs, coalesce(c.n_nonzero, 0) AS n,
         r.w, r.max_t,
         greatest(-8.0, least(8.0, (r.w - c.n_nonzero * (c.n_nonzero + 1) / 4.0)
           / sqrt(c.n_nonzero * (c.n_nonzero + 1) * (2 * c.n_nonzero + 1) / 24.0 - r.ties / 48.0))) AS z
  FROM pair_names p LEFT JOIN cnt c USING (bucket_1, bucket_2) LEFT JOIN per r USING (bucket_1, bucket_2)
)
SELECT bucket_1, bucket_2, CAST(n_pairs AS BIGINT) AS n_pairs, CAST(n AS BIGINT) AS n_nonzero,
       CASE WHEN n > 0 THEN CAST(w AS DOUBLE) END AS statistic,
       CASE WHEN n = 0 THEN NULL
            WHEN n <= 50 AND n_pairs = n AND max_t = 1
              THEN (SELECT CAST(list_sum(c[1:CAST(w AS BIGINT) + 1]) AS DOUBLE) / pow(2, n) FROM subsets WHERE k = n)
            ELSE 0.5 + z * exp(-z * z / 2) / sqrt(2 * pi())
              * list_sum(list_transform(range(120),
                  lambda k: pow(2 * z * z, k) * exp(lgamma(k + 1) - lgamma(2 * k + 2)))) END AS p_value
FROM z ORDER BY pair_order"""

SPELLING_STUDY_SQL = views("span") + SIGNED_RANK_TAIL
TOKEN_MODE_STUDY_SQL = views("token") + SIGNED_RANK_TAIL


def _q(body: str, mode: str = "span") -> str:
    return views(mode) + "\n" + body


FLATTEN_TWEETS_SQL = _q("SELECT * FROM flat WHERE source_day BETWEEN DATE '2017-01-01' AND DATE '2017-01-07'")
LANGUAGE_OFFSET_FILTER_SQL = _q("SELECT * FROM flat WHERE lang IN ('en', 'nl') AND utc_offset IS NOT NULL")
LOCAL_TIME_BUCKETS_SQL = _q(
    "SELECT id, user_id, source_day, timestamp_ms, utc_offset, ts, hour, minute, second, time_bucket FROM timed"
)
COHORT_SELECTION_SQL = _q("SELECT * FROM cohort")
USER_DAY_BUCKET_COUNTS_SQL = _q(
    "SELECT source_day, user_id, CAST(count(DISTINCT time_bucket) AS INT) AS n_buckets, count(*) AS n_posts "
    "FROM timed WHERE lang IN ('en', 'nl') AND time_bucket IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"
)
ACTIVITY_BUCKET_HISTOGRAM_SQL = _q(
    "SELECT source_day, n_buckets, count(*) AS n_user_days, sum(n_posts) AS n_posts FROM ("
    "SELECT source_day, user_id, CAST(count(DISTINCT time_bucket) AS INT) AS n_buckets, count(*) AS n_posts "
    "FROM timed WHERE lang IN ('en', 'nl') AND time_bucket IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL) "
    "GROUP BY ALL"
)
COHORT_PROFILE_SQL = _q(
    "SELECT source_day, lang, time_bucket, count(*) AS n_posts, count(DISTINCT user_id) AS n_users "
    "FROM cohort GROUP BY ALL"
)
LANGUAGE_TAG_CONSISTENCY_SQL = _q(
    "SELECT lang, user_lang, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM flat "
    "WHERE id IS NOT NULL GROUP BY ALL"
)
LATE_POST_REPORT_SQL = _q(
    f"SELECT source_day, CAST(date_diff('day', CAST(make_timestamp(({MS}) * 1000) AS DATE), source_day) AS INT) "
    f"AS days_late, count(*) AS n_rows FROM flat WHERE ({MS}) IS NOT NULL GROUP BY ALL"
)
INVALID_RECORD_QUARANTINE_SQL = f"""
SELECT id, archive_file, reasons FROM (
  SELECT id, archive_file, list_filter([
    CASE WHEN ({MS}) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN id IS NULL THEN 'no_id' END,
    CASE WHEN lang IS NULL THEN 'no_lang' END,
    CASE WHEN text IS NULL THEN 'no_text' END,
    CASE WHEN "user" IS NULL THEN 'no_user' END,
    CASE WHEN "user" IS NOT NULL AND "user".id IS NULL THEN 'no_user_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM tweets)
WHERE len(reasons) > 0"""
REPEATED_POST_REPORT_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT archive_file) AS n_files,
       count(DISTINCT {SOURCE_DAY}) AS n_days,
       count(DISTINCT {{'t': text, 'l': lang, 'ms': timestamp_ms, 'u': "user"}}) = 1 AS identical
FROM tweets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

_LINE_KIND = f"""
lines AS (
  SELECT archive_file, line_no, line, {SOURCE_DAY} AS source_day,
         CASE WHEN regexp_full_match(line, '{WS}*') THEN 'blank'
              WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
              WHEN list_contains(json_keys(line), 'delete') THEN 'delete'
              WHEN list_contains(json_keys(line), 'limit') THEN 'limit'
              WHEN json_type(line, '$.id') IS NOT NULL AND json_type(line, '$.id') <> 'NULL' THEN 'post'
              ELSE 'other' END AS kind
  FROM archive_lines
)"""
MALFORMED_LINE_REPORT_SQL = "WITH " + _LINE_KIND + """
SELECT source_day, count(*) AS n_lines,
  count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
  count(*) FILTER (WHERE kind = 'delete') AS n_delete, count(*) FILTER (WHERE kind = 'limit') AS n_limit,
  count(*) FILTER (WHERE kind = 'post') AS n_post, count(*) FILTER (WHERE kind = 'other') AS n_other
FROM lines GROUP BY source_day"""


def _typed(path: str, duck_types: str, cast: str) -> str:
    return (
        f"CASE WHEN kind NOT IN ('blank', 'malformed') AND json_type(line, '{path}') IN ({duck_types}) "
        f"THEN {cast} END"
    )


ARCHIVE_INGEST_SQL = "WITH " + _LINE_KIND + f"""
SELECT archive_file, line_no, source_day,
  {_typed('$.id', "'UBIGINT', 'BIGINT'", "CAST(json_extract(line, '$.id') AS BIGINT)")} AS id,
  {_typed('$.text', "'VARCHAR'", "json_extract_string(line, '$.text')")} AS text,
  {_typed('$.lang', "'VARCHAR'", "json_extract_string(line, '$.lang')")} AS lang,
  {_typed('$.timestamp_ms', "'VARCHAR'", "json_extract_string(line, '$.timestamp_ms')")} AS timestamp_ms,
  {_typed('$.user.id', "'UBIGINT', 'BIGINT'", "CAST(json_extract(line, '$.user.id') AS BIGINT)")} AS user_id,
  {_typed('$.user.lang', "'VARCHAR'", "json_extract_string(line, '$.user.lang')")} AS user_lang,
  {_typed('$.user.name', "'VARCHAR'", "json_extract_string(line, '$.user.name')")} AS username,
  {_typed('$.user.verified', "'BOOLEAN'", "CAST(json_extract(line, '$.user.verified') AS BOOLEAN)")} AS verified,
  {_typed('$.user.time_zone', "'VARCHAR'", "json_extract_string(line, '$.user.time_zone')")} AS time_zone,
  {_typed('$.user.utc_offset', "'UBIGINT', 'BIGINT'", "CAST(json_extract(line, '$.user.utc_offset') AS BIGINT)")}
    AS utc_offset
FROM lines WHERE kind <> 'blank'"""

CLEAN_TEXT_SPAN_SQL = f"SELECT id, archive_file, text, {clean_sql('text', 'span')} AS clean_text FROM tweets"
CLEAN_TEXT_TOKEN_SQL = f"SELECT id, archive_file, text, {clean_sql('text', 'token')} AS clean_text FROM tweets"
DICTIONARY_BUILD_SQL = _q("SELECT lang, word FROM dict")
TOKENIZE_POSTS_SQL = _q("SELECT * FROM tokens")
TOKEN_VOCABULARY_SQL = _q("SELECT * FROM vocab")
FUZZY_CANDIDATES_SQL = _q("SELECT lang, token, word, edit_distance FROM cands WHERE edit_distance <= 3")
NEAREST_SPELLINGS_SQL = _q("SELECT * FROM near")
POST_SCORES_SQL = _q("SELECT * FROM scores")
DAILY_SPELLINGS_SQL = _q(
    "SELECT t.source_day, n.tweet_word, n.lang, n.correct_words, n.edit_distance FROM near n JOIN "
    "(SELECT DISTINCT source_day, lang, token FROM tokens) t ON t.lang = n.lang AND t.token = n.tweet_word"
)
UNCHECKED_TOKENS_SQL = _q(
    "SELECT v.lang, v.token, v.occurrences FROM vocab v ANTI JOIN near n ON v.lang = n.lang AND v.token = n.tweet_word"
)
DICTIONARY_COVERAGE_SQL = _q("""
SELECT t.source_day, t.lang, count(*) AS n_tokens,
  count(*) FILTER (WHERE length(t.token) < 4) AS n_short,
  count(*) FILTER (WHERE length(t.token) >= 4 AND n.edit_distance = 0) AS n_exact,
  count(*) FILTER (WHERE length(t.token) >= 4 AND n.edit_distance > 0) AS n_misspelt,
  count(*) FILTER (WHERE length(t.token) >= 4 AND n.edit_distance IS NULL) AS n_unchecked
FROM tokens t LEFT JOIN near n ON t.lang = n.lang AND t.token = n.tweet_word GROUP BY ALL""")
FREQUENT_MISSPELLINGS_SQL = _q("""
SELECT lang, CAST(rank AS INT) AS rank, tweet_word, occurrences, correct_words, edit_distance FROM (
  SELECT n.lang, n.tweet_word, v.occurrences, n.correct_words, n.edit_distance,
         row_number() OVER (PARTITION BY n.lang ORDER BY v.occurrences DESC, n.tweet_word) AS rank
  FROM near n JOIN vocab v ON v.lang = n.lang AND v.token = n.tweet_word WHERE n.edit_distance > 0)
WHERE rank <= 20""")
USER_BUCKET_MEANS_SQL = _q("SELECT * FROM means")
BUCKET_SUMMARY_SQL = _q(
    "SELECT source_day, time_bucket, count(*) AS n_users, avg(avg_mistake_ratio) AS mean_avg_ratio FROM means "
    "GROUP BY ALL"
)
BUCKET_OVERALL_MEANS_SQL = _q(
    "SELECT time_bucket, count(*) AS n_user_days, avg(avg_mistake_ratio) AS mean_avg_ratio FROM means GROUP BY ALL"
)
USER_BUCKET_WIDE_SQL = _q("""
SELECT source_day, user_id,
  max(avg_mistake_ratio) FILTER (WHERE time_bucket = 'morning') AS avg_mistake_ratio_morning,
  max(avg_mistake_ratio) FILTER (WHERE time_bucket = 'afternoon') AS avg_mistake_ratio_afternoon,
  max(avg_mistake_ratio) FILTER (WHERE time_bucket = 'evening') AS avg_mistake_ratio_evening,
  max(avg_mistake_ratio) FILTER (WHERE time_bucket = 'night') AS avg_mistake_ratio_night
FROM means GROUP BY ALL""")
LANGUAGE_BUCKET_MEANS_SQL = _q("""
SELECT source_day, lang, time_bucket, count(*) AS n_users, avg(m) AS mean_avg_ratio FROM (
  SELECT source_day, user_id, lang, time_bucket, avg(mistake_ratio) AS m FROM scores GROUP BY ALL)
GROUP BY ALL""")
HOURLY_MISTAKE_PROFILE_SQL = _q("""
SELECT lang, hour, count(*) AS n_posts, count(DISTINCT user_id) AS n_users, avg(mistake_ratio) AS mean_ratio,
       sum(num_mistakes) / sum(num_words) AS mistakes_per_word
FROM scores GROUP BY ALL""")
PAIRED_DIFFERENCES_SQL = _q("SELECT * FROM pairs")
PAIR_SIGN_COUNTS_SQL = _q("""
SELECT p.bucket_1, p.bucket_2, count(d.diff) AS n_pairs,
  count(*) FILTER (WHERE round(d.diff * 1e9) > 0) AS n_positive,
  count(*) FILTER (WHERE round(d.diff * 1e9) < 0) AS n_negative,
  count(*) FILTER (WHERE round(d.diff * 1e9) = 0) AS n_zero
FROM pair_names p LEFT JOIN pairs d USING (bucket_1, bucket_2) GROUP BY p.bucket_1, p.bucket_2""")
STAGE_COUNTS_SQL = _q("""
SELECT f.source_day, f.prefilter, coalesce(c.n, 0) AS postfilter, coalesce(s.n, 0) AS processed
FROM (SELECT source_day, count(*) AS prefilter FROM flat GROUP BY ALL) f
LEFT JOIN (SELECT source_day, count(*) AS n FROM cohort GROUP BY ALL) c USING (source_day)
LEFT JOIN (SELECT source_day, count(*) AS n FROM scores GROUP BY ALL) s USING (source_day)""")
USER_DAY_PROFILE_SQL = _q("""
SELECT c.source_day, c.user_id, c.n_posts, c.n_buckets, coalesce(s.n_scored, 0) AS n_scored,
       CAST(coalesce(s.n_scored_buckets, 0) AS INT) AS n_scored_buckets, s.mean_ratio
FROM (SELECT source_day, user_id, count(*) AS n_posts, max(time_window_count) AS n_buckets FROM cohort GROUP BY ALL) c
LEFT JOIN (SELECT source_day, user_id, count(*) AS n_scored, count(DISTINCT time_bucket) AS n_scored_buckets,
                  avg(mistake_ratio) AS mean_ratio FROM scores GROUP BY ALL) s USING (source_day, user_id)""")


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "flatten_tweets": FLATTEN_TWEETS_SQL,
        "language_tag_consistency": LANGUAGE_TAG_CONSISTENCY_SQL,
        "late_post_report": LATE_POST_REPORT_SQL,
        "invalid_record_quarantine": INVALID_RECORD_QUARANTINE_SQL,
        "repeated_post_report": REPEATED_POST_REPORT_SQL,
        "malformed_line_report": MALFORMED_LINE_REPORT_SQL,
        "archive_ingest": ARCHIVE_INGEST_SQL,
        "clean_text_span": CLEAN_TEXT_SPAN_SQL,
        "clean_text_token": CLEAN_TEXT_TOKEN_SQL,
        "dictionary_build": DICTIONARY_BUILD_SQL,
        "tokenize_posts": TOKENIZE_POSTS_SQL,
        "token_vocabulary": TOKEN_VOCABULARY_SQL,
        "unchecked_tokens": UNCHECKED_TOKENS_SQL,
        "user_bucket_means": USER_BUCKET_MEANS_SQL,
        "bucket_summary": BUCKET_SUMMARY_SQL,
        "bucket_overall_means": BUCKET_OVERALL_MEANS_SQL,
        "user_bucket_wide": USER_BUCKET_WIDE_SQL,
        "language_bucket_means": LANGUAGE_BUCKET_MEANS_SQL,
        "hourly_mistake_profile": HOURLY_MISTAKE_PROFILE_SQL,
        "paired_differences": PAIRED_DIFFERENCES_SQL,
        "pair_sign_counts": PAIR_SIGN_COUNTS_SQL,
        "signed_rank_test": SPELLING_STUDY_SQL,
        "spelling_study": SPELLING_STUDY_SQL,
        "bucket_comparison": SPELLING_STUDY_SQL,
        "token_mode_study": TOKEN_MODE_STUDY_SQL,
        "stage_counts": STAGE_COUNTS_SQL,
        "user_day_profile": USER_DAY_PROFILE_SQL,
        "stored_scores_readback": POST_SCORES_SQL,
        "study_resume": POST_SCORES_SQL,
    }
