"""DuckDB SQL that states what the jobs compute, over the same tables as views.

Each constant is an independent statement of one job's result, written
directly from the definitions (tokens, totals, tf, idf, scores, ranks, gate)
rather than from the Spark code.  Tests run the Spark job and the statement
over the same tables and compare the rows as multisets.

Views expected: ``comments``, ``wide_comments``, ``stop_words``,
``tweet_lines``, ``message_log``, ``model_totals``, ``model_index``.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments


def _tokens(text: str) -> str:
    """Training tokens of a text expression; needs ``stop_list`` in scope."""
    return (
        f"list_filter(regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9_]+'), "
        "lambda w: NOT list_contains(stop_list.sw, w))"
    )


def _clean(text: str) -> str:
    """Delete everything but printable ASCII and ASCII white space."""
    return f"regexp_replace(coalesce({text}, ''), '[^\\x20-\\x7E\\t\\n\\x0B\\f\\r]', '', 'g')"


def _words(text: str) -> str:
    """Sorted distinct scoring words of a message text expression."""
    return f"list_sort(list_distinct({_tokens(_clean(text))}))"


STOP_LIST = "stop_list AS (SELECT list(word) AS sw FROM stop_words)"

FITTED_MODEL = f"""
{STOP_LIST},
corpus AS (
  SELECT c.subreddit AS topic, {_tokens('c.body')} AS tokens
  FROM comments c, stop_list WHERE c.subreddit IS NOT NULL),
totals AS (SELECT topic, CAST(sum(len(tokens)) AS BIGINT) AS total FROM corpus GROUP BY topic),
counts AS (
  SELECT word, topic, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT topic, unnest(tokens) AS word FROM corpus) GROUP BY word, topic),
postings AS (
  SELECT c.word, c.topic, c.n, t.total, c.n / t.total AS tf,
         CAST(count(*) OVER (PARTITION BY c.word) AS BIGINT) AS df,
         ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY c.word)) AS idf
  FROM counts c JOIN totals t USING (topic))
"""

STORED_MODEL = f"""
{STOP_LIST},
totals AS (SELECT subreddit AS topic, word_count AS total FROM model_totals),
entries AS (
  SELECT word, unnest(map_entries(CAST(counts::JSON AS MAP(VARCHAR, DOUBLE)))) AS e FROM model_index),
postings AS (
  SELECT x.word, x.e.key AS topic, x.e.value AS tf,
         CAST(count(*) OVER (PARTITION BY x.word) AS BIGINT) AS df,
         ln((SELECT count(*) FROM model_totals) / count(*) OVER (PARTITION BY x.word)) AS idf,
         t.total
  FROM entries x LEFT JOIN totals t ON t.topic = x.e.key)
"""

LOG_MESSAGES = f"""
raw AS (SELECT shard, seq, try(decode(payload)) AS s FROM message_log),
msgs AS (
  SELECT shard, seq, s,
         coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid
  FROM raw),
msg_text AS (
  SELECT shard, seq, valid,
         CASE WHEN valid AND json_type(s, '$.text') = 'VARCHAR'
              THEN json_extract_string(s, '$.text') ELSE '' END AS text
  FROM msgs),
msg_words AS (SELECT shard, seq, valid, {_words('text')} AS words FROM msg_text, stop_list)
"""


def _scored(weight: str) -> str:
    return f"""
cand AS (
  SELECT m.shard, m.seq, p.topic, sum({weight}) AS score, max(p.total) AS total
  FROM (SELECT shard, seq, unnest(words) AS word FROM msg_words WHERE valid) m
  JOIN postings p USING (word)
  GROUP BY m.shard, m.seq, p.topic),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard, seq ORDER BY round(score, 12) DESC, topic) AS rank
  FROM cand)
"""


def _labels(gate: str) -> str:
    return f"""
best AS (
  SELECT shard, seq, min(rank) FILTER (WHERE total > {gate}) AS best_rank
  FROM ranked WHERE rank <= 10 GROUP BY shard, seq),
labels AS (
  SELECT w.shard, w.seq, r.topic, r.score,
         CASE WHEN NOT w.valid THEN 'invalid'
              WHEN len(w.words) = 0 THEN 'no_tokens'
              WHEN b.shard IS NULL THEN 'no_candidates'
              WHEN b.best_rank IS NULL THEN 'below_threshold'
              ELSE 'matched' END AS status
  FROM msg_words w
  LEFT JOIN best b ON b.shard = w.shard AND b.seq = w.seq
  LEFT JOIN ranked r ON r.shard = b.shard AND r.seq = b.seq AND r.rank = b.best_rank)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


TFIDF = "p.tf * p.idf"
MEDIAN_TOTAL = "(SELECT quantile_cont(total, 0.5) FROM totals)"

ZERO_FILLED = """
topic_counts AS (
  SELECT t.topic, CAST(count(l.topic) AS BIGINT) AS n_messages
  FROM totals t LEFT JOIN labels l ON l.topic = t.topic AND l.status = 'matched'
  GROUP BY t.topic),
ranked_topics AS (
  SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, topic) AS INTEGER) AS rank, topic, n_messages
  FROM topic_counts)
"""

LINES = """
trimmed AS (
  SELECT file_name, line_no,
         trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value
  FROM tweet_lines),
outcomes AS (
  SELECT file_name, line_no, value,
         CASE WHEN value = '' THEN 'blank'
              WHEN NOT json_valid(value) THEN 'bad_json'
              WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(value, '$.text') IS NULL THEN 'no_text'
              WHEN json_type(value, '$.text') <> 'VARCHAR' THEN 'text_not_string'
              WHEN json_type(value, '$.lang') IS NULL THEN 'no_lang'
              WHEN json_type(value, '$.lang') = 'VARCHAR' AND json_extract_string(value, '$.lang') = 'en'
                   THEN 'accepted'
              ELSE 'not_en' END AS outcome
  FROM trimmed)
"""

# Base-36 digits in order; 36 leaves remainder 1 when divided by 5, so a
# base-36 number is divisible by 5 exactly when its digit sum is.
BASE36_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"
HELD_OUT = (
    "list_sum(list_transform(string_split(id, ''), "
    f"lambda ch: strpos('{BASE36_DIGITS}', lower(ch)) - 1)) % 5 = 0"
)

# ---------------------------------------------------------------- statements

DOCUMENT_TOKENS_SQL = _with(STOP_LIST) + f"SELECT id, {_tokens('body')} AS tokens FROM comments, stop_list"

TOKEN_COUNT_SQL = (
    _with(STOP_LIST) + f"SELECT id, CAST(len({_tokens('body')}) AS BIGINT) AS n_tokens FROM comments, stop_list"
)

DOCUMENT_TERM_COUNTS_SQL = _with(STOP_LIST) + f"""
SELECT id, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, unnest({_tokens('body')}) AS word FROM comments, stop_list)
GROUP BY id, word"""

MESSAGE_CLEAN_TEXT_SQL = _with(STOP_LIST, LOG_MESSAGES) + f"""
SELECT shard, seq, {_clean('text')} AS clean_text FROM msg_text WHERE valid"""

MESSAGE_WORDS_SQL = _with(STOP_LIST, LOG_MESSAGES) + "SELECT shard, seq, words FROM msg_words WHERE valid"

CORPUS_PROJECT_SQL = """
SELECT id, subreddit AS topic, coalesce(body, '') AS text FROM comments WHERE subreddit IS NOT NULL"""

CORPUS_SCAN_SQL = """
SELECT id, parent_id, link_id, subreddit_id, author, author_flair_css_class, author_flair_text,
       distinguished, created_utc, retrieved_on, score, gilded, controversiality, edited, stickied,
       body, subreddit
FROM comments"""

CORPUS_VALIDATION_SQL = _with(STOP_LIST) + f"""
SELECT 'null_subreddit' AS issue, CAST(count(*) FILTER (WHERE subreddit IS NULL) AS BIGINT) AS n_rows FROM comments
UNION ALL SELECT 'null_body', count(*) FILTER (WHERE body IS NULL) FROM comments
UNION ALL SELECT 'empty_body', count(*) FILTER (WHERE body = '') FROM comments
UNION ALL SELECT 'deleted_body', count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) FROM comments
UNION ALL SELECT 'no_tokens', count(*) FILTER (WHERE subreddit IS NOT NULL AND len({_tokens('body')}) = 0)
          FROM comments, stop_list
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comments)) FROM comments
UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT id) FROM comments"""

TOPIC_TOTALS_SQL = _with(FITTED_MODEL) + "SELECT topic, total FROM totals"

WORD_TOPIC_COUNTS_SQL = _with(FITTED_MODEL) + "SELECT word, topic, n FROM counts"

TERM_FREQUENCY_SQL = _with(FITTED_MODEL) + "SELECT word, topic, n, total, tf FROM postings"

TOPIC_COUNT_SQL = "SELECT CAST(count(DISTINCT subreddit) AS BIGINT) AS n_topics FROM comments"

WORD_TOPIC_FREQUENCY_SQL = _with(FITTED_MODEL) + "SELECT word, CAST(count(*) AS BIGINT) AS df FROM counts GROUP BY word"

INVERSE_TOPIC_FREQUENCY_SQL = _with(FITTED_MODEL) + "SELECT DISTINCT word, df, idf FROM postings"

FITTED_POSTINGS_SQL = _with(FITTED_MODEL) + "SELECT word, topic, n, total, tf, df, idf FROM postings"

STORED_TOTALS_SQL = _with(FITTED_MODEL) + "SELECT topic AS subreddit, total AS word_count FROM totals"

TOPIC_TOP_TERMS_SQL = _with(FITTED_MODEL) + """
SELECT topic, rank, word, tf FROM (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY tf DESC, word) AS INTEGER) AS rank, word, tf
  FROM postings WHERE total > 0)
WHERE rank <= 10"""

STORED_INDEX_DECODE_SQL = _with(STORED_MODEL) + "SELECT word, topic, tf FROM postings"

STORED_MODEL_CHECK_SQL = _with(STORED_MODEL) + """
SELECT p.topic, 'not_in_totals' AS issue, CAST(count(*) AS BIGINT) AS n_words
FROM postings p WHERE p.topic NOT IN (SELECT subreddit FROM model_totals) GROUP BY p.topic
UNION ALL
SELECT subreddit, 'no_postings', CAST(0 AS BIGINT) FROM model_totals
WHERE subreddit NOT IN (SELECT topic FROM postings)"""

TOPIC_CATALOG_SQL = """
SELECT subreddit AS topic, word_count AS total, word_count > 0 AS eligible FROM model_totals"""

INDEX_LOOKUP_SQL = _with(STORED_MODEL, LOG_MESSAGES) + """
SELECT p.word, p.topic, p.tf FROM postings p
WHERE p.word IN (SELECT unnest(words) FROM msg_words WHERE valid)"""

CLASSIFY_MESSAGES_SQL = (
    _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"))
    + "SELECT shard, seq, topic, score, status FROM labels"
)

_WIDE_MODEL = FITTED_MODEL.replace("FROM comments c", "FROM wide_comments c")

TOPIC_SCALE_CLASSIFY_SQL = _with(
    _WIDE_MODEL,
    LOG_MESSAGES,
    _scored(TFIDF),
    _labels("0"),
    "word_df AS (SELECT word, count(*) AS df FROM counts GROUP BY word)",
    """met AS (
  SELECT shard, seq, CAST(sum(df) AS BIGINT) AS n_postings
  FROM (SELECT shard, seq, unnest(words) AS word FROM msg_words WHERE valid) JOIN word_df USING (word)
  GROUP BY shard, seq)""",
) + """
SELECT shard, seq, topic, score, status, coalesce(n_postings, 0) AS n_postings
FROM labels LEFT JOIN met USING (shard, seq)"""

CLASSIFY_TF_WEIGHTING_SQL = (
    _with(FITTED_MODEL, LOG_MESSAGES, _scored("p.tf"), _labels("0"))
    + "SELECT shard, seq, topic, score, status FROM labels"
)

CLASSIFY_WITH_SIZE_GATE_SQL = (
    _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels(MEDIAN_TOTAL))
    + "SELECT shard, seq, topic, score, status FROM labels"
)

CLASSIFY_STORED_MODEL_SQL = (
    _with(STORED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"))
    + "SELECT shard, seq, topic, score, status FROM labels"
)

BEST_TOPIC_SQL = _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF)) + """
SELECT w.shard, w.seq, r.topic, r.score
FROM msg_words w LEFT JOIN ranked r ON r.shard = w.shard AND r.seq = w.seq AND r.rank = 1
WHERE w.valid"""

TFIDF_SCORES_SQL = _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF)) + "SELECT shard, seq, topic, score FROM cand"

TF_SCORES_SQL = _with(FITTED_MODEL, LOG_MESSAGES, _scored("p.tf")) + "SELECT shard, seq, topic, score FROM cand"

TOP_K_CANDIDATES_SQL = _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF)) + """
SELECT shard, seq, CAST(rank AS INTEGER) AS rank, topic, score, total FROM ranked WHERE rank <= 10"""

MESSAGE_POSTINGS_SQL = _with(FITTED_MODEL, LOG_MESSAGES) + """
SELECT m.shard, m.seq, m.word, p.topic, p.tf, p.idf
FROM (SELECT shard, seq, unnest(words) AS word FROM msg_words WHERE valid) m JOIN postings p USING (word)"""

MATCH_STATUS_COUNTS_SQL = _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0")) + """
SELECT s.status, CAST(count(l.status) AS BIGINT) AS n_records
FROM (VALUES ('invalid'), ('no_tokens'), ('no_candidates'), ('matched'), ('below_threshold')) s(status)
LEFT JOIN labels l ON l.status = s.status GROUP BY s.status"""

_COUNTS = _with(FITTED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"), ZERO_FILLED)
_STORED_COUNTS = _with(STORED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"), ZERO_FILLED)

ZERO_FILLED_COUNTS_SQL = _COUNTS + "SELECT topic, n_messages FROM topic_counts"

STORED_MODEL_COUNTS_SQL = _STORED_COUNTS + "SELECT topic, n_messages FROM topic_counts"

LEADERBOARD_SQL = _COUNTS + "SELECT rank, topic, n_messages FROM ranked_topics WHERE rank <= 10"

LEADERBOARD_WITHOUT_LEADER_SQL = (
    _COUNTS + "SELECT rank, topic, n_messages FROM ranked_topics WHERE rank BETWEEN 2 AND 10"
)

LEADERBOARD_TOPICS_SQL = _COUNTS + "SELECT topic, n_messages FROM ranked_topics WHERE rank <= 10"

RANKED_FEED_SQL = _COUNTS + "SELECT rank, topic, n_messages FROM ranked_topics"

TRAINED_TOPIC_COUNTS_SQL = _COUNTS + "SELECT topic, total, n_messages FROM totals JOIN topic_counts USING (topic)"

LIVE_DASHBOARD_SQL = _STORED_COUNTS + "SELECT rank, topic, n_messages FROM ranked_topics WHERE rank BETWEEN 2 AND 10"

HOURLY_TRENDS_SQL = _with(STORED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"), """
hours AS (
  SELECT date_trunc('hour', m.logged_at) AS hour, l.topic, CAST(count(*) AS BIGINT) AS n
  FROM labels l JOIN message_log m USING (shard, seq) WHERE l.status = 'matched' GROUP BY ALL)""") + """
SELECT h.hour, h.topic, h.n AS n_messages, h.n - coalesce(b.n, 0) AS change,
       CAST(row_number() OVER (PARTITION BY h.hour ORDER BY h.n DESC, h.topic) AS INTEGER) AS rank
FROM hours h LEFT JOIN hours b ON b.topic = h.topic AND b.hour = h.hour - INTERVAL 1 HOUR"""

UPDATED_MODEL_SQL = (
    _with(FITTED_MODEL.replace("totals AS", "new_totals AS").replace("counts AS", "new_counts AS").split("postings AS")[0])
    + """,
entries AS (SELECT word, unnest(map_entries(CAST(counts::JSON AS MAP(VARCHAR, DOUBLE)))) AS e FROM model_index),
totals AS (
  SELECT topic, CAST(sum(total) AS BIGINT) AS total
  FROM (FROM new_totals UNION ALL SELECT subreddit, word_count FROM model_totals) GROUP BY topic),
counts AS (
  SELECT word, topic, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT word, topic, n FROM new_counts
        UNION ALL SELECT x.word, x.e.key, floor(x.e.value * t.word_count + 0.5)
        FROM entries x JOIN model_totals t ON t.subreddit = x.e.key)
  GROUP BY word, topic HAVING sum(n) > 0)
SELECT word, topic, n, total, n / total AS tf, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS df,
       ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY word)) AS idf
FROM counts JOIN totals USING (topic)"""
)

MESSAGE_SCAN_SQL = _with(LINES) + "SELECT file_name, line_no, value FROM trimmed"

MESSAGE_DECODE_SQL = _with(LINES) + """
SELECT file_name, line_no, is_object,
       CASE WHEN is_object AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS id,
       CASE WHEN is_object AND json_type(value, '$.text') = 'VARCHAR'
            THEN json_extract_string(value, '$.text') END AS text,
       CASE WHEN is_object AND json_type(value, '$.lang') = 'VARCHAR'
            THEN json_extract_string(value, '$.lang') END AS lang
FROM (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
      FROM trimmed)"""

MESSAGE_STREAM_DECODE_SQL = """
WITH raw AS (SELECT shard, seq, logged_at, try(decode(payload)) AS s FROM message_log),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_object FROM raw)
SELECT shard, seq, logged_at, is_object,
       CASE WHEN is_object AND json_type(s, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END AS id,
       CASE WHEN is_object AND json_type(s, '$.text') = 'VARCHAR' THEN json_extract_string(s, '$.text') END AS text,
       CASE WHEN is_object AND json_type(s, '$.lang') = 'VARCHAR' THEN json_extract_string(s, '$.lang') END AS lang
FROM obj"""

ACCEPTED_LINES_SQL = _with(LINES) + "SELECT file_name, line_no, value FROM outcomes WHERE outcome = 'accepted'"

ACCEPTED_VALUES_SQL = _with(LINES) + "SELECT value FROM outcomes WHERE outcome = 'accepted'"

REJECTED_LINES_SQL = (
    _with(LINES) + "SELECT file_name, line_no, outcome AS reason FROM outcomes WHERE outcome <> 'accepted'"
)

LINE_OUTCOME_COUNTS_SQL = _with(LINES) + """
SELECT o.outcome, CAST(count(x.outcome) AS BIGINT) AS n_lines
FROM (VALUES ('accepted'), ('blank'), ('bad_json'), ('not_object'), ('no_text'),
             ('text_not_string'), ('no_lang'), ('not_en')) o(outcome)
LEFT JOIN outcomes x ON x.outcome = o.outcome GROUP BY o.outcome"""

_LINE_LABELS = _with(
    FITTED_MODEL,
    LINES,
    f"""
msg_words AS (
  SELECT file_name AS shard, line_no AS seq, true AS valid,
         {_words("json_extract_string(value, '$.text')")} AS words
  FROM outcomes, stop_list WHERE outcome = 'accepted')""",
    _scored(TFIDF),
    _labels("0"),
    ZERO_FILLED,
)

CLASSIFY_INGESTED_LINES_SQL = (
    _LINE_LABELS + "SELECT shard AS file_name, seq AS line_no, topic, score, status FROM labels"
)

REPLAY_COUNTS_SQL = _LINE_LABELS + "SELECT topic, n_messages FROM topic_counts"

_HOLDOUT_LABELS = f"""WITH {STOP_LIST},
corpus AS (
  SELECT c.subreddit AS topic, {_tokens('c.body')} AS tokens
  FROM comments c, stop_list WHERE c.subreddit IS NOT NULL AND NOT ({HELD_OUT})),
totals AS (SELECT topic, CAST(sum(len(tokens)) AS BIGINT) AS total FROM corpus GROUP BY topic),
counts AS (
  SELECT word, topic, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT topic, unnest(tokens) AS word FROM corpus) GROUP BY word, topic),
postings AS (
  SELECT c.word, c.topic, c.n, t.total, c.n / t.total AS tf,
         ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY c.word)) AS idf
  FROM counts c JOIN totals t USING (topic)),
held AS (
  SELECT row_number() OVER () AS seq, 0 AS shard, id, subreddit, true AS valid, {_words('body')} AS words
  FROM comments, stop_list WHERE subreddit IS NOT NULL AND {HELD_OUT}),
msg_words AS (SELECT shard, seq, valid, words FROM held),
{_scored(TFIDF).strip().rstrip(',')},
{_labels("0").strip().rstrip(',')}
"""

CLASSIFY_COMMENTS_HOLDOUT_SQL = _HOLDOUT_LABELS + """
SELECT h.id, h.subreddit, l.topic, l.score, l.status
FROM held h JOIN labels l ON l.shard = h.shard AND l.seq = h.seq"""

HOLDOUT_ACCURACY_SQL = _HOLDOUT_LABELS + """
SELECT h.subreddit AS topic, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE l.status = 'matched') AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE l.topic = h.subreddit) AS BIGINT) AS n_correct
FROM held h JOIN labels l ON l.shard = h.shard AND l.seq = h.seq
GROUP BY h.subreddit"""

TUNE_LABEL_RULE_SQL = _HOLDOUT_LABELS + """,
settings AS (FROM (VALUES (1), (10), (100)) a(top_k), (VALUES (0), (100), (1000), (10000)) b(min_total)),
firsts AS (
  SELECT top_k, min_total, seq, arg_min(topic, rank) AS topic
  FROM ranked, settings WHERE rank <= top_k AND total > min_total GROUP BY ALL),
results AS (
  SELECT s.top_k, CAST(s.min_total AS BIGINT) AS min_total, CAST(count(h.seq) AS BIGINT) AS n_rows,
         CAST(count(f.topic) AS BIGINT) AS n_matched,
         CAST(count(*) FILTER (WHERE f.topic = h.subreddit) AS BIGINT) AS n_correct
  FROM settings s LEFT JOIN held h ON true
  LEFT JOIN firsts f ON f.top_k = s.top_k AND f.min_total = s.min_total AND f.seq = h.seq
  GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY n_correct DESC, top_k, min_total) = 1 AS best FROM results"""

USER_INTERESTS_SQL = _with(STORED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"), """
found AS (
  SELECT TRY_CAST(try(json_extract_string(s, '$.user.id')) AS BIGINT) AS user_id, topic
  FROM labels JOIN msgs USING (shard, seq)
  WHERE status = 'matched' AND try(json_type(s, '$.user.id')) IN ('BIGINT', 'UBIGINT'))""") + """
SELECT user_id, topic, CAST(count(*) AS BIGINT) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM found WHERE user_id IS NOT NULL GROUP BY user_id, topic"""

RELATED_TOPICS_SQL = _with(STORED_MODEL) + """,
vectors AS (SELECT word, topic, tf * idf AS x FROM postings WHERE total IS NOT NULL),
lengths AS (SELECT topic, sqrt(sum(x * x)) AS length FROM vectors GROUP BY topic),
alike AS (
  SELECT a.topic, b.topic AS related_topic, sum(a.x * b.x) AS product
  FROM vectors a JOIN vectors b ON a.word = b.word AND a.topic <> b.topic GROUP BY ALL),
likeness AS (
  SELECT k.topic, related_topic, product / (a.length * b.length) AS similarity
  FROM alike k JOIN lengths a ON a.topic = k.topic JOIN lengths b ON b.topic = related_topic
  WHERE product > 0)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(similarity, 12) DESC, related_topic) AS rank,
       related_topic, similarity
FROM likeness QUALIFY rank <= 10"""

AUDIENCE_OVERLAP_SQL = """WITH
audience AS (
  SELECT DISTINCT subreddit AS topic, author FROM comments
  WHERE subreddit IS NOT NULL AND author <> '[deleted]'),
shared AS (
  SELECT a.topic, b.topic AS other_topic, count(*) AS n_shared
  FROM audience a JOIN audience b ON a.author = b.author AND a.topic <> b.topic GROUP BY ALL)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n_shared DESC, other_topic) AS rank,
       other_topic, n_shared, n_shared / (SELECT count(*) FROM audience a WHERE a.topic = shared.topic) AS share
FROM shared QUALIFY rank <= 10"""

TOPIC_LABEL_WORDS_SQL = _with(STORED_MODEL, LOG_MESSAGES, _scored(TFIDF), _labels("0"), """
matched AS (
  SELECT l.topic, w.words FROM labels l JOIN msg_words w USING (shard, seq) WHERE l.status = 'matched'),
sizes AS (SELECT topic, count(*) AS size FROM matched GROUP BY topic),
used AS (SELECT topic, word, count(*) AS n FROM (SELECT topic, unnest(words) AS word FROM matched) GROUP BY ALL),
weights AS (
  SELECT topic, word, CAST(n AS BIGINT) AS n_messages, tf * idf * n / size AS weight
  FROM used JOIN postings USING (topic, word) JOIN sizes USING (topic))""") + """
SELECT topic, CAST(row_number() OVER w AS INTEGER) AS rank, word, n_messages, weight
FROM weights WINDOW w AS (PARTITION BY topic ORDER BY round(weight, 12) DESC, word)
QUALIFY row_number() OVER w <= 10"""

ORACLE_SQL: dict[str, str] = {
    "document_tokens": DOCUMENT_TOKENS_SQL,
    "token_count": TOKEN_COUNT_SQL,
    "message_clean_text": MESSAGE_CLEAN_TEXT_SQL,
    "message_words": MESSAGE_WORDS_SQL,
    "document_term_counts": DOCUMENT_TERM_COUNTS_SQL,
    "stored_index_decode": STORED_INDEX_DECODE_SQL,
    "stored_model_check": STORED_MODEL_CHECK_SQL,
    "holdout_accuracy": HOLDOUT_ACCURACY_SQL,
    "classify_comments_holdout": CLASSIFY_COMMENTS_HOLDOUT_SQL,
    "classify_messages": CLASSIFY_MESSAGES_SQL,
    "classify_stored_model": CLASSIFY_STORED_MODEL_SQL,
    "topic_scale_classify": TOPIC_SCALE_CLASSIFY_SQL,
    "message_postings": MESSAGE_POSTINGS_SQL,
    "tfidf_scores": TFIDF_SCORES_SQL,
    "tf_scores": TF_SCORES_SQL,
    "top_k_candidates": TOP_K_CANDIDATES_SQL,
    "best_topic": BEST_TOPIC_SQL,
    "classify_tf_weighting": CLASSIFY_TF_WEIGHTING_SQL,
    "match_status_counts": MATCH_STATUS_COUNTS_SQL,
    "index_lookup": INDEX_LOOKUP_SQL,
    "classify_ingested_lines": CLASSIFY_INGESTED_LINES_SQL,
    "zero_filled_counts": ZERO_FILLED_COUNTS_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "leaderboard_without_leader": LEADERBOARD_WITHOUT_LEADER_SQL,
    "ranked_feed": RANKED_FEED_SQL,
    "classify_with_size_gate": CLASSIFY_WITH_SIZE_GATE_SQL,
    "ingest_messages": ACCEPTED_LINES_SQL,
    "message_publish": ACCEPTED_VALUES_SQL,
    "message_scan": MESSAGE_SCAN_SQL,
    "message_decode": MESSAGE_DECODE_SQL,
    "ingest_rejects": REJECTED_LINES_SQL,
    "ingest_reject_counts": LINE_OUTCOME_COUNTS_SQL,
    "message_stream_decode": MESSAGE_STREAM_DECODE_SQL,
    "corpus_scan": CORPUS_SCAN_SQL,
    "corpus_project": CORPUS_PROJECT_SQL,
    "corpus_validation": CORPUS_VALIDATION_SQL,
    "topic_catalog": TOPIC_CATALOG_SQL,
    "fit_topic_model": FITTED_POSTINGS_SQL,
    "totals_write": STORED_TOTALS_SQL,
    "topic_totals": TOPIC_TOTALS_SQL,
    "word_topic_counts": WORD_TOPIC_COUNTS_SQL,
    "term_frequency": TERM_FREQUENCY_SQL,
    "topic_count": TOPIC_COUNT_SQL,
    "word_topic_frequency": WORD_TOPIC_FREQUENCY_SQL,
    "inverse_topic_frequency": INVERSE_TOPIC_FREQUENCY_SQL,
    "topic_top_terms": TOPIC_TOP_TERMS_SQL,
    "stream_topic_counts": ZERO_FILLED_COUNTS_SQL,
    "stream_topic_counts_stored_model": STORED_MODEL_COUNTS_SQL,
    "tune_label_rule": TUNE_LABEL_RULE_SQL,
    "user_topic_interests": USER_INTERESTS_SQL,
    "topic_label_words": TOPIC_LABEL_WORDS_SQL,
    "related_topics": RELATED_TOPICS_SQL,
    "topic_audience_overlap": AUDIENCE_OVERLAP_SQL,
    "train_store_stream": TRAINED_TOPIC_COUNTS_SQL,
    "hourly_topic_trends": HOURLY_TRENDS_SQL,
    "live_dashboard_read": LIVE_DASHBOARD_SQL,
    "update_stored_model": UPDATED_MODEL_SQL,
    "stream_message_labels": CLASSIFY_MESSAGES_SQL,
    "stream_leaderboard": LEADERBOARD_SQL,
    "dashboard_feed": LEADERBOARD_WITHOUT_LEADER_SQL,
    "stream_restart_counts": ZERO_FILLED_COUNTS_SQL,
    "replay_stream_counts": REPLAY_COUNTS_SQL,
    "snapshot_read": LEADERBOARD_TOPICS_SQL,
}
