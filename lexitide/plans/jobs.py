"""Ready-made jobs over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame.
``tables_dir`` holds one Parquet table per name:

* ``comments``      the labelled comment corpus (training data),
* ``wide_comments`` a second corpus with tens of thousands of topics,
* ``stop_words``    the stop-word list (column ``word``),
* ``tweet_lines``   raw message files, one row per line,
* ``message_log``   the records of the message topic,
* ``model_totals``, ``model_index``  a model stored by an earlier fit.

Jobs that write (stored model tables, published records, stream snapshots)
put their output in a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.functions.json import author_id, decode_messages, utf8_text
from lexitide.functions.text import document_tokens, strip_non_printable, token_count
from lexitide.operators import ingest, quality, ranking, related, scoring, training
from lexitide.plans.messages import log_messages, materialize, text_messages
from lexitide.plans.model import TopicModel
from lexitide.session import is_folder, new_run_dir, stash, table_path
from lexitide.sources import messages as msg_io
from lexitide.sources import model_store
from lexitide.sources.corpus import COMMENT_SCHEMA, corpus_project
from lexitide.sources.stop_words import stop_word_list
from lexitide.streaming import counts as stream
from lexitide.streaming import hours

LOG_KEY = ["shard", "seq"]
FILES_PER_BATCH = 200  # of a streamed table, which bounds each micro-batch


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Stream one table of the folder, ``FILES_PER_BATCH`` files at a time; it may be a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return stop_word_list(read_table(spark, tables_dir, "stop_words"))


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment corpus, read with the explicit seventeen-field schema."""
    return spark.read.schema(COMMENT_SCHEMA).parquet(table_path(tables_dir, "comments"))


def fitted_model(spark: SparkSession, tables_dir: str) -> tuple[TopicModel, list[str]]:
    stops = stop_words(spark, tables_dir)
    return TopicModel.fit(comments(spark, tables_dir), stops), stops


def stored_model(spark: SparkSession, tables_dir: str) -> TopicModel:
    return TopicModel.from_store(
        read_table(spark, tables_dir, "model_totals"), read_table(spark, tables_dir, "model_index")
    )


def log_message_rows(spark: SparkSession, tables_dir: str, stops: list[str]) -> DataFrame:
    """``shard, seq, valid, words`` of the message log, parsed and tokenized once."""
    log = training.spread(read_table(spark, tables_dir, "message_log"))
    return materialize(log_messages(log, stops))


# --- analyzers -------------------------------------------------------------


def document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training tokens of every comment body: ``id, tokens``."""
    stops = stop_words(spark, tables_dir)
    return comments(spark, tables_dir).select("id", document_tokens("body", stops).alias("tokens"))


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of training tokens of every comment: ``id, n_tokens``."""
    stops = stop_words(spark, tables_dir)
    return comments(spark, tables_dir).select(
        "id", token_count(document_tokens("body", stops)).alias("n_tokens")
    )


def message_clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text with non-printable and non-ASCII characters deleted."""
    log = read_table(spark, tables_dir, "message_log")
    decoded = decode_messages(log, utf8_text("payload"), ["shard", "seq"])
    return decoded.where("is_object").select("shard", "seq", strip_non_printable("text").alias("clean_text"))


def message_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct scoring words of every valid logged message."""
    rows = log_message_rows(spark, tables_dir, stop_words(spark, tables_dir))
    return rows.where("valid").select("shard", "seq", "words")


def document_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-comment-id word counts: ``id, word, n``."""
    return training.document_term_counts(comments(spark, tables_dir), stop_words(spark, tables_dir))


# --- corpus ----------------------------------------------------------------


def corpus_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, topic, text`` of the comments that have a topic."""
    return corpus_project(comments(spark, tables_dir))


def corpus_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the corpus problems training must handle."""
    return quality.corpus_validation(comments(spark, tables_dir), stop_words(spark, tables_dir))


# --- training --------------------------------------------------------------


def _counts_with_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = training.spread(corpus_project(comments(spark, tables_dir)))
    return training.word_topic_counts_with_empty(corpus, stop_words(spark, tables_dir))


def topic_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token total of every topic, zero totals kept: ``topic, total``."""
    return training.topic_totals_from_counts(_counts_with_empty(spark, tables_dir))


def word_topic_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each topic: ``word, topic, n``."""
    return training.word_topic_counts_only(_counts_with_empty(spark, tables_dir))


def term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, topic, n, total, tf``."""
    model, _ = fitted_model(spark, tables_dir)
    return model.postings.select("word", "topic", "n", "total", "tf")


def topic_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_topics``: distinct non-null topics of the corpus, zero totals included."""
    return comments(spark, tables_dir).agg(F.count_distinct("subreddit").cast("bigint").alias("n_topics"))


def word_topic_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, df``: topics in which each word occurs."""
    counts = training.word_topic_counts_only(_counts_with_empty(spark, tables_dir))
    return training.word_topic_frequency(counts)


def inverse_topic_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, df, idf`` with ``idf = ln(N / df)``; ``N`` counts topics without tokens too."""
    counts_all = stash(_counts_with_empty(spark, tables_dir), "itf-counts")
    n_topics = counts_all.select("topic").distinct().count()
    return training.inverse_topic_frequency(training.word_topic_counts_only(counts_all), n_topics)


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, topic_tf``: per word, the map of topic to tf."""
    model, _ = fitted_model(spark, tables_dir)
    return training.inverted_index(model.postings)


def topic_top_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-tf words of every topic with tokens."""
    model, _ = fitted_model(spark, tables_dir)
    return training.topic_top_terms(model.postings, 10)


def fit_and_store(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[TopicModel, str]:
    """Fit on the corpus and publish the model in ``model_dir``, by default a fresh folder."""
    model, _ = fitted_model(spark, tables_dir)
    out = model_dir or new_run_dir(spark, "model")
    model_store.publish_model(model.totals, training.index_json(model.postings), out)
    return model, out


def fit_topic_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, store both tables, and return the postings ``word, topic, n, total, tf, df, idf``."""
    model, _ = fit_and_store(spark, tables_dir)
    return model.postings.select("word", "topic", "n", "total", "tf", "df", "idf")


def totals_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals after a fit, read back: ``subreddit, word_count``."""
    _, out = fit_and_store(spark, tables_dir)
    return model_store.read_model(spark, out)[0]


def index_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored index after a fit, read back: ``word, counts``."""
    _, out = fit_and_store(spark, tables_dir)
    return model_store.read_model(spark, out)[1]


def update_stored_model_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Add the comments to the stored model, publish the result, and return its postings.

    The model is published in ``model_dir``, by default a fresh folder.  Columns:
    ``word, topic, n, total, tf, df, idf``.
    """
    model = TopicModel.updated(
        read_table(spark, tables_dir, "model_totals"),
        read_table(spark, tables_dir, "model_index"),
        comments(spark, tables_dir),
        stop_words(spark, tables_dir),
    )
    model_store.publish_model(model.totals, training.index_json(model.postings), model_dir or new_run_dir(spark, "model"))
    return model.postings.select("word", "topic", "n", "total", "tf", "df", "idf")


# --- stored model ----------------------------------------------------------


def stored_index_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index as ``word, topic, tf`` rows."""
    return model_store.decode_index(read_table(spark, tables_dir, "model_index")).select("word", "topic", "tf")


def stored_model_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics on which the stored totals and index disagree."""
    return quality.stored_model_check(
        read_table(spark, tables_dir, "model_totals"), read_table(spark, tables_dir, "model_index")
    )


def topic_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known topics of the stored model: ``topic, total, eligible``."""
    t = read_table(spark, tables_dir, "model_totals")
    return t.select(
        F.col("subreddit").alias("topic"),
        F.col("word_count").cast("bigint").alias("total"),
        (F.col("word_count") > 0).alias("eligible"),
    )


def index_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings of every distinct word the logged messages use."""
    rows = log_message_rows(spark, tables_dir, stop_words(spark, tables_dir))
    words = rows.where("valid").select(F.explode("words").alias("word"))
    return model_store.lookup_index(read_table(spark, tables_dir, "model_index"), words)


# --- classification --------------------------------------------------------


def _classify_log(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    model, stops = fitted_model(spark, tables_dir)
    return scoring.classify(log_message_rows(spark, tables_dir, stops), model, LOG_KEY, **kw)


def classify_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every logged message: ``shard, seq, topic, score, status``."""
    return _classify_log(spark, tables_dir, top_k=10, min_total=0)


def classify_tf_weighting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``classify_messages_job`` with candidates ranked by summed tf."""
    return _classify_log(spark, tables_dir, top_k=10, min_total=0, weighting="tf")


def median_total(model: TopicModel) -> float:
    """Median topic total over all topics, zeros included; the mean of the middle two when N is even.

    The totals are ranked by a range-partitioned sort, so no task holds all
    of them; only the one or two middle rows reach the driver.
    """
    n = model.n_topics
    middle = {(n + 1) // 2, (n + 2) // 2}
    ranked = ranking.sequential_rank(model.totals.select("total"), [F.asc("total")], "r")
    rows = ranked.where(F.col("r").isin(sorted(middle))).collect()
    return sum(float(r.total) for r in rows) / len(rows)


def classify_with_size_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that refuse topics at or below the median topic total."""
    model, stops = fitted_model(spark, tables_dir)
    rows = log_message_rows(spark, tables_dir, stops)
    return scoring.classify(rows, model, LOG_KEY, top_k=10, min_total=median_total(model))


def classify_stored_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels against the stored model."""
    model = stored_model(spark, tables_dir)
    rows = log_message_rows(spark, tables_dir, stop_words(spark, tables_dir))
    return scoring.classify(rows, model, LOG_KEY, top_k=10, min_total=0)


def topic_scale_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels against a model of very many topics, and the postings each record meets.

    The model is fitted on ``wide_comments``, a corpus with tens of thousands of
    topics.  Columns: ``shard, seq, topic, score, status, n_postings``.
    """
    stops = stop_words(spark, tables_dir)
    model = TopicModel.fit(read_table(spark, tables_dir, "wide_comments"), stops)
    return scoring.classify(log_message_rows(spark, tables_dir, stops), model, LOG_KEY, count_postings=True)


def user_topic_interests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics that each author writes about: ``user_id, topic, n_messages, share``."""
    stops = stop_words(spark, tables_dir)
    log = read_table(spark, tables_dir, "message_log").withColumn("user_id", author_id(utf8_text("payload")))
    rows = materialize(log_messages(training.spread(log), stops, keep=["user_id"]))
    labels = scoring.classify(rows, stored_model(spark, tables_dir), ["user_id"]).where("status = 'matched'")
    return ranking.shares(labels.where("user_id is not null"), "user_id")


def topic_label_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that did most to give messages each topic: ``topic, rank, word, n_messages, weight``."""
    rows = log_message_rows(spark, tables_dir, stop_words(spark, tables_dir))
    return scoring.label_words(rows, stored_model(spark, tables_dir))


def related_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten topics of the stored model with the vocabulary most like each topic's."""
    return related.related_topics(stored_model(spark, tables_dir))


def topic_audience_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten other topics that most authors of each topic write in."""
    return related.audience_overlap(comments(spark, tables_dir))


def best_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-1 topic of every valid message, no size gate."""
    model, stops = fitted_model(spark, tables_dir)
    return scoring.best_topic(log_message_rows(spark, tables_dir, stops), model, LOG_KEY)


def tfidf_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed tf-idf of every candidate topic of every valid message."""
    model, stops = fitted_model(spark, tables_dir)
    return scoring.candidate_scores(log_message_rows(spark, tables_dir, stops), model, LOG_KEY)


def tf_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed tf of every candidate topic of every valid message."""
    model, stops = fitted_model(spark, tables_dir)
    return scoring.candidate_scores(log_message_rows(spark, tables_dir, stops), model, LOG_KEY, "tf")


def top_k_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best candidates of every valid message, before the size gate."""
    model, stops = fitted_model(spark, tables_dir)
    out = scoring.top_candidates(log_message_rows(spark, tables_dir, stops), model, LOG_KEY, 10)
    return out.select("shard", "seq", "rank", "topic", "score", "total")


def message_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of each valid message paired with its postings."""
    model, stops = fitted_model(spark, tables_dir)
    return scoring.message_postings(log_message_rows(spark, tables_dir, stops), model, LOG_KEY)


def match_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged messages per classification outcome, all five outcomes listed."""
    labels = classify_messages_job(spark, tables_dir)
    counts = labels.groupBy("status").agg(F.count("*").alias("n_records"))
    return ingest.fill_categories(counts, "status", scoring.STATUSES, "n_records")


def _topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, stops = fitted_model(spark, tables_dir)
    labels = scoring.classify(log_message_rows(spark, tables_dir, stops), model, LOG_KEY)
    return ranking.zero_filled_counts(model.totals, labels, model.n_topics)


def zero_filled_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched messages per model topic, zeros included."""
    return _topic_counts(spark, tables_dir)


def leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten topics by matched messages."""
    return ranking.leaderboard(_topic_counts(spark, tables_dir), 10)


def leaderboard_without_leader_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks two to ten of the leaderboard."""
    return ranking.leaderboard(_topic_counts(spark, tables_dir), 10, skip=1)


def ranked_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic ranked by matched messages."""
    return ranking.ranked_feed(_topic_counts(spark, tables_dir))


# --- held-out evaluation ---------------------------------------------------


def held_out(id_col: str = "id") -> F.Column:
    """True when the base-36 id is divisible by 5."""
    return F.coalesce(F.pmod(F.conv(F.col(id_col), 36, 10).cast("decimal(38,0)"), F.lit(5)) == 0, F.lit(False))


def classify_comments_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the held-out comments from a model fitted on the rest."""
    stops = stop_words(spark, tables_dir)
    c = comments(spark, tables_dir)
    model = TopicModel.fit(c.where(~held_out()), stops)
    test = materialize(text_messages(c.where(held_out() & F.col("subreddit").isNotNull()), "body", stops))
    return scoring.classify(test, model, ["id", "subreddit"], top_k=10, min_total=0)


def tune_label_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on held-out comments for each setting of the label rule, the best one marked."""
    stops = stop_words(spark, tables_dir)
    c = comments(spark, tables_dir)
    model = TopicModel.fit(c.where(~held_out()), stops)
    test = materialize(text_messages(c.where(held_out() & F.col("subreddit").isNotNull()), "body", stops))
    return scoring.rule_outcomes(test, model, "subreddit", top_ks=[1, 10, 100], min_totals=[0, 100, 1000, 10000])


def holdout_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true topic: held-out rows, matched rows and correctly labelled rows."""
    labels = classify_comments_holdout_job(spark, tables_dir)
    return labels.groupBy(F.col("subreddit").alias("topic")).agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("status") == "matched", True)).alias("n_matched"),
        F.count(F.when(F.col("topic") == F.col("subreddit"), True)).alias("n_correct"),
    )


# --- ingest ----------------------------------------------------------------


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_lines")


def message_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw message lines, trimmed: ``file_name, line_no, value``."""
    return msg_io.scan_lines(lines(spark, tables_dir))


def message_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw message lines decoded: ``file_name, line_no, is_object, id, text, lang``."""
    return msg_io.decode_lines(lines(spark, tables_dir))


def ingest_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept valid English lines with text and publish them to a fresh folder."""
    accepted = stash(ingest.accepted_lines(lines(spark, tables_dir)), "accepted")
    msg_io.publish_records(msg_io.as_records(accepted), new_run_dir(spark, "published"))
    return accepted


def message_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the accepted lines as keyless records and read them back: ``value``."""
    out = new_run_dir(spark, "published")
    msg_io.publish_records(msg_io.as_records(ingest.accepted_lines(lines(spark, tables_dir))), out)
    return msg_io.read_records(spark, out)


def ingest_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their first failing reason, written to a quarantine table."""
    out = new_run_dir(spark, "quarantine")
    ingest.rejected_lines(lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per ingest outcome, all eight outcomes listed."""
    return ingest.outcome_counts(lines(spark, tables_dir))


def classify_ingested_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the accepted raw lines, as an offline replay of the stream."""
    model, stops = fitted_model(spark, tables_dir)
    accepted = ingest.classify_lines(lines(spark, tables_dir)).where(F.col("outcome") == "accepted")
    rows = materialize(text_messages(accepted.select("file_name", "line_no", "text"), "text", stops))
    return scoring.classify(rows, model, ["file_name", "line_no"], top_k=10, min_total=0)


# --- streams ---------------------------------------------------------------


def run_log_stream(
    spark: SparkSession,
    source: DataFrame,
    model: TopicModel,
    stops: list[str],
    out_dir: str | None = None,
    write_labels: bool = True,
):
    """Run the counting stream over ``source`` until it is drained.

    Returns ``(out_dir, query)``; the snapshots are under ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "stream")
    counter = stream.TopicCounter(model, stops, out, top_k=10, min_total=0, top_n=10, write_labels=write_labels)
    query = stream.start_topic_counts(source, counter, f"{out}/_checkpoint")
    query.awaitTermination()
    return out, query


def _log_stream(spark: SparkSession, tables_dir: str, stored: bool = False, write_labels: bool = False):
    stops = stop_words(spark, tables_dir)
    model = stored_model(spark, tables_dir) if stored else TopicModel.fit(comments(spark, tables_dir), stops)
    source = read_table_stream(spark, tables_dir, "message_log", msg_io.LOG_SCHEMA)
    out, query = run_log_stream(spark, source, model, stops, write_labels=write_labels)
    return out, query


def train_store_stream_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, publish the model in ``model_dir``, and count the message log with what is stored there.

    Returns every stored topic with its size and its messages: ``topic, total, n_messages``.
    """
    _, place = fit_and_store(spark, tables_dir, model_dir)
    out = new_run_dir(spark, "stream")
    model = stream.model_of_stream(spark, place, out)
    source = read_table_stream(spark, tables_dir, "message_log", msg_io.LOG_SCHEMA)
    run_log_stream(spark, source, model, stop_words(spark, tables_dir), out, write_labels=False)
    return training.join_topics(stream.read_latest(spark, out, stream.COUNTS), model.totals, model.n_topics).select(
        "topic", "total", "n_messages"
    )


def hourly_topic_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed messages by hour and topic, with rank and change: ``hour, topic, n_messages, change, rank``."""
    out = new_run_dir(spark, "hours")
    counter = hours.HourCounter(stored_model(spark, tables_dir), stop_words(spark, tables_dir), out)
    source = read_table_stream(spark, tables_dir, "message_log", msg_io.LOG_SCHEMA)
    stream.start_topic_counts(source, counter, f"{out}/_checkpoint").awaitTermination()
    return hours.trends(hours.hour_counts(spark, out))


def live_dashboard_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's leaderboard, read while the counting stream is running: ranks 2 to 10.

    The stream goes on waiting for records until the reader, which knows only the
    folder of the snapshots, has its rows.
    """
    out = new_run_dir(spark, "stream")
    counter = stream.TopicCounter(stored_model(spark, tables_dir), stop_words(spark, tables_dir), out, write_labels=False)
    source = read_table_stream(spark, tables_dir, "message_log", msg_io.LOG_SCHEMA)
    query = stream.start_topic_counts(source, counter, f"{out}/_checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        return stash(stream.read_board(spark, out, skip=1), "dashboard")
    finally:
        query.stop()


def stream_topic_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative matched messages per topic after the whole log has streamed."""
    out, _ = _log_stream(spark, tables_dir)
    return stream.read_latest(spark, out, stream.COUNTS)


def stream_topic_counts_stored_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``stream_topic_counts_job`` against the stored model."""
    out, _ = _log_stream(spark, tables_dir, stored=True)
    return stream.read_latest(spark, out, stream.COUNTS)


def stream_message_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label table written by the stream: one row per record."""
    out, _ = _log_stream(spark, tables_dir, write_labels=True)
    return stream.read_all_batches(spark, out, stream.LABELS).select("shard", "seq", "topic", "score", "status")


def stream_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard published after the last micro-batch."""
    out, _ = _log_stream(spark, tables_dir)
    return stream.read_latest(spark, out, stream.LEADERBOARD).select("rank", "topic", "n_messages")


def dashboard_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest committed leaderboard without its first place."""
    out, _ = _log_stream(spark, tables_dir)
    board = stream.read_latest(spark, out, stream.LEADERBOARD)
    return board.where(F.col("rank") >= 2).select("rank", "topic", "n_messages").orderBy(F.desc("n_messages"), "rank")


def snapshot_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics and counts of the newest committed leaderboard snapshot."""
    out, _ = _log_stream(spark, tables_dir)
    return stream.read_latest(spark, out, stream.LEADERBOARD).select("topic", "n_messages")


def counts_snapshot_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final counts snapshot as one ``tweet_count`` JSON row."""
    out, _ = _log_stream(spark, tables_dir)
    return ranking.counts_json(stream.read_latest(spark, out, stream.COUNTS), "tweet_count")


def leaderboard_snapshot_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final leaderboard snapshot as one ``tweet_count_web`` JSON row."""
    out, _ = _log_stream(spark, tables_dir)
    return ranking.counts_json(stream.read_latest(spark, out, stream.LEADERBOARD), "tweet_count_web")


def stream_batch_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts written after every micro-batch: ``batch_id, topic, n_messages``."""
    out, _ = _log_stream(spark, tables_dir)
    return stream.read_all_batches(spark, out, stream.COUNTS).select("batch_id", "topic", "n_messages")


def stream_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of every completed micro-batch of the counting stream."""
    out, _ = _log_stream(spark, tables_dir)
    return stream.read_all_batches(spark, out, stream.PROGRESS)


def label_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten labels of each micro-batch, in log order."""
    out, _ = _log_stream(spark, tables_dir, write_labels=True)
    labels = stream.read_all_batches(spark, out, stream.LABELS)
    first = Window.partitionBy("batch_id").orderBy("shard", "seq")
    return (
        labels.withColumn("row", F.row_number().over(first))
        .where(F.col("row") <= 10)
        .select("batch_id", "row", "shard", "seq", "topic", "status")
    )


def message_stream_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the message log as a stream into a Parquet table, then read it."""
    out = new_run_dir(spark, "decoded")
    source = read_table_stream(spark, tables_dir, "message_log", msg_io.LOG_SCHEMA)
    query = (
        msg_io.decode_log(source)
        .writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def replay_stream_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, publish, stream the published records and count matches per topic."""
    stops = stop_words(spark, tables_dir)
    model = TopicModel.fit(comments(spark, tables_dir), stops)
    out = new_run_dir(spark, "replay")
    accepted = ingest.accepted_lines(lines(spark, tables_dir))
    msg_io.publish_records(msg_io.as_records(accepted), f"{out}/records")
    source = msg_io.read_records_stream(spark, f"{out}/records")
    counter = stream.TopicCounter(model, stops, f"{out}/stream", kind="records", write_labels=False)
    query = stream.start_topic_counts(source, counter, f"{out}/stream/_checkpoint")
    query.awaitTermination()
    return stream.read_latest(spark, f"{out}/stream", stream.COUNTS)


__all__ = [name for name in dir() if name.endswith("_job")]
