"""Batch reports over the crawl topic, the dictionary and the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.functions.lines import POSTING_FIELDS
from postingflow.operators import archive, clean, counts, crawls, feed, keywords, lexicon, market, postings_stats, salary, titles
from postingflow.operators.postings import normalize_salary, parse_postings as parse_topic
from postingflow.session import fresh_dir
from postingflow.sources.tables import (
    CONSUMER_COMMITS,
    FEED_MESSAGES,
    LEXICON,
    POSTING_CURRENT,
    read_table,
)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_MESSAGES)


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_topic(_messages(spark, data_dir)).rows


def _salaried(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_salary(_postings(spark, data_dir)).rows


def _effective(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon.effective_lexicon(read_table(spark, data_dir, LEXICON))


def _tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.with_tokens(_postings(spark, data_dir), _effective(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return keywords.explode_tokens(_tokenized(spark, data_dir), keep)


# --- parsing -----------------------------------------------------------------


def parse_postings(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Postings of topic ``test``; short lines are appended to a quarantine table."""
    parsed = parse_topic(_messages(spark, data_dir))
    parsed.quarantine.write.mode("append").parquet(quarantine_path or fresh_dir(spark, "quarantine-postings"))
    return parsed.rows.select("msg_id", *POSTING_FIELDS)


def normalize_salary_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Salary bounds per posting; unreadable salary numbers are quarantined."""
    norm = normalize_salary(_postings(spark, data_dir))
    norm.quarantine.write.mode("append").parquet(quarantine_path or fresh_dir(spark, "quarantine-salary"))
    return norm.rows.select("msg_id", "area", "salary", "salary_min", "salary_max", "rejected")


# --- counts ------------------------------------------------------------------


def count_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(_postings(spark, data_dir), "degree")


def format_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per degree as result lines: ``(degree,n)``."""
    from postingflow.functions.text import result_line

    c = counts.count_by(_postings(spark, data_dir), "degree")
    return c.select(result_line(F.col("degree"), F.col("n")).alias("value"))


def count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(_postings(spark, data_dir), "area")


def window_count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_window(_postings(spark, data_dir), "area")


def window_count_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_window(_postings(spark, data_dir), "degree")


def degree_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.degree_share(_postings(spark, data_dir))


def daily_postings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.daily_postings(_postings(spark, data_dir))


def distinct_companies_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.distinct_companies(_postings(spark, data_dir))


def approx_distinct_companies_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.approx_distinct_companies(_postings(spark, data_dir))


def top_companies_by_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.top_companies(_postings(spark, data_dir))


def approx_daily_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_stats.approx_daily_distinct_urls(_postings(spark, data_dir))


def stratified_sample_by_area(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return postings_stats.stratified_sample(_postings(spark, data_dir), seed=seed)


def normalized_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.normalized_title_counts(_postings(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.near_duplicate_titles(_postings(spark, data_dir))


def degree_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the running count per degree: n = 1..c per degree."""
    return counts.running_count(_postings(spark, data_dir), "degree", ["ts", "kafka_partition", "kafka_offset"])


def area_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.running_count(_postings(spark, data_dir), "area", ["ts", "kafka_partition", "kafka_offset"])


# --- salary ------------------------------------------------------------------


def avg_salary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.average_salary(_salaried(spark, data_dir))


def window_avg_salary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.average_salary_by_window(_salaried(spark, data_dir))


def valid_salary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.valid_salary(_salaried(spark, data_dir))


def salary_by_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by(_salaried(spark, data_dir), "job_type")


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by(_salaried(spark, data_dir), "exp")


def salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by(_salaried(spark, data_dir), "company_size")


def reversed_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.reversed_ranges(_salaried(spark, data_dir))


def salary_rollup_area_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_rollup(_salaried(spark, data_dir))


def salary_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_quantiles(_salaried(spark, data_dir))


def approx_salary_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.approx_salary_quantiles(_salaried(spark, data_dir))


def salary_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_bands(_salaried(spark, data_dir))


def daily_salary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.daily_salary(_salaried(spark, data_dir))


def company_salary_ranking(spark: SparkSession, data_dir: str, min_accepted: int = 20) -> DataFrame:
    from postingflow.operators.ranking import competition_rank

    acc = _salaried(spark, data_dir).filter(~F.col("rejected"))
    per = acc.groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"), F.avg("salary_min").alias("avg_min"))
    return competition_rank(per.filter(F.col("postings") >= min_accepted), "avg_min").select(
        "company_name", "postings", "avg_min", "rank"
    )


def salary_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_format_profile(_postings(spark, data_dir))


def salary_outliers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose pay lies far outside their district's usual range, for review."""
    return salary.salary_outliers(_salaried(spark, data_dir))


# --- clean postings ----------------------------------------------------------


def salary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay bounds, period and payments per year of every posting, in any crawled format."""
    return clean.salary_terms(_postings(spark, data_dir))


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date on which each posting was published, and its age when crawled."""
    return clean.posting_dates(_postings(spark, data_dir))


def company_size_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and accepted-salary means per employer-size band."""
    return clean.salary_by_size_band(_salaried(spark, data_dir))


def clean_postings_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publishes the clean postings as the next version of a table; readers keep the last whole one."""
    from postingflow.sources.versioned import VersionedTable

    table = VersionedTable(spark, table_root or fresh_dir(spark, "clean-postings"))
    return table.publish(clean.clean_postings(_postings(spark, data_dir)))


def pay_percentile_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each posting's yearly pay stands among postings of its district, degree and experience."""
    return market.pay_percentiles(clean_postings_table(spark, data_dir))


def district_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job market per district: postings, employers, pay, usual degree and leading title keywords."""
    return market.district_report(clean_postings_table(spark, data_dir), _effective(spark, data_dir))


def posting_history_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publishes every version of every posting as the next version of a history table."""
    from postingflow.sources.versioned import VersionedTable

    table = VersionedTable(spark, table_root or fresh_dir(spark, "posting-history"))
    return table.publish(market.posting_versions(_postings(spark, data_dir), read_table(spark, data_dir, POSTING_CURRENT)))


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of open postings per district and day."""
    return market.open_postings_by_day(upsert_current_postings(spark, data_dir))


# --- crawls ------------------------------------------------------------------


def latest_posting_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = crawls.latest_crawls(_salaried(spark, data_dir))
    return latest.select(
        "url_key", "job_name", "company_name", "degree", "area", "salary", "salary_min", "salary_max",
        "last_ts", "first_ts", "crawls",
    )


def salary_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.salary_changes(_postings(spark, data_dir))


def new_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.new_postings_per_day(_postings(spark, data_dir), read_table(spark, data_dir, POSTING_CURRENT))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.repost_groups(_postings(spark, data_dir))


def upsert_current_postings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merges the feed's latest crawls into a copy of ``posting_current`` and
    publishes it as the table's next version (see ``VersionedTable``)."""
    from postingflow.sources.versioned import VersionedTable

    table = VersionedTable(spark, table_root or fresh_dir(spark, "posting_current"))
    current = table.read() if table.exists() else read_table(spark, data_dir, POSTING_CURRENT)
    merged = crawls.merge_current(current, crawls.latest_crawls(_salaried(spark, data_dir)))
    return table.publish(merged)


# --- topic and consumers -------------------------------------------------------


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine_reasons(_messages(spark, data_dir))


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.hourly_volume(_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_messages(_messages(spark, data_dir))


def drop_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.first_deliveries(_messages(spark, data_dir))


def resume_after_commit(spark: SparkSession, data_dir: str, group: str = "keyword-report", topic: str = "test") -> DataFrame:
    m = feed.after_commit(_messages(spark, data_dir), read_table(spark, data_dir, CONSUMER_COMMITS), group, topic)
    return m.select("msg_id", "kafka_partition", "kafka_offset")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.consumer_lag(read_table(spark, data_dir, CONSUMER_COMMITS), _messages(spark, data_dir))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.commit_rewinds(read_table(spark, data_dir, CONSUMER_COMMITS))


def archive_and_commit(spark: SparkSession, data_dir: str, group: str = "archive-writer", topic: str = "test",
                       root: str | None = None) -> DataFrame:
    """Archives ``topic`` as text from ``group``'s last commit on, and commits how far it got.

    The commits of earlier runs with the same ``root`` count beside those of the stored table.
    """
    from postingflow.sources.topic import folder_names

    root = root or fresh_dir(spark, "archive")
    commits = read_table(spark, data_dir, CONSUMER_COMMITS).select(*archive.COMMIT_COLUMNS)
    if folder_names(spark, f"{root}/commits"):
        commits = commits.unionByName(spark.read.parquet(f"{root}/commits"))
    return archive.archive_and_commit(_messages(spark, data_dir), commits, group, topic, f"{root}/lines", f"{root}/commits")


# --- dictionary and keywords ----------------------------------------------------


def effective_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effective(spark, data_dir)


def lexicon_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon.lexicon_overrides(read_table(spark, data_dir, LEXICON))


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir, ["msg_id"])


def keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_count(_tokens(spark, data_dir, []))


def keyword_count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_count(_tokens(spark, data_dir, ["area"]), "area")


def keyword_count_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_count(_tokens(spark, data_dir, ["degree"]), "degree")


def window_keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.window_keyword_count(_tokens(spark, data_dir, ["ts"]))


def top_keywords_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.top_keywords_per_day(_tokens(spark, data_dir, ["ts"]))


def window_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.window_top_keywords(_tokens(spark, data_dir, ["ts"]))


def keyword_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.pair_cooccurrence(_tokenized(spark, data_dir))


def keyword_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.daily_trend(_tokens(spark, data_dir, ["ts"]))


def unknown_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.unknown_tokens(_tokens(spark, data_dir, ["msg_id"]), _effective(spark, data_dir))


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring title tokens that may be one word which the dictionary lacks."""
    return keywords.new_word_candidates(_tokenized(spark, data_dir), _effective(spark, data_dir))


def tfidf_keywords_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.tfidf_by(_tokens(spark, data_dir, ["area"]), "area")


def heavy_hitter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.heavy_hitters(_tokens(spark, data_dir, []))


# --- graphs and models -----------------------------------------------------------


def textrank_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 title tokens by weighted PageRank over their co-occurrences."""
    from postingflow.operators.textrank import textrank

    return textrank(_tokenized(spark, data_dir))


def _title_tokens(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return keywords.with_tokens(rows, _effective(spark, data_dir), text=F.col("job_name"))


def salary_by_title_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-salary means per title keyword: which skills and roles pay more."""
    return keywords.salary_by_keyword(_title_tokens(spark, data_dir, _salaried(spark, data_dir)))


def salary_regression_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicts mid salary of held-out postings (msg_id multiple of 10) from
    categorical fields and title tokens; the fitted model is saved."""
    from postingflow.operators import models

    accepted = _salaried(spark, data_dir).filter(~F.col("rejected"))
    examples = models.salary_examples(_title_tokens(spark, data_dir, accepted))
    model, _, test = models.fit_salary_model(examples)
    model.write().overwrite().save(model_path or fresh_dir(spark, "salary-model"))
    return models.predict_salary(model, test)


def title_topic_clusters(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Postings grouped into ``k`` clusters of similar titles (tf-idf k-means),
    with each cluster's most frequent title token as its label."""
    from postingflow.operators import models

    # Every pass of the clustering reads the tokens again. They are many times larger than the compressed
    # messages they come from, so they are dealt out anew by their own size.
    tokens = _title_tokens(spark, data_dir, _postings(spark, data_dir)).select("msg_id", "tokens").hint("rebalance").checkpoint()
    clusters = models.title_clusters(tokens, k)
    words = keywords.word_tokens(clusters.select("cluster", F.explode("tokens").alias("token")))
    label = keywords.top_per_group(keywords.keyword_count(words, "cluster"), ["cluster"], 1).select(
        "cluster", F.col("token").alias("label")
    )
    return clusters.join(F.broadcast(label), "cluster", "left").select("msg_id", "cluster", "label")
