"""Runnable jobs: one function per analysis, taking ``(spark, root)``.

``root`` is the folder holding the catalog tables (``title_basics.parquet``
and so on, or the tab-separated dumps, plus ``rating_feed.parquet``). Each job loads what it needs, runs
its plan and returns the result DataFrame without collecting it. Jobs that
write output put it under the session's shared checkpoint folder
(``spark.checkpoint.dir``) in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans import (
    catalog_io, cleaning, directors, feed, genres, history, localization, model, network, patterns, quality, search, series, similar, subset, titles)
from reelscope.session import reliable_checkpoint, scratch_path
from reelscope.streaming import ratings as streaming
from reelscope.sources.catalog import load_catalog, rating_feed, title_dumps, title_requests
from reelscope.sources.reports import report_show


def _cat(spark: SparkSession, root: str):
    return load_catalog(spark, root)


# Cleaning stages.

def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_titles(_cat(spark, root).title_basics)


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_ratings(_cat(spark, root).title_ratings)


def director_credits(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.director_credits(_cat(spark, root).title_crew)


def clean_people(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_people(_cat(spark, root).name_basics)


# Report A and genre analyses.

def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return genres.movie_genres(_cat(spark, root))


def genre_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_year_stats(genres.movie_genres(_cat(spark, root)))


def genre_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return genres.genre_rolling_stats(genres.genre_year_stats(genres.movie_genres(cat)))


def top_genre_trends(spark: SparkSession, root: str) -> DataFrame:
    return report_show(genres.top_genre_trends(_cat(spark, root)), "Top Genre Trend Opportunities")


def genre_trends_calendar_decade(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_trends_calendar_decade(_cat(spark, root))


def genre_trends_all(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_trends_all(_cat(spark, root))


def genre_rating_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_rating_trend_fit(_cat(spark, root))


def top_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return genres.top_titles_per_genre(_cat(spark, root))


def genre_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_decade_counts(_cat(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_cooccurrence(_cat(spark, root))


def rating_histogram_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genres.rating_histogram_by_genre(_cat(spark, root))


def approx_rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genres.approx_rating_quantiles_by_genre(_cat(spark, root))


def approx_distinct_directors_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genres.approx_distinct_directors_by_genre(_cat(spark, root))


def genre_vocabulary_check(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_vocabulary_check(_cat(spark, root))


def title_type_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return genres.title_type_year_counts(_cat(spark, root))


def runtime_profile_by_type(spark: SparkSession, root: str) -> DataFrame:
    return genres.runtime_profile_by_type(_cat(spark, root))


def stratified_title_sample(spark: SparkSession, root: str) -> DataFrame:
    return genres.stratified_title_sample(_cat(spark, root))


# Report B and people analyses.

def director_movies(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_movies(_cat(spark, root))


def director_stats(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_stats(directors.director_movies(_cat(spark, root)))


def director_top_genre(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_top_genre(directors.director_movies(_cat(spark, root)))


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    rows = reliable_checkpoint(directors.director_movies(cat))
    return report_show(directors.top_directors(cat, rows=rows), "Top Director Performance")


def director_genre_specialists(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_genre_specialists(_cat(spark, root))


def director_rank_confidence(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_rank_confidence(_cat(spark, root))


def director_stats_by_person(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_stats_by_person(_cat(spark, root))


def namesake_people(spark: SparkSession, root: str) -> DataFrame:
    return directors.namesake_people(_cat(spark, root))


def posthumous_releases(spark: SparkSession, root: str) -> DataFrame:
    return directors.posthumous_releases(_cat(spark, root))


def writer_directors(spark: SparkSession, root: str) -> DataFrame:
    return directors.writer_directors(_cat(spark, root))


def director_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return directors.director_age_profile(_cat(spark, root))


def people_filmography(spark: SparkSession, root: str) -> DataFrame:
    return directors.people_filmography(_cat(spark, root))


# Report C and series analyses.

def series_episode_counts(spark: SparkSession, root: str) -> DataFrame:
    return series.series_episode_counts(_cat(spark, root).title_episode)


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    return series.series_profile(_cat(spark, root))


def series_leaders(spark: SparkSession, root: str) -> DataFrame:
    return series.series_leaders(series.series_profile(_cat(spark, root)))


def series_peers(spark: SparkSession, root: str) -> DataFrame:
    profile = series.series_profile(_cat(spark, root))
    return series.series_peers(profile, series.series_leaders(profile))


def top_series_benchmark(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    profile = reliable_checkpoint(series.series_profile(cat))
    return report_show(series.top_series_benchmark(cat, profile=profile), "Top TV Series Benchmarking")


def series_catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    return series.series_catalog_overview(_cat(spark, root))


def series_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return series.series_season_summary(_cat(spark, root))


def series_season_ratings(spark: SparkSession, root: str) -> DataFrame:
    return series.series_season_ratings(_cat(spark, root))


def series_episode_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.series_episode_gaps(_cat(spark, root))


def series_rating_percentile(spark: SparkSession, root: str) -> DataFrame:
    return series.series_rating_percentile(_cat(spark, root))


def long_running_series_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return series.long_running_series_by_decade(_cat(spark, root))


# Report D and localization analyses.

def localized_titles(spark: SparkSession, root: str) -> DataFrame:
    return localization.localized_titles(_cat(spark, root))


def director_rating_floor(spark: SparkSession, root: str) -> DataFrame:
    return localization.director_rating_floor(_cat(spark, root))


def localized_genre_rows(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return localization.localized_genre_rows(localization.localized_titles(cat),
                                             localization.director_rating_floor(cat))


def localization_share(spark: SparkSession, root: str) -> DataFrame:
    return report_show(localization.localization_share(_cat(spark, root)), "French Localization Insight")


def localization_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return localization.localization_metric_summary(_cat(spark, root))


def localization_share_matrix(spark: SparkSession, root: str) -> DataFrame:
    return localization.localization_share_matrix(_cat(spark, root))


def akas_dedup(spark: SparkSession, root: str) -> DataFrame:
    return localization.akas_dedup(_cat(spark, root))


def region_localization_coverage(spark: SparkSession, root: str) -> DataFrame:
    return localization.region_localization_coverage(_cat(spark, root))


def title_market_reach(spark: SparkSession, root: str) -> DataFrame:
    return localization.title_market_reach(_cat(spark, root))


def aka_same_as_primary(spark: SparkSession, root: str) -> DataFrame:
    return localization.aka_same_as_primary(_cat(spark, root))


def director_market_reach(spark: SparkSession, root: str) -> DataFrame:
    return localization.director_market_reach(_cat(spark, root))


def market_genre_priorities(spark: SparkSession, root: str) -> DataFrame:
    return localization.market_genre_priorities(_cat(spark, root))


def localization_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return localization.localization_opportunities(_cat(spark, root))


# Titles.

def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.duplicate_titles(_cat(spark, root))


def creative_partnerships(spark: SparkSession, root: str) -> DataFrame:
    return titles.creative_partnerships(_cat(spark, root))


def title_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide title table that other jobs read."""
    return titles.write_title_mart(_cat(spark, root), scratch_path(spark, "title_mart"))


# Data quality.

def catalog_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_quality_profile(_cat(spark, root))


def quarantine_bad_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Split ratings into a clean table and a quarantine table, both written out."""
    return quality.quarantine_ratings(_cat(spark, root).title_ratings, scratch_path(spark, "ratings"))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_ratings(_cat(spark, root))


def orphan_episode_parents(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_episode_parents(_cat(spark, root))


def dangling_person_refs(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_person_refs(_cat(spark, root))


def conflicting_ratings(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_ratings(_cat(spark, root))


def life_span_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.life_span_anomalies(_cat(spark, root))


def title_text_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.title_text_issues(_cat(spark, root))


# Rating feed (batch).

def ratings_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    return feed.dedup_feed(rating_feed(spark, root))


def ratings_daily_close(spark: SparkSession, root: str) -> DataFrame:
    return feed.ratings_daily_close(rating_feed(spark, root))


def rating_change_log(spark: SparkSession, root: str) -> DataFrame:
    return feed.rating_change_log(rating_feed(spark, root))


def ratings_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feed.ratings_late_arrivals(rating_feed(spark, root))


def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_quality_daily(rating_feed(spark, root))


def vote_velocity_top(spark: SparkSession, root: str) -> DataFrame:
    return feed.vote_velocity_top(rating_feed(spark, root))


def vote_forecast(spark: SparkSession, root: str) -> DataFrame:
    return feed.vote_forecast(rating_feed(spark, root))


def rating_at_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Ratings at the ends of the first three months of the feed."""
    month_ends = [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    return feed.rating_at_checkpoints(rating_feed(spark, root), month_ends)


def feed_heavy_titles(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_heavy_titles(rating_feed(spark, root))


def ratings_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the current ratings table (a rerun with the same feed gives the same table)."""
    return feed.write_current_ratings(_cat(spark, root), rating_feed(spark, root),
                                      scratch_path(spark, "ratings_current"))


def crew_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns.crew_patterns(_cat(spark, root))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    return similar.similar_titles(_cat(spark, root))


# Finding titles by text.

def title_match(spark: SparkSession, root: str) -> DataFrame:
    return search.title_match(_cat(spark, root), title_requests(spark, root))


def title_search(spark: SparkSession, root: str) -> DataFrame:
    return search.title_search(_cat(spark, root), title_requests(spark, root))


# Ingestion, export and report delivery.

def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    return catalog_io.catalog_ingest(spark, _cat(spark, root), scratch_path(spark, "catalog_clean"))


def catalog_tsv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return catalog_io.catalog_tsv_roundtrip(spark, _cat(spark, root), scratch_path(spark, "catalog_tsv"))


def catalog_reports_entry(spark: SparkSession, root: str) -> DataFrame:
    return catalog_io.catalog_reports_entry(spark, _cat(spark, root))


def report_export(spark: SparkSession, root: str) -> DataFrame:
    return catalog_io.report_export(spark, _cat(spark, root), scratch_path(spark, "reports"))


def genre_trend_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Save report A, then read it back as the chart's ordered series."""
    from reelscope.sources.reports import report_csv

    path = scratch_path(spark, "top_genre_trends")
    report_csv(genres.top_genre_trends(_cat(spark, root)), path)
    return catalog_io.genre_trend_chart_series(spark, path)


def catalog_subset(spark: SparkSession, root: str) -> DataFrame:
    """A hundredth of all works with everything that belongs to them, as seven small tables."""
    return subset.write_subset(_cat(spark, root), rating_feed(spark, root), scratch_path(spark, "catalog_subset"))


# The catalog through time, from successive dumps.

def title_history(spark: SparkSession, root: str) -> DataFrame:
    """Add all dumps to a new history in date order, then read it."""
    dumps, path = title_dumps(spark, root), scratch_path(spark, "title_history")
    for day in history.dump_days(dumps):
        history.add_to_history(dumps.filter(F.col("dumpDate") == F.lit(day)), day, path)
    return history.title_history(spark, path)


def genre_stats_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Bring new statistics up to each dump in date order, then read them."""
    dumps, path = title_dumps(spark, root), scratch_path(spark, "genre_stats")
    for day in history.dump_days(dumps):
        history.add_to_genre_stats(dumps.filter(F.col("dumpDate") == F.lit(day)), day, path)
    return history.genre_stats_by_dump(spark, path)


# Collaboration graph.

def director_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return network.director_collaboration_components(_cat(spark, root))


def crew_degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    return network.crew_degrees_of_separation(_cat(spark, root))


def crew_communities(spark: SparkSession, root: str) -> DataFrame:
    return network.crew_communities(_cat(spark, root))


def collaboration_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_pagerank(_cat(spark, root))


# Rating feed (streaming). Each job drains the feed available now, then
# returns the table its sink maintains.

def _run_stream(spark: SparkSession, root: str, name: str, start, read) -> DataFrame:
    stream = streaming.feed_stream(spark, root, "rating_feed*.parquet")
    out, checkpoint = scratch_path(spark, f"{name}-out"), scratch_path(spark, f"{name}-checkpoint")
    start(stream, out, checkpoint).awaitTermination()
    return read(spark, out)


def ratings_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, root, "ratings_stream_latest", streaming.start_latest_snapshot_stream,
                       streaming.read_latest_snapshots)


def ratings_stream_weekly_votes(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, root, "ratings_stream_weekly_votes", streaming.start_weekly_votes_stream,
                       streaming.read_weekly_votes)


def ratings_stream_watermarked_daily(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, root, "ratings_stream_watermarked_daily",
                       streaming.start_watermarked_daily_stream, streaming.read_watermarked_daily)


def genre_pulse_stream(spark: SparkSession, root: str) -> DataFrame:
    def start(stream: DataFrame, out: str, checkpoint: str):
        return streaming.start_genre_pulse_stream(stream, _cat(spark, root).title_basics, out, checkpoint)

    return _run_stream(spark, root, "genre_pulse_stream", start, streaming.read_genre_pulse)


def rating_shift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, root, "rating_shift_alerts", streaming.start_rating_shift_stream,
                       streaming.read_rating_shifts)


# Rating model.

def rating_model_from_metadata(spark: SparkSession, root: str) -> DataFrame:
    return model.rating_model_from_metadata(_cat(spark, root))
