"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their fixed schemas, runs one analysis
and returns the result as a DataFrame. Jobs whose result is a report also
write it (one headered CSV file, or a Parquet table) into a fresh folder
under the session's work folder (see ``cinestat.session.work_dir``) and
return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinestat import schemas, streaming
from cinestat.plans import (
    activity, analyses, approx, catalogue, catalogue_changes as changes, feed_matches, feed_merge, income_model, keywords,
    linked_accounts, models, quality, reports, similarity, timeseries,
)
from cinestat.plans import sql as sql_plans
from cinestat.plans import genres as genres_plans
from cinestat.plans import ratings as ratings_plans
from cinestat.session import fresh_dir
from cinestat.sources import (
    read_csv_report, read_table, write_csv_report, write_parquet_new,
)
from cinestat.sources import feed, monthly_ratings, movie_documents, versioned
from cinestat.sources.tables import read_csv_inferred, read_lines_split, write_flagged


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _as_csv_report(spark: SparkSession, df: DataFrame, name: str,
                   order_by: Sequence[str]) -> DataFrame:
    """Write ``df`` as a CSV report and return the report read back."""
    path = fresh_dir(spark, name)
    write_csv_report(df, path, list(order_by))
    return read_csv_report(spark, path, df.schema).orderBy(*order_by)


# ------------------------------------------------------- the five reports ---

def top_profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most profitable movie of each year from 2000, as a CSV report."""
    (movies,) = _read(spark, data_dir, "movies")
    return _as_csv_report(spark, analyses.top_profit_by_year(movies),
                          "top_profit_by_year", ["year"])


def top_profit_by_year_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie tied for the top profit of its year, as a CSV report."""
    (movies,) = _read(spark, data_dir, "movies")
    return _as_csv_report(spark, analyses.top_profit_by_year_all_ties(movies),
                          "top_profit_by_year_all_ties", ["year", "movie_id", "title"])


def users_above_rating_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users whose mean rating is above 3.0."""
    (ratings,) = _read(spark, data_dir, "ratings")
    return analyses.users_above_rating_pct(ratings)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of movie means and rated movie count per genre, as a CSV report."""
    ratings, genres = _read(spark, data_dir, "ratings", "movie_genres")
    return _as_csv_report(spark, analyses.genre_rating_summary(ratings, genres),
                          "genre_rating_summary", ["genre"])


def genre_rating_summary_raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre rating summary weighing repeated pairs in the mean."""
    ratings, genres = _read(spark, data_dir, "ratings", "movie_genres")
    return analyses.genre_rating_summary(ratings, genres, dedupe_genres=False)


def description_length_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drama description length per five-year period, as a CSV report."""
    movies, genres = _read(spark, data_dir, "movies", "movie_genres")
    return _as_csv_report(spark, analyses.description_length_by_period(movies, genres),
                          "description_length_by_period", ["period"])


def description_length_by_period_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drama description length per period, repeated pairs counted once."""
    movies, genres = _read(spark, data_dir, "movies", "movie_genres")
    return analyses.description_length_by_period(movies, genres, dedupe_genres=True)


def genre_top_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rater per genre with their best and worst movie, as a CSV report."""
    ratings, genres, movies = _read(spark, data_dir, "ratings", "movie_genres", "movies")
    return _as_csv_report(spark, analyses.genre_top_rater(ratings, genres, movies),
                          "genre_top_rater", ["genre"])


def genre_top_rater_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user tied as top rater of a genre, with best and worst movie."""
    ratings, genres, movies = _read(spark, data_dir, "ratings", "movie_genres", "movies")
    return analyses.genre_top_rater(ratings, genres, movies, ties="all")


# ------------------------------------------------------------- catalogue ---

def movie_publish_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every listing, read from the date as written."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.movie_publish_year(movies)


def movie_profit_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage return on cost of every listing."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.movie_profit_pct(movies)


def description_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of every description."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.description_word_count(movies)


def year_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year period label of every dated listing."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.year_period_label(movies)


def movies_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values per catalogue column."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.movies_profile(movies)


def repeated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed more than once and whether the listings conflict."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.repeated_movie_ids(movies)


def catalogue_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per movie id, written as a Parquet table."""
    (movies,) = _read(spark, data_dir, "movies")
    path = fresh_dir(spark, "catalogue_deduplicated")
    write_parquet_new(catalogue.catalogue_deduplicated(movies), path)
    return spark.read.schema(schemas.MOVIES).parquet(path)


def top_k_profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most profitable listings of every year."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.top_k_profit_by_year(movies)


def profit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit statistics per five-year period."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.profit_by_period(movies)


def most_popular_movie_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most popular listing of every year."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.most_popular_movie_per_year(movies)


def yearly_catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, budgets, income and running time per release year."""
    (movies,) = _read(spark, data_dir, "movies")
    return catalogue.yearly_catalogue_summary(movies)


# --------------------------------------------------------------- ratings ---

def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, ratings and raters of every rated movie."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.movie_mean_rating(r)


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and ratings of every user."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.user_mean_rating(r)


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ratings table."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.ratings_profile(r)


def repeated_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows occurring more than once."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.repeated_rating_rows(r)


def ratings_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings written as Parquet files in one global order.

    Reading the part files in name order gives the order; the returned
    DataFrame is the written table in that order.
    """
    (r,) = _read(spark, data_dir, "ratings")
    path = fresh_dir(spark, "ratings_sorted_export")
    write_parquet_new(ratings_plans.ratings_sorted(r), path)
    return (spark.read.schema(schemas.RATINGS).parquet(path)
                 .orderBy(*ratings_plans.sorted_export_order()))


def current_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per user and movie, upserted into a versioned table."""
    (r,) = _read(spark, data_dir, "ratings")
    table = fresh_dir(spark, "current_user_ratings")
    versioned.upsert(spark, table, ratings_plans.RATING_STATE_SCHEMA, r,
                     ratings_plans.upsert_rating_state, cluster_by=["user_id"])
    state = versioned.read_latest(spark, table, ratings_plans.RATING_STATE_SCHEMA)
    return ratings_plans.current_user_ratings(state)


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every rating value."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.rating_value_histogram(r)


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, users, movies and mean rating per UTC month."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.monthly_rating_activity(r)


def movie_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last rating time, ratings and active days per movie."""
    (r,) = _read(spark, data_dir, "ratings")
    return ratings_plans.movie_rating_timeline(r)


# ---------------------------------------------------------------- genres ---

def distinct_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre bridge without repeated pairs."""
    (g,) = _read(spark, data_dir, "movie_genres")
    return genres_plans.distinct_genre_pairs(g)


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per genre, and how many of them are catalogued."""
    g, m = _read(spark, data_dir, "movie_genres", "movies")
    return genres_plans.genre_movie_counts(g, m)


def genre_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each pair of genres."""
    (g,) = _read(spark, data_dir, "movie_genres")
    return genres_plans.genre_pair_cooccurrence(g)


def user_genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, lowest and highest rating per genre and user."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.user_genre_rating_stats(r, g)


def users_above_rating_pct_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the share of raters whose genre mean is above 3.0."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.users_above_rating_pct_by_genre(r, g)


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most rated genre."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.user_favourite_genre(r, g)


def genre_top_raters_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active raters of every genre."""
    r, g, m = _read(spark, data_dir, "ratings", "movie_genres", "movies")
    return genres_plans.genre_top_raters_top_k(r, g, m)


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's genres, title and popularity."""
    r, g, m = _read(spark, data_dir, "ratings", "movie_genres", "movies")
    return genres_plans.enriched_ratings(r, g, m)


def movie_rating_percentile_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of every movie's mean rating within its genres."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.movie_rating_percentile_in_genre(r, g)


def top_rated_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best rated movie of every genre among movies rated ten times or more."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.top_rated_movie_per_genre(r, g)


def genre_year_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per genre and release year."""
    r, g, m = _read(spark, data_dir, "ratings", "movie_genres", "movies")
    return genres_plans.genre_year_rating_trend(r, g, m)


def description_length_by_genre_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description length per genre and five-year period."""
    m, g = _read(spark, data_dir, "movies", "movie_genres")
    return genres_plans.description_length_by_genre_period(m, g)


def genre_by_period_movie_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per genre with one column per period of 2000-2019."""
    m, g = _read(spark, data_dir, "movies", "movie_genres")
    return genres_plans.genre_by_period_movie_pivot(m, g)


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie counts by genre and year with subtotals and a grand total."""
    m, g = _read(spark, data_dir, "movies", "movie_genres")
    return genres_plans.genre_year_rollup(m, g)


# --------------------------------------------------------------- quality ---

def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalogue."""
    r, m = _read(spark, data_dir, "ratings", "movies")
    return quality.orphan_ratings(r, m)


def orphan_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre pairs of movies missing from the catalogue."""
    g, m = _read(spark, data_dir, "movie_genres", "movies")
    return quality.orphan_genre_pairs(g, m)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued movies nobody has rated."""
    m, r = _read(spark, data_dir, "movies", "ratings")
    return quality.unrated_movies(m, r)


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings: write the validated and quarantined rows in one
    pass and return the quarantined rows with their reason."""
    r, m = _read(spark, data_dir, "ratings", "movies")
    path = fresh_dir(spark, "ratings_validated")
    written = write_flagged(quality.flag_ratings(r, m), path)
    return (written.where(F.col("status") == "quarantined")
                 .select(*ratings_plans.RATING_COLUMNS, "reason"))


def quarantine_bad_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue: write validated and quarantined listings in
    one pass and return the quarantined ones with their reason."""
    (m,) = _read(spark, data_dir, "movies")
    path = fresh_dir(spark, "movies_validated")
    written = write_flagged(quality.flag_movies(m), path)
    return (written.where(F.col("status") == "quarantined")
                 .select("movie_id", "title", "publish_date", "reason"))


# ------------------------------------------------------------------ feed ---

def _ingest(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Class one target's feed lines in one pass, written split by status;
    return the records and keep the rejected lines as the quarantine."""
    (lines,) = _read(spark, data_dir, "feed_lines")
    spec = feed.FEEDS[target]
    path = fresh_dir(spark, f"ingest_{target}")
    written = write_flagged(feed.classify_lines(feed.feed_lines_of(lines, spec), spec)
                            .where(F.col("status") != "skipped"), path)
    return (written.where(F.col("status") == "valid")
                 .select("line_id", *[f.name for f in spec.fields]))


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows from the feed's movie files."""
    return _ingest(spark, data_dir, "movies")


def ingest_genre_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie/genre pairs from the feed's genre files."""
    return _ingest(spark, data_dir, "movie_genres")


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from the feed's rating files."""
    return _ingest(spark, data_dir, "ratings")


def convert_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed into Parquet tables; return the per-file report."""
    (lines,) = _read(spark, data_dir, "feed_lines")
    return feed.convert_feed(spark, lines, fresh_dir(spark, "feed_tables"))


def split_rating_lines_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating feed lines cut at every comma, quotes ignored."""
    (lines,) = _read(spark, data_dir, "feed_lines")
    rating_lines = lines.where(F.col("file_name").startswith("ratings_"))
    return read_lines_split(rating_lines, "line", ",", 4).select(
        "line_id", "field1", "field2", "field3", "field4")


# ------------------------------------------------------- reports and SQL ---

def csv_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as one headered CSV file ordered by movie_id and
    read it back with the catalogue schema."""
    (movies,) = _read(spark, data_dir, "movies")
    path = fresh_dir(spark, "movies_report")
    write_csv_report(movies, path, ["movie_id"])
    return read_csv_report(spark, path, schemas.MOVIES)


def sql_view_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drama description length per period, answered in SQL."""
    movies, genres = _read(spark, data_dir, "movies", "movie_genres")
    return sql_plans.description_length_by_period_sql(spark, movies, genres)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five analyses written as CSV reports into one fresh folder."""
    return reports.run_all_reports(spark, data_dir, fresh_dir(spark, "reports"))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each target's feed files as headerless CSV with inferred types.

    The lines of each target are stored as text files, then read back by
    the CSV reader with type inference and positional names (``_c0``...).
    Returns, per target and column, the inferred type and the number of
    non-NULL values.
    """
    (lines,) = _read(spark, data_dir, "feed_lines")
    base = fresh_dir(spark, "feed_files")
    out = spark.createDataFrame(
        [], "target string, position int, column_name string, data_type string, non_null bigint")
    for target, spec in feed.FEEDS.items():
        path = f"{base}/{target}"
        feed.feed_lines_of(lines, spec).select("line").write.text(path)
        df = read_csv_inferred(spark, path)
        if not df.columns:      # no lines, so no columns to describe
            continue
        counts = df.agg(*[F.count(c).alias(c) for c in df.columns])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(target).alias("target"), F.lit(i).alias("position"),
                     F.lit(c).alias("column_name"), F.lit(t.simpleString()).alias("data_type"),
                     F.col(c).alias("non_null"))
            for i, (c, t) in enumerate((f.name, f.dataType) for f in df.schema.fields)])).alias("r")
        ).select("r.*")
        out = out.unionByName(rows)
    return out


# ----------------------------------------------------------- time series ---

def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating sessions of every user (gaps over thirty minutes split them)."""
    (r,) = _read(spark, data_dir, "ratings")
    return timeseries.user_rating_sessions(r)


def movie_running_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running rating counts and running mean per movie."""
    (r,) = _read(spark, data_dir, "ratings")
    return timeseries.movie_running_rating_count(r)


def movie_rolling_mean_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day rolling mean rating per movie and rating day."""
    (r,) = _read(spark, data_dir, "ratings")
    return timeseries.movie_rolling_mean(r, 30)


def rating_against_prior_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating beside the number and mean of its movie's earlier ones."""
    (r,) = _read(spark, data_dir, "ratings")
    return timeseries.rating_against_prior_mean(r)


# ----------------------------------------------------------- approximate ---

def approx_distinct_users_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per genre."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return approx.approx_distinct_users_per_genre(r, g)


def approx_rating_median_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per genre."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return approx.approx_rating_median_per_genre(r, g)


def approx_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least one percent of all ratings."""
    (r,) = _read(spark, data_dir, "ratings")
    return approx.approx_frequent_movies(r)


def approx_users_above_rating_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users whose mean rating is above 3.0."""
    (r,) = _read(spark, data_dir, "ratings")
    return approx.approx_users_above_rating_pct(r)


# ------------------------------------------------------------- streaming ---
# The ratings table is read as a file stream and each query runs until it
# has processed every present file, as a scheduled incremental job would.
# Results are read from the last completed batch.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _stream_path(data_dir: str, name: str) -> str:
    """Where a stream finds table ``name``, be it one file or a folder of part
    files: a file stream accepts a single file only through a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.rating_stream(spark, _stream_path(data_dir, "ratings"))


def genre_rating_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre rating summary maintained over the ratings stream."""
    (g,) = _read(spark, data_dir, "movie_genres")
    out, chk = _stream_dirs(spark, "genre_rating_summary_stream")
    streaming.run_to_end(streaming.start_genre_rating_summary(
        _ratings_stream(spark, data_dir), g, out, chk))
    return streaming.latest_result(spark, out).orderBy("genre")


def daily_rating_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per UTC day over the stream."""
    out, chk = _stream_dirs(spark, "daily_rating_counts_stream")
    streaming.run_to_end(streaming.start_daily_rating_counts(
        _ratings_stream(spark, data_dir), out, chk))
    return streaming.daily_rating_counts_result(spark, out).orderBy("day")


def daily_rating_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC day, each day closed a day after its end."""
    out, chk = _stream_dirs(spark, "daily_rating_counts_watermarked")
    streaming.run_to_end(streaming.start_daily_rating_counts_watermarked(
        _ratings_stream(spark, data_dir), out, chk))
    return spark.read.parquet(out).orderBy("day")


def hourly_top_movies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most rated movies of every hour, over the stream."""
    out, chk = _stream_dirs(spark, "hourly_top_movies_stream")
    streaming.run_to_end(streaming.start_hourly_top_movies(
        _ratings_stream(spark, data_dir), out, chk))
    return streaming.latest_result(spark, out).orderBy("hour_start", "rank")


def ratings_stream_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings stream without exact repeats, appended to Parquet."""
    out, chk = _stream_dirs(spark, "ratings_stream_deduplicated")
    streaming.run_to_end(streaming.start_deduplicated_ratings(
        _ratings_stream(spark, data_dir), out, chk))
    return spark.read.schema(schemas.RATINGS).parquet(out)


def users_above_rating_pct_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users with a mean rating above 3.0, over the stream."""
    out, chk = _stream_dirs(spark, "users_above_rating_pct_stream")
    streaming.run_to_end(streaming.start_users_above_rating_pct(
        _ratings_stream(spark, data_dir), out, chk))
    return streaming.latest_result(spark, out)


def ratings_near_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings within 30 days of their movie's release, from two streams."""
    out, chk = _stream_dirs(spark, "ratings_near_release_stream")
    streaming.run_to_end(streaming.start_ratings_near_release(
        _ratings_stream(spark, data_dir), streaming.movie_stream(spark, _stream_path(data_dir, "movies")), out, chk))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- models ---

def baseline_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised user and movie rating biases (lambda = 10)."""
    (r,) = _read(spark, data_dir, "ratings")
    return models.baseline_rating_biases(spark, r)


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each active user's latest rating, fit biases plus latent
    factors on the rest, save the model and predict the held-out ratings."""
    (r,) = _read(spark, data_dir, "ratings")
    train, test = models.latest_rating_split(r)
    model = models.fit_rating_model(spark, train, count=r.count())
    model.save(fresh_dir(spark, "rating_factor_model"))
    return model.predict(test.select("user_id", "movie_id", F.col("rating").alias("actual"))) \
                .select("user_id", "movie_id", "actual", "predicted")


def genre_from_description_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn to tell Drama movies from their descriptions on movies whose id
    is not a multiple of 5, save the model and score the others."""
    m, g = _read(spark, data_dir, "movies", "movie_genres")
    examples = models.description_examples(m, g)
    held_out = F.pmod(F.col("movie_id"), F.lit(5)) == 0
    model = models.fit_description_classifier(examples.where(~held_out))
    model.write().overwrite().save(fresh_dir(spark, "genre_from_description_model"))
    return models.score_descriptions(model, examples.where(held_out))


def missing_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn income from the movies that report it, save the model, and predict
    it for those that do not and for a fifth held out from training."""
    examples = income_model.income_examples(*_read(spark, data_dir, "movies"))
    held_out = F.pmod(F.col("movie_id"), F.lit(5)) == 0
    reports = F.col("income").isNotNull()
    model = income_model.fit_income_model(examples.where(reports & ~held_out))
    model.write().save(fresh_dir(spark, "missing_income_model"))
    return income_model.predict_income(model, examples.where(~reports | held_out))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by their share of ratings per genre (k-means, k = 8)."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    shares, names = models.genre_shares(r, g)
    cols = [f"g{i}" for i in range(len(names))]
    model, clustered = models.fit_taste_clusters(shares, cols)
    model.write().overwrite().save(fresh_dir(spark, "user_taste_clusters"))
    return clustered.select("user_id", "cluster", "rating_count")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar movies of every movie with 20 or more raters."""
    (r,) = _read(spark, data_dir, "ratings")
    return similarity.similar_movies(r)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten movies for each user, from the neighbours of those they like."""
    (r,) = _read(spark, data_dir, "ratings")
    return similarity.movie_recommendations(r)


# ------------------------------------------------------------ catalogue text ---

def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic description words of every genre."""
    movies, genres = _read(spark, data_dir, "movies", "movie_genres")
    return keywords.genre_keywords(movies, genres)


def feed_movies_in_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed movies whose title the catalogue already lists."""
    lines, movies = _read(spark, data_dir, "feed_lines", "movies")
    return feed_matches.feed_movies_in_catalogue(feed.parse_feed(lines, "movies"), movies)


def feed_titles_misspelt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed titles one or two edits away from a catalogue title."""
    lines, movies = _read(spark, data_dir, "feed_lines", "movies")
    return feed_matches.feed_titles_misspelt(feed.parse_feed(lines, "movies"), movies)


def merge_feed_into_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue tables with the whole feed merged in, set malformed
    lines aside, and report under which id each feed movie went."""
    lines, *old = _read(spark, data_dir, "feed_lines", "movies", "movie_genres", "ratings")
    base = fresh_dir(spark, "merged_catalogue")
    feed.convert_feed(spark, lines, f"{base}/feed")
    new = {name: spark.read.schema(schemas.BY_NAME[name]).parquet(f"{base}/feed/{name}") for name in feed.FEEDS}
    tables = dict(zip(("movies", "movie_genres", "ratings"), old))
    feed_merge.assign_movie_ids(new["movies"], tables["movies"]).write.parquet(f"{base}/feed_ids")
    ids = spark.read.parquet(f"{base}/feed_ids")
    for name, merged in feed_merge.merge_feed(new, tables, ids).items():
        write_parquet_new(merged, f"{base}/{name}.parquet")
    return feed_merge.feed_merge_report(new, ids)


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies added, removed or changed by the next catalogue delivery."""
    return changes.catalogue_changes(*_read(spark, data_dir, "movies", "movies_next"))


def movie_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per movie, written and read back."""
    path = fresh_dir(spark, "movie_documents")
    movie_documents.write_movie_documents(
        movie_documents.movie_documents(*_read(spark, data_dir, "movies", "movie_genres", "ratings")), path)
    return movie_documents.read_movie_documents(spark, path)


def ratings_bucketed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ratings by month and movie, and report what each month holds."""
    (r,) = _read(spark, data_dir, "ratings")
    path = fresh_dir(spark, "ratings_by_month")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    return monthly_ratings.month_report(monthly_ratings.write_ratings_by_month(r, table, path))


# -------------------------------------------------------------- activity ---

def co_raters_within_a_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who rated three or more of the same movies within a
    minute of each other."""
    return linked_accounts.co_raters(*_read(spark, data_dir, "festival_ratings"))



def rater_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users still rating, by month of their first rating and months since."""
    (r,) = _read(spark, data_dir, "ratings")
    return activity.rater_retention_by_cohort(r)


def weekly_rating_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC weekday and hour."""
    (r,) = _read(spark, data_dir, "ratings")
    return activity.weekly_rating_rhythm(r)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and ratings per power-of-two band of rating activity."""
    (r,) = _read(spark, data_dir, "ratings")
    return activity.user_activity_histogram(r)


def polarizing_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three movies with the most divided ratings in every genre."""
    r, g = _read(spark, data_dir, "ratings", "movie_genres")
    return genres_plans.polarizing_movies_per_genre(r, g)
