"""Fixed, named, nullable schemas of the catalogue tables.

Every reader in the package declares these instead of inferring types, which
saves a pass over the data and keeps types stable across files.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("publish_date", T.StringType(), True),
    T.StructField("duration", T.DoubleType(), True),
    T.StructField("cost", T.LongType(), True),
    T.StructField("income", T.LongType(), True),
    T.StructField("popularity", T.DoubleType(), True),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("genre", T.StringType(), True),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.LongType(), True),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

BY_NAME = {
    "movies": MOVIES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
    "feed_lines": FEED_LINES,
    "movies_next": MOVIES,
    "festival_ratings": RATINGS,
}
