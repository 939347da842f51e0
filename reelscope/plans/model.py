"""Predicting a movie's rating from its catalog metadata with Spark ML.

Population: movies whose ratings rows agree on exactly one parsed rating.
Features come only from the title and crew tables - genres, start year,
runtime, the adult flag and the credited directors - never from any rating or
vote. Directors enter as hashed keys, so a prolific director has a weight of
their own. Titles whose key digits are divisible by five are
held out; the model is fitted on the rest and scores every title.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import list_items, parse_double, parse_int
from reelscope.session import reliable_checkpoint
from reelscope.sources.catalog import Catalog

DIRECTOR_FEATURES = 1 << 14


def rating_population(cat: Catalog) -> DataFrame:
    """Movies with exactly one distinct non-null parsed rating, and that rating as label."""
    ratings = (cat.title_ratings.select("tconst", parse_double("averageRating").alias("averageRating"))
               .filter(F.col("averageRating").isNotNull())
               .groupBy("tconst").agg(F.count_distinct("averageRating").alias("_n"),
                                      F.min("averageRating").alias("label"))
               .filter(F.col("_n") == 1).drop("_n"))
    films = cat.title_basics.filter(F.col("titleType") == "movie").select("tconst").distinct()
    held_out = (F.regexp_replace("tconst", "[^0-9]", "").cast("decimal(38,0)") % 5) == 0
    return films.join(ratings, "tconst").withColumn("heldOut", F.coalesce(held_out, F.lit(False)))


def metadata_features(cat: Catalog, population: DataFrame) -> DataFrame:
    """Feature columns for each population title, from the title and crew tables alone."""
    basics = cat.title_basics.select(
        "tconst",
        F.coalesce(F.filter(list_items("genres"), lambda g: g != ""),
                   F.array().cast("array<string>")).alias("genreList"),
        parse_int("startYear").alias("year"),
        parse_int("runtimeMinutes").alias("runtime"),
        (F.col("isAdult") == "1").cast("double").alias("adult"))
    crew = cat.title_crew.select("tconst", F.filter(list_items("directors"), lambda d: d != "").alias("directorList"))
    feats = population.join(basics, "tconst", "left").join(crew, "tconst", "left")
    return feats.select(
        "tconst", "label", "heldOut", "genreList",
        F.coalesce("directorList", F.array().cast("array<string>")).alias("directorList"),
        # Decade buckets let a linear model bend with the year; 0 means unknown.
        F.when(F.col("year").between(1870, 2039), F.floor((F.col("year") - 1870) / 10) + 1)
         .otherwise(F.lit(0)).cast("double").alias("decadeIdx"),
        F.coalesce(F.log1p(F.col("runtime").cast("double")), F.lit(-1.0)).alias("runtimeF"),
        F.coalesce("adult", F.lit(0.0)).alias("adultF"),
        F.coalesce(F.size("directorList"), F.lit(0)).cast("double").alias("directorCountF"))


def rating_model_from_metadata(cat: Catalog, reg_param: float = 0.003) -> DataFrame:
    """Fit on training titles and score every population title; predictions lie in [1, 10]."""
    feats = reliable_checkpoint(metadata_features(cat, rating_population(cat)))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="genreList", outputCol="genreVec", binary=True, minDF=1.0),
        OneHotEncoder(inputCol="decadeIdx", outputCol="decadeVec", handleInvalid="keep"),
        HashingTF(inputCol="directorList", outputCol="directorVec", numFeatures=DIRECTOR_FEATURES, binary=True),
        VectorAssembler(inputCols=["genreVec", "decadeVec", "runtimeF", "adultF", "directorVec",
                                   "directorCountF"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                         elasticNetParam=0.0, standardization=False),
    ])
    model = pipeline.fit(feats.filter(~F.col("heldOut")))
    scored = model.transform(feats)
    return scored.select("tconst", "heldOut", "label",
                         F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("prediction"))


def holdout_rmse(scored: DataFrame) -> DataFrame:
    """Hold-out RMSE of the model and of predicting the training mean."""
    mean = scored.filter(~F.col("heldOut")).agg(F.avg("label").alias("_m"))
    test = scored.filter(F.col("heldOut")).crossJoin(F.broadcast(mean))
    return test.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("modelRmse"),
                    F.sqrt(F.avg((F.col("_m") - F.col("label")) ** 2)).alias("baselineRmse"),
                    F.count(F.lit(1)).alias("heldOutTitles"))
