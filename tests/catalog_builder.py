"""Builds small in-memory catalogs for tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelscope.sources.catalog import Catalog
from reelscope.sources.schemas import RAW_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    data = [tuple(None if r.get(f.name) is None else str(r.get(f.name)) for f in schema.fields)
            for r in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    return Catalog(**{name: table(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS})


class MovieFactory:
    """Adds movies with ratings and directors, numbering keys as it goes."""

    def __init__(self) -> None:
        self.basics: list[dict] = []
        self.ratings: list[dict] = []
        self.crew: list[dict] = []
        self.akas: list[dict] = []
        self.n = 0

    def add(self, year=None, genres=None, rating=None, votes=1000, directors=None,
            title_type="movie", end_year=None, title=None, akas=()):
        self.n += 1
        key = f"tt{self.n:07d}"
        self.basics.append({"tconst": key, "titleType": title_type, "primaryTitle": title or key,
                            "originalTitle": title or key, "isAdult": "0",
                            "startYear": year, "endYear": end_year, "genres": genres})
        if rating is not None:
            self.ratings.append({"tconst": key, "averageRating": rating, "numVotes": votes})
        if directors is not None:
            self.crew.append({"tconst": key, "directors": directors})
        for i, (region, original) in enumerate(akas, start=1):
            self.akas.append({"titleId": key, "ordering": i, "title": key, "region": region,
                              "isOriginalTitle": original})
        return key
