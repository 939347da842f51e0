"""reelscope: film and television catalog analytics on Spark.

The library reads the six tab-separated title dumps (titles, ratings, crew,
people, episodes, alternative titles) plus a daily rating feed, cleans and
types them, and answers catalog questions with DataFrame plans that Catalyst
can optimise end to end. Every analysis is a lazy function from DataFrames to
a DataFrame; nothing is collected to the driver except final, bounded reports.

Subpackages:

* ``sources``   - declared raw schemas, catalog loading, report sinks.
* ``functions`` - column expressions: parsing, rounding, labels, list items.
* ``operators`` - reusable relational, ranking, graph and sketch operators.
* ``plans``     - the catalog analyses themselves.
* ``streaming`` - Structured Streaming jobs over the rating feed.
"""

from reelscope.sources.catalog import Catalog, load_catalog

__all__ = ["Catalog", "load_catalog"]
