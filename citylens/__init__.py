"""citylens: neighbourhood analytics for one city's civic data feeds, on Spark.

The library cleans raw comma-separated feeds (police complaints, tax lots,
property valuations, subway stations, schools, population), profiles them,
scores every city block from 0 to 10 by what lies within a search radius of
its centroid, attaches an outlier-resistant price per unit of land area, rolls
the results up to zip codes and boroughs, and answers tables of lookups by zip
code or coordinate.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in column expressions, so Catalyst and whole-stage code generation do
the work on the executors.

Sub-packages:

* ``functions`` -- column expressions (field splitting, distances, weights).
* ``sources``   -- raw line readers, requests readers and table writers.
* ``operators`` -- reusable relational building blocks (radius join,
  spherical centroid, fenced mean, min-max scaling, profiling aggregates).
* ``plans``     -- the jobs composed from them (cleaning, scoring, pricing,
  reports, lookups, statistics, profiling and the whole batch pipeline).
* ``streaming`` -- Structured Streaming variants of cleaning, crime sums
  and lookups.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
