"""postlens: windowed analytics over social-media posts on Apache Spark.

The library turns a feed of short public posts into the result tables a live
dashboard needs: trending hashtags and links, post types, posting apps,
gender and place breakdowns, bio topics and phrases, and the top authors and
reposted originals per window, plus the dashboard rollups over those tables.

Everything is a plain ``DataFrame -> DataFrame`` function, so the same code
runs over a stored archive (batch) and over a live feed (Structured
Streaming).  Sub-packages:

* ``functions`` - reusable column expressions (text splitting, windows, order)
* ``sources``   - readers: post archive, raw JSON feed, binary records, lookups
* ``operators`` - filters, text jobs, lookups, windowed aggregations, top-n
* ``plans``     - whole jobs: result tables, rollups, backfill, batch entry points
* ``sinks``     - JSON documents for a search index, date-partitioned tables
* ``streaming`` - live jobs that keep the result tables current
"""

__version__ = "0.1.0"
