"""adscope: political-ad transparency analytics on Apache Spark.

The library turns ad-library pulls, search-platform creative bundles and
platform spend reports into result tables: unique-ad totals and timelines,
audience breakdowns, targeting mixes, reported spend series, regional budget
shares and top terms.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
