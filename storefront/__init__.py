"""storefront: Spark jobs over business listings and their reviews.

The library reads business and review records (as decoded Parquet snapshots or
as raw JSON Lines deliveries), interprets weekly opening hours, and builds
location reports, data-quality profiles and streaming views. Every step is a
``DataFrame -> DataFrame`` function made of built-in Spark expressions, so
Catalyst can prune columns, push filters into the scan and fuse the work into
whole-stage generated code.

Subpackages:

* ``sources``    -- table readers, JSON Lines decoding with a rejects table,
                    delimited-text writers.
* ``functions``  -- column expressions: opening-span parsing, daily and weekly
                    durations, exact and approximate percentiles, line rendering.
* ``operators``  -- reusable DataFrame transforms (hours, reviews, dedupe,
                    top-per-group).
* ``plans``      -- the reports, profiles, postcondition checks and the
                    nightly batch job.
* ``streaming``  -- Structured Streaming versions of the review ingestion and
                    the review-driven reports.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
