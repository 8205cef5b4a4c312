"""Lead-funnel analytics on Spark.

The package attributes real-estate seller leads to marketing channels, classifies
why they are rejected, reports qualification rates, builds the daily dashboard
series and audits leads that came back from "out of zone".

Layout:

- ``sources``   reading the input tables with declared schemas, validating the
                daily-counts export, and publishing results as whole tables.
- ``functions`` column expressions (state taxonomy, channel attribution,
                rounding rules, calendar labels).
- ``operators`` DataFrame-to-DataFrame transforms: enrichment, report sections,
                dashboard cube and series, state-history sequences, recoveries.
- ``plans``     one job per published result, taking ``(spark, src, ...)``.
- ``streaming`` incremental versions of the mart, the recovery detector and the
                daily cube.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
