"""tillroll: retail extract cleaning and analytics on Apache Spark.

Raw daily CSV extracts of a shop (customers, products, orders, order lines and
reviews) are cleaned into typed tables, merged into current tables holding the
latest version of every record, and analysed with DataFrame jobs: lifetime
value, repeat buying, churn, RFM scoring, cohort retention, product rankings,
order statistics and more.

Layout:

* ``functions``  column expressions for the cleaning rules and exact rounding
* ``sources``    raw tables, CSV extracts, versioned table writes, JDBC export
* ``operators``  cleaning, current-version merge, distributed ranking, checks
* ``plans``      the analyses and load jobs, one function per report
* ``streaming``  Structured Streaming upserts and live revenue figures
* ``models``     segmentation, review sentiment and churn scoring (Spark ML)
"""

__version__ = "0.1.0"
