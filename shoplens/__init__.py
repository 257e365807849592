"""shoplens: a Spark-native customer analytics pipeline for an online shop.

The package reads the shop's raw customer, order and payment exports, cleans and
deduplicates them, rolls delivered orders up per account and per person, assigns a
value segment, replaces identifiers with hashed keys and publishes an audited
customer dimension to a catalog table or a JDBC database. Around that job it offers
the reports, quality checks, streaming variants and models a data team runs on the
same inputs.

Every operator is a plain function over DataFrames or Columns built from Spark's
own expressions, so Catalyst can prune, push down and plan the whole job.
"""

__version__ = "1.0.0"
