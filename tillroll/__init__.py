"""tillroll: sales-event analytics on Apache Spark.

Decodes JSON sale messages from a topic or a landing folder, appends them to a
day-partitioned sales table, keeps customer-day, country and segment summaries
current, and answers the loyalty, spend-tier, ranking, KPI and hourly-revenue
reports over it.  Every operator is a DataFrame -> DataFrame function shared by
batch and Structured Streaming jobs; reads and writes sit at the edges.
"""

__version__ = "0.1.0"
