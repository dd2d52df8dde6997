"""Tables kept up to date by Structured Streaming.

No stream here sets an event-time watermark: loans arrive weeks late, and a single far-future date
would advance the watermark past all valid data. State that grows only with the number of customers
or report groups is kept in Spark's state store. State that grows with the row count is kept in
tables partitioned by day, and each micro-batch reads only the affected partitions. It filters to
its own keys before any shuffle, and writes only the keys that it changes.
"""
