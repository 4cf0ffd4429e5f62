"""castellan: governed-table analytics as ordinary Spark jobs.

The package loads landing files into tables, builds the sales fact with a
gapless surrogate key, folds governance event logs (objects, grants, tags,
policies) into the state in force, answers access questions for every reader,
applies tag-driven row filters and column masks, finds sensitive columns and
monitors the freshness and completeness of landed tables.

Every operator takes and returns Spark DataFrames; the heavy lifting is done
by Spark's own joins, aggregations, windows and Structured Streaming.
"""

__version__ = "0.1.0"
