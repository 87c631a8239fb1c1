"""rankfold: recommendation data work on Spark.

Interaction events become windowed user and item features; features are joined to
requests at the right point in time; stored embeddings are validated, indexed and
searched; candidates are ranked with boosted trees; and all of it runs over whole
tables with DataFrames, Structured Streaming and Arrow-batched Python where matrix
work needs it.
"""

__version__ = "0.1.0"
