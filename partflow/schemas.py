"""Record schemas of the feeds.

Segment and profile files are JSON lines; these schemas bind them to typed
columns.  Numbers in a string-typed field bind as their decimal text, which is
how numeric and quoted segment ids (``300`` and ``"300"``) become one value.
"""

from pyspark.sql import types as T

#: a segment membership record as partners send it
SEGMENTS = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
])

#: one line of a line-stored feed table (segment and profile files)
FEED_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
