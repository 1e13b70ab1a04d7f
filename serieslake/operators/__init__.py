"""DataFrame transformations.

Two properties of the data determine the partitioning strategy:

* Bronze and the response log hold an unbounded number of snapshots per series and can be heavily
  skewed: one popular series may account for a third of the data. They are always reduced with
  map-side partial aggregation before the shuffle, never with a window over a whole series.
* Silver has one row per series and day, and gold has one per series and month. Rows per series are
  bounded by the date range regardless of lake size, so windows partitioned by series are safe.
"""
