"""DataFrame operators: staging, fact, marts, dimensions, reports, history,
data-quality checks and analytics.  Each takes DataFrames and returns a lazy
DataFrame; none of them reads or writes storage."""
