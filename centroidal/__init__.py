"""k-means clustering and cluster scoring for tables of numeric vectors on
Spark: vector checks, nearest-centroid assignment, Lloyd fits, label lookup by
vector value, majority-vote evaluation, text formats and streaming jobs."""
