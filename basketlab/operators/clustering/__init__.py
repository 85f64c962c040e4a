"""Seeded, reproducible k-means and related utilities.

Points can use one of four schemas, detected from their columns:

- `entity, vector`: dense numeric arrays of equal length;
- `entity, block, vector`: dense arrays split into blocks, for vectors too long for one row;
- `entity, features`: binary vectors, each stored as an array of its features;
- `entity, feature`: binary vectors with one row per nonzero entry, for vectors too long for one
  row. An all-zero vector has a single row with a null feature, and duplicate rows count once.

In the schemas with one row per point, extra columns are passed through to the assignments.

Dense centroids are `cluster, size, centroid`, plus `block` if the points are blocked. Binary
centroids are `cluster, feature, total, size`, where each coordinate is `total / size`; an all-zero
centroid has one row with a null feature.

`kmeans` is the entry point. It runs the shared loop in `lloyd` over a `space` chosen by schema and
data size:

- `dense`, or `blocked` for vectors split into blocks: dense points;
- `sets`, or `routed` when the centroids are too large to broadcast: arrays of features;
- `overlap`, or `joined` when there are many entities: one row per feature.

The four binary spaces share the exact arithmetic in `binary`, so they give identical results.
"""
