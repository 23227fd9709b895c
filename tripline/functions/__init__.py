"""Column builders: time buckets, numeric coercions and geometry."""
