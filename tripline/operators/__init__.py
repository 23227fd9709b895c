"""DataFrame -> DataFrame operators: filters, normalization, zones, rollups, sketches."""
