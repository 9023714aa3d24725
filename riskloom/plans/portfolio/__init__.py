"""Portfolio risk reports: quality, vintages, migration between buckets, provisions and returns."""
