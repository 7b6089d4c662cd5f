"""DataFrame -> DataFrame operators for decoding, sequencing, trips, statistics and reports."""
