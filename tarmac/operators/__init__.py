"""DataFrame -> DataFrame operators for cleaning, profiling and reconciling tables."""
