"""Writers of the silver table: a catalog table laid out for lookups, and JDBC."""
