"""Result tables: the per-user table, the tagged table of the offline analyses, JDBC and catalog writes."""
