"""Writers: delimited text, year-partitioned landing and atomic JDBC publishing."""
