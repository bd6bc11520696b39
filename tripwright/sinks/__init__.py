"""Writers: catalog tables, published Parquet data sets, external tables and JDBC tables."""
