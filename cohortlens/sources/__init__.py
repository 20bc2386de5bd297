"""Sources: declared clinic schemas, Parquet tables, workbook sheets and JDBC."""
