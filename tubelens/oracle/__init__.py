"""Reference SQL (DuckDB) stating what queries return, used by the tests."""
