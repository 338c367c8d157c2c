"""Row-level expressions, as Columns or SQL strings. They run in the JVM and never shuffle."""
