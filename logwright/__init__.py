"""Access-log reports, word frequencies, log streaming and request clustering with PySpark."""
