"""Tables, landed files, CSV dimensions, JDBC targets and the synthetic generator."""
