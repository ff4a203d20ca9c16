"""Jobs: whole runs over a folder of tables, composed from the operators."""
