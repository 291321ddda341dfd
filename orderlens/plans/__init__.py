"""Jobs: read the input tables from a folder, run the operators, return or write the results."""
