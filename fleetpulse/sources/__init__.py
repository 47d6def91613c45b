"""Reading and writing trip data: fixed-schema trip files, delivered CSV lines
and single-file report CSVs."""
