"""Jobs: read the tables of one folder, run an analysis, return or store its result."""
