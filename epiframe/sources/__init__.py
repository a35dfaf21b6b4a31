"""Reading report tables and files, and storing results."""
