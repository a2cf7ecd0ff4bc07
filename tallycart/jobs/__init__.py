"""End-to-end jobs, from input files to published output. A job returns on success and raises on failure."""
