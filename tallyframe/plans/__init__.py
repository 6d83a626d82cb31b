"""The analyses, one module per dataset.  Each offers DataFrame-level functions and job-level
functions that read a folder of Parquet tables."""
