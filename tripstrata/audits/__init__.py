"""Data quality audits of the source data and of how the pipeline's rules affect it."""
