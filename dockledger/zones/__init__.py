"""The pipeline's storage zones: raw, staging, warehouse and published reports."""
