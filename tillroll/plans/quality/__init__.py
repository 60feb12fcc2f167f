"""Data quality jobs: single-table checks, cross-table checks, and audits covering both."""
