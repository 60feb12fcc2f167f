"""Drill-down queries for the detail rows and summaries underlying reports and quality checks.

Unless a job documents otherwise, duplicate rows are included and nulls form their own group.
"""
