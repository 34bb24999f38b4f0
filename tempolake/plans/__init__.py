"""Pipeline orchestration from the source through bronze and silver to gold tables and reports."""
