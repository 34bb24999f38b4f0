"""Bronze to silver: streams that clean, deduplicate and handle schema drift."""
