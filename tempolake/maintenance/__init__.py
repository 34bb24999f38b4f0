"""Table maintenance: erasure and compaction."""
