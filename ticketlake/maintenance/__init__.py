"""Table maintenance: upserts, daily partition refreshes, file compaction and republishing."""
