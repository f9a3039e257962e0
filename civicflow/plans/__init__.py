"""Jobs: summaries over the stored table, feed quality reports, loads and the run ledger."""
