"""Writers: sorted CSV report, text lines, partitioned Parquet and snapshots."""
