"""End-to-end pipelines that write report files: the archive job and device table exports."""
