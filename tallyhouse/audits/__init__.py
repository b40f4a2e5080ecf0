"""Data quality audits for the incoming feed and the stored star schema."""
