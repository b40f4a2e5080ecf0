"""Revenue and retention reports over the facts and the staging table."""
