"""Load jobs for staging, dimensions, facts and the retention mart, and their orchestration."""
