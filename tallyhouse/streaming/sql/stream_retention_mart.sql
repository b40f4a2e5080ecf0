${retention_mart_build}
