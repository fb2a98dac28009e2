"""DataFrame -> DataFrame operators over step records, cells and logs."""
