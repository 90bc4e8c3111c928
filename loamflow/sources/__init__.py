"""Sources and sinks: input files, message directories, stored tables and the weather API."""
