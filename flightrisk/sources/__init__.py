"""Sources and sinks: raw flight deliveries, the airport list, stored scores and
the versioned table store used for stage tables and reports."""
