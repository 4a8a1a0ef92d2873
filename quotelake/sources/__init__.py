"""Sources and sinks: input tables, captured vendor replies, message topics, the raw store, JDBC."""
