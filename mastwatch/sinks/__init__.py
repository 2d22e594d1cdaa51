"""Output sinks: date-partitioned tables and the layout of the five lake layers."""
