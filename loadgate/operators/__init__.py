"""DataFrame transformations used by the gate. They do not read sources or write to sinks."""
