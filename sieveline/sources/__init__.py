"""Sources and sinks: strict CSV scans, landed CSV text, run-directory table storage, manifests."""
