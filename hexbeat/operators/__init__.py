"""DataFrame-to-DataFrame operators over incidents, zones and their counts."""
