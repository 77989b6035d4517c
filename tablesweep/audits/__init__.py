"""Request log audits. Drops are silent, so these reports show what they removed or missed."""
