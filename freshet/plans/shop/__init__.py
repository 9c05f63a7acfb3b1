"""An online shop's database, mirrored from a single change log and aggregated per minute."""
