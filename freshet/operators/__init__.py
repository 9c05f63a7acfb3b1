"""Skew-resistant DataFrame operators that Spark lacks, designed to spread hot keys across tasks."""
