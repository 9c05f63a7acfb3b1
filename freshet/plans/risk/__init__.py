"""User risk scores: records with the highest score, and spending per score."""
