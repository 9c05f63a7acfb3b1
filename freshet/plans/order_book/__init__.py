"""Exchange order book normalisation and spoofing alerts."""
