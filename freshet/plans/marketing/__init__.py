"""Marketing: campaign performance, channel attribution and A/B tests."""
