"""Models trained on the catalog and on shopper requests."""
