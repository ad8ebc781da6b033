"""Machine learning models trained on the catalogue and shopper activity."""
