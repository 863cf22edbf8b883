"""Crop report jobs: parsing multi-section text files, validating tables and ranking production."""
