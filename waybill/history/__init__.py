"""Build and maintain the shipping history: regions, generators, exports and corrections."""
