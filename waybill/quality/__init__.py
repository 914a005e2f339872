"""Data quality audits of the shipping history and its lookup tables. Most pass if they return no rows."""
