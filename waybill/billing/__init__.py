"""Billing: each shipment is invoiced at its base rate plus its region's flat fuel surcharge."""
