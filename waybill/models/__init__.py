"""Models and forecasts trained on the shipment history."""
