"""Graph analysis of the served cities: hubs, routes, connections and zones."""
